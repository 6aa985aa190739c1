"""Quality rules whose thresholds come from the corpus itself.

What is usual differs between languages and sources, so fixed cutoffs suit
none of them.  For each language and source, and each measure of a text, a
quantile sketch is kept: counts of the values in cells that grow by a constant
factor, so that a quantile is right within one cent of its value.  Sketches
merge by adding counts, in any order and with the same result; map tasks merge
their own first, so a source with a third of all documents costs no more than
another.  Groups with few documents use the merged sketch of their language,
or of everything.

A text fails a rule where its measure lies outside the band that the middle
nine tenths of its group take up, widened by ``reach`` times its width to
either side.  A measure that is the same for nearly all of a group gives no
threshold.  Two plain rules hold everywhere: a text needs 20 words, and at
most 30% of its words may be in repeated passages.

Everything is DataFrame functions.  Null texts count as empty; texts without
words fail the plain rules and are in no sketch.  Null languages and sources
are groups like others.  Repeated rows are documents of their own.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty, using

SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a passage, and what the plain rules ask.
PASSAGE, LEAST_WORDS, MOST_REPEATED = 8, 20, 0.3
#: Factor between the cells of a sketch.
GROWTH = 1.02
#: Documents that a group's own sketch needs, and band width that is tolerated beyond the band.
GROUP, REACH = 200, 1.5
#: Ten more lines are added, so that one repeat in a short text says little.
MEASURES = {"word_length": "word_chars / n_words", "symbols": "n_symbols / word_chars",
            "repeated_lines": "n_dup_lines / (n_lines + 10)", "repeated_words": "n_repeat_words / n_words"}


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def lines_of(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.ltrim(F.translate(line, SPACES, " " * len(SPACES))) != "")


def repeated_words(words: Column, passage: int = PASSAGE) -> Column:
    """Number of words that lie in passages found more than once in the text."""
    def covered(places: Column) -> Column:
        def add(state: Column, at: Column) -> Column:
            end = at + passage
            return F.struct((state.n + end - F.greatest(at, state.end)).alias("n"), end.alias("end"))

        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda s: s.n)

    def shared(hashes: Column) -> Column:
        """Places of the hashes that occur more than once, in order."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return using(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))),
            lambda x: x.i)))

    def count(each: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(each) - passage + 1)
        return using(F.transform(starts, lambda i: F.xxhash64(F.slice(each, i, F.lit(passage)))), lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), covered(shared(hashes))).otherwise(0))

    return F.when(F.size(words) > passage, using(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, with counts of its words, characters
    in words, symbols, lines, and repeated lines and words."""
    text = text_or_empty()
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                       F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))
    found = rows.select(
        "doc_id", "lang", "source", "row_key", F.length(without(F.col("text"), " " + SPACES)).alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).alias("n_symbols"),
        using(words_of(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        using(lines_of(F.col("text")), lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"))
    counts = {"n_words": "words.n", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_lines": "lines.n",
              "n_dup_lines": "lines.repeated", "n_repeat_words": "words.repeated"}
    return found.select("doc_id", "lang", "source", "row_key", *[F.col(c).cast("long").alias(name) for name, c in counts.items()])


def sketches(rows: DataFrame) -> DataFrame:
    """Counts of each measure by language, source and cell; cells are numbered
    by the logarithm of their values, and null is the cell of zero."""
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(value).alias("value")) for name, value in MEASURES.items()])
    cell = F.when(F.col("m.value") > 0, F.ceil(F.log("m.value") / math.log(GROWTH)))
    return (rows.where("n_words > 0").select("lang", "source", F.explode(values).alias("m"))
            .groupBy("lang", "source", "m.measure", cell.cast("int").alias("cell")).agg(F.count("*").alias("n")))


def thresholds(sketch: DataFrame, group: int = GROUP, reach: float = REACH) -> DataFrame:
    """For each language and source, a map from measure to the least and the
    greatest value that pass."""
    def level(number: int, lang: Column, source: Column) -> Column:
        return F.struct(F.lit(number).alias("level"), lang.alias("lang"), source.alias("source"))

    none = F.lit(None).cast("string")
    # A group's own sketch, its language's and that of all documents.
    levels = F.explode(F.array(level(0, F.col("lang"), F.col("source")), level(1, F.col("lang"), none), level(2, none, none)))
    merged = sketch.withColumn("of", levels).groupBy("of", "measure", "cell").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("of", "measure")
    upto = whole.orderBy(F.col("cell").asc_nulls_first())
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("cell") - 0.5), F.lit(0.0))
    share = F.sum("n").over(upto) / F.sum("n").over(whole)
    bands = (merged.select("of", "measure", "n", value.alias("value"), share.alias("share")).groupBy("of", "measure")
             .agg(F.sum("n").alias("held"), F.min(F.when(F.col("share") >= 0.05, F.col("value"))).alias("low"),
                  F.min(F.when(F.col("share") >= 0.95, F.col("value"))).alias("high")))
    slack = reach * (F.col("high") - F.col("low"))
    limits = bands.select("of", "held", "measure", F.when(slack > 0, F.struct((F.col("low") - slack).alias("low"), (F.col("high") + slack).alias("high"))).alias("band"))
    limits = limits.groupBy("of").agg(F.max("held").alias("held"), F.map_from_entries(F.collect_list(F.struct("measure", "band"))).alias("bands"))
    groups = sketch.select("lang", "source").distinct().withColumn("of", levels)
    return (groups.join(limits, "of").where((F.col("held") >= group) | (F.col("of.level") == 2))
            .groupBy("lang", "source").agg(F.min_by("bands", "of.level").alias("bands")))


def judge(docs: DataFrame, group: int = GROUP, reach: float = REACH) -> DataFrame:
    """One row for each row of ``docs``: its counts, base_failed (a plain rule
    fails), failed (names of the measures out of their band) and kept."""
    rows = stored(measured(docs), "text-measures")
    limits = stored(thresholds(stored(sketches(rows), "quantile-sketches"), group, reach), "quality-thresholds")
    limits = limits.select(F.struct("lang", "source").alias("of"), "bands")
    out = [F.when(~F.expr(value).between(F.col("bands")[name].low, F.col("bands")[name].high), F.lit(name)) for name, value in MEASURES.items()]
    # Short circuit: texts without words have no measures.
    failed = F.when(F.col("n_words") > 0, F.array_compact(F.array(*out))).otherwise(F.array().cast("array<string>"))
    base = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (rows.withColumn("of", F.struct("lang", "source")).join(limits, "of", "left").drop("of")
            .withColumn("base_failed", base).withColumn("failed", failed).drop("bands")
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that pass all rules, as they were."""
    good = judge(docs, **settings).where("kept").select(F.col("row_key").alias("_good")).distinct()
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return rows.join(good, F.col("_row") == F.col("_good"), "left_semi").select(*docs.columns)
