"""Phrases whose words come together more often than chance would have it.

Phrases have two to five words and lie within a piece of text, between marks of
punctuation or line ends.  A phrase is as good as its weakest cut: how much
oftener it occurs than its two parts would meet by chance.

Counts come from the longest phrases alone.  Each word starts one window of
five words, padded where its piece ends.  Equal windows are counted, and a
ROLLUP over their columns sums them for ever shorter beginnings.  As every
occurrence of a phrase begins some window, these sums are the counts of all
phrases, and no shorter phrase is ever listed.

A phrase can't be frequent unless each word, pair and triple in it is, so
windows end early where a rare one follows.  That changes no count that
matters, and leaves few different windows.  Which words, pairs and triples are
frequent is kept in bit tables of fixed size: one that is rare may pass for
frequent and only makes a window longer.

Languages are counted apart; null is ``und``.  Null texts count as empty.
Repeated rows are texts of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty

#: Words of the longest phrase.
LONGEST = 5
#: Tokens that a task counts before it hands them on.
CHUNK = 2_000_000
#: Bits of a table of frequent keys: 8 MB.
SLOTS = 1 << 26
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """Texts of one language as numbers of words: the language, its different
    words, and the texts one after another.  Number 0 is the end of a piece."""
    def numbering():
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[b"."] = 0
        return numbers, []

    held, size = defaultdict(numbering), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = text.as_py().lower().translate(BREAKS).replace(b".", b" . ").split()
            numbers, texts = held[lang]
            texts.append(np.fromiter(map(numbers.__getitem__, [*words, b"."]), np.int64, len(words) + 1))
            size += len(words)
            if size >= CHUNK:
                yield from ((lang, list(numbers), np.concatenate(texts)) for lang, (numbers, texts) in held.items())
                held, size = defaultdict(numbering), 0
    yield from ((lang, list(numbers), np.concatenate(texts)) for lang, (numbers, texts) in held.items())


def over_chunks(texts: DataFrame, count: Callable, schema: str) -> DataFrame:
    """What ``count(language, words, numbers)`` returns as columns, by chunk."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in chunks(batches):
            columns = count(lang, words, numbers)
            for at in range(0, len(columns[-1]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 100_000]) for c in columns], names)

    return texts.mapInArrow(run, schema)


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table in which the slots of column ``key`` are set."""
    slot = F.col("key").bitwiseAND(F.lit(SLOTS - 1))
    parts = (keys.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32_767)).alias("place"))
             .groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")))
    table = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.collect():  # 4 KB each, as many as the table has room for
        table[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(SLOTS - 1)
    return table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def word_keys(lang: bytes, words: list[bytes]) -> np.ndarray:
    """The keys that Spark's xxhash64(lang, word) gives."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def runs(keys: np.ndarray, numbers: np.ndarray, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pairs, triples and so on: a key for the run at each place, and
    whether it may be frequent.  ``tables`` has the frequent runs of each size;
    of the size after them, those may be whose shorter runs both are."""
    words, possible = keys[numbers], numbers > 0
    key = words
    for size, table in enumerate([*tables, None], 2):
        key, possible = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1:], possible[:-1] & possible[1:]
        if table is not None:
            possible &= in_table(table, key)
        yield key, possible


def frequent_words(lang: bytes, words: list[bytes], numbers: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words, and the texts with rare words as ends."""
    keys = word_keys(lang, words)
    common = in_table(table, keys)
    common[0] = False
    return keys, np.where(common[numbers], numbers, 0)


def windows(words: list[bytes], numbers: np.ndarray, *going_on: np.ndarray) -> tuple[list[list[bytes]], np.ndarray]:
    """The different windows of two words and more, as columns of words, and
    their counts.  ``going_on`` tells where windows may have two words, three,
    and so on; the last one holds for longer ones too."""
    columns = [numbers]
    for size in range(2, LONGEST + 1):
        here = going_on[min(size - 2, len(going_on) - 1)]
        columns.append(np.where(np.pad(here, (0, len(numbers) - len(here))), np.append(columns[-1][1:], 0), 0))
    columns = [column[columns[1] > 0] for column in columns]
    # The window of a word is the word and the window of the next, less its last word.
    codes = columns[0]
    for column in columns[1:]:
        _, codes = np.unique(codes * len(words) + column, return_inverse=True)
    _, first, count = np.unique(codes, return_index=True, return_counts=True)
    names = [b"", *words[1:]]
    return [[names[i] for i in column[first]] for column in columns], count


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Rows (lang, size, phrase, f) for phrases of up to five words that occur
    ``least`` times; size 0 has the number of all words of a language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary").alias("lang"), text_or_empty().cast("binary").alias("text"))

    def count_words(lang, words, numbers):
        return [lang] * (len(words) - 1), words[1:], np.bincount(numbers, minlength=len(words))[1:]

    words = stored(over_chunks(texts, count_words, "lang binary, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    word_table = bit_table(words.where(F.col("n") >= least).select(F.xxhash64("lang", "word").alias("key")))

    run_tables = []

    def count_runs(lang, words, numbers):
        *_, (key, possible) = runs(*frequent_words(lang, words, numbers, word_table), run_tables)
        found, n = np.unique(key[possible], return_counts=True)
        return found.view(np.int64), n

    for _ in ("pairs", "triples"):
        counts = over_chunks(texts, count_runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        run_tables = [*run_tables, bit_table(counts.where(F.col("n") >= least))]

    def count_windows(lang, words, numbers):
        keys, numbers = frequent_words(lang, words, numbers, word_table)
        columns, n = windows(words, numbers, *(possible for _, possible in runs(keys, numbers, run_tables)))
        return [lang] * len(n), *columns, n

    names = [f"w{i + 1}" for i in range(LONGEST)]
    top = over_chunks(texts, count_windows, ", ".join(["lang binary", *(f"{n} binary" for n in names), "n long"]))
    top = top.groupBy("lang", *names).agg(F.sum("n").alias("n"))
    top = top.select(*[F.col(c).cast("string").alias(c) for c in ["lang", *names]], "n")
    # Columns that are summed over are null; the last one that isn't must hold a word, not padding.
    size = sum(F.when(F.grouping(n) == 0, 1).otherwise(0) for n in names)
    sums = top.rollup("lang", *names).agg(F.sum("n").alias("f"), size.alias("size"))
    phrases = sums.where(f"size > 1 AND f >= {int(least)} AND element_at(array({', '.join(names)}), size) <> ''")
    # Words by themselves have been counted already.
    words = words.select(F.col("lang").cast("string").alias("lang"), F.col("word").cast("string").alias("phrase"), F.col("n").alias("f"))
    totals = words.groupBy("lang").agg(F.sum("f").alias("f"))
    return (phrases.select("lang", "size", F.concat_ws(" ", *names).alias("phrase"), "f")
            .unionByName(words.where(F.col("f") >= least).select("lang", F.lit(1).alias("size"), "phrase", "f"))
            .unionByName(totals.select("lang", F.lit(0).alias("size"), F.lit("").alias("phrase"), "f")))


def strength(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts below 10 ** 15."""
    def wide(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    return F.call_function("div", wide(1000 * a) * wide(n), wide(left) * wide(right))


def part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, absorbed: int = 100, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count),
    l and r (counts of its parts at the weakest cut), n (words of the language)
    and score.  A phrase that lies in a longer one with at least ``absorbed``
    percent of its count is left out."""
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    known = counts.where("size > 0").select("lang", "phrase", "f")
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "size", F.split("phrase", " ").alias("words"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.col("words"), F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("words"), F.col("cut") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.join(counts.where("size = 0").select("lang", F.col("f").alias("n")), "lang")
    cuts = cuts.withColumn("score", strength(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    # Every phrase within a longer one, with the longer one's count.
    starts = F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)
    within = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("start", F.explode(starts))
              .groupBy("lang", part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (weakest.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Each share of a language keeps its first ones, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return kept.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
