"""Personal data in texts, and the words that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
check.  A word in the same text can reveal one of them by itself: a name that
comes with one address in all the texts is as good as the address.  How
strongly, the corpus tells.  For each word of a text with an entity, of any
length and with or without digits,

* the share of the word's documents that have this entity is the chance of
  guessing the entity from the word, and
* the logarithm of that share over the entity's share of all documents is the
  information in bits that the word discloses.

A word that passes both thresholds is a span of kind ``term`` wherever it
stands, as it discloses most where the entity is absent.  Near certainty
removes it; between the thresholds it is generalised to its class.  The word
must have come with the entity in several texts that differ around it, or have
stood within 60 characters of it in several surroundings, so copies of one text
are no evidence.  Entities that always come together, as in a log and its
later versions, are weighed as one.

Everything is DataFrame functions, and takes time in proportion to a text's
length, but for a logarithm of its matches.  Positions are in characters, the end is
exclusive.  Null texts count as empty.  Rows that repeat an id are documents of
their own only if their texts differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty, using

# The possessive quantifiers match what greedy ones would, without recursion
# on long runs.  An email can start only where its run of characters does, or
# where the last email ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
LETTER = r"[\p{L}\p{M}\p{N}_]"
WORD = rf"{LETTER}++(?:['-]++{LETTER}++)*+"
#: Characters on either side of an entity that count as its surroundings.
NEAR = 60
SPAN = "struct<kind:string,start:int,stop:int,value:string,left:string,right:string>"
#: Stands for the characters of an entity where texts are searched for words.
MASK = "\x1f"
TERMS = "array<struct<start:int,stop:int,known:double>>"


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each one.  Each step adds the sums
    that end 1, 2, 4 and so on places earlier."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))

    def add(sums: Column, step: Column) -> Column:
        back = F.pow(F.lit(2.0), step).cast("int")
        return F.transform(sums, lambda value, i: value + F.coalesce(F.get(sums, i - back), F.lit(0)))

    return F.aggregate(steps, numbers, add)


def placed(text: Column, pattern: str, make: Callable[..., Column]) -> Column:
    """``make(value, start, stop, i, gaps)`` for each match of a pattern; the
    i-th match stands between the i-th text of ``gaps`` and the next."""
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def spans(m: Column) -> Column:
        lengths = F.transform(m["values"], lambda value, i: F.length(F.get(m.gaps, i)) + F.length(value))
        return using(running_sums(lengths), lambda stops: F.transform(m["values"], lambda value, i: make(
            value, F.get(stops, i) - F.length(value), F.get(stops, i), i, m.gaps)))

    return using(found, spans)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts
    double, less 9 if that makes two digits."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(value, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(value)), F.lit(0), add) % 10 == 0


def is_card(value: Column) -> Column:
    number = digits(value)
    return F.length(number).between(13, 19) & luhn(number)


KINDS = {
    "email": (EMAIL, lambda text: F.contains(text, F.lit("@")), lambda v: F.lit(True)),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": (CARD, lambda text: text.rlike(r"[0-9][\x20-]?[0-9]"), is_card),
    "phone": (PHONE, lambda text: F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(9, 15)),
}


def spans_of(kind: str, text: Column) -> Column:
    """Spans of one kind, with the text on either side up to the next match.
    Texts that can't have any skip the search."""
    pattern, possible, right = KINDS[kind]

    def span(value: Column, start: Column, stop: Column, i: Column, gaps: Column) -> Column:
        before, after = F.get(gaps, i), F.get(gaps, i + 1)
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), value.alias("value"),
                        F.substring(before, F.greatest(F.length(before) - NEAR, F.lit(0)) + 1, F.lit(NEAR)).alias("left"),
                        F.substring(after, F.lit(1), F.lit(NEAR)).alias("right"))

    spans = F.when(possible(text), F.filter(placed(text, pattern, span), lambda s: right(s.value)))
    return F.coalesce(spans, F.array().cast(f"array<{SPAN}>"))


def entities(text: Column) -> Column:
    """Spans of all four kinds as one array, by kind and then place."""
    return F.concat(*[spans_of(kind, text) for kind in KINDS])


def masked(text: Column, kind: str) -> Column:
    """The text with its entities of one kind masked, so that places stay."""
    pattern, _, right = KINDS[kind]

    def hidden(value: Column, start: Column, stop: Column, i: Column, gaps: Column) -> Column:
        mask = F.when(right(value), F.repeat(F.lit(MASK), F.length(value))).otherwise(value)
        return F.concat(mask, F.get(gaps, i + 1))

    return F.concat(F.get(F.split(text, pattern, 2), F.lit(0)), F.array_join(placed(text, pattern, hidden), ""))


def without(text: Column, spans: Column) -> Column:
    """The text with all its entities masked.  Of entities that overlap, the
    later kind's may keep some characters."""
    found = F.transform(spans, lambda s: s.kind)
    for kind in KINDS:
        here = F.array_contains(found, kind)
        text = using(text, lambda t: F.when(here, masked(t, kind)).otherwise(t))
    return text


def words_of(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def places_of(text: Column, known: Column) -> Column:
    """Where the words stand that are keys of the map ``known``, with its values."""
    def place(word: Column, start: Column, stop: Column, i: Column, gaps: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"), F.try_element_at(known, F.lower(word)).alias("known"))

    places = F.filter(placed(text, WORD, place), lambda s: s.known.isNotNull())
    return F.when(known.isNotNull(), places).otherwise(F.array().cast(TERMS))


def revealing(found: DataFrame, share: float, bits: float, surroundings: int) -> DataFrame:
    """Words over the thresholds for some entity, with the highest share as ``known``."""
    total = found.count()
    each = found.select("row_key", F.explode("near").alias("n")).select("row_key", "n.*")
    seen = found.select(F.explode(F.array_distinct("near.entity")).alias("entity")).groupBy("entity").agg(F.count("*").alias("carriers"))
    # No word can pass for an entity with fewer surroundings, or in too many texts.
    often = (each.groupBy("entity", "around").agg(F.lit(1).alias("one")).groupBy("entity").agg(F.count("*").alias("arounds"))
             .where(F.col("arounds") >= surroundings).join(seen, "entity").where(F.log2(total / F.col("carriers")) >= bits))
    each = stored(each.join(often, "entity"), "frequent-entities")
    # A text counts once for an entity, however often it has it.
    once = each.groupBy("row_key", "entity", "carriers", "arounds").agg(F.min("around").alias("around"))
    # Entities of the very same texts are revealed alike: they count as one set, in the surroundings of its most varied member.
    sets = once.groupBy("entity").agg(F.sum(F.col("row_key").cast("decimal(38,0)")).alias("texts"), F.bit_xor("row_key").alias("mix"))
    sets = stored(sets.select("entity", F.xxhash64("texts", "mix").alias("set")), "entity-sets")
    beside = (each.select("entity", "around", F.explode("words").alias("term")).distinct()
              .groupBy("term", "entity").agg(F.count("*").alias("beside"))
              .join(sets, "entity").groupBy("term", "set").agg(F.max("beside").alias("beside")))
    once = once.join(sets, "entity").groupBy("row_key", "set", "carriers").agg(F.max_by("around", F.struct("arounds", "entity")).alias("around"))
    held = stored(once.groupBy("row_key").agg(F.collect_list(F.struct("set", "carriers", "around")).alias("has")), "entities-held")
    pairs = (found.join(held, "row_key").select("has", F.explode(words_of(F.col("text"))).alias("term"))
             .select("term", F.explode("has").alias("e")).select("term", "e.*")
             .groupBy("term", "set", "carriers", "around").agg(F.count("*").alias("docs"))
             .groupBy("term", "set", "carriers").agg(F.count("*").alias("places"), F.sum("docs").alias("together"))
             .join(beside, ["term", "set"], "left").where(F.greatest("places", "beside") >= surroundings))
    spread = found.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("spread"))
    return (pairs.join(spread, "term").withColumn("known", F.col("together") / F.col("spread"))
            .where((F.col("known") >= share) & (F.log2(F.col("known") * total / F.col("carriers")) >= bits))
            .groupBy("term").agg(F.max("known").alias("known")))


def find(docs: DataFrame, share: float = 0.5, bits: float = 3.0, surroundings: int = 3) -> DataFrame:
    """One row for each row of ``docs``: doc_id, row_key (a hash of id and
    text), base (spans by pattern) and terms (spans of revealing words, with
    the chance of guessing the entity from each)."""
    rows = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text_or_empty().alias("text"))
            .withColumn("base", entities(F.col("text"))).withColumn("rest", without(F.col("text"), F.col("base"))))

    def surrounded(s: Column) -> Column:
        # A word that touches the edge of the window may go on outside it.
        left = F.when(F.length(s.left) == NEAR, F.regexp_replace(s.left, rf"^(?:{LETTER}|['-])++", "")).otherwise(s.left)
        right = F.when(F.length(s.right) == NEAR, F.regexp_replace(s.right, rf"(?:{LETTER}|['-])++$", "")).otherwise(s.right)
        return F.struct(F.xxhash64(s.kind, s.value).alias("entity"), F.xxhash64(s.left, s.right).alias("around"),
                        words_of(F.concat_ws(" ", left, right)).alias("words"))

    base = F.transform("base", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop")))
    found = stored(rows.select("doc_id", "row_key", base.alias("base"), F.transform("base", surrounded).alias("near"), F.col("rest").alias("text")), "entities")
    # Stored tables have a known size, so small ones are sent to the texts and not the texts to them.
    terms = stored(revealing(found, share, bits, surroundings), "revealing-words")
    held = stored(found.select("row_key", F.explode(words_of(F.col("text"))).alias("term")).join(terms, "term")
                  .groupBy("row_key").agg(F.map_from_entries(F.collect_set(F.struct("term", "known"))).alias("known")), "words-held")
    return found.join(held, "row_key", "left").select("doc_id", "row_key", "base", places_of(F.col("text"), F.col("known")).alias("terms"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def sanitised(docs: DataFrame, remove: float = 0.9, **settings) -> DataFrame:
    """``docs`` with each entity replaced by its kind, and each revealing word
    removed, or replaced by ``[word]`` where it reveals less than ``remove``."""
    found = find(docs, **settings)
    base = F.transform("base", lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"), F.concat(F.lit("["), s.kind, F.lit("]")).alias("by")))
    terms = F.transform("terms", lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"), F.when(s.known >= remove, "").otherwise("[word]").alias("by")))
    spans = found.select(F.col("row_key").alias("_row"), F.array_sort(F.concat(base, terms)).alias("_spans")).dropDuplicates(["_row"])

    def put(state: Column, s: Column) -> Column:
        before = F.substring("text", state.at + 1, s.start - state.at)
        # Of spans that overlap, the first stands for both.
        return F.when(s.start >= state.at, F.struct(s.stop.alias("at"), F.concat(state.out, before, s.by).alias("out"))).otherwise(
            F.struct(F.greatest(state.at, s.stop).alias("at"), state.out.alias("out")))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put,
                        lambda s: F.concat(s.out, F.substring("text", s.at + 1, F.length("text"))))
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(spans, F.col("_key") == F.col("_row"))
    return rows.withColumn("text", clean).select(*docs.columns)
