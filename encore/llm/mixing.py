"""Mixing sources to target weights along a curriculum.

Each source gets a share of the mix by weight, up to a cap on how often its
words may repeat; what a capped source can't use is shared among the others.
Over the course of training, a source's weight may rise or fall: its schedule
is ``weight * (1 + ramp * (2t - 1))`` for time t from 0 to 1, whose integral is
the weight, so the totals hold whatever the ramp.

A source's documents stand in an order fixed by a hash of their ids, and the
source is read through as often as its target asks.  The number of its words
read before a document is a point of the source's cumulative demand; inverting
the integrated schedule there gives the time at which training needs the
document.  Sorting by time, in ranges, gives the training order.

Whole documents are taken, so a source's taken words are within half a
document of its target.  Null texts have size 0 and follow their neighbours.
Null sources are one source, the last.  Rows that repeat an id are documents
of their own.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import running_total, single_spaced, stored, text_or_empty

WEIGHTS = (3.0, 1.0, 2.0)
RAMPS = (-0.5, 0.0, 0.5)


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space."""
    words = F.trim(single_spaced(text))
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], budget: float,
                   cap: float) -> DataFrame:
    """One row for each source: rank, ramp, source_size, target and the sizes
    of all sources before it."""
    sums = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .select("source", "source_size", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one")))
    ranked = running_total(sums, ["unnamed", "source"], "one", "rank", "source-ranks")
    turn = (F.col("rank") % len(weights) + 1).cast("int")
    ranked = stored(ranked.select(
        "source", "source_size", "rank", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
        F.element_at(F.array(*map(F.lit, ramps)), turn).alias("ramp")), "source-weights")
    # Raise the common level until what is left fits the sources below their caps.
    total, most = F.sum("source_size") * budget, F.col("source_size") * cap
    level, capped = 0.0, -1
    while True:
        full = most <= level * F.col("weight")
        row = ranked.agg(total.alias("total"), F.sum(F.when(full, most).otherwise(0)).alias("used"),
                         F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open"), F.count_if(full).alias("n")).first()
        if row.n == capped or not row.open:
            break
        level, capped = (row.total - row.used) / row.open, row.n
    ranked = ranked.withColumn("target", F.least(most, level * F.col("weight")).cast("double"))
    # Stored, so that Spark knows how small the table is when it joins.
    return stored(running_total(ranked, ["rank"], "source_size", "earlier", "source-order"), "source-targets")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
             budget: float = 1.5, cap: float = 2.0) -> DataFrame:
    """One row for each row of ``docs``: doc_id, size, source, source_size,
    target, taken (words, repeats counted), times (one for each reading) and
    row_key (a hash of id and text)."""
    sizes = stored(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(text_or_empty()).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("row_key")), "sizes")
    targets = source_targets(sizes, weights, ramps, budget, cap)
    rows = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
    rows = rows.withColumn("turn", F.xxhash64("doc_id", F.lit("order")))
    rows = running_total(rows, ["rank", "turn", "doc_id", "row_key"], "size", "read", "document-order")
    read, size, whole = F.col("read") - F.col("earlier"), F.col("source_size"), F.col("whole")
    rows = (rows.withColumn("read", read)
            .withColumn("whole", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(1).cast("int"))
            .withColumn("readings", whole + (F.col("read") + F.col("size") / 2 < F.col("target") - whole * size).cast("int")))

    def time(turn: Column) -> Column:
        demand = F.least(F.lit(1.0), F.when(size > 0, (turn * size + F.col("read")) / F.col("target")).otherwise(0.0))
        ramp = F.col("ramp")
        root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * demand)
        return F.when(ramp == 0, demand).otherwise((ramp - 1 + root) / (2 * ramp))

    turns = F.when(F.col("readings") > 0, F.sequence(F.lit(0), F.col("readings") - 1)).otherwise(F.array().cast("array<int>"))
    return rows.select("doc_id", "size", "source", "source_size", "target", (F.col("readings") * F.col("size")).alias("taken"),
                       F.transform(turns, time).alias("times"), "row_key")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs`` in training order, once for each reading."""
    # Rows that repeat id and text meet one to one, by their number within the key.
    def numbered(df, key, out):
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(key)))

    plan = plan_mix(docs, **settings).select(F.col("row_key").alias("_planned"), F.col("times").alias("_times"))
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    same = (F.col("_row") == F.col("_planned")) & (F.col("_number") - F.col("_nth") == 0)
    return (numbered(rows, "_row", "_number").join(numbered(plan, "_planned", "_nth"), same)
            .withColumn("_time", F.explode("_times")).repartitionByRange("_time", "_row")
            .sortWithinPartitions("_time", "_row").select(*docs.columns))
