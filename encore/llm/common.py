"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.groups import components, stored

#: White space as the corpus tables mean it: blank, tab, line ends.
SPACE = r"[\x20\x09-\x0D]"


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def using(value: Column, f: Callable[[Column], Column]) -> Column:
    """f(value), with the value computed once however often f names it."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def single_spaced(text: Column) -> Column:
    """Each run of white space as one blank.

    The pattern skips single blanks, which need no change and are nearly all
    of the white space in prose.
    """
    return F.regexp_replace(text, rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+", " ")


def running_total(df: DataFrame, order: list[str], value: str, out: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row, in ``order``.

    Rows are dealt to ranges of the order and written with their range; a
    range's start is the sum of the ranges before it, one row each, so no
    task sees more than its range.  ``order`` must tell all rows apart, or
    equal rows may trade places.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range: as many as shuffle partitions, whatever the input.
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_start"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``kept`` names by doc_id and text_key, the
    xxhash64 of their text, in docs' own columns.  Null ids are equal.

    Rows that repeat an id and its text stand for one document, of which one
    row stays.
    """
    named = kept.select(F.struct("doc_id", "text_key").alias("_kept")).distinct()
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return (rows.join(named, F.col("_row") == F.col("_kept"), "left_semi")
            .dropDuplicates(["_row"]).select(*docs.columns))


def in_ranges(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Deal rows to ranges of ``key`` so that each row meets the next one.

    Adds ``_range`` and ``_guest``.  Partitions are sorted by both and the key;
    a range ends with guests, the first rows of the next range (after the last
    one, of the whole table).  Ties follow ``columns``.  Null keys come first.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)]).alias("cuts"),
                   F.min(key).alias("least"), F.count_if(F.col(key).isNull()).alias("nulls")).first()
    cuts = sorted(set(found.cuts or []) - {found.least})
    # One number for each range: as many as shuffle partitions, whatever the input.
    cut = F.array(*map(F.lit, cuts)).cast("array<long>")
    at = F.size(F.filter(cut, lambda c: c <= F.col(key)))  # 0 for null keys
    first = F.col(key).isNull() if found.nulls else F.col(key) == F.lit(found.least)
    before = F.when(first, len(cuts)).when(F.array_contains(cut, F.col(key)), F.col("_at") - 1)
    here = F.struct(F.col("_at").alias("_range"), F.lit(False).alias("_guest"))
    there = F.struct(before.cast("int").alias("_range"), F.lit(True).alias("_guest"))
    return (df.withColumn("_at", at).withColumn("_to", F.explode(F.array(here, there)))
            .where("_to._range IS NOT NULL").select(*columns, "_to._range", "_to._guest")
            .repartitionById(len(cuts) + 1, F.col("_range")).sortWithinPartitions("_range", "_guest", *columns))
