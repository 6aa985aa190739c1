"""Incremental, deduplicated loads into the curated stores.

"First wins" is always decided by the ``ord`` column, never by partition or
arrival order, so results do not depend on how Spark splits the work.  Picks
of a first row per key are aggregations (``min`` of a struct led by ``ord``)
rather than windows: the aggregation combines map-side, so a key that holds a
third of all rows costs one small partial row per task instead of one huge
sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import clean, strip, url_key
from encore.operators.clean import country_expr
from encore.operators.groups import stored


def first_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row that is lowest by ``order``.

    Implemented as ``min(struct(order..., values...))`` so partial
    aggregation runs before the shuffle (skew safe)."""
    packed = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in values if c not in keys])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values if c not in keys])


def assign_dense_ids(df: DataFrame, order_col: str = "ord", start: int | Column = 0,
                     id_col: str = "id", buckets: int | None = None, then: tuple[str, ...] = ()) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in ``order_col`` order.

    A global ``row_number()`` would pull every row into one task.  Instead
    the order column is cut into ranges at sampled quantiles (at most
    ``buckets`` boundaries reach the driver), rows are numbered within their
    range, and each range is offset by the counts of the ranges before it.
    The count table has one row per range, so joining it back is a
    broadcast of known, small size.  Boundaries are literals in the plan, so
    a recomputed task numbers its rows the same way.  ``order_col``, with
    the ``then`` columns as tie-breakers, must be unique.
    """
    from pyspark.ml.feature import Bucketizer
    spark = df.sparkSession
    df = stored(df, "rows-to-number")  # read twice, computed once
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, buckets)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    o = F.col(order_col)
    # Range index by binary search over the boundaries (JVM-side).
    if bounds:
        splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
        staged = df.withColumn("_okey", o.cast("double"))
        tagged = Bucketizer(splits=splits, inputCol="_okey", outputCol="_bucket").transform(staged).drop("_okey")
    else:
        tagged = df.withColumn("_bucket", F.lit(0.0))
    w = Window.partitionBy("_bucket").orderBy(o, *then)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    # Range sizes come from the same shuffle as the numbering (the exchange
    # is reused), so the input is computed once.
    counts = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(id_col, (start_col + F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_bucket", "_offset", "_rn")


def venue_key_expr() -> Column:
    """Store key of a scraped venue: its normalised profile URL, else the
    key of the raw URL, else name, address and city."""
    norm = clean("normalized_profile_url")
    fallback = F.concat(
        F.lit("nokey:"),
        F.lower(strip(F.coalesce(F.col("name"), F.lit("")))), F.lit("|"),
        F.lower(strip(F.coalesce(F.col("address"), F.lit("")))), F.lit("|"),
        F.lower(strip(F.coalesce(F.col("city"), F.lit("")))))
    return F.coalesce(norm, url_key("profile_url"), fallback)


def conform_venue_rows(raw: DataFrame) -> DataFrame:
    """Scraped rows with their store key and the store's core columns."""
    return raw.select(
        venue_key_expr().alias("venue_key"), "ord",
        F.coalesce(clean("name"), F.lit("Unknown")).alias("name"),
        clean("city").alias("city"),
        clean("state_province").alias("region"),
        country_expr("state_province").alias("country"),
    )


def new_venues(raw: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Rows to insert: the first row of each key not yet in ``store``, with
    ids continuing after the store's largest id."""
    rows = conform_venue_rows(raw)
    firsts = first_by(rows, ["venue_key"], ["ord"],
                      ["ord", "name", "city", "region", "country"])
    start: int | Column = 0
    if store is not None:
        firsts = firsts.join(store.select("venue_key"), "venue_key", "left_anti")
        start = store.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    ided = assign_dense_ids(firsts, "ord", start)
    return ided.select("id", "venue_key", "ord", "name", "city", "region", "country")


def key_violations(raw_venues: DataFrame, artist_entries: DataFrame) -> DataFrame:
    """Store constraints checked as data, before deduplication.

    ``artist_entries`` has one row per chart entry with ``name`` (trimmed)
    and ``artist_id`` (resolved id or NULL)."""
    urls = (raw_venues.select(url_key("profile_url").alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(F.lit("dup_profile_url").alias("violation"), "value", "n"))
    artists = (artist_entries
               .groupBy("name", "artist_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select(F.lit("dup_artist").alias("violation"),
                       F.concat_ws("|", "name", F.coalesce("artist_id", F.lit(""))).alias("value"), "n"))
    names = (raw_venues.where(clean("name").isNull())
             .select(F.lit("null_name").alias("violation"), F.col("ord").cast("string").alias("value"),
                     F.lit(1).cast("long").alias("n")))
    return urls.unionByName(artists).unionByName(names)
