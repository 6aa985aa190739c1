"""Capacity estimation without a model: the venue frame the estimator works
on, medians of known capacities, training-row selection, the rule cascade
and its report.

Every step is a projection, a join on ``ord`` or a small aggregate.  Medians
and percentiles use Spark's exact ``percentile`` aggregate, whose buffer is a
value-to-count map combined map-side: its size follows the number of
distinct capacities (whole numbers, at most a few tens of thousands), not
the number of rows, so a province holding a third of all venues is no
harder than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import rules
from encore.functions.text import clean, strip
from encore.operators import spatial as G
from encore.operators.clean import (capacity_hint_expr, city_tier_expr, feature_columns,
                                    known_capacity_expr, type_blob_expr, unit_flag_expr,
                                    venue_type_of, with_province)
from encore.operators.groups import stored

# Rule-of-thumb bounds around a point estimate, per method: (low, high) factors.
HEURISTIC_BOUNDS = (0.6, 1.7)
HINT_BOUNDS = (0.7, 1.4)
MEDIAN_BOUNDS = (0.4, 2.5)
# Training rows: plausible capacities, then a fence of 1.5 spreads outside
# the 5th and 95th percentiles of log capacity once there are enough rows.
TRAIN_MIN_CAPACITY = 20
TRAIN_MAX_CAPACITY = 30_000
TRAIN_FENCE_MIN_ROWS = 25
TRAIN_FENCE_QUANTILES = (0.05, 0.95)
TRAIN_FENCE_WIDTH = 1.5

METHODS = ["known", "model", "heuristic_fallback", "description_hint", "province_type_median", "unable"]


def round_to_5(x: Column) -> Column:
    """Nearest multiple of 5, halves to even (12.5 -> 10, 17.5 -> 20)."""
    return (F.bround(x / 5.0, 0) * 5).cast("long")


def venue_frame(raw_venues: DataFrame, geocodes: DataFrame, buildings: DataFrame,
                footprints: DataFrame | None = None) -> DataFrame:
    """One row per raw venue row with everything estimation needs: type,
    province, known capacity, description hint, text features, city tier,
    location and footprint (reused from ``footprints`` by key when given,
    computed for the rest)."""
    base = raw_venues.select(
        "ord", "source_province_search", "state_province",
        strip("website").alias("website"), clean("address").alias("address"),
        venue_type_of(type_blob_expr()).alias("venue_type"),
        known_capacity_expr("capacity").alias("capacity_known"),
        capacity_hint_expr(clean("description")).alias("capacity_hint"),
        city_tier_expr("city").alias("city_tier"),
        *feature_columns())
    base = with_province(base).drop("source_province_search", "state_province")
    base = base.withColumn("unit_flag", unit_flag_expr("address"))
    loc = G.geocode_lookup(raw_venues, geocodes).select("ord", "lat", "lon", "geocoded")
    located = base.join(loc, "ord", "left")
    venues = located.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "ord", "lat", "lon", "venue_type", "address", "unit_flag")
    store = G.refresh_footprints(venues, buildings, footprints)
    fp = store.select(*G.FOOTPRINT_KEY, "raw_area_sqft", "adj_area_sqft", "multi_tenant", "levels", "hit")
    out = located.join(fp, G.FOOTPRINT_KEY, "left")
    out = out.withColumn("geocoded", F.coalesce("geocoded", F.lit(False))) \
        .withColumn("multi_tenant", F.coalesce("multi_tenant", F.lit(False)))
    return out.withColumn("heuristic_capacity", G.heuristic_capacity_expr(
        F.col("adj_area_sqft"), F.col("levels"), F.col("venue_type")))


def capacity_medians(frame: DataFrame) -> DataFrame:
    """Exact median of known capacities by (province, type), by type and
    overall, from one rollup.  The blank province is a group of its own."""
    known = frame.where(F.col("capacity_known").isNotNull())
    g = known.rollup("venue_type", "province").agg(
        F.median("capacity_known").alias("median"), F.count(F.lit(1)).alias("n"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "province_type")
             .when(F.col("_gid") == 1, "type").otherwise("overall"))
    return g.select(level.alias("level"), "province", "venue_type",
                    F.col("median").cast("double").alias("median"), "n")


def training_rows(frame: DataFrame) -> DataFrame:
    """Rows the capacity model learns from: known capacity and a footprint,
    capacity 20 to 30,000, then (with more than 25 rows) log capacity
    within 1.5 spreads outside its 5th and 95th percentiles."""
    cand = frame.where(F.col("capacity_known").isNotNull() & F.col("adj_area_sqft").isNotNull()
                       & F.col("capacity_known").between(TRAIN_MIN_CAPACITY, TRAIN_MAX_CAPACITY))
    y = F.log1p(F.col("capacity_known").cast("double"))
    lo_q, hi_q = TRAIN_FENCE_QUANTILES
    stats = cand.agg(F.count(F.lit(1)).alias("_n"),
                     F.percentile(y, F.array(F.lit(lo_q), F.lit(hi_q))).alias("_p"))
    stats = stats.select("_n", F.col("_p")[0].alias("_p5"), F.col("_p")[1].alias("_p95"))
    spread = F.col("_p95") - F.col("_p5")
    fence = ((F.col("_n") <= TRAIN_FENCE_MIN_ROWS)
             | ((y >= F.col("_p5") - TRAIN_FENCE_WIDTH * spread)
                & (y <= F.col("_p95") + TRAIN_FENCE_WIDTH * spread)))
    # One-row statistics table: a broadcast of fixed size.
    return cand.crossJoin(F.broadcast(stats)).where(fence).drop("_n", "_p5", "_p95")


def _median_lookup(frame: DataFrame, medians: DataFrame) -> DataFrame:
    """Each row's most specific positive-or-not median: (province, type),
    then type, then overall.  The medians are stored first, so Spark knows how
    few they are and sends them to the venues, which then aren't shuffled."""
    medians = stored(medians, "capacity-medians")
    pt = medians.where("level = 'province_type'").select("province", "venue_type", F.col("median").alias("_m_pt"))
    t = medians.where("level = 'type'").select("venue_type", F.col("median").alias("_m_t"))
    o = medians.where("level = 'overall'").select(F.col("median").alias("_m_o"))
    j = (frame.join(pt, ["province", "venue_type"], "left")
         .join(t, ["venue_type"], "left")
         .crossJoin(F.broadcast(o.agg(F.max("_m_o").alias("_m_o")))))
    return j.withColumn("median_capacity", F.coalesce("_m_pt", "_m_t", "_m_o")).drop("_m_pt", "_m_t", "_m_o")


def estimate_cascade(frame: DataFrame, medians: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Estimate, bounds, method and confidence from the first rule that
    applies: known, model (when ``predictions`` with mid/low/high by ord is
    given), heuristic, description hint, medians, else unable.  All but
    known round to multiples of 5 from unrounded values."""
    j = _median_lookup(frame, medians)
    if predictions is not None:
        p = predictions.select("ord", F.col("mid").alias("_mid"), F.col("low").alias("_low"),
                               F.col("high").alias("_high"))
        j = j.join(p, "ord", "left")
    known = F.col("capacity_known")
    heur = F.col("heuristic_capacity")
    hint = F.col("capacity_hint")
    med = F.col("median_capacity")

    def est(method, value, lo, hi, conf):
        return F.struct(F.lit(method).alias("method"), value.alias("estimate"), lo.alias("low"),
                        hi.alias("high"), conf.alias("confidence"))

    def scaled(method, value, bounds, conf):
        return est(method, round_to_5(value), round_to_5(value * bounds[0]),
                   round_to_5(value * bounds[1]), F.lit(conf))

    chain = F.when(known.isNotNull(), est("known", known, known, known, F.lit("known")))
    if predictions is not None:
        has_model = (F.col("adj_area_sqft") > 0) & F.col("_mid").isNotNull()
        chain = chain.when(has_model, est(
            "model", round_to_5(F.col("_mid")), round_to_5(F.col("_low")), round_to_5(F.col("_high")),
            F.when(F.col("multi_tenant"), "medium").otherwise("high")))
    chain = (chain.when(heur > 0, scaled("heuristic_fallback", heur, HEURISTIC_BOUNDS, "medium"))
             .when(hint.isNotNull(), scaled("description_hint", hint.cast("double"), HINT_BOUNDS, "medium"))
             .when(med > 0, scaled("province_type_median", med, MEDIAN_BOUNDS, "low"))
             .otherwise(est("unable", F.lit(None).cast("long"), F.lit(None).cast("long"),
                            F.lit(None).cast("long"), F.lit(""))))
    out = j.withColumn("_e", chain)
    return out.select("*", F.col("_e.estimate").cast("long").alias("estimate"),
                      F.col("_e.low").cast("long").alias("low"), F.col("_e.high").cast("long").alias("high"),
                      F.col("_e.method").alias("method"), F.col("_e.confidence").alias("confidence")) \
        .drop("_e", "_mid", "_low", "_high")


def estimation_report(estimated: DataFrame, methods: list[str] | None = None) -> DataFrame:
    """One row: venues in total, geocoded, with a footprint, multi-tenant,
    and estimated by each method."""
    methods = methods or [m for m in METHODS if m != "model"]
    m = F.col("method")
    return estimated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("geocoded")).alias("geocoded"),
        F.count_if(F.col("adj_area_sqft") > 0).alias("with_footprint"),
        F.count_if(F.col("multi_tenant")).alias("multi_tenant"),
        *[F.count_if(m == k).alias(k) for k in methods])


def top_provinces(frame: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` provinces with most rows; blank shows as '(unknown)'; ties
    by name."""
    p = F.when(F.col("province") == "", "(unknown)").otherwise(F.col("province"))
    return (frame.groupBy(p.alias("province")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("province")).limit(n))


def top_by_high(estimated: DataFrame, n: int = rules.TOP_VENUES) -> DataFrame:
    """The ``n`` venues with a website and the highest upper bound (NULLs
    last, ties by ord), ranked from 1.  A top-k: Spark keeps ``n`` rows per
    task and merges them, without sorting the table."""
    w = F.col("website")
    has_site = w.isNotNull() & (w != "") & (w != "N/A")
    top = (estimated.where(has_site).select("ord", "website", "high")
           .orderBy(F.desc_nulls_last("high"), F.asc("ord")).limit(n))
    from pyspark.sql import Window
    # ``n`` rows at most: a single-partition window over them is bounded.
    return top.select(F.row_number().over(Window.orderBy(F.desc_nulls_last("high"), F.asc("ord")))
                      .cast("int").alias("rank"), "ord", "website", "high")
