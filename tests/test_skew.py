"""Hot keys: a third of the rows on one key must neither change results nor
land whole in one task, and results must not depend on partitioning."""

from pyspark.sql import functions as F

from encore import jobs
from encore.operators import artists as A
from encore.operators import load as L
from encore.sources.tables import read_table


def _hot_raw(spark, folder):
    raw = read_table(spark, folder, "raw_venues")
    n = raw.count()
    # Made-up copies: half as many extra rows as the table has, all with one
    # profile URL and one act name, so that key holds a third of all rows.
    extra = (spark.range(n // 2).select((F.col("id") + 10_000_000).alias("ord"))
             .crossJoin(raw.limit(1).drop("ord"))
             .withColumn("profile_url", F.lit("https://dir.example.com/venues/hot-spot"))
             .withColumn("normalized_profile_url", F.lit(None).cast("string"))
             .withColumn("upcoming_events", F.lit("TBA; TBA ; Open Mic Night")))
    return raw.unionByName(extra.select(*raw.columns))


def test_hot_key_load_keeps_lowest_ord(spark, sf001):
    raw = _hot_raw(spark, sf001)
    loaded = L.new_venues(raw)
    hot = loaded.where(F.col("venue_key") == "https://dir.example.com/venues/hot-spot").collect()
    assert len(hot) == 1 and hot[0]["ord"] == 10_000_000
    assert loaded.count() == L.new_venues(read_table(spark, sf001, "raw_venues")).count() + 1


def test_hot_act_counts(spark, sf001):
    raw = _hot_raw(spark, sf001)
    base = read_table(spark, sf001, "raw_venues")
    counts = {r["artist"]: r for r in A.distinct_mention_names(A.event_mentions(raw)).collect()}
    before = {r["artist"]: r for r in A.distinct_mention_names(A.event_mentions(base)).collect()}
    extra = raw.count() - base.count()
    tba_before = before.get("TBA")
    assert counts["TBA"]["mentions"] == (tba_before["mentions"] if tba_before else 0) + 2 * extra
    assert counts["TBA"]["venues"] == (tba_before["venues"] if tba_before else 0) + extra


def test_first_row_pick_is_an_aggregate(spark, sf001):
    raw = read_table(spark, sf001, "raw_venues")
    firsts = L.first_by(L.conform_venue_rows(raw), ["venue_key"], ["ord"], ["ord", "name"])
    # From the result down to the scan: a hot key sends one row per task through the shuffle.
    before_shuffle = firsts._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(venue_key")[1]
    assert "partial_min(struct(" in before_shuffle and "Window" not in before_shuffle


def test_dedup_load_does_not_depend_on_partitioning(spark, sf001):
    a = jobs.venue_dedup_load(spark, sf001).collect()
    raw = read_table(spark, sf001, "raw_venues").repartition(13)
    b = L.new_venues(raw).select("id", "venue_key", "ord", "name", "city", "region", "country").collect()
    assert sorted(a) == sorted(b)
