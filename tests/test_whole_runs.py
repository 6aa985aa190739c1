"""Whole runs: laws that hold whatever the data (one row per input row or
key, dense ids, bounds around estimates, flags with evidence, contact fields
filled only for the largest venues)."""

from pyspark.sql import functions as F

from encore import jobs
from encore.operators import capacity as K
from encore.sources.tables import Tables


def test_estimation_run_laws(spark, sf001):
    raw = Tables(spark, sf001).raw_venues
    est = jobs.capacity_estimation_run(spark, sf001)
    assert est.count() == raw.count()
    assert est.select("ord").distinct().count() == raw.count()
    assert est.where(~F.col("method").isin(K.METHODS)).count() == 0
    assert est.where("low > estimate OR estimate > high").count() == 0
    assert est.where("method = 'known' AND NOT (estimate = low AND low = high AND estimate = capacity_known)").count() == 0
    assert est.where("method = 'unable' AND (estimate IS NOT NULL OR confidence <> '')").count() == 0
    assert est.where("method = 'model' AND (low < 5 OR estimate < 10)").count() == 0
    assert est.where("method <> 'known' AND method <> 'unable' AND estimate % 5 <> 0").count() == 0


def test_venue_build_laws(spark, sf001):
    v = jobs.venue_database_build(spark, sf001)
    n = v.count()
    assert v.select("id").distinct().count() == n == v.select("venue_key").distinct().count()
    assert sorted(r["id"] for r in v.select("id").collect()) == list(range(1, n + 1))
    assert v.where("ticketing_affiliated <> (ticketing_evidence IS NOT NULL)").count() == 0
    filled = v.where("email IS NOT NULL OR year_established IS NOT NULL OR owner IS NOT NULL").count()
    assert 0 < filled <= 200
    assert v.where("(owner IS NULL) <> (owner_confidence IS NULL)").count() == 0


def test_directory_rebuild_ids(spark, sf001):
    d = jobs.directory_rebuild(spark, sf001)
    n = d.count()
    assert sorted(r["id"] for r in d.select("id").collect()) == list(range(1, n + 1))
    first_map = d.where("origin = 'map'").agg(F.min("id")).first()[0]
    last_profile = d.where("origin = 'profiles'").agg(F.max("id")).first()[0]
    assert first_map == last_profile + 1


def test_upsert_and_run_log(spark, sf001):
    merged = jobs.venue_upsert(spark, sf001)
    assert merged.select("venue_key").distinct().count() == merged.count()
    assert merged.where("updated_at < created_at").count() == 0
    log = {r["notes"]: r for r in jobs.run_log(spark, sf001).collect()}
    assert log["first load"]["rows_written"] > 0 and log["rerun"]["rows_written"] == 0
    assert all(r["status"] == "ok" for r in log.values())


def test_session_caches_follow_changed_tables(spark, sf001):
    import os
    import shutil
    import tempfile
    import time

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("raw_venues", "geocodes", "buildings"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    before = jobs.rule_capacity_estimates(spark, folder).count()
    pairs_before = jobs.building_candidates(spark, folder).count()
    time.sleep(0.01)
    table = pq.read_table(os.path.join(sf001, "raw_venues.parquet"))
    pq.write_table(table.slice(0, table.num_rows // 2), os.path.join(folder, "raw_venues.parquet"))
    after = jobs.rule_capacity_estimates(spark, folder).count()
    assert after == table.num_rows // 2 < before
    assert jobs.building_candidates(spark, folder).count() <= pairs_before
