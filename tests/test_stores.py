"""Stores and sinks: exact round trips, merges that move times only on
change, imports that add nothing the second time, and the run log."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from encore import jobs
from encore.plans import map_import
from encore.sources.tables import Tables, read_keyed_json, read_raw_venue_csv


def test_keyed_json_cache(spark):
    # A made-up geocode cache file: address key to point.
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "cache.json"), "w") as f:
        json.dump({"1 Main St, Town, Ontario, Canada": {"lat": 43.1, "lon": -79.2}, "2 Side St": None}, f)
    rows = read_keyed_json(spark, os.path.join(folder, "cache.json"), "struct<lat:double,lon:double>").collect()
    got = {r["key"]: (r["value"]["lat"] if r["value"] else None) for r in rows}
    assert got == {"1 Main St, Town, Ontario, Canada": 43.1, "2 Side St": None}
    assert read_keyed_json(spark, os.path.join(folder, "absent.json"), "struct<lat:double>").count() == 0


def test_map_import_second_run_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    first = map_import.run(spark, t)
    assert first.venues.count() == first.provenance.count() > 0
    again = map_import.run(spark, t, provenance=first.provenance, dry_run=True)
    assert again.venues.count() == 0
    total = again.report.where(F.col("area").isNull()).first()
    assert total["added"] == 0 and total["skipped"] == total["fetched"]


def test_csv_ingest_old_layout_and_quoting(spark):
    from encore.operators.clean import upgrade_schema
    # A made-up crawler export in the older layout (no normalised URL column),
    # with a quoted newline and doubled quotes in the description.
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "venues.csv"), "w") as f:
        f.write("Name,City,Description,Profile_URL\n")
        f.write('"Made Up Hall",Town,"Line one\nline ""two""",HTTPS://Dir.example.com/venues/Made-Up/?x=1\n')
        f.write("Other Room,Town,,\n")
    raw = read_raw_venue_csv(spark, os.path.join(folder, "venues.csv"))
    rows = upgrade_schema(raw).orderBy("ord").collect()
    assert rows[0]["description"] == 'Line one\nline "two"'
    assert rows[0]["normalized_profile_url"] == "https://dir.example.com/venues/made-up"
    assert rows[1]["normalized_profile_url"] is None and rows[1]["zip_code"] is None
    assert read_raw_venue_csv(spark, os.path.join(folder, "absent.csv")).count() == 0


def test_recent_runs_are_numbered_from_the_newest(spark, sf001):
    rows = jobs.recent_runs(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.run_id for r in rows] == sorted((r.run_id for r in rows), reverse=True)
    stored = {r.run_id: r for r in spark.read.parquet(f"{sf001}/run_records.parquet").collect()}
    assert len(rows) == len(stored) and all(tuple(r)[1:] == tuple(stored[r.run_id]) for r in rows)
