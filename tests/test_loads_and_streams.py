"""Loads: first row wins, ids are dense and independent of partitioning,
reruns add nothing, and the streaming loads equal their batch versions."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore import jobs
from encore.operators import load as L
from encore.sources.tables import SCHEMAS, read_table
from encore.streaming import loads


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "raw_venues")
    a = L.assign_dense_ids(raw.select("ord"), "ord", 10).orderBy("ord").collect()
    b = L.assign_dense_ids(raw.select("ord").repartition(7, "ord"), "ord", 10, buckets=3).orderBy("ord").collect()
    assert a == b
    assert [r["id"] for r in a] == list(range(11, 11 + len(a)))


def test_second_load_adds_nothing_and_superset_continues_ids(spark, sf001):
    raw = read_table(spark, sf001, "raw_venues")
    half = raw.where(F.col("ord") < 60)
    store = L.new_venues(half)
    assert L.new_venues(half, store).count() == 0
    more = L.new_venues(raw, store).collect()
    assert more and min(r["id"] for r in more) == store.agg(F.max("id")).first()[0] + 1
    keys = {r["venue_key"] for r in store.collect()}
    assert not keys & {r["venue_key"] for r in more}


def _split_parquet(src: str, parts: int) -> str:
    table = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="split-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_stream_load_with_restart_equals_batch_load(spark, sf001):
    parts = _split_parquet(os.path.join(sf001, "raw_venues.parquet"), 4)
    first_two = tempfile.mkdtemp(prefix="stream-in-")
    names = sorted(os.listdir(parts))
    for n in names[:2]:
        os.link(os.path.join(parts, n), os.path.join(first_two, n))
    store = tempfile.mkdtemp(prefix="stream-store-") + "/store"
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-") + "/ckpt"
    loads.venue_stream_load(spark, first_two, store, ckpt, files_per_batch=1)
    for n in names[2:]:
        os.link(os.path.join(parts, n), os.path.join(first_two, n))
    got = loads.venue_stream_load(spark, first_two, store, ckpt, files_per_batch=1)
    again = loads.venue_stream_load(spark, first_two, store, ckpt)
    want = jobs.venue_dedup_load(spark, sf001).drop("id")
    cols = loads.STORE_COLUMNS
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert again.count() == got.count()


def test_stream_load_writes_keys_once_unless_an_earlier_row_comes_late(spark, tmp_path):
    def arrive(n, *rows):
        whole = {c: [None] * len(rows) for c in SCHEMAS["raw_venues"].names} | {
            "ord": [o for o, _, _ in rows], "name": [x for _, _, x in rows], "profile_url": [f"https://d.example/venues/{k}" for _, k, _ in rows]}
        df = spark.createDataFrame(list(zip(*whole.values())), SCHEMAS["raw_venues"])
        df.coalesce(1).write.parquet(str(tmp_path / "in" / f"n={n}"))
        done = loads.venue_stream_load(spark, str(tmp_path / "in" / "*"), str(tmp_path / "store"), str(tmp_path / "ckpt"), base_path=str(tmp_path / "in"))
        written = spark.read.parquet(str(tmp_path / "store")).where(F.col("batch") == n).select("ord").collect()
        return {r.venue_key[-1]: r.name for r in done.collect()}, sorted(r.ord for r in written)

    assert arrive(0, (5, "a", "A5"), (6, "a", "A6"), (7, "b", "B7")) == ({"a": "A5", "b": "B7"}, [5, 7])
    assert arrive(1, (8, "a", "A8"), (9, "c", "C9"), (7, "b", "B7")) == ({"a": "A5", "b": "B7", "c": "C9"}, [9])
    assert arrive(2, (1, "b", "B1"), (10, "c", "C10")) == ({"a": "A5", "b": "B1", "c": "C9"}, [1])


def test_small_files_share_a_micro_batch(spark, sf001, tmp_path):
    for run, table in ((loads.page_signal_stream, "web_pages"), (loads.venue_stream_load, "raw_venues")):
        parts, out = _split_parquet(os.path.join(sf001, f"{table}.parquet"), 5), str(tmp_path / table)
        together = run(spark, parts, out, str(tmp_path / f"{table}-ckpt"))
        assert os.listdir(out) == ["batch=0"]
        assert sorted(together.collect()) == sorted(run(spark, parts, files_per_batch=2).collect())


def test_ingest_observes_bad_capture_times(spark, sf001):
    import duckdb
    df = jobs.raw_venue_ingest(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    metrics = jobs.INGEST_METRICS[sf001].get
    path = os.path.join(sf001, "raw_venues.parquet")
    rows, bad = duckdb.sql(
        f"SELECT count(*), count(*) FILTER (WHERE s IS NOT NULL AND NOT regexp_matches(s, "
        f"'^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?$')) "
        f"FROM (SELECT CASE WHEN trim(scraped_at) IN ('', 'N/A', 'NA', 'NULL', 'None', 'nan', 'n/a', '#N/A') "
        f"THEN NULL ELSE trim(scraped_at) END AS s FROM read_parquet('{path}'))").fetchall()[0]
    assert metrics["rows"] == rows
    assert metrics["bad_capture_times"] == bad > 0


def test_replayed_batch_writes_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="replay-"), "batch=0")
    loads._write_batch(spark, spark.createDataFrame([(1,)], "x int"), out)
    loads._write_batch(spark, spark.createDataFrame([(2,), (3,)], "x int"), out)
    assert [r["x"] for r in spark.read.parquet(out).collect()] == [1]
