"""Artist resolution checked against a plain-Python computation over the
same stored responses, and tier edges on rows built here."""

import json
import os
from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.operators import artists as A


def _strip(s):
    return s.strip() if isinstance(s, str) else s


def _events(folder):
    raw = pq.read_table(os.path.join(folder, "raw_venues.parquet"), columns=["upcoming_events"]).to_pylist()
    from encore.functions.rules import NULL_TOKENS
    names = set()
    for r in raw:
        ev = r["upcoming_events"]
        if ev is None or ev.strip() in NULL_TOKENS:
            continue
        names.update(p.strip() for p in ev.split(";") if p.strip())
    return names


def _first_hits(folder):
    rows = sorted(pq.read_table(os.path.join(folder, "search_responses.parquet")).to_pylist(), key=lambda r: r["ord"])
    first = {}
    for r in rows:
        q = r["query"].strip()
        if q in first:
            continue
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            continue
        items = ((body or {}).get("artists") or {}).get("items") if isinstance(body, dict) else None
        if isinstance(items, list):
            first[q] = items[0] if items else None
    return first


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fuzzy_resolve_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    hits = _first_hits(folder)
    want = {}
    for name in _events(folder):
        hit = hits.get(name)
        if hit is None:
            want[name] = (None, False, None)
            continue
        ratio = SequenceMatcher(None, name.strip().lower(), (hit.get("name") or "").strip().lower(),
                                autojunk=False).ratio()
        ok = ratio >= 0.6
        want[name] = (ratio, ok, hit.get("id") if ok else None)
    got = {r["artist"]: r for r in jobs.fuzzy_resolve(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (ratio, ok, aid) in want.items():
        r = got[name]
        assert r["accepted"] == ok and r["artist_id"] == aid, name
        if ratio is None:
            assert r["similarity"] is None
        else:
            assert r["similarity"] == pytest.approx(round(ratio, 2), abs=0.0051)


def test_tier_edges(spark):
    df = spark.createDataFrame([(9999,), (10000,), (24999,), (25000,), (99999,), (100000,), (0,), (None,)],
                               "spotify_followers bigint")
    got = [(r["metric"], r["tier"], r["tier_source"]) for r in A.assign_tiers(df).collect()]
    assert [g[1] for g in got] == ["out_of_range", "10k-25k", "10k-25k", "25k-50k", "75k-100k", "out_of_range",
                                  "out_of_range", None]
    assert got[6][2] == "spotify_followers" and got[7][2] is None


def test_audience_metric_order(spark):
    df = spark.createDataFrame([(None, None, None, 30000), (None, 0, 5, 1), (None, None, None, None)],
                               "spotify_followers bigint, instagram_followers bigint, tiktok_followers bigint, "
                               "lastfm_listeners bigint")
    got = [(r["metric"], r["tier_source"]) for r in A.assign_tiers(df).collect()]
    assert got == [(30000, "lastfm_listeners_proxy"), (0, "instagram_followers"), (None, None)]


def test_backfill_never_overwrites(spark, sf001):
    filled = jobs.follower_backfill(spark, sf001)
    resolved = jobs.fuzzy_resolve(spark, sf001).where("accepted")
    j = resolved.alias("r").join(filled.alias("f"), "artist")
    assert j.where(F.col("r.followers").isNotNull() & (F.col("r.followers") != F.col("f.followers"))).count() == 0
    assert j.where(F.col("r.genres").isNotNull() & (F.col("r.genres") != "")
                   & (F.col("r.genres") != F.col("f.genres"))).count() == 0


def test_tier_counts_sum_to_artists(spark, sf001):
    counts = jobs.tier_counts(spark, sf001)
    total = counts.agg(F.sum("n")).first()[0]
    assert total == jobs.artist_database_build(spark, sf001).count()


def test_store_refresh_leaves_counted_rows(spark, sf001):
    from encore.sources.tables import Tables
    t = Tables(spark, sf001)
    built = A.build_artists(t.chart_responses, t.search_responses, t.catalog_responses, t.areas)
    store = built.select("name", "spotify_id", "spotify_name", "spotify_url", "spotify_followers", "genres")
    again = A.refresh_artist_store(store, t.search_responses, t.catalog_responses)
    assert sorted(again.collect()) == sorted(store.collect())
    cleared = store.withColumn("spotify_followers", F.lit(None).cast("bigint"))
    redone = A.refresh_artist_store(cleared, t.search_responses, t.catalog_responses)
    assert redone.where("spotify_followers IS NOT NULL").count() > 0
