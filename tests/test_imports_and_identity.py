"""Existing files taken over, and venues known to several sources.  All rows are made up for the tests."""

import datetime as dt
import json

from encore import jobs
from encore.operators import artists, groups, identity, imports
from encore.sources.tables import SCHEMAS

VENUE_TEXT = ["name", "city", "state_province", "zip_code", "address", "phone", "website", "categories", "genres", "capacity",
              "age_restriction", "rating", "description", "booking_info", "facebook", "instagram", "upcoming_events", "profile_url",
              "normalized_profile_url", "source_province_search", "scraped_at", "venue_type", "lat", "lon", "building_area_sqft",
              "multi_tenant_flag", "estimated_capacity", "estimated_capacity_low", "estimated_capacity_high", "estimation_method",
              "confidence"]


def text_rows(spark, columns, *rows):
    schema = "ord long, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([(i, *[row.get(c) for c in columns]) for i, row in enumerate(rows)], schema)


def raw_rows(spark, *rows):
    schema = SCHEMAS["raw_venues"]
    return spark.createDataFrame([(i, *[row.get(c) for c in schema.names[1:]]) for i, row in enumerate(rows)], schema)


def test_estimated_venues_are_typed(spark):
    rows = text_rows(spark, VENUE_TEXT,
                     dict(name=" N/A ", city="Oslo", capacity="1,200", estimated_capacity="-2.9", multi_tenant_flag="TRUE",
                          scraped_at="2024-01-02T03:04:05", state_province="ON", lat="1.5"),
                     dict(name="Hall", profile_url="https://X.example/A/?q=1", capacity="250+", estimated_capacity="250.0",
                          multi_tenant_flag="maybe", scraped_at="soon", lat="north"))
    first, second = imports.estimated_venues(rows).orderBy("ord").collect()
    assert (first.venue_key, first.name, first.country) == ("nokey:||oslo", "Unknown", "CA")
    assert (first.capacity_known, first.capacity_estimated, first.multi_tenant, first.lat) == (1200, -2, True, 1.5)
    assert first.scraped_at == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert (second.venue_key, second.capacity_known, second.capacity_estimated) == ("https://x.example/a", None, 250)
    assert (second.multi_tenant, second.scraped_at, second.lat, second.country) == (None, None, None, None)


def test_artist_ids_come_from_artist_urls(spark):
    columns = ["scraped_artist", "spotify_name", "spotify_url", "lastfm_listeners", "lastfm_playcount", "lastfm_tags",
               "venue_name", "venue_city"]
    rows = text_rows(spark, columns,
                     dict(scraped_artist="A", spotify_url="https://m.example/artist/x1?si=2", lastfm_listeners="12.7"),
                     dict(scraped_artist="A", spotify_url="https://m.example/search/A", lastfm_listeners="many"),
                     dict(scraped_artist="A"), dict(spotify_name="B", spotify_url="https://m.example/artist/"),
                     dict(scraped_artist="nan"), dict(scraped_artist="A", spotify_url="https://m.example/fr/artist/x1"))
    found = imports.not_stored(imports.paired_artists(rows), ["name", "spotify_id"])
    got = sorted((r.id, r.name, r.spotify_id, r.ord, r.lastfm_listeners) for r in found.collect())
    assert got == [(1, "A", "x1", 0, 12), (2, "A", None, 1, None), (3, "B", None, 3, None)]
    assert imports.not_stored(imports.paired_artists(rows), ["name", "spotify_id"], found).count() == 0


def test_second_load_of_a_file_adds_nothing(spark, sf001, tmp_path):
    for load in (jobs.estimated_venue_import, jobs.artist_pair_import):
        first, again = (str(tmp_path / f"{load.__name__}-{i}") for i in range(2))
        rows = load(spark, sf001, root=first)
        assert sorted(r.id for r in rows.select("id").collect()) == list(range(1, rows.count() + 1))
        assert load(spark, sf001, store_path=f"{first}/store", root=again).count() == 0
        log = spark.read.parquet(f"{again}/runs").first()
        assert (log.rows_written, log.status) == (0, "ok")


def test_cached_locations(spark):
    raw = raw_rows(spark, dict(address="1 A St", city="X"), dict(address="2 B St", city="X"), dict(city="X"), dict(address="3 C St"))
    geo = {"1 A St, X, Canada": {"lat": 1.50, "lon": -2.0}, "2 B St, X, Canada": None}
    later = {"1 A St, X, Canada": {"lat": 9.0, "lon": 9.0}, "3 C St, Canada": {"lat": 3.0, "lon": 4.0}}
    area = {"1.5_-2": {"raw_area_sqft": 10.0, "adj_area_sqft": 5.0, "mt_flag": True, "levels": 2}, "bad": {}}
    files = spark.createDataFrame(
        [(0, "geocode", '{"1 A St, X, Canada": {"lat": 7.0, "lon"'), (1, "geocode", json.dumps(geo)), (2, "geocode", json.dumps(later)),
         (3, "footprint", json.dumps(area)), (4, "footprint", None), (5, "footprint", "[]")], "ord long, cache string, body string")
    located = imports.cached_locations(raw, files)
    assert [tuple(r)[2:] for r in located.orderBy("ord").collect()] == [
        (1.5, -2.0, True, 10.0, 5.0, True, 2), (None, None, False, None, None, False, None), (3.0, 4.0, False, None, None, False, None)]
    assert tuple(imports.cache_hits(located).first()) == (2, 1, 1, 2)


def test_genre_profiles(spark):
    raw = raw_rows(spark, dict(name="V", upcoming_events="A; B; A; C; D"), dict(name=" V ", upcoming_events="B"),
                   dict(name="W", upcoming_events="C"))
    def body(*tags):
        return json.dumps({"artist": {"stats": {"listeners": "1"}, "tags": {"tag": [{"name": t} for t in tags]}}})
    answers = spark.createDataFrame(
        [(0, "A", '{"error": 6}'), (1, "A", body("Rock ", "rock", "a, b")), (2, "A", body("late")), (3, "B", body("rock", " ")),
         (4, "C", body())], "ord long, query string, body string")
    got = sorted(tuple(r) for r in artists.genre_profiles(raw, answers).select("venue_name", "tag", "artists", "share", "rank").collect())
    assert got == [("V", "a, b", 1, 1 / 3, 2), ("V", "rock", 2, 2 / 3, 1)]


def test_same_venue_through_others(spark):
    rows = [("profile:1", "+1 (555) 010-0001", " HTTPS://A.example/?x=1"), ("listing:x", "5550100001", None),
            ("map:2", None, "a.example/#top"), ("map:3", "555 010 0002", "a.example"), ("directory:4", "1-555-010-0002", "N/A"),
            ("profile:5", "0100001", "N/A"), ("profile:6", None, "http://"), ("profile:7", None, None)]
    got = identity.same_venues(spark.createDataFrame(rows, "record_id string, phone string, website string"))
    together = {"profile:1", "listing:x", "map:2", "map:3", "directory:4"}
    assert {tuple(r) for r in got.collect()} == {(r, "directory:4", 5) for r in together} | {(f"profile:{i}", f"profile:{i}", 1) for i in (5, 6, 7)}


def test_records_are_grouped_without_broadcasts(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return stored(df, name)

    stored = groups.stored
    monkeypatch.setattr(groups, "stored", noted)
    rows = spark.range(40).selectExpr("concat('profile:', id) AS record_id", "string(5550100000 + id DIV 2) AS phone", "concat('http://a.example/', (id + 1) DIV 2) AS website")
    got = identity.same_venues(rows)
    assert {r.n_records for r in got.collect()} == {40}
    plans.append(got._jdf.queryExecution().sparkPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
