"""Reports, constraint checks and selections with the values they must give,
on small rows made up for the tests."""

import json

from pyspark.sql import functions as F

from encore.operators import artists as A
from encore.operators import capacity as K
from encore.operators import load as L
from encore.operators import maps as M
from encore.operators import spatial as G


def test_training_rows_are_plausible_and_within_the_fence(spark):
    usual = [(i, 100 + i, 900.0) for i in range(40)]
    odd = [(50, 19, 900.0), (51, 30_001, 900.0), (52, 150, None), (53, None, 900.0), (54, 29_000, 900.0), (55, 20, 900.0)]
    df = spark.createDataFrame(usual + odd, "ord long, capacity_known long, adj_area_sqft double")
    # 29,000 and 20 are plausible, but far outside what the other 40 are like.
    assert sorted(r.ord for r in K.training_rows(df).collect()) == list(range(40))
    few = df.where("ord > 30")  # too few rows for a fence
    assert sorted(r.ord for r in K.training_rows(few).collect()) == [*range(31, 40), 54, 55]


def test_estimation_report_counts_each_method(spark):
    rows = [(True, 10.0, True, "known"), (True, 0.0, False, "heuristic_fallback"), (False, None, False, "unable"), (True, 5.0, False, "known")]
    df = spark.createDataFrame(rows, "geocoded boolean, adj_area_sqft double, multi_tenant boolean, method string")
    r = K.estimation_report(df, ["known", "heuristic_fallback", "unable", "model"]).first()
    assert tuple(r) == (4, 3, 2, 1, 2, 1, 1, 0)


def test_top_venues_need_a_website(spark):
    rows = [(1, "a.example", 50), (2, "b.example", 900), (3, None, 999), (4, "N/A", 999), (5, "", 999), (6, "c.example", None), (7, "d.example", 50)]
    top = K.top_by_high(spark.createDataFrame(rows, "ord long, website string, high long"), 3)
    assert [(r["rank"], r.ord) for r in top.orderBy("rank").collect()] == [(1, 2), (2, 1), (3, 7)]


def test_validation_report_counts_each_grade(spark):
    rows = [("confirmed", True), ("confirmed", False), ("genre mismatch", True), ("unverified", None), ("venue genres unspecified", True)]
    r = A.validation_report(spark.createDataFrame(rows, "validation string, accepted boolean")).first()
    assert tuple(r) == (5, 2, 1, 1, 1, 2)


def test_map_report_by_area_and_in_total(spark):
    def body(*tags):
        return json.dumps({"elements": [{"type": "node", "id": i, "lat": 1.0, "lon": 2.0, "tags": t} for i, t in enumerate(tags)]})

    hall = {"amenity": "nightclub", "name": "Hall"}
    responses = spark.createDataFrame([(1, "x", body(hall, hall)), (2, "x", "<html>"), (3, "y", body(hall, {"shop": "books"})), (4, "z", None)],
                                      "ord long, area string, body string")
    imported = spark.createDataFrame([("x",), ("y",)], "area string")
    got = {r.area: tuple(r)[1:] for r in M.ingest_report(responses, imported).collect()}
    assert got == {"x": (2, 1, 2, 1, 1), "y": (1, 0, 1, 1, 0), "z": (1, 1, 0, 0, 0), None: (4, 2, 3, 2, 1)}


def test_chart_report_by_area_and_in_total(spark):
    def body(*names):
        return json.dumps({"topartists": {"artist": [{"name": n, "url": "u"} for n in names]}})

    charts = spark.createDataFrame([(1, "x", 1, body("A", "B")), (2, "y", 1, body("B", "C", "D")), (3, "y", 2, "broken")], "ord long, area string, page int, body string")
    added = spark.createDataFrame([("x",), ("x",), ("y",)], "area string")
    got = {r.area: tuple(r)[1:] for r in A.chart_report(charts, added).collect()}
    assert got == {"x": (2, 2, 0), "y": (3, 1, 2), None: (5, 3, 2)}


def test_key_violations_name_what_repeats_or_is_missing(spark):
    raw = spark.createDataFrame([(1, "A", "https://d.example/a"), (2, "B", "HTTPS://d.example/A/?x"), (3, "N/A", "https://d.example/c"), (4, "D", None), (5, "E", None)],
                                "ord long, name string, profile_url string")
    artists = spark.createDataFrame([("X", None), ("X", None), ("X", "1"), ("Y", "2"), ("Y", "2"), ("Y", "2")], "name string, artist_id string")
    assert sorted(map(tuple, L.key_violations(raw, artists).collect())) == [
        ("dup_artist", "X|", 2), ("dup_artist", "Y|2", 3), ("dup_profile_url", "https://d.example/a", 2), ("null_name", "3", 1)]


def test_stored_footprints_are_kept_and_only_new_places_measured(spark):
    d = 20 / 111_320.0
    square = [[[{"lon": x, "lat": y} for x, y in ((0.0, 0.0), (d, 0.0), (d, d), (0.0, d), (0.0, 0.0))]]]
    buildings = spark.createDataFrame([(1, {"building": "yes"}, square)], "building_id bigint, tags map<string,string>, parts array<array<array<struct<lon:double,lat:double>>>>")
    venues = spark.createDataFrame([(1, d / 2, d / 2, "bar", "1 Main St", False), (2, d / 2, d / 2, "bar", "1 Main St", False), (3, 10.0, 10.0, "bar", "Far", False)],
                                   "ord long, lat double, lon double, venue_type string, address string, unit_flag boolean")
    first = G.refresh_footprints(venues.where("ord > 1"), buildings)
    got = {r.lat: (r.hit, r.raw_area_sqft) for r in first.collect()}
    assert got[10.0] == (False, None) and got[d / 2][0] and abs(got[d / 2][1] / (400 * 10.7639) - 1) < 0.02
    # A stored miss isn't looked for again, and a stored area isn't measured again.
    store = first.withColumn("raw_area_sqft", F.when(F.col("hit"), 1.0)).checkpoint()
    again = G.refresh_footprints(venues, buildings, store)
    assert sorted(map(str, again.collect())) == sorted(map(str, store.collect()))
    assert G.refresh_footprints(venues, buildings, store.limit(0), lookup_only=True).count() == 0
    assert G.refresh_footprints(venues, buildings, store.where("NOT hit")).count() == 2
