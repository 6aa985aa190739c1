"""Rule-level checks on rows built here, including odd ones; the expected
values are the documented examples of each rule.  Names, hosts and page
text in these rows are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from encore.functions.text import url_key, website_repair
from encore.operators import capacity as K
from encore.operators import model as MD
from encore.operators import spatial as G
from encore.operators.clean import capacity_hint_expr, known_capacity_expr


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_known_capacity_examples(spark):
    got = one_col(spark, ["1,200", "99.9", "0", "-5", "200+", "abc", "N/A", None, " 40.0 ", "TBD"],
                  known_capacity_expr)
    assert got == [1200, 99, None, None, None, None, None, None, 40, None]


def test_capacity_hint_examples(spark):
    got = one_col(spark, ["seats 80, room for 150", "capacity 19", "1,200 people", None, "holds up to 300 guests"],
                  capacity_hint_expr)
    assert got == [150, None, 200, None, 300]


def test_capacity_hint_needs_a_number(spark):
    got = one_col(spark, ["capacity unknown, seats many", "", "room\nfor 45", "seats ٨٠"], capacity_hint_expr)
    assert got == [None, None, 45, None]


def test_url_key_laws(spark):
    got = one_col(spark, [" HTTPS://Site.example.com/Venues/A/?x=1#top ", "https://site.example.com/venues/a",
                          "nan", None], url_key)
    assert got == ["https://site.example.com/venues/a"] * 2 + [None, None]
    again = one_col(spark, got[:1], url_key)
    assert again == got[:1]


def test_website_repair_keeps_case(spark):
    got = one_col(spark, ["HTTP://X", " example.com ", "https://a.example", "N/A"], website_repair)
    assert got == ["http://HTTP://X", "http://example.com", "https://a.example", None]


def test_round_to_5_half_even(spark):
    got = one_col(spark, [12.5, 17.5, 2.0, 2.5, 3.0, 1234.4], K.round_to_5, "double")
    assert got == [10, 20, 0, 0, 5, 1235]


def test_guarded_interval_example(spark):
    df = spark.createDataFrame([(100.0, 120.0, 90.0), (3.0, None, None), (50.0, 2.0, 60.0)],
                               "p double, lo double, hi double")
    mid, lo, hi = MD.guarded_interval(F.col("p"), F.col("lo"), F.col("hi"))
    got = [tuple(r) for r in df.select(mid, lo, hi).collect()]
    assert got == [(100.0, 65.0, 155.0), (10.0, 6.5, 15.5), (50.0, 5.0, 60.0)]
    for m, low, high in got:
        assert 5 <= low <= high and 10 <= m <= high


def test_heuristic_and_multi_tenant_examples(spark):
    df = spark.createDataFrame([(1400.0, None, "bar"), (1400.0, 5, "bar"), (None, None, "bar"), (0.0, 2, "club")],
                               "a double, lv int, t string")
    got = [r[0] for r in df.select(G.heuristic_capacity_expr(F.col("a"), F.col("lv"), F.col("t"))).collect()]
    assert got[0] == pytest.approx(120) and got[1] == pytest.approx(240) and got[2] is None and got[3] is None
    df = spark.createDataFrame([(8000.0, "bar", False), (10000.0, "bar", False), (2000.0, "bar", True)],
                               "a double, t string, u boolean")
    raw, adj, flag = G.multi_tenant_expr(F.col("a"), F.col("t"), F.col("u"))
    assert [tuple(r) for r in df.select(adj, flag).collect()] == [(8000.0, False), (2500.0, True), (500.0, True)]


def test_fold_sizes_match_contiguous_kfold(spark):
    n, k = 11, 2
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    folds = [r[0] for r in df.select(MD.fold_of(F.col("rank"), n, k)).collect()]
    assert folds == [0] * 6 + [1] * 5


def test_venue_type_keywords_are_substrings(spark):
    from encore.operators.clean import type_blob_expr, venue_type_of
    rows = [("Public House", None), (None, "Record attendance last night"), ("N/A", "Our Café"),
            (None, None), ("Concert Hall", "a dance floor")]
    df = spark.createDataFrame(rows, "categories string, description string")
    got = [r[0] for r in df.select(venue_type_of(type_blob_expr())).collect()]
    assert got == ["bar", "club", "restaurant", "venue", "club"]


def test_region_country_aliases(spark):
    from encore.operators.clean import country_of, province_name_of
    from encore.functions.text import clean
    df = spark.createDataFrame([("on",), ("PEI",), ("NF",), ("Québec",), ("Quebec",), (" N/A ",), ("Texas",)],
                               "r string")
    got = [tuple(r) for r in df.select(country_of(clean("r")), province_name_of(clean("r"))).collect()]
    assert got == [("CA", "Ontario"), ("US", "Prince Edward Island"), ("US", "Newfoundland and Labrador"),
                   ("US", "Québec"), ("CA", "Quebec"), (None, ""), ("US", "Texas")]


def test_genre_grading_rules(spark):
    from encore.operators import artists as A
    # Made-up venues, acts and listener answers.
    venues = spark.createDataFrame(
        [(1, "V1", "Town", "Rock, jazz, , ", "Band A"), (2, "V2", "Town", "All Genres", "Band A"),
         (3, "V3", "Town", "Blues,", "Band B"), (4, "V4", "Town", "Folk", "Band C")],
        "ord bigint, name string, city string, genres string, upcoming_events string")
    listeners = spark.createDataFrame(
        [(1, "Band A", '{"artist": {"stats": {"listeners": "10", "playcount": "20"}, '
                       '"tags": {"tag": [{"name": "Jazz Fusion"}, {"name": "rock"}]}}}'),
         (2, "Band B", '{"artist": {"stats": {"listeners": "5"}}}')],
        "ord bigint, query string, body string")
    searches = spark.createDataFrame([], "ord bigint, query string, body string")
    got = {r["ord"]: r for r in A.validate_mentions(A.event_mentions(venues), searches, listeners).collect()}
    assert (got[1]["matched_genres"], got[1]["genre_overlap_count"], got[1]["validation"]) == ("jazz, rock", 2, "confirmed")
    assert got[2]["validation"] == "venue genres unspecified"
    assert (got[3]["matched_genres"], got[3]["validation"]) == ("", "genre mismatch")
    assert got[4]["validation"] == "unverified"
