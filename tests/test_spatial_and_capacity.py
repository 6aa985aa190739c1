"""Buildings and estimates: the grid join finds exactly the pairs a full
cross product finds, every rule of the cascade is reachable, and the
fitted models meet their acceptance bounds."""

import os

import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.operators import capacity as K
from encore.operators import model as MD
from encore.operators import spatial as G
from encore.sources.tables import Tables


def test_grid_join_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    venues = G.located_venues(t.raw_venues, t.geocodes)
    grid = G.nearby_pairs(venues, t.buildings)
    # One cell spanning the globe: every venue meets every building.
    brute = G.nearby_pairs(venues, t.buildings, cell_deg=1000.0)
    cols = ["ord", "building_id", "pair_radius"]
    assert sorted(grid.select(*cols).collect()) == sorted(brute.select(*cols).collect())
    assert grid.count() > 0


def test_wider_squares_are_searched_only_where_narrow_ones_are_empty(spark):
    # Made-up streets of small houses 30 m apart, one house alone, one of a single point, and a venue near each.
    def house(x, y):
        return [[[{"lon": x + dx * 1e-4, "lat": y + dy * 1e-4} for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]]

    shapes = [house(-79 + i * 3.7e-4, 43 + j * 2.7e-4) for i in range(-8, 9) for j in range(-8, 9)] + [house(-78.0, 43.0), [[[{"lon": -77.0, "lat": 43.0}]]], house(-77.0, 43.0014)]
    buildings = spark.createDataFrame([(i, {"building": "yes"}, x) for i, x in enumerate(shapes)],
                                      "building_id bigint, tags map<string,string>, parts array<array<array<struct<lon:double,lat:double>>>>")
    venues = spark.createDataFrame([(1, 43.0, -79.0), (2, 43.0007, -78.0), (3, 43.0016, -78.0), (4, 43.0, -77.0), (5, 43.0, -76.0)], "ord bigint, lat double, lon double")
    every, closest = G.nearby_pairs(venues, buildings), G.closest_pairs(venues, buildings)
    cols = ["ord", "building_id", "radius_m", "distance_m", "centroid_m"]
    found = sorted(G.building_candidates(closest).select(*cols).collect())
    assert found == sorted(G.building_candidates(every).select(*cols).collect())
    assert {(r.ord, r.radius_m) for r in found} == {(1, 50), (2, 100), (3, 200), (4, 200)}
    assert closest.where("ord = 1").count() < every.where("ord = 1").count() / 4


def test_a_near_building_decides_without_those_further_off(spark):
    # Made-up rows of houses, about 30 m apart; the third venue has none within 15 m.
    def house(x, y):
        return [[[{"lon": x + dx * 1e-4, "lat": y + dy * 1e-4} for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]]

    shapes = [house(-79 + i * 3.7e-4, 43 + j * 2.7e-4) for i in range(-8, 9) for j in range(-8, 9)] + [house(-78.0, 43.0), house(-78.0, 43.0001)]
    buildings = spark.createDataFrame([(i, {"amenity": "bar" if i % 3 else "theatre"}, x) for i, x in enumerate(shapes)],
                                      "building_id bigint, tags map<string,string>, parts array<array<array<struct<lon:double,lat:double>>>>")
    venues = spark.createDataFrame([(1, 43.0, -79.0, "bar", False), (2, 43.0002, -79.0001, "theatre", True), (3, 43.0005, -78.0, "bar", False), (4, 43.0, -76.0, "bar", False)],
                                   "ord bigint, lat double, lon double, venue_type string, unit_flag boolean")
    every, deciding = G.nearby_pairs(venues, buildings), G.deciding_pairs(venues, buildings)
    found = sorted(G.building_match(G.building_candidates(deciding)).collect())
    assert found == sorted(G.building_match(G.building_candidates(every)).collect())
    assert [r.ord for r in found] == [1, 2, 3] and found[2].distance_m > 15
    assert deciding.where("ord = 1").count() == 1 < every.where("ord = 1 AND pair_radius = 50").count()
    assert sorted(G.matched_footprints(venues, buildings).collect()) == sorted(G.matched_footprints(venues, buildings, pairs=every).collect())


def test_large_and_broken_shapes_lie_in_few_cells(spark):
    # Made-up shapes: a house, a park 30 km wide, one with a stray vertex and one without numbers.
    def box(x0, y0, x1, y1):
        return [[[{"lon": x, "lat": y} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]]]

    nan = float("nan")
    shapes = [(1, box(-79.0002, 43.0001, -79.0001, 43.0002)), (2, box(-79.2, 42.9, -78.8, 43.1)), (3, box(-79.0003, 43.0, 1e12, 43.0001)),
              (4, box(nan, nan, nan, nan)), (5, []), (1, box(-79.0002, 43.0001, -79.0001, 43.0002))]
    buildings = spark.createDataFrame([(i, {"building": "yes"}, parts) for i, parts in shapes],
                                      "building_id bigint, tags map<string,string>, parts array<array<array<struct<lon:double,lat:double>>>>")
    boxes = G.building_boxes(buildings)
    cell = F.lit(G.CELL_DEG) * F.pow(F.lit(float(G.GRID_GROWTH)), F.col("grid"))
    cells = {r.building_id: r["count"] for r in G._in_cells(boxes, "b", cell).groupBy("building_id").count().collect()}
    assert set(cells) == {1, 2, 3} and max(cells.values()) <= 6
    venues = spark.createDataFrame([(7, 43.0, -79.0)], "ord bigint, lat double, lon double")
    found = [r.building_id for r in G.nearby_pairs(venues, buildings).collect()]
    assert sorted(i for i in found if i != 3) == [1, 1, 2]


def test_point_predictions_need_no_quantile_models(spark, sf001, monkeypatch):
    fitted, fit = [], MD.fit_models
    monkeypatch.setattr(jobs, "_FITTED", {})
    monkeypatch.setattr(MD, "fit_models", lambda *args, **named: fitted.append(fit(*args, **named)) or fitted[-1])
    alone = sorted(jobs.capacity_model(spark, sf001).collect())
    assert [set(m.trees) for m in fitted] == [{"predicted"}]
    frame, models = jobs._models(spark, sf001)
    assert alone and alone == sorted(MD.predict_point(models, frame).collect())


def test_training_rows_come_from_the_stored_frame(spark, sf001):
    rows = jobs.training_trim(spark, sf001)
    assert rows.count() > 0 and not any("raw_venues" in f or "buildings" in f for f in rows.inputFiles())
    assert "Join LeftOuter" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_medians_are_sent_to_the_venues(spark, sf001):
    frame = jobs._light_frame(spark, sf001)
    plan = K._median_lookup(frame, K.capacity_medians(frame))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_footprint_area_of_a_square(spark):
    # A made-up building: a square of about 20 m x 20 m with a 10 m x 10 m hole.
    d = 20 / 111_320.0
    h = 10 / 111_320.0
    outer = [(-79.0, 43.0), (-79.0 + d / 0.7314, 43.0), (-79.0 + d / 0.7314, 43.0 + d), (-79.0, 43.0 + d), (-79.0, 43.0)]
    hole = [(-79.0 + h / 0.7314 / 2, 43.0 + h / 2), (-79.0 + 1.5 * h / 0.7314, 43.0 + h / 2),
            (-79.0 + 1.5 * h / 0.7314, 43.0 + 1.5 * h), (-79.0 + h / 0.7314 / 2, 43.0 + 1.5 * h),
            (-79.0 + h / 0.7314 / 2, 43.0 + h / 2)]
    parts = [[[{"lon": x, "lat": y} for x, y in outer], [{"lon": x, "lat": y} for x, y in hole]]]
    df = spark.createDataFrame([(1, None, parts), (2, None, None)],
                               "building_id bigint, tags map<string,string>, "
                               "parts array<array<array<struct<lon:double,lat:double>>>>")
    got = {r["building_id"]: r["area_sqft"] for r in G.building_areas(df).collect()}
    assert got[1] == pytest.approx(300 * 10.7639, rel=0.02)
    assert got[2] is None


def test_cascade_reaches_every_rule(spark):
    rows = [
        (1, 300, None, None, None, "Ontario", "bar"),
        (2, None, 500.0, 40.0, 60, "Ontario", "bar"),
        (3, None, None, None, 80, "Ontario", "bar"),
        (4, None, None, None, None, "Ontario", "bar"),
        (5, None, None, None, None, "Yukon", "gallery"),
        (6, None, 1000.0, None, None, "Ontario", "club"),
    ]
    frame = spark.createDataFrame(rows, "ord bigint, capacity_known bigint, adj_area_sqft double, "
                                        "heuristic_capacity double, capacity_hint bigint, province string, "
                                        "venue_type string").withColumn("multi_tenant", F.lit(False))
    medians = K.capacity_medians(frame)
    preds = spark.createDataFrame([(6, 120.0, 80.0, 200.0)], "ord bigint, mid double, low double, high double")
    got = {r["ord"]: r for r in K.estimate_cascade(frame, medians, preds).collect()}
    assert (got[1]["method"], got[1]["estimate"], got[1]["confidence"]) == ("known", 300, "known")
    assert (got[2]["method"], got[2]["estimate"], got[2]["low"], got[2]["high"]) == ("heuristic_fallback", 40, 25, 70)
    assert (got[3]["method"], got[3]["estimate"], got[3]["low"], got[3]["high"]) == ("description_hint", 80, 55, 110)
    assert (got[4]["method"], got[4]["estimate"], got[4]["low"], got[4]["high"]) == ("province_type_median", 300, 120, 750)
    assert (got[5]["method"], got[5]["estimate"]) == ("province_type_median", 300)
    assert (got[6]["method"], got[6]["estimate"], got[6]["confidence"]) == ("model", 120, "high")
    no_data = K.estimate_cascade(frame.where("ord > 1"), K.capacity_medians(frame.where("ord > 1")))
    assert {r["ord"]: r["method"] for r in no_data.collect()}[4] == "unable"


def test_rule_estimates_obey_bounds(spark, sf001):
    est = jobs.rule_capacity_estimates(spark, sf001)
    assert est.where("low > estimate OR estimate > high").count() == 0
    assert est.count() == Tables(spark, sf001).raw_venues.count()


@pytest.fixture(scope="module")
def training(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    return K.training_rows(K.venue_frame(t.raw_venues, t.geocodes, t.buildings)).checkpoint()


def test_point_model_beats_the_mean_and_the_median(spark, training):
    y = F.col("capacity_known").cast("double")
    fitted = MD.predict_point(MD.fit_models(training, quantiles=False), training).join(training, "ord")
    error, spread = fitted.agg(F.sqrt(F.avg((F.log1p("predicted") - F.log1p(y)) ** 2)), F.stddev_pop(F.log1p(y))).first()
    assert fitted.count() == training.count() and error < spread / 2
    median = training.agg(F.median(y)).first()[0]
    hinted = MD.held_out_predictions(training).where("capacity_hint IS NOT NULL")
    ours, plain = hinted.agg(MD.percent_error(F.expm1("f"), y), MD.percent_error(F.lit(median), y)).first()
    assert ours < plain


def test_bounds_hold_for_rows_outside_training(spark, training):
    folds = training.withColumn("_fold", F.col("ord") % 3)
    rows = []
    for i in range(3):
        held = folds.where(F.col("_fold") == i)
        fit = MD.fit_models(folds.where(F.col("_fold") != i), point=False)
        rows += MD.predict_quantiles(fit, held).join(held.select("ord", "capacity_known"), "ord").collect()
    assert len(rows) == training.count()
    assert 0.7 <= sum(r.q10 <= r.capacity_known <= r.q90 for r in rows) / len(rows) <= 0.9
    assert sum(r.q10 <= r.q90 for r in rows) / len(rows) >= 0.95


def test_unseen_categories_are_all_zeros(spark):
    columns = {n: "double" for n in ["adj_area_sqft", *MD.NUM_FEATURES] if n != "log_area"}
    rows = [(i, *([1.0] * len(columns)), kind, province) for i, (kind, province) in enumerate(
        [("bar", "Ontario"), ("club", "Quebec"), ("opera", "Yukon"), ("bar", None)])]
    df = spark.createDataFrame(rows, ", ".join(["ord long", *(f"{c} {t}" for c, t in columns.items()), "venue_type string", "province string"]))
    coded = {r.ord: r.features[len(MD.NUM_FEATURES):] for r in MD.feature_matrix(df, df.where("ord IN (0, 1)")).collect()}
    assert sum(coded[0]) == sum(coded[1]) == 2 and coded[0] != coded[1]
    assert sum(coded[2]) == 0 and coded[3] == [x if i < 2 else 0.0 for i, x in enumerate(coded[0])]
