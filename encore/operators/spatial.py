"""Venues to buildings: geocode lookup, nearby building search, building
choice, floor area and the multi-tenant adjustment.

The search is a range join.  Spark would plan a range predicate as a
nested loop, so both sides are keyed by grid cells.  There are several grids,
each eight times as coarse as the one before, and a building lies in the one
whose cells are no smaller than its bounding box: in four cells at most,
whatever its size.  A venue is looked up in every grid in use, by the cells its
search square touches.  Only boxes are joined by cell; each pair is kept
in the lowest cell the two share, so no distinct is needed, and the geometry of
the buildings found is joined by id for the exact test in projected metres.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import geo, rules
from encore.functions.text import clean
from encore.operators.clean import unit_flag_expr, with_address_key, with_venue_type
from encore.operators.groups import stored
from encore.operators.load import first_by

SEARCH_RADII = (50, 100, 200)
NEAR_METRES = 15.0
CELL_DEG = 0.0025
# How much coarser each grid is than the one before, and how many there are.
GRID_GROWTH, GRIDS = 8, 7
_M_PER_DEG_LAT = 110_000.0  # a little under the true minimum, for a safe margin
# Above the true maximum by more than a zone's grid is turned from north.
_SURE_M_PER_DEG = 111_700.0 * 1.08


def geocode_lookup(raw_venues: DataFrame, geocodes: DataFrame, country: str = "Canada") -> DataFrame:
    """Coordinates per venue row from the first geocode row of its exact
    address key; a stored miss stays a miss."""
    keys = with_address_key(raw_venues, country=country).select("ord", "address_key") \
        .where(F.col("address_key").isNotNull())
    g = first_by(geocodes, ["address_key"], ["ord"], ["address_key", "lat", "lon"])
    return keys.join(g, "address_key", "left").select(
        "ord", "address_key", "lat", "lon", F.col("lat").isNotNull().alias("geocoded"))


def located_venues(raw_venues: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Venue rows with coordinates, type and the address unit flag."""
    loc = geocode_lookup(raw_venues, geocodes).where("lat IS NOT NULL AND lon IS NOT NULL")
    v = with_venue_type(raw_venues).select("ord", "venue_type", clean("address").alias("address"))
    v = v.withColumn("unit_flag", unit_flag_expr("address"))
    return loc.join(v, "ord").select("ord", "lat", "lon", "venue_type", "address", "unit_flag")


def building_areas(buildings: DataFrame) -> DataFrame:
    """Planar floor area (sq ft) of each building in the UTM zone of its
    first vertex; NULL without a shape."""
    first = F.get(F.get(F.get(F.col("parts"), 0), 0), 0)
    b = buildings.select("building_id", "parts", geo.utm_zone(first["lon"]).alias("_zone"),
                         (first["lat"] >= 0).alias("_north"), first.isNotNull().alias("_has"), first.alias("_first"))
    # Coordinates from the first vertex on keep the products of the area small and exact.
    b = b.withColumn("_origin", geo.project_point(F.col("_first.lon"), F.col("_first.lat"), F.col("_zone"), F.col("_north")))
    b = b.select("building_id", "_has", geo.project_rings(
        geo.tagged_rings(F.col("parts")), F.col("_zone"), F.col("_north"), F.col("_origin.x"), F.col("_origin.y")).alias("_r"))
    b = b.select("building_id", "_has", geo.ring_moments(geo.ring_edges(F.col("_r"))).alias("_m"))
    area = F.when(F.col("_has"), geo.shape_area(F.col("_m")) * rules.SQM_TO_SQFT)
    return b.select("building_id", area.alias("area_sqft"))


def _cells(lo: Column, hi: Column, cell_deg: float) -> Column:
    return F.sequence(F.floor(lo / cell_deg).cast("long"), F.floor(hi / cell_deg).cast("long"))


def _in_cells(boxes: DataFrame, side: str, cell: Column) -> DataFrame:
    """A row for each cell (cy, cx) that a box touches, with the lowest one."""
    lowest = {f"{side}_cy0": f"{side}_la0", f"{side}_cx0": f"{side}_lo0"}
    b = boxes.select("*", F.explode(_cells(F.col(f"{side}_la0"), F.col(f"{side}_la1"), cell)).alias("cy"))
    b = b.select("*", F.explode(_cells(F.col(f"{side}_lo0"), F.col(f"{side}_lo1"), cell)).alias("cx"))
    return b.select("*", *[F.floor(F.col(c) / cell).cast("long").alias(name) for name, c in lowest.items()])


def _venue_boxes(venues: DataFrame, max_radius: float) -> DataFrame:
    dlat = max_radius * 1.3 / _M_PER_DEG_LAT
    dlon = dlat / F.greatest(F.cos(F.radians("lat")), F.lit(0.01))
    return venues.select("*", (F.col("lat") - dlat).alias("v_la0"), (F.col("lat") + dlat).alias("v_la1"),
                         (F.col("lon") - dlon).alias("v_lo0"), (F.col("lon") + dlon).alias("v_lo1"))


def building_boxes(buildings: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Bounding box and grid of each shape, without its geometry.  Boxes end a
    degree outside the world, so a stray vertex can't spread one further."""
    verts = F.flatten(F.flatten(F.col("parts")))

    def bounds(axis: str, most: float) -> list[Column]:
        values = F.transform(verts, lambda v: v[axis])
        return [F.greatest(F.array_min(values), F.lit(-most)).alias(f"b_{axis[:2]}0"), F.least(F.array_max(values), F.lit(most)).alias(f"b_{axis[:2]}1")]

    # Whether every vertex ends an edge, so that the shape reaches its box.
    whole = (F.forall(F.flatten("parts"), lambda r: F.size(r) > 1)
             & F.forall(verts, lambda v: F.coalesce((F.abs(v["lat"]) <= 90) & (F.abs(v["lon"]) <= 180), F.lit(False))))
    boxes = buildings.where(F.size(verts) > 0).select("building_id", shape_key().alias("shape"), F.coalesce(whole, F.lit(False)).alias("whole"), *bounds("lat", 91.0), *bounds("lon", 181.0))
    extent = F.greatest(F.col("b_la1") - F.col("b_la0"), F.col("b_lo1") - F.col("b_lo0"))
    grid = F.lit(GRIDS - 1)
    for i in reversed(range(GRIDS - 1)):
        grid = F.when(extent <= cell_deg * GRID_GROWTH ** i, i).otherwise(grid)
    # NaN compares as greater than any number.
    return boxes.where("b_la0 <= 91 AND b_lo0 <= 181").withColumn("grid", grid).dropDuplicates(["shape"])


def shape_key() -> Column:
    """Tells rows apart that repeat a building id with another shape."""
    return F.xxhash64("building_id", "parts")


def _meeting_boxes(venues: DataFrame, boxes: DataFrame, radius: float, cell_deg: float) -> DataFrame:
    """Venues with each shape whose bounding box meets their search square,
    and ``sure_m``: a half-width at which the shape touches it for certain."""
    used = [row.grid for row in boxes.select("grid").distinct().collect()]  # GRIDS at most
    cell = F.lit(cell_deg) * F.pow(F.lit(float(GRID_GROWTH)), F.col("grid"))
    around = _venue_boxes(venues, float(radius)).withColumn("grid", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    # Keep each pair once (in the lowest cell both touch), and only when the
    # building's bounding box meets the venue's search box, so the exact
    # geometry runs on few pairs.
    pairs = _in_cells(around, "v", cell).join(_in_cells(boxes, "b", cell), ["grid", "cy", "cx"]).where(
        (F.col("cy") == F.greatest("v_cy0", "b_cy0")) & (F.col("cx") == F.greatest("v_cx0", "b_cx0"))
        & (F.col("b_la1") >= F.col("v_la0")) & (F.col("b_la0") <= F.col("v_la1"))
        & (F.col("b_lo1") >= F.col("v_lo0")) & (F.col("b_lo0") <= F.col("v_lo1")))
    # A shape touches each side of its bounding box, so it meets a square that holds a whole side.
    south, north = (F.abs(F.col(c) - F.col("lat")) for c in ("b_la0", "b_la1"))
    west, east = (F.abs(F.col(c) - F.col("lon")) * F.cos(F.radians("lat")) for c in ("b_lo0", "b_lo1"))
    side = F.least(F.greatest(F.least(south, north), west, east), F.greatest(F.least(west, east), south, north))
    sure = F.when(F.col("whole") & (F.abs("lat") < 85), side * _SURE_M_PER_DEG)
    return pairs.select(*venues.columns, "shape", sure.alias("sure_m"))


def _measured(pairs: DataFrame, buildings: DataFrame, keep: list[str], radii) -> DataFrame:
    """Exact geometry of venues and shapes that may be near, for those within the largest radius."""
    shapes = buildings.select("building_id", "parts", "tags", shape_key().alias("shape"))
    pairs = pairs.select(*keep, "shape").join(shapes, "shape")
    zone, north = geo.utm_zone(F.col("lon")), F.col("lat") >= 0
    keep = [*keep, "building_id", "tags"]
    p = pairs.select(*keep, "parts", geo.project_point(F.col("lon"), F.col("lat"), zone, north).alias("_v"))
    p = p.select(*keep, geo.project_rings(geo.tagged_rings(F.col("parts")), zone, north,
                                          F.col("_v.x"), F.col("_v.y")).alias("_r"))
    p = p.select(*keep, geo.ring_edges(F.col("_r")).alias("_e"))
    p = p.select(*keep, geo.ring_moments(F.col("_e")).alias("_m"), geo.all_edges(F.col("_e")).alias("_edges"))
    p = p.select(*keep, "_edges", geo.shape_area(F.col("_m")).alias("_area"), "_m")
    cx, cy = geo.shape_centroid(F.col("_m"), F.col("_area"))
    p = p.select(*keep, geo.origin_inside(F.col("_edges")).alias("_inside"),
                 geo.min_edge_chebyshev(F.col("_edges")).alias("_cheb"),
                 geo.min_edge_distance(F.col("_edges")).alias("_dist"),
                 F.sqrt(cx * cx + cy * cy).alias("centroid_m"))
    p = p.select(*keep, "centroid_m",
                 F.when(F.col("_inside"), F.lit(0.0)).otherwise(F.col("_cheb")).alias("square_m"),
                 F.when(F.col("_inside"), F.lit(0.0)).otherwise(F.col("_dist")).alias("distance_m"))
    radius = F.lit(None).cast("int")
    for r in sorted(radii, reverse=True):
        radius = F.when(F.col("square_m") <= r, F.lit(r)).otherwise(radius)
    # Stored before the filter, which Spark would otherwise move below the
    # projections and compute the whole geometry again for each use in it.
    return stored(p.select("*", radius.alias("pair_radius")), "measured-pairs").where(F.col("pair_radius").isNotNull())


def nearby_pairs(venues: DataFrame, buildings: DataFrame, radii=SEARCH_RADII,
                 cell_deg: float = CELL_DEG) -> DataFrame:
    """Venue-building pairs within the largest radius, with exact geometry
    in the venue's UTM zone: ``square_m`` (half-width of the smallest
    venue-centred square the building touches), ``distance_m`` and
    ``centroid_m``."""
    boxes = stored(building_boxes(buildings, cell_deg), "building-boxes")
    return _measured(_meeting_boxes(venues, boxes, max(radii), cell_deg), buildings, venues.columns, radii)


def closest_pairs(venues: DataFrame, buildings: DataFrame, radii=SEARCH_RADII,
                  cell_deg: float = CELL_DEG) -> DataFrame:
    """``nearby_pairs`` that ``building_candidates`` can choose from.

    A wider square is searched only for venues that may have no building in
    the narrower ones: in a dense city a venue meets the few buildings around
    it, not all within the widest radius."""
    return _closest_pairs(venues, buildings, stored(building_boxes(buildings, cell_deg), "building-boxes"), radii, cell_deg)


def _closest_pairs(venues: DataFrame, buildings: DataFrame, boxes: DataFrame, radii, cell_deg: float) -> DataFrame:
    left, found = stored(venues, "venues-to-place"), []
    *narrow, widest = sorted(radii)
    for r in narrow:
        met = stored(_meeting_boxes(left, boxes, r, cell_deg), f"boxes-within-{r}")
        sure = met.where(F.col("sure_m") <= r).select("ord").distinct()
        found.append(met.join(sure, "ord", "left_semi"))
        left = left.join(sure, "ord", "left_anti")
    found.append(_meeting_boxes(left, boxes, widest, cell_deg))
    return _measured(reduce(DataFrame.unionByName, found), buildings, venues.columns, radii)


def deciding_pairs(venues: DataFrame, buildings: DataFrame, radii=SEARCH_RADII,
                   cell_deg: float = CELL_DEG, near_m: float = NEAR_METRES) -> DataFrame:
    """``closest_pairs`` that ``building_match`` can choose from.

    It prefers near buildings to all others, so wider squares are searched only
    for venues without one.  ``near_m`` is at most the first radius."""
    boxes = stored(building_boxes(buildings, cell_deg), "building-boxes")
    venues = stored(venues, "venues-to-match")
    near = _measured(_meeting_boxes(venues, boxes, near_m, cell_deg), buildings, venues.columns, radii).where(F.col("distance_m") <= near_m)
    others = venues.join(near.select("ord").distinct(), "ord", "left_anti")
    return near.unionByName(_closest_pairs(others, buildings, boxes, radii, cell_deg))


def building_candidates(pairs: DataFrame) -> DataFrame:
    """Per venue, the buildings within the first search radius that finds any."""
    w = Window.partitionBy("ord")
    return (pairs.withColumn("radius_m", F.min("pair_radius").over(w))
            .where(F.col("pair_radius") <= F.col("radius_m")))


def tag_score_expr(venue_type: Column, tag_words=rules.BUILDING_TAG_WORDS) -> Column:
    """How many of the venue type's tag words occur in the building's
    amenity, building and leisure tags (lowercased)."""
    def tag(k):
        return F.lower(F.coalesce(F.try_element_at(F.col("tags"), F.lit(k)), F.lit("")))
    blob = F.concat_ws(" ", tag("amenity"), tag("building"), tag("leisure"))
    expr = F.lit(0)
    for vtype, words in tag_words.items():
        count = sum((F.when(blob.contains(w), 1).otherwise(0) for w in words), F.lit(0))
        expr = F.when(venue_type == vtype, count).otherwise(expr)
    return expr.cast("int")


def levels_expr() -> Column:
    """Floors from ``building_levels`` when valid, else ``building:levels``;
    truncated; NULL when neither parses."""
    def parse(k):
        v = F.trim(F.try_element_at(F.col("tags"), F.lit(k)))
        return F.when(v.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), v.try_cast("double")).try_cast("int")
    return F.coalesce(parse("building_levels"), parse("building:levels"))


def building_match(candidates: DataFrame, near_m: float = NEAR_METRES) -> DataFrame:
    """The building each venue occupies: a near building (within ``near_m``)
    with the best positive tag score, else the near one with the closest
    centroid, else the closest centroid of all; ties by building id.  A shape
    without area has no centroid and comes after those that have one."""
    c = candidates.select("*", tag_score_expr(F.col("venue_type")).alias("score"),
                          levels_expr().alias("levels"))
    near = F.col("distance_m") <= near_m
    cls = F.when(near & (F.col("score") > 0), 0).when(near, 1).otherwise(2)
    key = F.struct(cls.alias("k0"),
                   F.when(cls == 0, -F.col("score")).otherwise(0).alias("k1"),
                   F.when(cls == 0, F.lit(0.0)).otherwise(F.coalesce("centroid_m", F.lit(float("inf")))).alias("k2"),
                   F.col("building_id").alias("k3"),
                   F.col("distance_m"), F.col("score"), F.col("levels"))
    best = c.groupBy("ord").agg(F.min(key).alias("b"))
    return best.select("ord", F.col("b.k3").alias("building_id"), F.col("b.distance_m").alias("distance_m"),
                       F.col("b.score").alias("score"), F.col("b.levels").alias("levels"))


def multi_tenant_expr(area: Column, venue_type: Column, unit_flag: Column,
                      limits=rules.MULTI_TENANT_SQFT) -> tuple[Column, Column, Column]:
    """(raw area, adjusted area, flag): a building above the type's size
    limit, or an address naming a unit, is shared; its area is divided."""
    m = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    limit = F.coalesce(F.try_element_at(m, venue_type), F.lit(rules.DEFAULT_MULTI_TENANT_SQFT))
    flag = (area > limit) | unit_flag
    adj = F.when(flag, area / rules.MULTI_TENANT_DIVISOR).otherwise(area)
    return F.bround(area, 1), F.bround(adj, 1), flag


def matched_footprints(venues: DataFrame, buildings: DataFrame, radii=SEARCH_RADII,
                       cell_deg: float = CELL_DEG, pairs: DataFrame | None = None) -> DataFrame:
    """Per located venue with candidates: the chosen building, its areas,
    the multi-tenant flag and floors.  ``pairs`` may hold the venues'
    ``deciding_pairs`` already computed."""
    if pairs is None:
        pairs = deciding_pairs(venues, buildings, radii, cell_deg)
    match = stored(building_match(building_candidates(pairs)), "matches")
    areas = building_areas(buildings.join(match.select("building_id").distinct(), "building_id", "left_semi"))
    j = match.join(venues.select("ord", "venue_type", "unit_flag"), "ord").join(areas, "building_id", "left")
    raw, adj, flag = multi_tenant_expr(F.col("area_sqft"), F.col("venue_type"), F.col("unit_flag"))
    return j.select("ord", "building_id", "venue_type", "unit_flag", "levels",
                    raw.alias("raw_area_sqft"), adj.alias("adj_area_sqft"), flag.alias("multi_tenant"))


FOOTPRINT_KEY = ["lat", "lon", "venue_type", "unit_flag"]


def refresh_footprints(venues: DataFrame, buildings: DataFrame, store: DataFrame | None = None,
                       lookup_only: bool = False, radii=SEARCH_RADII,
                       cell_deg: float = CELL_DEG) -> DataFrame:
    """The footprint store keyed by (lat, lon, venue_type, unit_flag).

    Stored rows, misses included, are reused; only keys not yet stored are
    computed, from the first venue (by ord) with that key.  A key without
    buildings nearby is stored as a miss.  With ``lookup_only`` nothing is
    computed."""
    if lookup_only:
        return store
    keys = first_by(venues, FOOTPRINT_KEY, ["ord"], FOOTPRINT_KEY + ["ord", "address"])
    if store is not None:
        keys = keys.join(store.select(*FOOTPRINT_KEY), FOOTPRINT_KEY, "left_anti")
    fp = matched_footprints(keys, buildings, radii, cell_deg).select(
        "ord", "raw_area_sqft", "adj_area_sqft", "multi_tenant", "levels")
    new = keys.join(fp, "ord", "left").select(
        *FOOTPRINT_KEY, "raw_area_sqft", "adj_area_sqft",
        F.coalesce("multi_tenant", F.lit(False)).alias("multi_tenant"), "levels",
        F.col("raw_area_sqft").isNotNull().alias("hit"))
    return new if store is None else store.unionByName(new)


def heuristic_capacity_expr(adj_area: Column, levels: Column, venue_type: Column,
                            per_person=rules.SQFT_PER_PERSON) -> Column:
    """Usable area x 0.60 x floors / square feet per person; NULL without a
    positive area.  Floors are 2 when the building has more than one level."""
    m = F.create_map(*[F.lit(x) for kv in per_person.items() for x in kv])
    sqft = F.coalesce(F.try_element_at(m, venue_type), F.lit(rules.DEFAULT_SQFT_PER_PERSON))
    floors = F.when(levels > 1, 2).otherwise(1)
    return F.when(adj_area > 0, adj_area * rules.FRONT_OF_HOUSE_SHARE * floors / sqft)
