"""Planar geometry as Spark column expressions.

Positions are projected to UTM metres with the transverse Mercator series
(Snyder, *Map Projections: A Working Manual*, 1987) on the WGS84 ellipsoid.
Shapes are ``array<array<array<struct<lon, lat>>>>``: parts, rings (closed,
the first ring of a part is its outline), vertices.  Everything is a
built-in expression (``transform``, ``zip_with``, ``aggregate``), so no
Python runs per row.

Formulas are built in stages that name their intermediate values as struct
fields, so each stage refers to the previous one by field access and the
expression tree stays linear in size (a formula written as one expression
repeats its shared sub-terms and makes planning slow).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_A = 6378137.0
_F = 1 / 298.257223563
_E2 = _F * (2 - _F)
_EP2 = _E2 / (1 - _E2)
_K0 = 0.9996
_M1 = 1 - _E2 / 4 - 3 * _E2 ** 2 / 64 - 5 * _E2 ** 3 / 256
_M2 = 3 * _E2 / 8 + 3 * _E2 ** 2 / 32 + 45 * _E2 ** 3 / 1024
_M3 = 15 * _E2 ** 2 / 256 + 45 * _E2 ** 3 / 1024
_M4 = 35 * _E2 ** 3 / 3072


def utm_zone(lon: Column) -> Column:
    """UTM zone number: int((lon + 180) / 6) + 1."""
    return ((lon + 180) / 6).cast("int") + 1


def project_points(pts: Column, zone: Column, north: Column,
                   x0: Column | float = 0.0, y0: Column | float = 0.0) -> Column:
    """``array<struct<lon, lat>>`` to ``array<struct<x, y>>`` in UTM metres
    of ``zone``, minus (x0, y0)."""
    lam0 = F.radians((zone - 1) * 6 - 180 + 3)
    s1 = F.transform(pts, lambda v: F.struct(
        F.radians(v["lat"]).alias("phi"), (F.radians(v["lon"]) - lam0).alias("dl")))
    s2 = F.transform(s1, lambda v: F.struct(
        v["phi"].alias("phi"), F.sin(v["phi"]).alias("s"), F.cos(v["phi"]).alias("c"),
        F.tan(v["phi"]).alias("t"), v["dl"].alias("dl")))
    s3 = F.transform(s2, lambda v: F.struct(
        v["t"].alias("t"),
        (F.lit(_A) / F.sqrt(1 - _E2 * v["s"] * v["s"])).alias("n"),
        (v["t"] * v["t"]).alias("tt"),
        (_EP2 * v["c"] * v["c"]).alias("cc"),
        (v["c"] * v["dl"]).alias("a"),
        (_A * (_M1 * v["phi"] - _M2 * F.sin(2 * v["phi"]) + _M3 * F.sin(4 * v["phi"])
               - _M4 * F.sin(6 * v["phi"]))).alias("m")))
    s4 = F.transform(s3, lambda v: F.struct(
        v["t"].alias("t"), v["n"].alias("n"), v["tt"].alias("tt"), v["cc"].alias("cc"),
        v["a"].alias("a"), (v["a"] * v["a"]).alias("a2"), v["m"].alias("m")))

    def xy(v):
        a, a2, tt, cc, n = v["a"], v["a2"], v["tt"], v["cc"], v["n"]
        x = _K0 * n * (a + (1 - tt + cc) * a * a2 / 6
                       + (5 - 18 * tt + tt * tt + 72 * cc - 58 * _EP2) * a * a2 * a2 / 120) + 500000.0
        y = _K0 * (v["m"] + n * v["t"] * (a2 / 2 + (5 - tt + 9 * cc + 4 * cc * cc) * a2 * a2 / 24
                                          + (61 - 58 * tt + tt * tt + 600 * cc - 330 * _EP2) * a2 * a2 * a2 / 720))
        y = F.when(north, y).otherwise(y + 10000000.0)
        return F.struct((x - x0).alias("x"), (y - y0).alias("y"))
    return F.transform(s4, xy)


def project_point(lon: Column, lat: Column, zone: Column, north: Column) -> Column:
    """One position as ``struct<x, y>`` in UTM metres."""
    return F.get(project_points(F.array(F.struct(lon.alias("lon"), lat.alias("lat"))), zone, north), 0)


def tagged_rings(parts: Column) -> Column:
    """All rings of a shape: ``array<struct<outer, pts>>``."""
    return F.flatten(F.transform(parts, lambda p: F.transform(
        p, lambda r, j: F.struct((j == 0).alias("outer"), r.alias("pts")))))


def project_rings(rings: Column, zone: Column, north: Column, x0: Column, y0: Column) -> Column:
    """Project every ring of tagged rings to UTM metres relative to (x0, y0)."""
    return F.transform(rings, lambda r: F.struct(
        r["outer"].alias("outer"), project_points(r["pts"], zone, north, x0, y0).alias("pts")))


def ring_edges(rings: Column) -> Column:
    """Per ring, its edges with the cross product of their end points:
    ``array<struct<outer, edges: array<struct<ax, ay, bx, by, cr>>>>``."""
    def edges(pts):
        n = F.size(pts)
        pairs = F.zip_with(F.slice(pts, 1, n - 1), F.slice(pts, 2, n - 1),
                           lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"),
                                                 b["x"].alias("bx"), b["y"].alias("by")))
        return F.transform(pairs, lambda e: F.struct(
            e["ax"].alias("ax"), e["ay"].alias("ay"), e["bx"].alias("bx"), e["by"].alias("by"),
            (e["ax"] * e["by"] - e["bx"] * e["ay"]).alias("cr")))
    return F.transform(rings, lambda r: F.struct(r["outer"].alias("outer"), edges(r["pts"]).alias("edges")))


def _sum(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + f(e))


def ring_moments(edged: Column) -> Column:
    """Per ring: sign (+1 outline, -1 hole), twice the signed area and the
    first moments, from which area and centroid follow."""
    return F.transform(edged, lambda r: F.struct(
        F.when(r["outer"], 1.0).otherwise(-1.0).alias("sign"),
        _sum(r["edges"], lambda e: e["cr"]).alias("a2"),
        _sum(r["edges"], lambda e: (e["ax"] + e["bx"]) * e["cr"]).alias("mx"),
        _sum(r["edges"], lambda e: (e["ay"] + e["by"]) * e["cr"]).alias("my")))


def shape_area(moments: Column) -> Column:
    """Area: outlines add, holes subtract, whatever the ring orientation."""
    return _sum(moments, lambda m: m["sign"] * F.abs(m["a2"]) / 2)


def shape_centroid(moments: Column, area: Column) -> tuple[Column, Column]:
    """Area-weighted centroid (NULL for a shape of zero area)."""
    def part(k):
        return _sum(moments, lambda m: F.when(m["a2"] == 0, F.lit(0.0))
                    .otherwise(m["sign"] * F.signum(m["a2"]) * m[k] / 6))
    return (F.when(area != 0, part("mx") / area), F.when(area != 0, part("my") / area))


def all_edges(edged: Column) -> Column:
    """All edges of all rings as one flat array."""
    return F.flatten(F.transform(edged, lambda r: r["edges"]))


def origin_inside(edges: Column) -> Column:
    """Even-odd test of the origin against all rings (holes excluded)."""
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(
        ((e["ay"] > 0) != (e["by"] > 0))
        & (F.lit(0.0) < (e["bx"] - e["ax"]) * (-e["ay"]) / (e["by"] - e["ay"]) + e["ax"]), 1).otherwise(0))
    return (crossings % 2) == 1


def _seg_dist(e) -> Column:
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    dd = dx * dx + dy * dy
    t = F.when(dd > 0, F.least(F.greatest(-(e["ax"] * dx + e["ay"] * dy) / dd, F.lit(0.0)), F.lit(1.0))) \
        .otherwise(F.lit(0.0))
    px, py = e["ax"] + t * dx, e["ay"] + t * dy
    return F.sqrt(px * px + py * py)


def _seg_chebyshev(e) -> Column:
    """Least max(|x|, |y|) over the segment: checked at the ends and where
    |x| = |y|, the only places a convex piecewise-linear minimum can sit."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]

    def at(t):
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
        return F.greatest(F.abs(e["ax"] + t * dx), F.abs(e["ay"] + t * dy))
    t1 = F.when(dx != dy, (e["ay"] - e["ax"]) / (dx - dy)).otherwise(F.lit(0.0))
    t2 = F.when(dx != -dy, -(e["ax"] + e["ay"]) / (dx + dy)).otherwise(F.lit(0.0))
    return F.least(at(F.lit(0.0)), at(F.lit(1.0)), at(t1), at(t2))


def _min_over(edges: Column, f) -> Column:
    return F.aggregate(edges, F.lit(math.inf), lambda acc, e: F.least(acc, f(e)))


def min_edge_distance(edges: Column) -> Column:
    """Least Euclidean distance from the origin to any edge."""
    return _min_over(edges, _seg_dist)


def min_edge_chebyshev(edges: Column) -> Column:
    """Least Chebyshev distance from the origin to any edge: the half-width
    of the smallest origin-centred square that an edge touches."""
    return _min_over(edges, _seg_chebyshev)
