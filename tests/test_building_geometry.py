"""The building search and choice checked against plain Python that uses a
local flat-earth projection around each venue (no UTM, no grid): the chosen
building must agree except where two candidates tie within the projections'
difference, and distances must agree closely."""

import math

from encore import jobs
from encore.functions import rules
from encore.operators import spatial as G
from encore.sources.tables import Tables

A_AXIS = 6378137.0
E2 = (1 / 298.257223563) * (2 - 1 / 298.257223563)


def _local(lat0, lon0):
    s = math.sin(math.radians(lat0))
    rm = A_AXIS * (1 - E2) / (1 - E2 * s * s) ** 1.5
    rn = A_AXIS / math.sqrt(1 - E2 * s * s)
    kx = math.radians(1) * rn * math.cos(math.radians(lat0)) * 0.9996
    ky = math.radians(1) * rm * 0.9996
    return lambda lon, lat: ((lon - lon0) * kx, (lat - lat0) * ky)


def _seg_dist(p, q):
    (x1, y1), (x2, y2) = p, q
    dx, dy = x2 - x1, y2 - y1
    L = dx * dx + dy * dy
    t = 0.0 if L == 0 else max(0.0, min(1.0, -(x1 * dx + y1 * dy) / L))
    return math.hypot(x1 + t * dx, y1 + t * dy)


def _seg_cheb(p, q, steps=400):
    return min(max(abs(p[0] + (q[0] - p[0]) * i / steps), abs(p[1] + (q[1] - p[1]) * i / steps))
               for i in range(steps + 1))


def _inside(rings):
    c = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > 0) != (y2 > 0) and 0 < x1 + (0 - y1) * (x2 - x1) / (y2 - y1):
                c = not c
    return c


def _centroid(parts):
    sa = sx = sy = 0.0
    for part in parts:
        for k, ring in enumerate(part):
            a = cx = cy = 0.0
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                cr = x1 * y2 - x2 * y1
                a += cr
                cx += (x1 + x2) * cr
                cy += (y1 + y2) * cr
            sign = 1 if k == 0 else -1
            w = sign * abs(a / 2)
            if a != 0:
                sa += w
                sx += w * cx / (3 * a)
                sy += w * cy / (3 * a)
    return (sx / sa, sy / sa) if sa else (float("nan"), float("nan"))


def _score(tags, vtype):
    tags = tags or {}
    blob = " ".join((tags.get(k) or "").lower() for k in ("amenity", "building", "leisure"))
    return sum(w in blob for w in rules.BUILDING_TAG_WORDS.get(vtype, []))


def test_building_match_agrees_with_plain_python(spark, sf001):
    t = Tables(spark, sf001)
    venues = G.located_venues(t.raw_venues, t.geocodes).collect()
    buildings = [b for b in t.buildings.collect() if b["parts"]]
    got = {r["ord"]: r for r in jobs.building_match(spark, sf001).collect()}
    checked = 0
    for v in venues:
        proj = _local(v["lat"], v["lon"])
        cands = []
        for b in buildings:
            parts = [[[proj(p["lon"], p["lat"]) for p in ring] for ring in part] for part in b["parts"]]
            rings = [r for part in parts for r in part]
            edges = [(p, q) for r in rings for p, q in zip(r, r[1:])]
            if _inside(rings):
                square = dist = 0.0
            else:
                if min(_seg_dist(p, q) for p, q in edges) > 300:
                    continue
                square = min(_seg_cheb(p, q) for p, q in edges)
                dist = min(_seg_dist(p, q) for p, q in edges)
            if square <= 200:
                cx, cy = _centroid(parts)
                cands.append((b["building_id"], square, dist, math.hypot(cx, cy), _score(b["tags"], v["venue_type"])))
        if not cands:
            assert v["ord"] not in got
            continue
        radius = next(r for r in (50, 100, 200) if any(c[1] <= r for c in cands))
        cands = [c for c in cands if c[1] <= radius]
        near = [c for c in cands if c[2] <= 15]
        scored = [c for c in near if c[4] > 0]
        if scored:
            best = min(scored, key=lambda c: (-c[4], c[0]))
        else:
            pool = near or cands
            best = min(pool, key=lambda c: (c[3], c[0]))
        g = got[v["ord"]]
        borderline = any(abs(c[2] - 15) < 0.1 or abs(c[1] - radius) < 0.2 for c in cands)
        ties = sorted(c[3] for c in (near or cands))
        close_tie = len(ties) > 1 and ties[1] - ties[0] < 0.05
        if not (borderline or close_tie):
            assert g["building_id"] == best[0], v["ord"]
            assert abs(g["distance_m"] - best[2]) <= max(0.05, 0.002 * best[2])
            checked += 1
    assert checked > 20


def test_footprint_area_agrees_with_plain_python(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["building_id"]: r["area_sqft"] for r in jobs.footprint_area(spark, sf001).collect()}
    checked = 0
    for b in t.buildings.collect():
        if not b["parts"]:
            assert got[b["building_id"]] is None
            continue
        first = b["parts"][0][0][0]
        proj = _local(first["lat"], first["lon"])
        total = 0.0
        for part in b["parts"]:
            for k, ring in enumerate(part):
                pts = [proj(p["lon"], p["lat"]) for p in ring]
                a = abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))) / 2
                total += a if k == 0 else -a
        want = total * 10.7639
        # UTM's scale factor varies by a few parts in ten thousand across a zone.
        assert abs(got[b["building_id"]] - want) <= 0.003 * abs(want) + 0.01
        checked += 1
    assert checked > 100
