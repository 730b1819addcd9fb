"""Zone geometry: overlay areas against brute-force clipping, ring checks, point in zone."""

from __future__ import annotations

import math

import pytest

from marinecarbon.functions.projection import project_py, q_of_lat_py, A, DEG
from marinecarbon.operators import zones as Z

VERTEX_SCHEMA = "zone int, part_id int, ring_id int, seq int, lon double, lat double"


def _ring(zone, part, ring, pts):
    return [(zone, part, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def _shoelace(poly):
    return 0.5 * sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(poly, poly[1:] + poly[:1]))


def _clip(poly, xa, xb, ya, yb):
    """Sutherland-Hodgman clip of a polygon (list of points) to an axis-aligned box."""
    def cut(pts, inside, cross):
        out = []
        for i, p in enumerate(pts):
            q = pts[i - 1]
            if inside(p):
                if not inside(q):
                    out.append(cross(q, p))
                out.append(p)
            elif inside(q):
                out.append(cross(q, p))
        return out

    def at_x(x):
        return lambda p, q: (x, p[1] + (q[1] - p[1]) * (x - p[0]) / (q[0] - p[0]))

    def at_y(y):
        return lambda p, q: (p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1]), y)

    pts = list(poly)
    for inside, cross in ((lambda p: p[0] >= xa, at_x(xa)), (lambda p: p[0] <= xb, at_x(xb)),
                          (lambda p: p[1] >= ya, at_y(ya)), (lambda p: p[1] <= yb, at_y(yb))):
        if not pts:
            break
        pts = cut(pts, inside, cross)
    return pts


def _brute_coverage(rings_by_zone):
    """(lon_bin, lat_bin, zone) -> area, by clipping projected rings to projected cells."""
    out = {}
    for zone, rings in rings_by_zone.items():
        for sign, pts in rings:
            proj = [project_py(x, y) for x, y in pts[:-1]]
            lons = [p[0] for p in pts]
            lats = [p[1] for p in pts]
            for cx in range(math.floor(min(lons)), math.ceil(max(lons))):
                for cy in range(math.floor(min(lats)), math.ceil(max(lats))):
                    (xa, ya), (xb, yb) = project_py(cx, cy), project_py(cx + 1, cy + 1)
                    a = abs(_shoelace(_clip(proj, xa, xb, ya, yb))) if proj else 0.0
                    if a > 0:
                        out[(cx, cy, zone)] = out.get((cx, cy, zone), 0.0) + sign * a
    return {k: v for k, v in out.items() if v > 1.0}


def test_cell_area_closed_form():
    area_00 = A * A * DEG * (q_of_lat_py(1.0) - q_of_lat_py(0.0)) / 2.0
    assert area_00 == pytest.approx(1.2308463894e10, rel=1e-10)


def test_overlay_matches_brute_force_clipping(spark):
    # Made-up zones: a triangle, an L-shape wound clockwise, and a rectangle with a hole.
    tri = [(0.3, 0.2), (4.7, 0.6), (2.1, 3.9), (0.3, 0.2)]
    ell = [(5.5, 0.5), (5.5, 4.5), (7.2, 4.5), (7.2, 2.2), (9.6, 2.2), (9.6, 0.5), (5.5, 0.5)]
    shell = [(10.2, -3.3), (15.8, -3.3), (15.8, 2.7), (10.2, 2.7), (10.2, -3.3)]
    hole = [(11.5, -1.5), (11.5, 1.1), (13.4, 1.1), (13.4, -1.5), (11.5, -1.5)]
    rows = _ring(18, 0, 0, tri) + _ring(21, 0, 0, ell) + _ring(27, 0, 0, shell) + _ring(27, 0, 1, hole)
    v = spark.createDataFrame(rows, VERTEX_SCHEMA)
    got = {(r.lon_bin, r.lat_bin, r.zone): r.area_m2 for r in Z.cell_zone_coverage(v).collect()}
    want = _brute_coverage({18: [(1, tri)], 21: [(1, ell)], 27: [(1, shell), (-1, hole)]})
    assert set(got) == set(want)
    for k, a in want.items():
        assert got[k] == pytest.approx(a, rel=1e-9, abs=1e-3), k
    areas = {r.zone: r.area_m2 for r in Z.zone_areas(v).collect()}
    for zone in (18, 21, 27):
        assert sum(a for (_, _, z), a in got.items() if z == zone) == pytest.approx(areas[zone], rel=1e-9)


def test_tiny_overlaps_stay(spark):
    corner = [(10.5, 0.99997), (11.00003, 0.99997), (11.00003, 1.5), (10.5, 1.5), (10.5, 0.99997)]
    tall = [(30.5, 0), (31.00003, 0), (31.00003, 3), (30.5, 3), (30.5, 0)]
    v = spark.createDataFrame(_ring(1, 1, 0, corner) + _ring(2, 1, 0, tall), VERTEX_SCHEMA)
    got = {(r.lon_bin, r.lat_bin, r.zone): r.area_m2 for r in Z.cell_zone_coverage(v, zones=None).collect()}
    want = _brute_coverage({1: [(1, corner)], 2: [(1, tall)]})
    assert set(got) == {(x, y, 1) for x in (10, 11) for y in (0, 1)} | {(x, y, 2) for x in (30, 31) for y in range(3)}
    assert 10 < got[11, 0, 1] < 12
    for key, area in got.items():
        assert area == pytest.approx(abs(want[key]), abs=0.01, rel=1e-9)


def test_hole_of_a_part_without_a_valid_shell_is_ignored(spark):
    square = [(20, 0), (24, 0), (24, 4), (20, 4), (20, 0)]
    hole = [(21, 1), (21, 2), (22, 2), (22, 1), (21, 1)]
    v = spark.createDataFrame(_ring(1, 1, 0, square) + _ring(1, 2, 0, square[:-1]) + _ring(1, 2, 1, hole), VERTEX_SCHEMA)
    covered = Z.cell_zone_coverage(v, zones=None).collect()
    assert len(covered) == 16
    assert Z.zone_areas(v).first().area_m2 == pytest.approx(sum(r.area_m2 for r in covered))


def _star(rng, cx, cy, r_lo, r_hi, n, clockwise=False):
    """A simple star-shaped ring around (cx, cy): sorted angles, random radii, closed."""
    angles = sorted(rng.uniform(0, 2 * math.pi, n))
    if clockwise:
        angles = angles[::-1]
    pts = [(cx + r * math.cos(t), cy + r * math.sin(t)) for t, r in zip(angles, rng.uniform(r_lo, r_hi, n))]
    return pts + pts[:1]


def test_overlay_of_tall_concave_rings_matches_clipping(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(11)
    # Made-up zones: a tall star with a star-shaped hole, and a two-part zone of concave stars.
    outer = _star(rng, 20.0, 10.0, 6.0, 9.0, 60)
    hole = _star(rng, 20.0, 10.0, 1.5, 4.0, 25, clockwise=True)
    part_a = _star(rng, 40.5, -30.2, 1.0, 5.5, 45, clockwise=True)
    part_b = _star(rng, 52.3, -33.7, 2.0, 4.5, 30)
    rows = (_ring(41, 0, 0, outer) + _ring(41, 0, 1, hole) + _ring(47, 0, 0, part_a) + _ring(47, 1, 0, part_b))
    v = spark.createDataFrame(rows, VERTEX_SCHEMA).repartition(5)
    got = {(r.lon_bin, r.lat_bin, r.zone): r.area_m2 for r in Z.cell_zone_coverage(v).collect()}
    want = _brute_coverage({41: [(1, outer), (-1, hole)], 47: [(1, part_a), (1, part_b)]})
    assert set(got) == set(want)
    for k, a in want.items():
        assert got[k] == pytest.approx(a, rel=1e-8, abs=1e-2), k


def test_ring_audit_reasons(spark):
    rows = (_ring(1, 0, 0, [(0, 0), (1, 0), (0, 0)])                          # too few vertices
            + _ring(2, 0, 0, [(0, 0), (1, 0), (1, 1), (0, 1)])                 # open ring
            + _ring(3, 0, 0, [(0, 0), (1, 0), (2, 0), (0, 0)])                 # collinear: no area
            + _ring(4, 0, 0, [(170, 0), (-170, 0), (-170, 1), (170, 0)])       # crosses the antimeridian
            + _ring(5, 0, 0, [(0, 0), (1, 0), (1, 1), (0, 0)]))                # valid
    v = spark.createDataFrame(rows + [rows[-1]], VERTEX_SCHEMA)  # a repeated vertex row is a copy
    got = {r.zone: (r.valid, r.reason, r.n_vertices) for r in Z.ring_audit(v).collect()}
    assert got[1][:2] == (False, "too_few_vertices")
    assert got[2][:2] == (False, "open_ring")
    assert got[3][:2] == (False, "zero_area")
    assert got[4][:2] == (False, "antimeridian")
    assert got[5] == (True, None, 4)


def test_point_in_zone_with_hole_and_parts(spark):
    shell = [(0, 0), (6, 0), (6, 6), (0, 6), (0, 0)]
    hole = [(2, 2), (2, 4), (4, 4), (4, 2), (2, 2)]
    part2 = [(10, 0), (12, 0), (12, 2), (10, 2), (10, 0)]
    rows = _ring(31, 0, 0, shell) + _ring(31, 0, 1, hole) + _ring(31, 1, 0, part2) + _ring(41, 0, 0, part2)
    v = spark.createDataFrame(rows, VERTEX_SCHEMA)
    pts = spark.createDataFrame([(0, 0), (2, 2), (3, 3), (5, 5), (10, 1), (20, 20)], "lon_bin int, lat_bin int")
    got = {(r.lon_bin, r.lat_bin): (r.zone, r.n_zones) for r in Z.point_zones(pts, v).collect()}
    assert got[(0, 0)] == (31, 1)
    assert got[(2, 2)] == (None, 0)   # inside the hole
    assert got[(3, 3)] == (None, 0)
    assert got[(5, 5)] == (31, 1)
    assert got[(10, 1)] == (31, 2)    # second part of zone 31 and zone 41 overlap here
    assert got[(20, 20)] == (None, 0)
