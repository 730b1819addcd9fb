"""Zone polygons read from GeoJSON: vertex rows, and the same overlay as the vertex table."""

from __future__ import annotations

import json
import os
import tempfile

from marinecarbon.operators import zones as Z
from marinecarbon.sources.geojson import read_zone_geojson

VERTEX_SCHEMA = "zone int, part_id int, ring_id int, seq int, lon double, lat double"

# Made-up zones: a square with a hole (Polygon) and two triangles (MultiPolygon),
# plus a point feature and a feature without a zone number, which are left out.
SQUARE = [[0.5, 0.5], [6.5, 0.5], [6.5, 5.5], [0.5, 5.5], [0.5, 0.5]]
HOLE = [[2.0, 2.0], [2.0, 3.5], [4.0, 3.5], [4.0, 2.0], [2.0, 2.0]]
TRI_A = [[10.2, -4.1], [14.9, -3.3], [11.7, 0.8], [10.2, -4.1]]
TRI_B = [[16.0, -2.0], [18.5, -2.0], [17.1, 1.4], [16.0, -2.0]]
FEATURES = [
    {"type": "Feature", "properties": {"zone": "27", "name": "square"},
     "geometry": {"type": "Polygon", "coordinates": [SQUARE, HOLE]}},
    {"type": "Feature", "properties": {"zone": 34},
     "geometry": {"type": "MultiPolygon", "coordinates": [[TRI_A], [TRI_B]]}},
    {"type": "Feature", "properties": {"zone": 41}, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}},
    {"type": "Feature", "properties": {"name": "no zone"},
     "geometry": {"type": "Polygon", "coordinates": [SQUARE]}},
]


def _expected():
    rows = []
    for zone, part, ring, pts in ((27, 0, 0, SQUARE), (27, 0, 1, HOLE), (34, 0, 0, TRI_A), (34, 1, 0, TRI_B)):
        rows += [(zone, part, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return sorted(rows)


def test_feature_collection_to_vertices(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mc-geojson-"), "zones.geojson")
    with open(path, "w") as f:
        json.dump({"type": "FeatureCollection", "features": FEATURES}, f)
    got = sorted(tuple(r) for r in read_zone_geojson(spark, path).collect())
    assert got == _expected()


def test_feature_lines_give_the_same_overlay(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mc-geojsonl-"), "zones.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(feat) for feat in FEATURES) + "\n")
    v = read_zone_geojson(spark, path, newline_delimited=True)
    direct = spark.createDataFrame(_expected(), VERTEX_SCHEMA)
    a = {(r.lon_bin, r.lat_bin, r.zone): r.area_m2 for r in Z.cell_zone_coverage(v, zones=None).collect()}
    b = {(r.lon_bin, r.lat_bin, r.zone): r.area_m2 for r in Z.cell_zone_coverage(direct, zones=None).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-6 * b[k] for k in b)
