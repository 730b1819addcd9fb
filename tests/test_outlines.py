"""Overlapping areas and cuts at the antimeridian, against hand-split shapes and polygon clipping."""

from __future__ import annotations

import math

import pytest

from marinecarbon.functions.projection import lat_of_y_np, project_py
from marinecarbon.operators import zones as Z
from marinecarbon.sources.geojson import read_zone_geojson
from tests.test_zones import _ring

SCHEMA = "zone string, part_id int, ring_id int, seq int, lon double, lat double"


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _areas(df):
    return {r.zone: r.area_m2 for r in Z.zone_areas(df).collect()}


def test_latitudes_come_back_from_the_projection():
    lats = [-89.9, -60.0, -1e-7, 0.0, 12.345, 45.0, 89.5]
    assert lat_of_y_np([project_py(0, lat)[1] for lat in lats]) == pytest.approx(lats, abs=1e-10)


def test_geojson_across_the_antimeridian_becomes_valid_parts(spark, tmp_path):
    path = tmp_path / "zones.json"
    path.write_text('{"type": "Feature", "properties": {"zone": 77}, "geometry": {"type": "Polygon", "coordinates": '
                    '[[[175, 0], [-175, 0], [-175, 4], [175, 4], [175, 0]]]}}')
    read = lambda **more: read_zone_geojson(spark, str(path), newline_delimited=True, **more)
    assert [r.reason for r in Z.ring_audit(read()).collect()] == ["antimeridian"]
    whole = _areas(spark.createDataFrame(_ring("77", 0, 0, _box(0, 0, 10, 4)), SCHEMA))["77"]
    cut = read(cut_at_antimeridian=True)
    assert _areas(cut)[77] == pytest.approx(whole, rel=1e-12) and all(r.valid for r in Z.ring_audit(cut).collect())
