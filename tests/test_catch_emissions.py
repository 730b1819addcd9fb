"""Catch cleaning, the emission union, grid assignment and distribution summaries on hand-made rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import catch as C
from marinecarbon.operators import emissions as E
from marinecarbon.operators import explore as X
from marinecarbon.operators import grid as G
from marinecarbon.schema import AIS_EMISSIONS, DARK_EMISSIONS, SPECIES_GROUPS


def test_target_species_filter(spark):
    rows = [("AAA", None, 1, "a", None, "Cods, hakes", "PISCES"),
            ("BBB", None, 2, "b", None, "  FRESHWATER fishes ", "PISCES"),
            ("CCC", None, 3, "c", None, "Corals", "INVERTEBRATA AQUATICA"),
            ("DDD", None, 4, "d", None, None, "PISCES"),
            ("EEE", None, 5, "e", None, "Whales", "MAMMALIA"),
            ("FFF", None, 6, "f", None, "River eels", "PISCES")]
    kept = C.target_species(spark.createDataFrame(rows, SPECIES_GROUPS)).collect()
    assert [r.x3a_code for r in kept] == ["AAA"]


def test_prepare_catch_sums_fills_and_drops(spark):
    capture = spark.createDataFrame([
        (1, "AAA", 18, 2020, 2.0, None), (1, "AAA", 18, 2020, 2.0, None),   # repeated rows both count
        (1, "ZZZ", 18, 2020, 1.0, None),                                   # species not in the list
        (2, "AAA", 18, 2020, None, None),                                  # all-NULL group sums to 0: dropped
        (1, "AAA", 5, 2020, 9.0, None),                                    # inland area
        (1, "AAA", 18, 2015, 9.0, None),                                   # before the year floor
        (99, "AAA", 21, 2021, 3.0, None),                                  # country without a code
    ], "country_un_code int, species_alpha_3_code string, area_code int, period int, value double, status string")
    countries = spark.createDataFrame([(1, "AAX", "A", "X", None), (2, "BBX", "B", "X", None)],
                                      "un_code int, iso3_code string, name_en string, continent_group_en string, "
                                      "official_name_en string")
    species = spark.createDataFrame([("AAA", None, 10, "a", None, "Cods", "PISCES")], SPECIES_GROUPS)
    got = {(r.zone, r.year, r.flag, r.species_identifier): r.catch_tons
           for r in C.prepare_catch(capture, countries, species).collect()}
    assert got == {(18, 2020, "AAX", 10): 4.0, (18, 2020, "AAX", 1000000): 1.0, (21, 2021, None, 10): 3.0}


def test_zone_from_path(spark):
    df = spark.createDataFrame([("raw/area 27 catch v2.csv",), ("no zone here.csv",), ("area x then area 5",)],
                               "source_file string")
    assert [r.z for r in df.select(C.zone_from_path().alias("z")).collect()] == [27, None, None]


def _ais(spark, rows):
    return spark.createDataFrame([(m, f, c, x, y, 0, "fishing", 1.0, 2.0, co2, *([1.0] * 8))
                                  for m, f, c, x, y, co2 in rows], AIS_EMISSIONS)


def _dark(spark, rows):
    return spark.createDataFrame([(m, x, y, 0, co2, *([1.0] * 8)) for m, x, y, co2 in rows], DARK_EMISSIONS)


def test_union_and_pixel_rollup(spark):
    ais = _ais(spark, [("2020-03-01", None, "trawlers", 1, 1, 1.0), ("2020-03-01", None, "trawlers", 1, 1, 1.0),
                       ("2020-04-01", "AAA", "cargo", 1, 1, 5.0), ("2014-01-01", "AAA", "seiners", 1, 1, 3.0),
                       ("2021-01-01", "AAA", "seiners", 2, 1, None)])
    dark = _dark(spark, [("2020-05-01", 1, 1, 2.0)])
    u = E.union_emissions(ais, dark)
    assert u.count() == 5
    assert {r.flag for r in u.collect()} == {"UNK", "AAA", "DARK"}
    p = {(r.lon_bin, r.lat_bin, r.year, r.flag): r.emissions_co2_mt for r in E.pixel_year_flag(u).collect()}
    assert p == {(1, 1, 2020, "UNK"): 2.0, (1, 1, 2020, "DARK"): 2.0, (2, 1, 2021, "AAA"): 0.0}


def test_union_audit_agrees(spark):
    ais = _ais(spark, [("2020-03-01", None, "trawlers", 1, 1, 1.0), ("2020-04-01", "AAA", "cargo", 1, 1, 5.0)])
    dark = _dark(spark, [("2020-05-01", 1, 1, None)])
    rows = E.union_totals_audit(ais, dark).collect()
    assert len(rows) == 18 and all(r.ok for r in rows)


def test_closed_grid_fan_out(spark):
    pix = spark.createDataFrame([(0, 0, 2020, "A", *([1.0] * 9)), (2, 2, 2020, "A", *([1.0] * 9)),
                                 (1, 1, 2020, "A", *([1.0] * 9)), (0, 1, 2020, "A", *([1.0] * 9))],
                                "lon_bin int, lat_bin int, year int, flag string, " +
                                ", ".join(f"emissions_{p}_mt double" for p in
                                          ("co2", "ch4", "n2o", "nox", "sox", "co", "vocs", "pm2_5", "pm10")))
    fan = G.grid_assign_closed(pix).groupBy("lon_bin", "lat_bin").count().collect()
    counts = {(r.lon_bin, r.lat_bin): r["count"] for r in fan}
    # Grid cells start at the minimum bin: (0, 0) touches one cell, (0, 1) two, inner points four.
    assert counts == {(0, 0): 1, (0, 1): 2, (1, 1): 4, (2, 2): 4}
    half_open = G.grid_assign(pix).collect()
    assert sorted(r.grid_id for r in half_open) == [1, 4, 5, 9]


def test_exact_quartiles_under_skew(spark):
    rng = np.random.default_rng(7)
    hot = rng.gamma(2.0, 3.0, 5000)        # one class holds most rows
    cold = rng.normal(10, 1, 37)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("one", 4.0), ("hot", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r for r in X.exact_quartiles(df, "k", "v").collect()}
    for k, vals in (("hot", hot), ("cold", cold), ("one", np.array([4.0]))):
        q = np.quantile(vals, [0.25, 0.5, 0.75])  # linear interpolation at (n - 1) p
        assert got[k]["min"] == pytest.approx(vals.min())
        assert [got[k]["_q0"], got[k]["_q1"], got[k]["_q2"]] == pytest.approx(list(q), rel=1e-12)
        assert got[k]["max"] == pytest.approx(vals.max())


def test_class_totals_levels(spark):
    union = E.union_emissions(_ais(spark, [("2020-03-01", "A", "trawlers", 1, 1, 1.0),
                                           ("2021-03-01", "B", "seiners", 1, 1, 2.0)]),
                              _dark(spark, [("2020-05-01", 1, 1, 7.0)]))
    levels = {r.level: 0 for r in X.class_year_totals(union).collect()}
    assert set(levels) == {"year_flag_class", "year_class", "class", "flag", "year", "all"}
    total = X.class_year_totals(union).filter(F.col("level") == "all").first().co2
    assert total == 3.0
