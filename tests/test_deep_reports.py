"""Reports on vessels, grounds and assumptions over rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marinecarbon.operators import explore, grid, reports


def test_grounds_join_along_chains_and_across_the_antimeridian(spark):
    dark = [(0, 0), (1, 1), (2, 1), (3, 0), (5, 0), (179, 5), (-180, 6), (-179, 6), (179, -3)]
    rows = [(2020, x, y, "DARK", 2.0) for x, y in dark] + [(2021, 0, 0, "DARK", 1.0)]
    rows += [(2020, 0, 0, "AAA", 1.0), (2020, 4, 0, "DARK", 1.0), (2020, 4, 0, "AAA", 1.0), (2020, 9, 9, "AAA", 1.0)]
    pixels = spark.createDataFrame(rows, "year int, lon_bin int, lat_bin int, flag string, emissions_co2_mt double")
    got = {tuple(r) for r in grid.dark_grounds(pixels).collect()}
    assert got == {(2020, 0, 0, 4, 8.0, 1.0), (2020, 5, 0, 1, 2.0, 0.0), (2020, 179, 5, 3, 6.0, 0.0),
                   (2020, 179, -3, 1, 2.0, 0.0), (2021, 0, 0, 1, 1.0, 0.0)}


def test_exact_quartiles_of_any_size_and_ties(spark):
    draw = np.random.default_rng(8)
    groups = {f"n{n}": draw.normal(size=n) for n in [*range(1, 12), 25000]}
    groups["half"] = np.concatenate([np.full(3000, 7.0), draw.normal(7, 1, 2900)])
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("n1", None), (None, 1.0)]
    got = {r.k: r for r in explore.exact_quartiles(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert set(got) == {*groups, None}
    for k, values in groups.items():
        want = [values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]
        assert [got[k][c] for c in ("min", "_q0", "_q1", "_q2", "max")] == pytest.approx(want, rel=1e-12)


def test_flags_are_ranked_under_each_assumption(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "year int, flag string, co2 double")
    got = {r.flag: tuple(r)[2:] for r in reports.assumption_range(
        table((2018, "A", 1.0), (2018, None, 2.0)),
        {"x": table((2018, "A", 5.0), (2018, "B", 5.0), (2018, "UNK", 9.0)), "y": table((2018, "B", 3.0))}).collect()}
    assert got == {"A": (1.0, 5.0, 0.0, 0.0, 5.0, 1, 2), "B": (0.0, 5.0, 3.0, 3.0, 5.0, 1, 1),
                   "UNK": (0.0, 9.0, 0.0, 0.0, 9.0, None, None), None: (2.0, 0.0, 0.0, 0.0, 0.0, None, None)}
