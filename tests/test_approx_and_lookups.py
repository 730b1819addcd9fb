"""Queries without a SQL statement, checked against brute force in pandas on the sample."""

from __future__ import annotations

import numpy as np

from marinecarbon.operators.catch import FISHING_AREA_NAMES
from marinecarbon.plans import jobs

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def test_approx_quartiles_within_one_percent_of_rank(spark, sf001):
    got = {r.vessel_class: r for r in jobs.boxplot_by_class_approx(spark, sf001).collect()}
    rows = (jobs.emissions_union_frame(spark, sf001).filter("flag <> 'DARK' AND emissions_co2_mt IS NOT NULL")
            .select("vessel_class", "emissions_co2_mt").toPandas())
    assert set(got) == set(rows.vessel_class)
    for cls, grp in rows.groupby("vessel_class"):
        v = np.sort(grp.emissions_co2_mt.to_numpy())
        n = len(v)
        assert got[cls]["min"] == v[0] and got[cls]["max"] == v[-1]
        for col, p in QUARTILES.items():
            value = got[cls][col]
            lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right") - 1
            assert hi >= lo, (cls, col, "not a value of the class")
            target = p * (n - 1)
            # Distance from the exact rank to the nearest rank holding the returned value.
            gap = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n, (cls, col, gap, n)


def test_area_names_match_lookup_row_by_row(spark, sf001):
    got = jobs.catch_area_names(spark, sf001).toPandas()
    raw = jobs.raw(spark, sf001, "capture_quantity").toPandas()
    assert len(got) == len(raw)  # a left join on a unique code keeps every row once
    names = {code: (name, kind) for code, name, kind in FISHING_AREA_NAMES}
    for row in got.itertuples():
        want = names.get(row.area_code, (None, None))
        assert (row.area_name, row.water_area) == want, row


def test_unlisted_area_code_gets_no_name(spark):
    from marinecarbon.operators import catch as C
    # Made-up catch rows: a listed marine area, an inland area and a code that is in no list.
    rows = spark.createDataFrame([(4, "COD", 27, 2020, 1.0, None), (4, "CAR", 5, 2020, 2.0, None),
                                  (4, "XYZ", 99, 2020, 3.0, "E")],
                                 "country_un_code int, species_alpha_3_code string, area_code int, period int, "
                                 "value double, status string")
    got = {r.area_code: (r.area_name, r.water_area) for r in
           C.attach_area_names(rows, C.fishing_area_table(spark)).collect()}
    assert got == {27: ("Atlantic, Northeast", "Marine"), 5: ("Europe - Inland waters", "Inland"), 99: (None, None)}
