"""Allocation rules on planted cases: NULL flags on both sides, pools without catch, zero totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import allocate as A
from marinecarbon.operators import audit as AU
from marinecarbon.schema import EMISSION_COLS

CATCH_SCHEMA = "zone int, year int, flag string, species_identifier bigint, catch_tons double"
ZFY_SCHEMA = "zone int, flag string, year int, " + ", ".join(f"{c} double" for c in EMISSION_COLS)


def _zfy_row(zone, flag, year, co2):
    # CH4 is one tenth and N2O one hundredth of CO2; the rest follow CO2.
    vals = [co2, co2 / 10, co2 / 100] + [co2] * 6
    return (zone, flag, year, *vals)


@pytest.fixture(scope="module")
def planted(spark):
    catch = spark.createDataFrame([
        (18, 2020, "AAA", 1, 30.0),
        (18, 2020, "AAA", 2, 10.0),
        (18, 2020, None, 3, 60.0),       # catch without a flag
        (21, 2020, "BBB", 1, 5.0),       # zone-year without a satellite-only pool
        (27, 2020, "CCC", 4, 0.0),       # zero catch total in its zone-year
    ], CATCH_SCHEMA)
    zfy = spark.createDataFrame([
        _zfy_row(18, "DARK", 2020, 100.0),
        _zfy_row(18, "AAA", 2020, 40.0),
        _zfy_row(18, "ZZZ", 2020, 7.0),   # emissions of a flag without catch
        _zfy_row(21, "BBB", 2020, 9.0),
        _zfy_row(31, "DARK", 2021, 50.0),  # pool of a zone-year without catch
        _zfy_row(27, "DARK", 2020, 4.0),
    ], ZFY_SCHEMA)
    return catch, zfy


def _rows(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_pool_shares_and_orphans(planted):
    catch, zfy = planted
    pool = _rows(A.allocate_pool(catch, zfy), ["zone", "year", "flag", "species_identifier"])
    assert pool[(18, 2020, "AAA", 1)]["dist_non_broad_co2_mt"] == pytest.approx(30.0)
    assert pool[(18, 2020, None, 3)]["dist_non_broad_co2_mt"] == pytest.approx(60.0)
    assert pool[(21, 2020, "BBB", 1)]["dist_non_broad_co2_mt"] is None
    assert pool[(27, 2020, "CCC", 4)]["dist_non_broad_co2_mt"] is None   # zero denominator: no share
    orphan = pool[(31, 2021, None, None)]
    assert orphan["dist_non_broad_co2_mt"] == 50.0 and orphan["total_tons_by_species"] is None
    assert orphan["dist_non_broad_n2o_mt"] == pytest.approx(0.5)


def test_pool_n2o_parity_copies_ch4(planted):
    catch, zfy = planted
    pool = _rows(A.allocate_pool(catch, zfy, n2o_parity=True), ["zone", "year", "flag", "species_identifier"])
    assert pool[(31, 2021, None, None)]["dist_non_broad_n2o_mt"] == pytest.approx(5.0)


def test_pool_drop_keeps_only_catch_rows(planted):
    catch, zfy = planted
    pool = A.allocate_pool(catch, zfy, keep_unmatched_pools=False)
    assert pool.count() == catch.count()


def test_own_allocation_null_flag_and_orphans(planted):
    catch, zfy = planted
    own = _rows(A.allocate_own(catch, zfy), ["zone", "year", "flag", "species_identifier"])
    assert own[(18, 2020, "AAA", 1)]["dist_broad_co2_mt"] == pytest.approx(30.0)
    assert own[(18, 2020, "AAA", 2)]["dist_broad_co2_mt"] == pytest.approx(10.0)
    assert own[(18, 2020, None, 3)]["dist_broad_co2_mt"] is None          # NULL flag meets only NULL
    assert own[(18, 2020, "ZZZ", None)]["dist_broad_co2_mt"] == 7.0       # emissions without catch


def test_combined_conserves_zone_totals(spark, planted):
    catch, zfy = planted
    pool, own, combined = A.attribute(catch, zfy)
    rows = _rows(combined, ["zone", "year", "flag", "species_identifier"])
    assert rows[(18, 2020, "ZZZ", 99999999)]["total_co2_mt"] == 7.0
    assert rows[(18, 2020, None, 3)]["total_co2_mt"] == pytest.approx(60.0)
    audit = AU.conservation_audit(zfy, pool, combined)
    status = {(r.check, r.zone, r.pollutant): r.status for r in audit.collect()}
    # zone 27's catch total is zero, so its pool cannot be shared: that loss is reported.
    assert status[("pool", 27, "co2")] == "fail"
    assert status[("zone", 18, "co2")] == "ok" and status[("zone", 31, "ch4")] == "ok"
    with pytest.raises(AU.ConservationError):
        AU.enforce(audit)


def test_empty_before_is_not_a_failure(spark):
    before = spark.createDataFrame([(1, "co2", 0.0)], "zone int, pollutant string, before double")
    after = spark.createDataFrame([(1, "co2", 0.0)], "zone int, pollutant string, after double")
    r = AU.compare_totals("pool", before, after).first()
    assert r.status == "empty" and r.pct_diff is None


def test_combined_totals_equal_zone_totals_on_sample(spark, sf001):
    from marinecarbon.plans import jobs
    comb = jobs.combined_allocation(spark, sf001).groupBy("zone", "year").agg(F.sum("total_co2_mt").alias("a"))
    zfy = jobs.zone_flag_year(spark, sf001).groupBy("zone", "year").agg(F.sum("emissions_co2_mt").alias("b"))
    j = comb.join(zfy, ["zone", "year"], "full_outer").collect()
    assert j and all(r.a == pytest.approx(r.b, rel=1e-9) for r in j)
