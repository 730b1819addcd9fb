"""Attribution under other assumptions: totals are kept, and small made-up cases give the amounts worked out by hand."""

from __future__ import annotations

import os

import pytest

from marinecarbon.operators import reports as R
from marinecarbon.operators import audit as AU
from marinecarbon.plans import jobs
from marinecarbon.schema import EMISSION_COLS

ZFY_SCHEMA = "zone int, flag string, year int, " + ", ".join(f"{c} double" for c in EMISSION_COLS)


def _zfy(spark, *rows):
    return spark.createDataFrame([(z, f, y, *[co2] * 9) for z, f, y, co2 in rows], ZFY_SCHEMA)


def _by_zone_year(df, column):
    """Sums per zone and year; catch without emissions adds zone-years of sum 0, which are left out."""
    return {(r.zone, r.year): r.total for r in
            df.groupBy("zone", "year").agg({column: "sum"}).toDF("zone", "year", "total").where("total <> 0").collect()}


def test_reports_scan_each_emission_source_at_most_once(spark, sf0001, tmp_path):
    jobs.attribution_primary(spark, sf0001, str(tmp_path))
    for report in (jobs.yearly_trend, jobs.source_totals, jobs.conservation_audit):
        # Zone totals are stored before the report's own plan, which then reads no emission file.
        assert not [f for f in report(spark, sf0001).inputFiles() if "emissions" in f]
    published = jobs.yearly_trend(spark, sf0001, published=str(tmp_path))
    assert all("attribution_primary" in f for f in published.inputFiles())
    want = {r.year: r.total_co2_emissions_mt for r in jobs.yearly_trend(spark, sf0001).collect()}
    assert {r.year: r.total_co2_emissions_mt for r in published.collect()} == pytest.approx(want)


ATTRIBUTION = ("zone int, year int, flag string, scientific_name string, isscaap_group string, isscaap int, "
               "total_co2_mt double, total_tons_by_species double")


def test_source_comparison_uses_rows_of_both_sources(spark):
    primary = spark.createDataFrame([(77, 2018, "AAA", "Salmo made", "Salmons", 23, 6.0, 3.0),
                                     (77, 2018, None, "Salmo made", "Salmons", 23, 2.0, 1.0),
                                     (77, 2019, "AAA", "Salmo made", "Salmons", 23, 100.0, 1.0)], ATTRIBUTION)
    alt = spark.createDataFrame([(77, 2018, "AAA", "Salmo made", 5.0, 10.0), (77, 2018, None, "Salmo made", 1.0, 2.0),
                                 (21, 2019, "AAA", "Salmo made", 9.0, 9.0)],
                                "zone int, year int, flag string, species string, total_co2_mt double, "
                                "total_tons_by_species double")
    comparison = R.source_comparison(primary, alt)
    assert [tuple(r) for r in comparison.collect()] == [("Salmons", 23, 8.0, 4.0, 6.0, 12.0, 2.0, 0.5)]
    assert sorted(tuple(r) for r in R.source_comparison_long(comparison).collect()) == [
        ("Salmons", 23, "alt", 0.5), ("Salmons", 23, "primary", 2.0)]
    spot = R.spotlight(primary, 77, "Salmons").collect()
    assert sorted(tuple(r) for r in spot) == [(2018, 8.0, 4.0), (2019, 100.0, 1.0)]


def test_yearly_trend_gives_the_published_changes(spark):
    # Yearly CO2 and catch as published, with their ratio and percent changes.
    published = [(2016, 146238920, 79586274, 1.84, None, None), (2017, 130148861, 82775510, 1.57, -11, 4),
                 (2018, 139017519, 85508559, 1.63, 7, 3), (2019, 145326671, 81492928, 1.78, 5, -5),
                 (2020, 146114275, 79632775, 1.83, 1, -2), (2021, 158836613, 81612999, 1.95, 9, 2),
                 (2022, 199511890, 81075117, 2.46, 26, -1), (2023, 223914218, 0, None, 12, -100)]
    rows = spark.createDataFrame([(y, float(co2), float(tons)) for y, co2, tons, *_ in published],
                                 "year int, total_co2_mt double, total_tons_by_species double")
    assert sorted(tuple(r) for r in R.yearly_trend(rows).collect()) == published


def test_flags_with_catch_that_never_emit(spark):
    catch = spark.createDataFrame([("AAA", 1.0), ("BBB", 2.0), ("BBB", 3.0), (None, 4.0)],
                                  "flag string, catch_tons double")
    zfy = _zfy(spark, (18, "AAA", 2020, 1.0))
    assert [tuple(r) for r in AU.flags_without_emissions(catch, zfy).collect()] == [("BBB", 5.0)]
