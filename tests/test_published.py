"""Refresh of the published attribution: only changed years are redone, and the table ends as if made anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import allocate, audit
from marinecarbon.plans import jobs
from marinecarbon.plans.published import PublishedAttribution, year_fingerprints

NAMES = ("ais_emissions", "dark_emissions", "capture_quantity", "country_groups", "species_groups", "species_key")


@pytest.fixture(scope="module")
def sources(spark, sf0001):
    return {name: jobs.raw(spark, sf0001, name) for name in NAMES}


def _files(store):
    return {year: sorted(os.listdir(os.path.join(store.path, year))) for year in os.listdir(store.path) if "=" in year}


def _rows(df):
    return sorted(((r.zone, r.year, r.flag, r.species_identifier, round(r.total_co2_mt or 0, 6)) for r in df.collect()), key=str)


def test_only_changed_years_are_redone(spark, sf0001, sources, tmp_path):
    store, shares = PublishedAttribution(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    first = {**sources, "ais_emissions": sources["ais_emissions"].filter("month < '2024-07'"),
             "capture_quantity": sources["capture_quantity"].filter("period <> 2022")}
    store.refresh(first, shares)
    before = _files(store)
    report = store.refresh(sources, shares).collect()
    after = _files(store)
    assert {r.year for r in report} == {2022, 2024}
    assert {y for y in after if after[y] != before.get(y)} == {"year=2022", "year=2024"}
    assert _rows(store.table()) == _rows(jobs.attribution_primary_frame(spark, sf0001))
    assert any(r.catch_before == 0 < r.catch_after for r in report if r.year == 2022)
    assert all(r.co2_before <= r.co2_after * (1 + 1e-9) for r in report)

    assert store.refresh(sources, shares).count() == 0 and _files(store) == after

    # Rows taken back: the year of the last ones goes from the table.
    fewer = {n: df.filter("month < '2024'") if n.endswith("emissions") else df for n, df in sources.items()}
    gone = store.refresh(fewer, shares).collect()
    assert {r.year for r in gone} == {2024} and all(r.co2_after == 0 < r.co2_before for r in gone)
    assert store.table().filter("year = 2024").count() == 0


def test_one_changed_value_redoes_its_year(spark, sf0001, sources, tmp_path):
    store, shares = PublishedAttribution(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    store.refresh(sources, shares)
    # One amount moves to another column of the same row; NULLs must not hide it.
    dark = sources["dark_emissions"]
    one = dark.filter("month like '2019%'").limit(1).withColumn("length_size_class_percentile", F.lit(None).cast("int"))
    changed = {**sources, "dark_emissions": dark.unionByName(one)}
    assert {r.year for r in store.refresh(changed, shares).collect()} == {2019}


def test_a_stopped_refresh_is_finished_by_the_next(spark, sf0001, sources, tmp_path, monkeypatch):
    store, shares = PublishedAttribution(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    early = {**sources, "ais_emissions": sources["ais_emissions"].filter("month < '2023'")}
    store.refresh(early, shares)
    with monkeypatch.context() as m:
        m.setattr(allocate, "enrich_species", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(sources, shares)
    assert {r.year for r in store.refresh(sources, shares).collect()} == {2023, 2024}
    assert _rows(store.table()) == _rows(jobs.attribution_primary_frame(spark, sf0001))


def test_lost_emissions_stop_a_refresh(spark, sf0001, sources, tmp_path, monkeypatch):
    whole = allocate.attribute
    monkeypatch.setattr(allocate, "attribute", lambda *a, **k: (None, None, whole(*a, **k)[2].filter("zone <> 71")))
    with pytest.raises(audit.ConservationError):
        PublishedAttribution(spark, str(tmp_path)).refresh(sources, jobs.coverage(spark, sf0001))
    assert os.listdir(tmp_path) == []


def test_fingerprints_parse_each_date_once(spark, sources):
    parsed = spark.sparkContext.accumulator(0)

    def year(month):
        parsed.add(1)
        return int(month[:4])
    dark = sources["dark_emissions"]
    prints = year_fingerprints([(dark, "month", F.udf(year, "int")("month"))]).collect()
    months = {r.month for r in dark.select("month").distinct().collect()}
    assert parsed.value == len(months) < dark.count()
    assert {r.year for r in prints} == {int(m[:4]) for m in months}


def test_fingerprints_tell_rows_apart_but_not_their_order(spark):
    def prints(*rows):
        df = spark.createDataFrame(rows, "month string, a int, b int").repartition(3)
        found = year_fingerprints([(df, "month", F.year(F.try_to_date("month", "yyyy-MM-dd")))])
        return {r.year: r.fingerprint for r in found.collect()}
    one, two, next_year, odd = ("2020-01-01", 1, None), ("2020-02-01", 2, 2), ("2021-01-01", 1, None), ("2020-13-01", 1, 1)
    whole = prints(one, two, next_year, odd)
    assert set(whole) == {2020, 2021, None} and whole[2020].startswith("2:")
    assert whole == prints(odd, next_year, two, one)
    for other in (("2020-01-01", None, 1), ("2020-03-01", 1, None)):  # a value in another column or month
        changed = prints(other, two, next_year, odd)
        assert changed[2020] != whole[2020] and changed[2021] == whole[2021]
    assert prints(one, one, two)[2020] != whole[2020]


def test_rows_without_a_valid_month_change_no_year(spark, sf0001, sources, tmp_path):
    store, shares = PublishedAttribution(spark, str(tmp_path)), jobs.coverage(spark, sf0001)
    store.refresh(sources, shares)
    ais = sources["ais_emissions"]
    odd = ais.limit(2).withColumn("month", F.lit("2020-13-01")).unionByName(ais.limit(2).withColumn("month", F.lit("2015-12-01")))
    assert store.refresh({**sources, "ais_emissions": ais.unionByName(odd)}, shares).count() == 0
