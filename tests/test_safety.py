"""Restarts, catch without a zone, and guards of the emission sources, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import allocate, emissions
from marinecarbon.operators.audit import ConservationError
from marinecarbon.plans import attribution, jobs
from marinecarbon.plans.attribution import StageRunner
from marinecarbon.schema import EMISSION_COLS
from marinecarbon.sources.tables import SourceError, read_emission_sources


def test_a_run_stopped_between_table_and_marker_never_lends_its_table(spark, tmp_path, monkeypatch):
    def run(setting, stop=False):
        runner = StageRunner(spark, str(tmp_path))
        mark = runner._mark
        if stop:
            monkeypatch.setattr(runner, "_mark", lambda m, n, f: mark(m, n, f) if not f else 1 / 0)
        return runner.stage("toy", [], lambda: spark.range(setting), params={"setting": setting}).count()

    assert run(1) == 1
    with pytest.raises(ZeroDivisionError):
        run(2, stop=True)
    assert run(1) == 1


def test_catch_without_a_zone_keeps_its_tonnes(spark):
    spec = allocate.PRIMARY
    catch = spark.createDataFrame([(None, 2018, "AAA", 1, 5.0), (21, 2018, "AAA", 1, 3.0)],
                                  f"zone int, year int, flag string, {spec.species} int, {spec.tons} double")
    emitted = spark.createDataFrame([(21, 2018, "AAA"), (21, 2018, "DARK")], "zone int, year int, flag string")
    emitted = emitted.select("*", *[F.lit(2.0).alias(c) for c in EMISSION_COLS])
    both = allocate.combine_allocations(allocate.allocate_own(catch, emitted), allocate.allocate_pool(catch, emitted))
    got = {r.zone: (r.total_tons_by_species, r.total_co2_mt) for r in both.collect()}
    assert got == {None: (5.0, 0.0), 21: (3.0, 4.0)}


def test_a_pollutant_of_one_source_alone_is_an_error(spark, sf0001, tmp_path):
    ais, dark = (os.path.join(sf0001, f"{n}_emissions.parquet") for n in ("ais", "dark"))
    more = str(tmp_path / "more.parquet")
    spark.read.parquet(ais).withColumn("emissions_soot_mt", F.lit(1.0)).write.parquet(more)
    read_emission_sources(spark, {"ais": ais, "dark": dark})
    with pytest.raises(SourceError):
        read_emission_sources(spark, {"ais": more, "dark": dark})


def _folder(sample: str, tmp_path, **changed) -> str:
    """A data folder with the sample's tables, some of them replaced."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sample):
        if name[:-8] not in changed:
            os.symlink(os.path.join(sample, name), folder / name)
    for name, df in changed.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", ["emissions_union", "attribution_primary", "attribution_full_run"])
def test_a_lost_row_stops_the_job(spark, sf0001, tmp_path, monkeypatch, job):
    whole = emissions.union_emissions
    lost = F.monotonically_increasing_id() != 0
    monkeypatch.setattr(emissions, "union_emissions", lambda ais, dark, *a, **k: whole(ais.filter(lost), dark, *a, **k))
    args = {"root": str(tmp_path / "run")} if job == "attribution_full_run" else {}
    with pytest.raises(ConservationError, match="inputs kept"):
        getattr(attribution if args else jobs, job)(spark, sf0001, **args)


def test_whole_jobs_count_rows_without_another_scan(spark, sf0001, monkeypatch):
    def fail(*_):
        raise AssertionError("the sources were counted again")

    monkeypatch.setattr(jobs, "check_union_rows", fail)
    monkeypatch.setattr(jobs, "check_rollup_rows", fail)
    assert jobs.emissions_union(spark, sf0001).count() > 0
    assert jobs.attribution_primary(spark, sf0001).count() > 0


def test_the_staged_run_compares_the_files_own_pollutants(spark, sf0001, tmp_path):
    more = spark.read.parquet(os.path.join(sf0001, "ais_emissions.parquet")).withColumn("emissions_soot_mt", F.lit(1.0))
    with pytest.raises(SourceError):
        attribution.attribution_full_run(spark, _folder(sf0001, tmp_path, ais_emissions=more), str(tmp_path / "run"))


def test_the_balance_has_no_row_for_a_year_of_catch_alone(spark, sf0001, tmp_path):
    catch = spark.read.parquet(os.path.join(sf0001, "capture_quantity.parquet"))
    later = catch.unionByName(catch.filter("period = 2020").withColumn("period", F.lit(2031)))
    balance = jobs.emissions_balance(spark, _folder(sf0001, tmp_path, capture_quantity=later))
    assert {r.year for r in balance.select("year").distinct().collect()} == set(range(2015, 2025))
    assert balance.filter("status <> 'ok'").count() == 0
