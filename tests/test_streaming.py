"""The streamed pixel rollup, stopped and started again, against the same rollup over whole tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import emissions
from marinecarbon.plans import jobs
from marinecarbon.streaming import pixels


def _rows(df) -> dict:
    return {(r.lon_bin, r.lat_bin, r.year, r.flag): r.emissions_co2_mt for r in df.collect()}


def test_snapshots_bound_what_the_current_table_reads(spark, sf0001, tmp_path):
    log, ais, dark = (str(tmp_path / name) for name in ("log", "ais", "dark"))
    sources = jobs.emissions_sources(spark, sf0001)
    for wave in (F.col("month") >= "2020-01", F.col("month") < "2020-01"):
        for path, rows in zip((ais, dark), sources, strict=True):
            rows.where(wave).repartition(2).write.mode("append").parquet(path)
        pixels.start_pixel_rollup(spark, ais, dark, str(tmp_path / "state"), log, snapshot_every=3).awaitTermination()
    whole = _rows(jobs.pixel_year_flag(spark, sf0001))
    current = pixels.current_rollup(spark, log)
    assert _rows(current) == pytest.approx(whole)

    batches = {r.batch_id for r in spark.read.parquet(log).select("batch_id").distinct().collect()}
    last = max(b for b in batches if (b + 1) % 3 == 0)
    assert len(batches) > 3 and any(f"upto-{last}" in file for file in current.inputFiles())
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*batch_id#\d+ > {last}\)", plan)

    (tmp_path / "log-snapshots" / f"upto-{max(batches) + 5}").mkdir()  # an interrupted snapshot isn't listed
    assert _rows(pixels.current_rollup(spark, log)) == pytest.approx(whole)
    pixels.write_snapshot(spark, log, max(batches))
    pixels.write_snapshot(spark, log, max(batches))
    assert _rows(pixels.current_rollup(spark, log)) == pytest.approx(whole)


def test_the_stream_keeps_no_totals_of_its_own(spark, sf0001, tmp_path):
    log, ais, dark = (str(tmp_path / name) for name in ("log", "ais", "dark"))
    for path, rows in zip((ais, dark), jobs.emissions_sources(spark, sf0001), strict=True):
        rows.coalesce(1).write.parquet(path)
    pixels.start_pixel_rollup(spark, ais, dark, str(tmp_path / "kept"), log).awaitTermination()
    assert (tmp_path / "kept" / "offsets").exists() and not (tmp_path / "kept" / "state").exists()
    assert _rows(pixels.current_rollup(spark, log)) == pytest.approx(_rows(jobs.pixel_year_flag(spark, sf0001)))


def test_a_batch_that_runs_again_counts_once(spark, sf0001, tmp_path):
    log, (ais, dark) = str(tmp_path / "log"), jobs.emissions_sources(spark, sf0001)
    gaps = ais.limit(50).withColumns({"flag": F.lit(None).cast("string"), "emissions_co2_mt": F.lit(None).cast("double")})
    first = emissions.union_emissions(ais.unionByName(gaps), dark)
    second = emissions.union_emissions(ais.filter("month < '2019'"), dark.limit(0))  # rows that came before
    write = pixels._write_changes(log, 2)
    for rows, batch in ((first, 0), (second, 1), (second, 1), (first.limit(0), 2)):
        write(rows, batch)
    both = _rows(emissions.pixel_year_flag(first.unionByName(second)))
    assert 0.0 in both.values() and _rows(pixels.current_rollup(spark, log)) == pytest.approx(both)
