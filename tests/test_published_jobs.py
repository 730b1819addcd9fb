"""Jobs that publish tables: what they write, what they check, and when they stop."""

from __future__ import annotations

import logging
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marinecarbon.operators import audit as AU
from marinecarbon.plans import jobs
from marinecarbon.schema import EMISSION_COLS

ZFY_SCHEMA = "zone int, flag string, year int, " + ", ".join(f"{c} double" for c in EMISSION_COLS)
POOL_COLS = ", ".join(f"{c.replace('emissions_', 'dist_non_broad_')} double" for c in EMISSION_COLS)


def _years(path: str) -> set[str]:
    return {d for d in os.listdir(path) if d.startswith("year=")}


def test_primary_attribution_writes_result_and_dashboard_by_year(spark, sf0001):
    out = tempfile.mkdtemp(prefix="mc-primary-")
    got = jobs.attribution_primary(spark, sf0001, out_dir=out)
    assert _years(os.path.join(out, "attribution_primary"))
    assert _years(os.path.join(out, "dashboard_cells"))
    want = jobs.attribution_primary_frame(spark, sf0001)
    # A table read back from files has nullable columns; names and types are kept.
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert got.count() == want.count()
    assert got.agg(F.sum("total_co2_mt")).first()[0] == pytest.approx(want.agg(F.sum("total_co2_mt")).first()[0])


def test_zone_flag_year_writes_both_tables_and_warns(spark, sf0001, caplog):
    out = tempfile.mkdtemp(prefix="mc-zfy-")
    with caplog.at_level(logging.WARNING, logger="marinecarbon.plans.jobs"):
        got = jobs.zone_flag_year(spark, sf0001, out_dir=out)
    assert _years(os.path.join(out, "zone_flag_year")) and _years(os.path.join(out, "dashboard_cells"))
    assert got.count() == jobs.zone_flag_year_frame(spark, sf0001).count()
    # The edge sweep leaves cancelling terms below each ring, so some pieces are not areas.
    assert jobs.warn_non_area_pieces(spark, sf0001) == 0 or "not areas" in caplog.text


def test_emission_union_keeps_every_kept_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="mc-union-")
    union = jobs.emissions_union(spark, sf0001, out_dir=out)
    assert os.path.isdir(os.path.join(out, "emissions_union"))
    assert union.count() == jobs.emissions_union_frame(spark, sf0001).count()


def test_stage_check_fails_on_a_planted_loss(spark):
    zfy = spark.createDataFrame([(18, "DARK", 2020, *[100.0] * 9), (21, "DARK", 2020, *[5.0] * 9)], ZFY_SCHEMA)
    # Zone 18 keeps its pool; zone 21 loses a tenth of it.
    pool = spark.createDataFrame([(18, 100.0, *[100.0] * 9), (21, 4.5, *[4.5] * 9)],
                                 f"zone int, total_tons_by_species double, {POOL_COLS}")
    audit = AU.stage_audit("pool", zfy, "emissions_{p}_mt", pool, "dist_non_broad_{p}_mt")
    status = {(r.zone, r.pollutant): r.status for r in audit.collect()}
    assert {s for (z, _), s in status.items() if z == 18} == {"ok"}
    assert {s for (z, _), s in status.items() if z == 21} == {"fail"}
    with pytest.raises(AU.ConservationError):
        AU.enforce(audit, "raise", "pool allocation")
    assert len(AU.enforce(audit, "warn", "pool allocation")) == 9
