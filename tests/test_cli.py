"""Command line: one job written as a table, and unknown job names refused."""

from __future__ import annotations

import os
import tempfile

import pytest

from marinecarbon import cli


def test_unknown_job_is_refused(spark, sf0001):
    assert "attribution_primary" in cli.job_names() and "raw" not in cli.job_names()
    with pytest.raises(SystemExit):
        cli.main(["job", "no_such_job", sf0001, tempfile.mkdtemp(prefix="mc-cli-")], spark=spark)


def test_run_writes_every_stage_and_reuses_them(spark, sf0001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="mc-cli-run-"), "run")
    assert cli.main(["run", sf0001, out], spark=spark) == 0
    first = capsys.readouterr().out
    assert "attribution_primary" in first and "attribution_alt" in first
    for table in ("emissions_union", "zone_flag_year", "dashboard_cells", "attribution_primary", "attribution_alt"):
        assert os.path.isdir(os.path.join(out, table)), table
    assert cli.main(["run", sf0001, out], spark=spark) == 0
    assert capsys.readouterr().out.strip() == "stages recomputed: none"
