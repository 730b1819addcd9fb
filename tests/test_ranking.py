"""Distributed positions in a sort order against a brute-force ranking in Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marinecarbon.functions.ranking import row_number_by, sorted_positions


def _rows(seed: int = 3):
    rng = np.random.default_rng(seed)
    # A hot key with most rows, NULL keys, repeated values (ties broken by the other columns).
    keys = ["hot"] * 3000 + ["cold"] * 40 + [None] * 25 + ["one"]
    return [(k, int(rng.integers(0, 50)), f"s{i:05d}") for i, k in enumerate(keys)]


def test_row_number_matches_sorted_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, n int, s string").repartition(9)
    got = {(r.k, r.s): r.rank for r in row_number_by(df, [F.desc("n"), F.asc_nulls_last("k"), "s"]).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or "", r[2]))
    assert got == {(k, s): i + 1 for i, (k, _, s) in enumerate(want)}


def test_positions_within_groups(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, n int, s string").repartition(6)
    got = {(r.k, r.s): (r._pos, r._n) for r in sorted_positions(df, ["k", "n", "s"], ["k"]).collect()}
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, (_, _, s) in enumerate(group):
            assert got[(key, s)] == (i, len(group))


def test_positions_hold_under_other_partitionings(spark):
    from marinecarbon.operators import explore as X
    settings = {"spark.sql.shuffle.partitions": "37", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = _rows(9)
        df = spark.createDataFrame(rows, "k string, n int, s string").repartition(11)
        got = {(r.k, r.s): r.rank for r in row_number_by(df, [F.desc("n"), F.asc_nulls_last("k"), "s"]).collect()}
        want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or "", r[2]))
        assert got == {(k, s): i + 1 for i, (k, _, s) in enumerate(want)}
        vals = spark.createDataFrame([(r[0] or "none", float(r[1])) for r in rows], "k string, v double")
        q = {r.k: r for r in X.exact_quartiles(vals, "k", "v").collect()}
        for key in {r[0] or "none" for r in rows}:
            v = np.array([float(r[1]) for r in rows if (r[0] or "none") == key])
            want_q = list(np.quantile(v, [0.25, 0.5, 0.75]))
            assert [q[key]["_q0"], q[key]["_q1"], q[key]["_q2"]] == pytest.approx(want_q, rel=1e-12)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
