"""Join helpers: NULL-safe full outer joins and size-checked broadcasts.

Catch and emission tables are joined on keys that may be NULL (a catch row
without a flag must meet the emission row without a flag), so equality has to
be NULL-safe, and a full outer join has to coalesce the keys of both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is shipped to every executor instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000

_RIGHT = "__r_"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_bound: int | None = None
                      ) -> DataFrame:
    """Ask for a broadcast of ``df`` only when it provably holds at most ``max_rows`` rows.

    ``known_bound`` is a row bound that follows from how the frame is built
    (e.g. one row per cell of the globe and zone). Without one, the planner
    chooses by the measured size in bytes.
    """
    return F.broadcast(df) if known_bound is not None and known_bound <= max_rows else df


def _rename_right(right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return right.select(
        *[F.col(k).alias(_RIGHT + k) for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str]):
    ns = set(null_safe)
    cond = None
    for k in keys:
        lc, rc = left[k], right[_RIGHT + k]
        c = lc.eqNullSafe(rc) if k in ns else lc == rc
        cond = c if cond is None else cond & c
    return cond


def full_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """Full outer join on ``keys`` with coalesced key columns.

    Keys in ``null_safe`` match NULL to NULL. Non-key columns of both sides are
    kept and must not clash. Output: keys, then left columns, then right columns.
    """
    r = _rename_right(right, keys)
    j = left.join(r, _condition(left, r, keys, null_safe), "full_outer")
    # After the join every column name is unique (right keys are renamed), so
    # columns are picked by name: a reference bound to one input frame can be
    # ambiguous when both inputs were read back from stored copies.
    return j.select(
        *[F.coalesce(F.col(k), F.col(_RIGHT + k)).alias(k) for k in keys],
        *[F.col(c) for c in left.columns if c not in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            null_safe: Sequence[str] = ()) -> DataFrame:
    """Inner/left/semi/anti join on ``keys`` (NULL-safe where asked), keys kept once from the left."""
    r = _rename_right(right, keys)
    j = left.join(r, _condition(left, r, keys, null_safe), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return j
    return j.select(*[F.col(c) for c in left.columns], *[F.col(c) for c in right.columns if c not in keys])
