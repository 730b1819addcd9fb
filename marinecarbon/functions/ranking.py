"""Positions of rows in a sort order, computed without holding a group in one task.

A window with ``orderBy`` and no (or a hot) ``partitionBy`` sends every row of
the group to one task. Here the rows are range-partitioned and sorted instead,
so a group is spread over many tasks; a row's position is its index inside its
sorted partition plus the number of rows of its group in earlier partitions.
The per-partition counts form a small table (groups x partitions) that is
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_positions(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``_pos`` (0-based position in ``order`` within ``group``) and ``_n`` (rows of the group).

    ``order`` must start with the ``group`` columns (the sort that places a
    group's rows next to each other). The offsets table has one row per group
    and partition and is broadcast, so ``group`` must have a bounded number of
    values (a class list, not a row key). The sorted frame is checkpointed to the
    session's checkpoint folder: it is read twice, and a recomputation could
    cut it into partitions differently (e.g. under adaptive coalescing), which
    would shift the positions.
    """
    s = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id = partition id << 33 | index in the partition.
    s = s.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)).drop("_mid")
    s = s.checkpoint(eager=True)
    keys = list(group)
    counts = s.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_rows"), F.min("_idx").alias("_first"))
    # One row per (group, partition): a window over it is small even when it has no partition key.
    earlier = Window.partitionBy(*keys).orderBy("_pid")
    whole = Window.partitionBy(*keys)
    off = counts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col("_pid").alias("_g_pid"), "_first",
                        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_offset"),
                        F.sum("_rows").over(whole).alias("_n"))
    # A NULL group value is a group of its own, so the group keys match NULL-safely.
    cond = s["_pid"] == off["_g_pid"]
    for k in keys:
        cond = cond & s[k].eqNullSafe(off[f"_g_{k}"])
    j = s.join(F.broadcast(off), cond)
    return j.select(*df.columns, (F.col("_offset") + F.col("_idx") - F.col("_first")).alias("_pos"), "_n")


def row_number_by(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based row number in the total order ``order`` (a distributed global row_number)."""
    p = sorted_positions(df, order)
    return p.select(*df.columns, (F.col("_pos") + 1).cast("bigint").alias(name))
