"""Connected components of a link table, and of the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links (a, b): the smallest node reachable from each node."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star method: every node hands its neighbours to its smallest neighbour."""
    if large:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = near.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("lu"), F.least("u", "m").alias("m"))
    met = near.join(low, near["u"] == low["lu"])
    if large:
        out = met.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.explode(F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("e")
                         ).select("e.a", "e.b")
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node named by ``edges`` (a, b: bigint); component is the smallest node reachable.

    Alternating large-star and small-star steps, so the number of steps grows with the logarithm of a
    component's diameter, not with its size. Each step is checkpointed to the session's shared folder. No
    component is ever gathered in one place; an empty table gives an empty result.
    """
    e = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if now == before:
            break
        before = now
        if now[0] == 0:
            break
        e = _stars(_stars(e, large=True), large=False).checkpoint()
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
