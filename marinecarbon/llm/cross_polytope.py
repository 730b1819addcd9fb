"""Near-duplicate vectors by cross-polytope hashing.

A table turns each unit vector by fast Hadamard rotations with random signs and takes the largest coordinate,
with its sign, as its hash: the nearest corner of a cross-polytope. Two such hashes name a bucket. Each vector
also enters the buckets of its next-best corners (multiprobe). Pairs that meet in a bucket are verified by
their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.components import connected_components, local_components
from marinecarbon.llm.vectors import matrix, usable

TABLES = 8
SEED = 20240229
ROWS_PER_CELL = 2048  # a larger bucket is cut into cells of about this size, which meet pairwise
ROWS_PER_TASK = 20_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    h = 1
    while h < width:
        y = x.reshape(n, width // (2 * h), 2, h)
        x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(n, width)
        h *= 2
    return x / np.sqrt(width)


def bucket_codes(x: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """(rows, 3 * tables) bucket numbers: per table the own bucket and two probes, one for each hash's runner-up."""
    width = 1 << max(3, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    draw, rows, codes = np.random.default_rng(SEED), np.arange(len(x)), []
    for table in range(tables):
        corners = []
        for _ in range(2):
            y = x
            for _ in range(3):
                y = _hadamard(y * draw.choice((-1.0, 1.0), width))
            size = np.abs(y)
            first = size.argmax(1)
            size[rows, first] = -1
            second = size.argmax(1)
            corners.append([2 * i + (y[rows, i] < 0) for i in (first, second)])
        (a, a2), (b, b2) = corners
        codes += [(table * 2 * width + i) * 2 * width + j for i, j in ((a, b), (a2, b), (a, b2))]
    return np.stack(codes, axis=1).astype(np.int64)


def _links(u: np.ndarray, side: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j of unit rows with cosine >= ``least``; of rows on two sides (0 and 1) only pairs across them."""
    step = 1024
    for i in range(0, len(u), step):
        for j in range(i, len(u), step):
            a, b = np.nonzero(u[i:i + step] @ u[j:j + step].T >= least)
            a, b = a + i, b + j
            keep = (a < b) & ((side[a] < 0) | (side[a] != side[b]))
            yield a[keep], b[keep]


def near_duplicates(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
                    ) -> DataFrame:
    """One row per row of ``vectors``: id_col, n_links (other vectors with cosine >= ``least``), component_id
    (smallest id reachable by links), kept (its id is component_id).

    Vectors that are NULL, zero, or hold a NULL or a non-finite component link with nothing. Equal vectors are
    compared once and count as links of each other; a vector under several ids links each of them, and rows
    repeated with their id count once. A row without an id is left out. An empty table gives an empty result.
    A pair that meets in several buckets is counted in the one of lowest number.
    """
    every = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                            F.col(vector_col).alias("v"))
    whole = every.where(usable(F.col("v")) & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"])
    copies = whole.groupBy("v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).checkpoint()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"])
            x = x / np.abs(x).max(axis=1, initial=1e-300, keepdims=True)
            codes = bucket_codes(x)
            offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["rep"], batch["v"], batch["copies"], pa.ListArray.from_arrays(offsets, codes.ravel())],
                ["rep", "v", "copies", "codes"])

    kind = copies.schema["v"].dataType.simpleString()
    coded = copies.select("rep", "v", "copies").mapInArrow(
        hashed, f"rep bigint, v {kind}, copies bigint, codes array<bigint>").checkpoint()
    named = coded.select("rep", F.explode(F.array_distinct("codes")).alias("code"))
    full = named.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = named.join(full, "code").withColumn("parts", F.ceil(F.col("n") / ROWS_PER_CELL).cast("int"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    met = met.select("rep", "code", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    # In a cell of two parts only pairs across them count: their inner pairs meet in the part's own cell.
    cells = met.select("rep", "code", low.alias("low"), high.alias("high"),
                       F.when(low == high, -1).otherwise((F.col("part") == high).cast("int")).alias("side"))
    tasks = max(1, coded.count() * 3 * TABLES // ROWS_PER_TASK)
    cells = cells.join(coded, "rep").withColumn("task", F.pmod(F.xxhash64("code", "low", "high"), F.lit(tasks)))

    def verify(table: pa.Table) -> pa.Table:
        x = matrix(table["v"])
        x = x / np.abs(x).max(axis=1, keepdims=True)
        u = x / np.sqrt((x ** 2).sum(1, keepdims=True))
        ids, n, side = (table[c].to_numpy() for c in ("rep", "copies", "side"))
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        code, low, high = (table[c].to_numpy() for c in ("code", "low", "high"))
        order = np.lexsort((high, low, code))
        edge = np.flatnonzero((np.diff(code[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)) + 1
        links, first, second = np.zeros(len(ids), np.int64), [], []
        for cell in np.split(order, edge):
            if len(cell) < 2:
                continue
            for a, b in _links(u[cell], side[cell], least):
                a, b = cell[a], cell[b]
                first.append(a)
                second.append(b)
                counted = np.ones(len(a), bool)
                for c in codes.T:  # not here if the pair also meets in a bucket of lower number
                    counted &= ~((c[a] < code[a]) & (codes[b] == c[a][:, None]).any(1))
                np.add.at(links, a[counted], n[b[counted]])
                np.add.at(links, b[counted], n[a[counted]])
        none = [np.zeros(0, np.int64)]
        reps, place = np.unique(ids, return_inverse=True)
        root = local_components(len(reps), place[np.concatenate(first or none)], place[np.concatenate(second or none)])
        linked = np.bincount(place, weights=links, minlength=len(reps)).astype(np.int64)
        keep = (root != np.arange(len(reps))) | (linked > 0)
        return pa.table({"rep": reps[keep], "n": linked[keep], "to": reps[root[keep]]})

    found = cells.groupBy("task").applyInArrow(verify, "rep bigint, n bigint, to bigint").checkpoint()
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    others = found.groupBy("rep").agg(F.sum("n").alias("n"))
    of_rep = (copies.join(others, "rep", "left").join(groups, copies["rep"] == groups["node"], "left")
              .select(F.col("v").alias("rv"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    linked = whole.join(of_rep, whole["v"] == of_rep["rv"]).select(F.col("id").alias("lid"), "n_links", "component_id")
    out = every.select("id").distinct().join(linked, F.col("id") == F.col("lid"), "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))
