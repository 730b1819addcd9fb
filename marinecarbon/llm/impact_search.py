"""Exact top-k inner products over an impact-ordered index, a score at a time.

Rows are held in blocks. A block's index has a posting for every component that isn't 0, and keeps them in
segments: by quantised impact (the power of two above their size) first, by component next. Segments are
processed from the highest impact down. What is still open of a row can add at most
``|query| * |row's open components|``; a row whose best possible score lies below the k-th best sure score is out.
A query stops when scoring the rows that are still possible from their whole vectors reads less than its open
postings; their exact scores decide. A query that no bound can stop runs through all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.llm.vectors import matrix, usable

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
TOGETHER = 32  # queries that walk the segments side by side
RESULT = "query_id bigint, vec_id bigint, score bigint"


class ImpactIndex:
    """The posting segments of one block of rows. ``touched`` counts the postings and components read by searches."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows, self.touched = ids, rows, 0
        impact = np.frexp(np.abs(rows))[1]
        impact[rows == 0] = 0
        self.postings = int(np.count_nonzero(rows))
        self.levels: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], int, np.ndarray]] = []
        for level in np.unique(impact[impact > 0])[::-1]:
            of_component, members = np.nonzero((impact == level).T)
            cuts = np.flatnonzero(np.diff(of_component)) + 1
            segments = [(int(c[0]), m, rows[m, c[0]][:, None])
                        for c, m in zip(np.split(of_component, cuts), np.split(members, cuts), strict=True)]
            left = np.sqrt((np.where(impact < level, rows, 0.0) ** 2).sum(1)) * (1 + 1e-9)
            self.levels.append((segments, len(members), left))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its k best rows as (query id, row ids, scores), ties to the smaller id."""
        for at in range(0, len(queries), TOGETHER):
            yield from self._together(query_ids[at:at + TOGETHER], queries[at:at + TOGETHER], k)

    def _together(self, query_ids: np.ndarray, queries: np.ndarray, k: int
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        sure, left_over = np.zeros((len(self.rows), len(queries))), self.postings
        length = np.sqrt((queries ** 2).sum(1))
        own = self.ids[:, None] == query_ids[None, :]
        for segments, size, left in self.levels or [([], 0, np.zeros(len(self.rows)))]:
            for component, members, values in segments:
                sure[members] += values * queries[:, component]
            self.touched += size * len(queries)
            left_over -= size
            possible = self._possible(sure, left[:, None] * length, own, k)
            done = (possible.sum(0) * self.rows.shape[1] <= left_over) | (left_over == 0)
            for i in np.flatnonzero(done):
                found = np.flatnonzero(possible[:, i])
                self.touched += len(found) * self.rows.shape[1]
                score = self.rows[found].astype(np.int64) @ queries[i].astype(np.int64)
                best = np.lexsort((self.ids[found], -score))[:k]
                yield query_ids[i], self.ids[found][best], score[best]
            if done.all():
                return
            if done.any():
                sure, own, length = sure[:, ~done], own[:, ~done], length[~done]
                query_ids, queries = query_ids[~done], queries[~done]

    @staticmethod
    def _possible(sure: np.ndarray, slack: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Which rows may still be among the k best of each query."""
        if len(sure) <= k:
            return ~own
        low = np.where(own, -np.inf, sure - slack).T.copy()
        floor = np.partition(low, len(sure) - k, axis=1)[:, len(sure) - k]
        return (sure + slack >= floor) & ~own


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query row's ``k`` rows of highest inner product: query_id, rank (from 1), vec_id, score.

    Components count as ``floor(scale * x)``. Every usable row but those with the query's own id is a candidate.
    Equal scores rank by the smaller id. Vectors that are NULL or hold a NULL or a non-finite component take no
    part, nor do rows without an id; a shorter vector counts as filled up with zeros. Repeated rows are candidates
    of their own. An empty table, or one without queries, gives an empty result. Both sides are cut into blocks
    of bounded size, and each pair of a row block and a query block is one group.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"), whole.alias("v"), is_query.alias("is_query")))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // ROWS_PER_BLOCK) or 1, -(-asked // QUERIES_PER_BLOCK) or 1
    here = F.pmod(F.xxhash64("id", F.lit("row")), F.lit(blocks)).cast("int")
    ask = F.pmod(F.xxhash64("id", F.lit("query")), F.lit(query_blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select("id", "v", here.alias("b"), every(query_blocks).alias("q"))
    queries = rows.where("is_query").select("id", "v", ask.alias("q"), every(blocks).alias("b"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            x = matrix(left["v"])
            y = matrix(right["v"], x.shape[1])
            x = np.pad(x, ((0, 0), (0, y.shape[1] - x.shape[1])))
            found = list(ImpactIndex(left["id"].to_numpy(), x).search(right["id"].to_numpy(), y, k))
        join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
        return pa.table({"query_id": join([np.full(len(i), q) for q, i, _ in found]),
                         "vec_id": join([i for _, i, _ in found]), "score": join([s for _, _, s in found])})

    near = held.groupBy("b", "q").cogroup(queries.groupBy("b", "q")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
