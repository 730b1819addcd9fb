"""Packed rows of token ids by best-fit decreasing, ready to be read as a matrix.

Pieces are placed from the longest to the shortest, each into the open row whose free space fits it most
closely. A segment tree over the free spaces finds that row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.byte_tokens import documents_as_pieces

BYTES_PER_GROUP = 32 << 20
ROW = "row_id bigint, ids binary, n_ids int, position_ids binary, doc_ids array<bigint>, pieces array<int>, cu_seqlens array<int>"


class FreeSpace:
    """Open rows by free space. Node i of the tree counts the rows below it; its children are 2i and 2i + 1."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, space: int, by: int) -> None:
        node = self.size + space
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def closest(self, length: int) -> tuple[int, int] | None:
        """Takes out a row of the smallest free space >= ``length``: (row, its space), or None."""
        node = self.size + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.size
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset in it) of each piece; lengths run from 1 to ``capacity``."""
    tree, row, offset, rows = FreeSpace(capacity), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[piece])
        found = tree.closest(n) if n < capacity else None
        if found is None:
            found, rows = (rows, capacity), rows + 1
        row[piece], offset[piece] = found[0], capacity - found[1]
        if found[1] > n:
            tree.add(found[1] - n, found[0])
    return row, offset


def packed_rows(docs: DataFrame, capacity: int = 1024, pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as rows of exactly ``capacity`` ids.

    ids holds them as little-endian unsigned 16-bit numbers, filled up with ``pad_id`` after the first n_ids.
    position_ids holds, in the same form, each id's place in its segment, which restarts at 0 with every segment.
    Segment i of a row is piece ``pieces[i]`` of document ``doc_ids[i]`` and covers ids ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]``. Longer documents are cut without loss:
    their pieces in order are the document. A NULL or empty text takes one id, the end id. Repeated rows are
    packed as often as they occur; an empty table gives an empty result. Pieces are dealt by hash into groups
    of bounded size, and each is packed on its own.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count(F.lit(1))).first()
    groups = max(1, ((size[0] or 0) + 8 * size[1]) // BYTES_PER_GROUP)
    pieces = documents_as_pieces(docs, "ids binary", lambda ids: ids.astype("<u2").tobytes(), capacity, id_col,
                                 text_col, tokenizer_dir)
    dealt = pieces.drop("start").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        row, offset = best_fit(lengths, capacity)
        order = np.lexsort((offset, row))
        n = int(row.max()) + 1
        first = np.searchsorted(row[order], np.arange(n + 1))
        filled = np.bincount(row, lengths, n).astype(np.int32)
        data = b"".join(table["ids"].take(pa.array(order)).to_pylist())
        flat = np.frombuffer(data, "<u2")
        matrix = np.full((n, capacity), pad_id, "<u2")
        matrix[np.arange(capacity) < filled[:, None]] = flat
        places = np.zeros((n, capacity), "<u2")
        places[np.arange(capacity) < filled[:, None]] = np.arange(len(flat)) - np.repeat(
            np.cumsum(lengths[order]) - lengths[order], lengths[order])
        bounds = np.insert(offset[order], first[1:], filled)
        lists = lambda values, at: pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)
        return pa.table({
            "row_id": (int(table["group"][0].as_py()) << 32) + np.arange(n), "ids": pa.array([r.tobytes() for r in matrix]),
            "n_ids": filled, "position_ids": pa.array([r.tobytes() for r in places]), "doc_ids": lists(table["doc_id"].combine_chunks().take(pa.array(order)), first),
            "pieces": lists(table["piece"].combine_chunks().take(pa.array(order)), first),
            "cu_seqlens": lists(pa.array(bounds, pa.int32()), first + np.arange(n + 1))})

    return dealt.repartition(int(groups), "group").groupBy("group").applyInArrow(fill, ROW)
