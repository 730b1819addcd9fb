"""Best-two-fit packing of documents into sequences of bounded length.

A sequence is filled greedily with the longest piece that still fits. Once nothing fits the gap, its smallest
piece is taken out again if two unpacked pieces fill the space it leaves and the gap more tightly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.byte_tokens import documents_as_pieces
from marinecarbon.llm.stored import stored

PIECES_PER_GROUP = 50_000


def _pair(free: int, mirror: int, count: list[int], capacity: int, least: int, most: int) -> tuple[int, int] | None:
    """Two unpacked lengths of the largest sum from ``least`` to ``most``. Bit ``l`` of ``free`` and bit
    ``capacity - l`` of ``mirror`` stand for the length ``l``, so a shift lines up all pairs of one sum."""
    for total in range(most, least - 1, -1):
        both = free & (mirror >> (capacity - total))
        while both:
            a = both.bit_length() - 1
            if 2 * a != total or count[a] > 1:
                return a, total - a
            both ^= 1 << a
    return None


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset in it) of each piece; lengths run from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=capacity + 1)
    ends, count = np.cumsum(count).tolist(), count.tolist()
    free = sum(1 << n for n, c in enumerate(count) if c)
    mirror = sum(1 << (capacity - n) for n, c in enumerate(count) if c)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while free:
        gap, held = capacity, []

        def take(n: int) -> None:
            nonlocal free, mirror, gap
            count[n] -= 1
            gap -= n
            held.append(n)
            if not count[n]:
                free ^= 1 << n
                mirror ^= 1 << (capacity - n)

        while (n := (free & ((2 << gap) - 1)).bit_length() - 1) > 0:
            take(n)
        if gap and (pair := _pair(free, mirror, count, capacity, held[-1] + 1, held[-1] + gap)):
            n = held.pop()
            gap += n
            count[n] += 1
            free |= 1 << n
            mirror |= 1 << (capacity - n)
            take(pair[0])
            take(pair[1])
        at = 0
        for n in held:
            # The pieces of one length are interchangeable; the next one of ``order`` that is left is used.
            ends[n] -= 1
            piece = order[ends[n]]
            sequence[piece], offset[piece] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only longer documents are cut.
    NULL and empty texts take one id, the end id. Repeated rows are packed as often as they occur; a row without
    an id keeps a NULL doc_id. An empty table gives an empty result. Pieces are dealt by hash into groups of about
    ``PIECES_PER_GROUP``; each group closes its sequences on its own, which wastes at most one of them per group.
    """
    pieces = stored(documents_as_pieces(docs, "ids_crc32 bigint", zlib.crc32, capacity, id_col, text_col, tokenizer_dir))
    groups = max(1, pieces.count() // PIECES_PER_GROUP)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        number = (table["group"].to_numpy() << 32) + sequence
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)))

    return dealt.groupBy("group").applyInArrow(
        fill, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
