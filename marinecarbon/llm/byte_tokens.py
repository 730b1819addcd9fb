"""Documents as token ids of a byte-level BPE vocabulary, cut into pieces of bounded length."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
# The vocabulary's own split into words, in the form that needs no backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@functools.cache
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file; one per process. Strings of special tokens in a text are ordinary text."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_bounds(length: int, most: int) -> list[tuple[int, int]]:
    """Cuts ``length`` ids into full pieces of ``most``; what is left over forms the first piece."""
    cuts = [0, *range(length % most or most, length + 1, most)] if length > most else [0, length]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def documents_as_pieces(docs: DataFrame, kinds: str, make, most: int, id_col: str = "doc_id", text_col: str = "text",
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenizes whole texts, ends each with ``END_ID`` and cuts it into pieces of at most ``most`` ids.

    Returns doc_id, piece (from 0), start (ids before it), length, and the column ``kinds`` names ("name type")
    with ``make(ids)`` of each piece, ids being little-endian unsigned 32-bit numbers. A NULL text is an empty one,
    which leaves the end id alone. Rows are given out in small batches, so a batch of long texts stays small.
    """
    name, kind = kinds.split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)).encode_ordinary
        made_type = {"bigint": pa.int64(), "binary": pa.binary()}[kind]
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            doc, piece, start, length, made = zip(*rows, strict=True)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(made, made_type)], ["doc_id", "piece", "start", "length", name])

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "")
                ids.append(END_ID)
                ids = np.array(ids, "<u4")
                for i, (a, b) in enumerate(piece_bounds(len(ids), most)):
                    rows.append((doc, i, a, b - a, make(ids[a:b])))
                if len(rows) >= 4096:
                    yield flush()
            if rows:
                yield flush()

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id bigint, piece int, start bigint, length bigint, {name} {kind}"))
