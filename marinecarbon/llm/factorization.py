"""Toxicity by a factorization machine over hashed terms.

A text's terms are its runs of letters, lower-cased and hashed. Besides a weight, each term has a short factor
vector, and two terms that occur in one text add the product of their factors, so a pair such as an insult and
a named group can weigh more than its parts. The terms are those of the labelled sample that tell the labels
apart best; every other word counts for nothing, so long clean texts don't add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.text_units import LETTERS, Words

LABELLED_TEXTS = 12_000  # labelled texts that the machine is fitted on, at most
LEAST_TEXTS = 3  # a term is learned if so many of them hold it
TERMS, FACTORS = 512, 4
SLOT_BITS = 22
STEPS, BATCH = 4000, 256


@dataclass
class Machine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` texts from their distinct (row, term number) pairs."""
        total = np.full(n, self.bias) + np.bincount(rows, self.weights[terms], n)
        for f in self.factors.T:
            v = f[terms]
            total = total + (np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _distinct_terms(words: Words, column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk: first row, rows, and the distinct (row, number in the sorted hashes ``known``) pairs."""
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[known >> np.uint64(64 - SLOT_BITS)] = True
    for chunk in words(column):
        seen = np.flatnonzero(slots[chunk.words >> np.uint64(64 - SLOT_BITS)])
        at = np.minimum(np.searchsorted(known, chunk.words[seen]), len(known) - 1)
        same = known[at] == chunk.words[seen] if len(known) else np.zeros(0, bool)
        row = np.searchsorted(chunk.of_text, seen[same], "right") - 1
        pairs = np.unique(row * len(known) + at[same])
        yield chunk.first, len(chunk), pairs // max(1, len(known)), pairs % max(1, len(known))


def train(known: np.ndarray, own: list[np.ndarray], toxic: np.ndarray) -> Machine:
    """Fits a machine to labelled texts by Adam on the log loss; ``own`` holds the numbers in ``known`` of each text's terms."""
    rate = toxic.mean() if len(toxic) else 0.0
    bias = float(np.log(max(rate, 1e-3) / max(1 - rate, 1e-3)))
    if not len(known):
        return Machine(np.zeros(0, np.uint64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    x = np.zeros((len(own), len(known)), np.float32)
    x[np.repeat(np.arange(len(own)), [len(t) for t in own]), np.concatenate(own)] = 1
    draw = np.random.default_rng(5)
    params = [np.full(1, bias), np.zeros(len(known)), draw.normal(0, 0.01, (len(known), FACTORS))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        drawn = draw.integers(0, len(x), BATCH)
        rows, y = x[drawn], toxic[drawn]
        b, w, v = params
        sums = rows @ v
        p = 1 / (1 + np.exp(-np.clip(b + rows @ w + (sums ** 2 - rows @ (v * v)).sum(1) / 2, -50, 50)))
        error = (p - y) / BATCH
        grads = [error.sum(keepdims=True), rows.T @ error + 1e-5 * w,
                 rows.T @ (error[:, None] * sums) - v * (rows.T @ error)[:, None] + 1e-3 * v]
        for q, g, m, s in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            q -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Machine(known, float(params[0][0]), params[1], params[2])


def fit(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", terms: int = TERMS) -> Machine:
    """Trains on at most ``LABELLED_TEXTS`` labelled texts where ``learn`` holds, picked by a hash of the id.

    Terms are counted and picked in the tasks that read the texts; the driver gets the numbers of the picked terms of
    each text alone. Rows without a label, and labels without a text, are left out."""
    marks = (labels.where(learn & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_TEXTS))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).where("_text is not null")
    given = F.broadcast(marks).join(texts, F.col("_id") == F.col("_doc")).select("_id", "_toxic", "_text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(LETTERS, fold=True)
        for batch in batches:
            own = [np.unique(c.words[c.of_text[i]:c.of_text[i + 1]]).tobytes() for c in words(batch.column(2)) for i in range(len(c))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.binary())], ["id", "toxic", "terms"])

    kind = labels.schema[id_col].dataType.simpleString()
    sample = given.mapInArrow(read, f"id {kind}, toxic double, terms binary").checkpoint()
    n, rate = sample.agg(F.count(F.lit(1)), F.avg("toxic")).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(t.as_py(), np.int64) for t in batch.column(2)]
            terms, place, seen = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
            hits = np.bincount(place, np.repeat(batch.column(1).to_numpy(), [len(t) for t in own]), len(terms))
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen), pa.array(hits)], ["term", "n", "hits"])

    if not n or rate in (0.0, 1.0):
        return train(np.zeros(0, np.uint64), [], np.full(n, rate or 0.0))
    # How far a term's toxic texts are from what its frequency alone would give, in standard errors.
    apart = F.abs(F.col("hits") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
    picked = (sample.mapInArrow(count, "term bigint, n bigint, hits double").groupBy("term")
              .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where(F.col("n") >= LEAST_TEXTS)
              .select("term", apart.alias("apart")).where("apart > 0").orderBy(F.desc("apart"), "term").limit(terms))
    known = np.sort(np.array([r.term for r in picked.collect()], np.int64).view(np.uint64))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(known, np.frombuffer(t.as_py(), np.uint64))).astype(np.int32).tobytes()
                   for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.binary())], ["id", "toxic", "terms"])

    rows = sample.mapInArrow(number, f"id {kind}, toxic double, terms binary").toPandas().sort_values(["id", "terms"])
    return train(known, [np.frombuffer(t, np.int32) for t in rows["terms"]], rows["toxic"].to_numpy())


def score(docs: DataFrame, machine: Machine, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``score`` (0 to 1), read from the whole text alone.

    A NULL text or one without any learned term scores as the labelled texts do on average without terms.
    Repeated rows are each answered; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(LETTERS, fold=True)
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, n, rows, terms in _distinct_terms(words, batch.column(len(keep)), machine.terms):
                out[first:first + n] = machine.scores(rows, terms, n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(out)], [*keep, "score"])

    given = docs.select(*keep, F.col(text_col).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:len(keep)])
    return given.mapInArrow(run, f"{kinds}{', ' if keep else ''}score double")
