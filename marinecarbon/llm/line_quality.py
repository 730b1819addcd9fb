"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What a line looks like (the kinds of its characters, how often its words repeat, whether
it copies the line before) speaks for one or the other, and so do the looks of the lines next to it and the label of
its neighbours. The field is trained in numpy on documents with a label, whose lines all count as labelled like
them. A document's score is the share of good in its text: the probability that a line is good, by a forward and a
backward pass over all lines, weighted by the line's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.text_units import Words

LABELLED_TEXTS = 6000  # labelled documents that the field is fitted on, at most
LABELLED_LINES = 32  # lines of each of them that are learned from, at most: those in the middle of the text
STEPS, BATCH = 400, 256
_LEAST_SPREAD = 1e-3

_KINDS = np.full(256, 4, np.uint8)  # 0 gaps, 1 small letters, 2 capitals, 3 digits, 4 signs, 5 full stops and commas, 6 beyond ASCII
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[0x61:0x7B], _KINDS[0x41:0x5B], _KINDS[0x30:0x3A], _KINDS[0x80:] = 1, 2, 3, 6
_KINDS[[0x2C, 0x2E, 0x21, 0x3F]] = 5
KINDS = 7
LOOKS = KINDS + 5


@dataclass
class Field:
    """Evidence for good over bad: by features (standardised first), and for a neighbour of the same label."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    same: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.spread) @ self.weights + self.bias


def line_features(words: Words, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, lines' bounds by text, lengths, features of every line and of its neighbours) for runs of texts.

    Every text has a line at least; an empty one has an empty line.
    """
    for chunk in words(texts):
        breaks = np.flatnonzero(chunk.data == 0x0A) + 1
        owner = np.searchsorted(chunk.bounds, breaks - 1, "right") - 1
        inner = breaks < chunk.bounds[owner + 1]
        starts = np.append(chunk.bounds[:-1], breaks[inner])
        of_text = np.append(np.arange(len(chunk)), owner[inner])
        order = np.lexsort((starts, of_text))
        starts, of_text = starts[order], of_text[order]
        ends = np.append(starts[1:], len(chunk.data))
        size = (ends - starts).astype(np.float64)

        kinds, counts = _KINDS[chunk.data], np.empty((len(starts), KINDS))
        for k in range(KINDS):
            total = np.append(0, np.cumsum(kinds == k))
            counts[:, k] = total[ends] - total[starts]
        first = np.searchsorted(chunk.starts, starts)
        count = np.diff(np.append(first, len(chunk.words)))
        line = np.repeat(np.arange(len(starts)), count)
        by = np.lexsort((chunk.words, line))
        fresh = np.ones(len(by), bool)
        fresh[1:] = (np.diff(chunk.words[by]) != 0) | (np.diff(line[by]) != 0)
        different = np.bincount(line[by][fresh], minlength=len(starts))
        total = np.append(np.uint64(0), np.cumsum(chunk.words))
        mark = total[first + count] - total[first]  # equal for lines of the same words
        same_text = of_text[1:] == of_text[:-1]
        copied = np.append(False, (mark[1:] == mark[:-1]) & (count[1:] > 0) & same_text)

        full = np.maximum(size, 1)
        own = np.column_stack([counts / full[:, None], np.log1p(size), different / np.maximum(count, 1), count / full,
                               copied, size == 0])
        before, after = own.copy(), own.copy()  # at an end of the text, the line itself stands in
        before[1:][same_text], after[:-1][same_text] = own[:-1][same_text], own[1:][same_text]
        yield chunk.first, np.searchsorted(of_text, np.arange(len(chunk) + 1)), size, np.hstack([own, before, after])


def _soft(x: np.ndarray, same: float) -> np.ndarray:
    """What a neighbour with log-odds ``x`` of being good adds to the log-odds of a line."""
    return np.logaddexp(x + same, 0) - np.logaddexp(x, same)


def messages(evidence: np.ndarray, bounds: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds that the lines before and after each line add to it, over all texts at the same time."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    starts, ends, size = bounds[:-1][order], bounds[1:][order] - 1, size[order]
    ahead, back = np.zeros(len(evidence)), np.zeros(len(evidence))
    for step in range(1, int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -step))  # texts with more lines than ``step``
        at = starts[:n] + step
        ahead[at] = _soft(ahead[at - 1] + evidence[at - 1], same)
        at = ends[:n] - step
        back[at] = _soft(back[at + 1] + evidence[at + 1], same)
    return ahead, back


def _good(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(features: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> Field:
    """Fits a field to texts whose lines (``features`` between ``bounds``) are all good or all bad.

    The gradient of the likelihood is the difference between the labels and what the field expects: for a feature
    over lines, and for neighbours of the same label over pairs of lines.
    """
    rate = float(good.mean()) if len(good) else 0.5
    odds = float(np.log(max(rate, 1e-3) / max(1 - rate, 1e-3)))
    width = 3 * LOOKS
    if rate in (0.0, 1.0) or not len(good):
        return Field(np.zeros(width), np.ones(width), np.zeros(width), odds, 0.0)
    mean, spread = features.mean(0), np.maximum(features.std(0), _LEAST_SPREAD)
    x = (features - mean) / spread
    params = np.append(np.zeros(width), [odds, 0.0])
    first, second = np.zeros_like(params), np.zeros_like(params)
    draw = np.random.default_rng(13)
    size = np.diff(bounds)
    for step in range(1, STEPS + 1):
        texts = draw.integers(0, len(good), BATCH)
        n = size[texts]
        cut = np.append(0, np.cumsum(n))
        rows = np.repeat(bounds[texts] - cut[:-1], n) + np.arange(cut[-1])
        own, same = x[rows], params[-1]
        evidence = own @ params[:width] + params[width]
        ahead, back = messages(evidence, cut, same)
        error = _good(evidence + ahead + back) - np.repeat(good[texts], n)
        # How far neighbours are from agreeing for certain, from what reaches the pair from either side.
        later = np.setdiff1d(np.arange(1, cut[-1]), cut, assume_unique=True)
        left, right = (evidence + ahead)[later - 1], (evidence + back)[later]
        surplus = _good(same + np.logaddexp(left + right, 0) - np.logaddexp(left, right)) - 1
        grad = np.append(own.T @ error, [error.sum(), surplus.sum()]) / cut[-1]
        grad[:width] += 1e-3 * params[:width]
        grad[-1] += 1e-2 * same
        first += 0.1 * (grad - first)
        second += 0.01 * (grad * grad - second)
        params -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(mean, spread, params[:width], float(params[width]), float(params[-1]))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Field:
    """Trains on at most ``LABELLED_TEXTS`` labelled texts where ``learn`` holds, picked by a hash of the id.

    Only features of lines come to the driver. Rows without a label, and labels without a document, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            out = []
            for _, bounds, _, features in line_features(words, batch.column(2)):
                for start, end in zip(bounds[:-1], bounds[1:]):
                    skip = max(0, end - start - LABELLED_LINES) // 2
                    out.append(features[start + skip:end - skip][:LABELLED_LINES].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.float64()), pa.array(out, pa.binary())],
                                             ["id", "good", "lines"])

    marks = (labels.where(learn & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_good"))
             .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_TEXTS))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    sample = F.broadcast(marks).join(texts, F.col("_id") == F.col("_doc")).select("_id", "_good", "_text")
    kind = labels.schema[id_col].dataType.simpleString()
    found = sample.mapInArrow(run, f"id {kind}, good double, lines binary").toPandas().sort_values(
        ["id", "lines"], ignore_index=True)
    lines = [np.frombuffer(x, np.float32).reshape(-1, 3 * LOOKS) for x in found["lines"]]
    features = np.concatenate(lines).astype(np.float64) if lines else np.zeros((0, 3 * LOOKS))
    return train(features, np.append(0, np.cumsum([len(x) for x in lines])).astype(np.int64), found["good"].to_numpy())


def score(docs: DataFrame, field: Field, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``score`` (0 to 1), the share of good in the whole text.

    A NULL or empty text counts as one empty line. Repeated rows are each answered; an empty table gives an empty
    result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, bounds, size, features in line_features(words, batch.column(len(keep))):
                evidence = field.evidence(features)
                good = _good(evidence + np.add(*messages(evidence, bounds, field.same)))
                weight = size + 1
                out[first:first + len(bounds) - 1] = (np.add.reduceat(good * weight, bounds[:-1])
                                                      / np.add.reduceat(weight, bounds[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(np.clip(out, 0, 1))], [*keep, "score"])

    given = docs.select(*keep, F.col(text_col).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:len(keep)])
    return given.mapInArrow(run, f"{kinds}{', ' if keep else ''}score double")
