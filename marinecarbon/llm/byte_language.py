"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; each filter's strongest response in a
window (max pooling) feeds a softmax over the languages. The network is trained in numpy on windows of labelled
texts. A text is cut into windows from its first byte to its last, and its language is the one with the highest
mean log-probability over them, each window weighted by the letters it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.text_units import text_chunks

UNKNOWN = "und"
SCRAMBLED = "scrambled"  # texts whose characters stand in no language's order, if the network was taught them
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 1000  # labelled texts that the network is fitted on, for each language
PIECES_PER_TEXT = 4
STEPS, BATCH = 2000, 64
_SPAN = max(WIDTHS)


def _classes() -> np.ndarray:
    """64 classes of bytes: 0 gaps, 1-26 letters, 27 digits, 28 signs, then lead and following bytes of UTF-8."""
    out = np.full(256, 28, np.uint8)
    out[:0x21] = 0
    out[0x30:0x3A] = 27
    out[0x41:0x5B] = out[0x61:0x7B] = np.arange(1, 27)
    out[0x80:0xC0] = 29 + np.arange(64) // 3
    out[0xC0:] = 51 + np.arange(64) // 5
    return out


CLASSES = _classes()


@dataclass
class Network:
    """Filter weights by width (offset, byte class, filter), and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Each filter's response to two neighbouring bytes at once, so that a window needs half the look-ups."""
        result = {}
        for width, w in self.filters.items():
            pairs = [(w[i][:, None] + w[i + 1][None, :]).reshape(-1, FILTERS) for i in range(0, width - 1, 2)]
            result[width] = [np.ascontiguousarray(t) for t in pairs + ([w[-1]] if width % 2 else [])]
        return result

    def log_probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """(windows, languages) for rows of ``WINDOW`` byte classes."""
        n = WINDOW - _SPAN + 1
        pair = windows[:, :-1].astype(np.int64) * 64 + windows[:, 1:]
        pooled = []
        for width in WIDTHS:
            response = np.take(tables[width][0], pair[:, :n], axis=0)
            for i, table in enumerate(tables[width][1:], 1):
                at = windows if len(table) == 64 else pair
                response += np.take(table, at[:, 2 * i:2 * i + n], axis=0)
            pooled.append(response.max(axis=1))
        return _log_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of byte classes over whole texts, the last of each filled with gaps, and the text of each window."""
    size = np.diff(bounds)
    count = np.maximum(1, -(-size // WINDOW))
    flat, at = np.zeros(int(count.sum()) * WINDOW, np.uint8), 0
    classes = CLASSES[data]
    for start, end, n in zip(bounds[:-1], bounds[1:], count, strict=True):
        flat[at:at + end - start] = classes[start:end]
        at += n * WINDOW
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(size)), count)


def train(pieces: pd.DataFrame) -> Network:
    """Fits the network to ``pieces`` (lang, piece) by Adam; every language is drawn equally often."""
    languages = sorted(pieces["lang"].unique())
    if not languages:
        return Network([], {}, np.zeros((0, 0)), np.zeros(0))
    text = pa.array(pieces["piece"], pa.string())
    x = np.concatenate([cut_windows(data, bounds)[0][np.cumsum(np.maximum(1, -(-np.diff(bounds) // WINDOW))) -
                                                     np.maximum(1, -(-np.diff(bounds) // WINDOW))]
                        for _, data, bounds in text_chunks(text)])
    y = np.searchsorted(languages, pieces["lang"])
    draw = np.random.default_rng(11)
    by = [np.flatnonzero(y == i) for i in range(len(languages))]
    params = [draw.normal(0, 0.1, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    n, filters = WINDOW - _SPAN + 1, np.arange(FILTERS)
    for step in range(1, STEPS + 1):
        label = draw.integers(0, len(languages), BATCH)
        rows = x[[by[i][draw.integers(len(by[i]))] for i in label]]
        pooled, best = [], []
        for w, weights in zip(WIDTHS, params, strict=False):
            response = sum(np.take(weights[i], rows[:, i:i + n], axis=0) for i in range(w))
            best.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
        hidden = np.concatenate(pooled, axis=1)
        active = np.maximum(hidden, 0)
        error = np.exp(_log_softmax(active @ params[-2] + params[-1]))
        error[np.arange(BATCH), label] -= 1
        error /= BATCH
        back = (error @ params[-2].T) * (hidden > 0)
        grads = []
        for k, w in enumerate(WIDTHS):
            g = np.zeros_like(params[k])
            for i in range(w):
                seen = rows[np.arange(BATCH)[:, None], best[k] + i]
                np.add.at(g[i], (seen, np.broadcast_to(filters, seen.shape)), back[:, k * FILTERS:(k + 1) * FILTERS])
            grads.append(g)
        grads += [active.T @ error, error.sum(0)]
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (1 - step / (STEPS + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Network(languages, dict(zip(WIDTHS, params, strict=False)), params[-2], params[-1])


def _shuffled(pieces: pd.DataFrame) -> pd.DataFrame:
    """The pieces with their characters in random order, as examples of ``SCRAMBLED``."""
    draw = np.random.default_rng(12)
    return pd.DataFrame({"lang": SCRAMBLED, "piece": ["".join(draw.permutation(list(p))) for p in pieces["piece"]]})


def fit(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        scrambled: bool = False) -> Network:
    """Trains on texts of ``docs`` where ``learn`` holds and the language is given: for each language about
    ``TEXTS_PER_LANGUAGE``, picked by a hash of the id, with ``PIECES_PER_TEXT`` pieces from all over each.

    With ``scrambled``, the network also learns to tell text in none of its languages, from shuffled pieces."""
    text = F.col(text_col)
    piece = lambda i: F.substring(text, (i * F.length(text) / PIECES_PER_TEXT).cast("int") + 1, F.lit(WINDOW))
    given = docs.where(learn & F.col(lang_col).isNotNull() & text.isNotNull())
    counts = given.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 40))
    # One row per language, so the counts are small enough to be sent to every task.
    sample = (given.join(F.broadcast(counts), F.col(lang_col) == F.col("_lang"))
              .where((draw.cast("double") * F.col("_n") < F.lit(float(TEXTS_PER_LANGUAGE << 40))) & text.rlike(r"\p{L}"))
              .select(F.col(lang_col).alias("lang"),
                      F.explode(F.transform(F.sequence(F.lit(0), F.lit(PIECES_PER_TEXT - 1)), piece)).alias("piece")))
    pieces = sample.toPandas().sort_values(["lang", "piece"], ignore_index=True)
    return train(pd.concat([pieces, _shuffled(pieces)], ignore_index=True) if scrambled and len(pieces) else pieces)


def predict(docs: DataFrame, network: Network, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with lang_pred and score, read from the whole text alone.

    lang_pred is ``und`` with score 0 where the text is NULL or has no letter, or if nothing was learned.
    Repeated rows are each answered; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = network.tables(), np.array([*network.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(len(keep))
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for first, data, bounds in text_chunks(texts) if network.languages else ():
                windows, of = cut_windows(data, bounds)
                letters = (((windows >= 1) & (windows <= 26)) | (windows >= 51)).sum(1).astype(np.float64)
                logs = np.concatenate([network.log_probabilities(windows[i:i + 256], tables)
                                       for i in range(0, len(windows), 256)])
                count = np.bincount(of, letters)
                mean = np.stack([np.bincount(of, letters * x) for x in logs.T], 1) / np.maximum(count, 1)[:, None]
                p = np.exp(_log_softmax(mean))
                plain = np.add.reduceat(((windows >= 1) & (windows <= 26)).sum(1), np.searchsorted(of, np.arange(len(p))))
                some = plain > 0
                for i in np.flatnonzero(~some):
                    some[i] = any(map(str.isalpha, texts[first + int(i)].as_py() or ""))
                here = first + np.flatnonzero(some)
                best[here], score[here] = p[some].argmax(1), p[some].max(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                [*keep, "lang_pred", "score"])

    given = docs.select(*keep, F.col(text_col).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:len(keep)])
    return given.mapInArrow(run, f"{kinds}{', ' if keep else ''}lang_pred string, score double")
