"""The chain over lines against enumeration of all labels, and learned quality on held-out invented texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from marinecarbon.llm import line_quality
from marinecarbon.llm.text_units import Words


def test_messages_give_the_marginals_of_all_labellings():
    draw = np.random.default_rng(1)
    bounds = np.array([0, 1, 5, 7, 7 + 6])
    evidence, same = draw.normal(0, 2, bounds[-1]), 0.8
    got = evidence + np.add(*line_quality.messages(evidence, bounds, same))
    for start, end in zip(bounds[:-1], bounds[1:]):
        weight = {labels: np.exp(sum(e for e, y in zip(evidence[start:end], labels) if y)
                                 + same * sum(a == b for a, b in zip(labels, labels[1:])))
                  for labels in itertools.product((0, 1), repeat=end - start)}
        for i in range(end - start):
            good = sum(w for y, w in weight.items() if y[i])
            assert np.isclose(got[start + i], np.log(good / (sum(weight.values()) - good)))


def test_lines_keep_to_their_texts():
    texts = pa.array(["a b\nA A\nA A", None, "", "\n", "x\n", "é1"])
    (first, bounds, size, features), = line_quality.line_features(Words(), texts)
    assert first == 0 and bounds.tolist() == [0, 3, 4, 5, 6, 7, 8] and size.tolist() == [4, 4, 3, 0, 0, 1, 2, 3]
    own = features[:, :line_quality.LOOKS]
    assert own[:, -2].tolist() == [0, 0, 1, 0, 0, 0, 0, 0]  # copies the line before
    assert own[:, line_quality.KINDS + 1].tolist() == [1, .5, .5, 0, 0, 0, 1, 1]  # different words of all
    before, after = features[:, line_quality.LOOKS:2 * line_quality.LOOKS], features[:, 2 * line_quality.LOOKS:]
    assert (before[1:3] == own[:2]).all() and (after[:2] == own[1:3]).all() and (before[3:] == own[3:]).all()


def _texts(n: int) -> list[tuple]:
    draw = random.Random(2)
    line = lambda: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(8)) + "."
    junk = lambda: draw.choice([line().upper(), line().replace(" ", "%% "), " ".join(["again"] * 8)])
    rows = []
    for i in range(n):
        good = i % 3 > 0
        rows.append((i, "\n".join((line if good else junk)() for _ in range(draw.randint(1, 6))), int(good), 9.0))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = _texts(300)
    docs = spark.createDataFrame([r[:2] + (r[3],) for r in rows] + [(900, None, 1.0), (901, "", 1.0), (901, "", 1.0)],
                                 "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5, None), (950, 1)], "doc_id bigint, quality int")
    field = line_quality.fit(docs, labels, labels["doc_id"] % 2 == 0)
    got = {r.doc_id: r.score for r in line_quality.score(docs, field, ["doc_id"]).collect()}
    held = [(got[i], good) for i, _, good, _ in rows if i % 2]
    assert np.mean([(s >= 0.5) == good for s, good in held]) > 0.97
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    field = line_quality.fit(docs, none, none["doc_id"] > 0)
    assert [r.score for r in line_quality.score(docs, field, []).collect()] == [0.5]
    assert line_quality.score(docs.limit(0), field, ["doc_id"]).count() == 0
