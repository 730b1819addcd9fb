"""Vector search and near-duplicates against all pairs, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marinecarbon.llm import cross_polytope, impact_search

SCHEMA = "vec_id bigint, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    base = draw.normal(size=(300, 16)).astype(np.float32)
    base[50:90] = base[50] + draw.normal(scale=0.05, size=(40, 16))
    base[100:110] = base[100]
    return base


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] * 16, 1), (903, [0.0] * 16, 1)]
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_top_k_is_exact_with_ties_to_the_smaller_id(spark, table, vectors):
    whole = np.floor(1024 * np.vstack([vectors.astype(float), np.zeros((1, 16))])).astype(int)
    ids = np.array([*range(len(vectors)), 903])
    rows = impact_search.top_k(table, F.col("vec_id") % 50 == 0, k=12).collect()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:12]
        got = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert got == [(k, ids[i], score[i]) for k, i in enumerate(best, 1)]
    assert impact_search.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_index_stops_on_proof_before_all_postings_are_read():
    draw = np.random.default_rng(2)
    rows = np.floor(1024 * draw.normal(size=(3000, 32)) / 32 ** 0.5)
    rows[:40], rows[7] = rows[0], 0
    ids, asked = draw.permutation(len(rows)), np.arange(0, 3000, 30)
    index = impact_search.ImpactIndex(ids, rows)
    found = {q: (best.tolist(), score.tolist()) for q, best, score in index.search(ids[asked], rows[asked], 10)}
    assert len(found) == len(asked)
    for i in asked:
        score = (rows @ rows[i]).astype(int)
        best = [j for j in np.lexsort((ids, -score)) if j != i][:10]
        assert found[ids[i]] == (ids[best].tolist(), score[best].tolist())
    assert index.touched < 0.95 * index.postings * len(asked)


def test_near_duplicates_match_all_pairs(spark, table, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.where(linked, group[None], len(unit)).min(1)
    rows = {r.vec_id: r for r in cross_polytope.near_duplicates(table).collect()}
    for i in range(len(unit)):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(rows[i].n_links == 0 and rows[i].kept for i in (900, 901, 902, 903))
    assert cross_polytope.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
