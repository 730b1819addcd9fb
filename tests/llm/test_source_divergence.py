"""Term frequencies and source distances against a plain count over small invented documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marinecarbon.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "extra int, lang string, source string, text string, term int"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _plain(rows, least_docs: int, top: int):
    groups, docs, counts = set(), defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        terms = [_lower(t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    kept = {lang: sorted(t for t, n in c.items() if n >= least_docs) for lang, c in docs.items()}
    out = set()
    for lang in {g[0] for g in groups}:
        v = len(kept[lang])
        every = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept[lang]) + 2 * v)

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        own = sorted(g[1] for g in groups if g[0] == lang)
        for a in own:
            pairs = [(-sum(distance(share(counts[lang, a], t), share(counts[lang, b], t)) for t in kept[lang]), b.encode())
                     for b in own if b != a]
            marks = [(-distance(share(counts[lang, a], t), share(every, t)), t.encode()) for t in kept[lang]
                     if counts[lang, a][t] and share(counts[lang, a], t) > share(every, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, a, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"block_rows": 7, "pairs_at_once": 11}])
def test_divergence_equals_a_plain_count(spark, limits):
    draw = random.Random(3)
    words = ["the", "The", "été", "ÉTÉ", "a", "x1y", "naïve", "语言", "don't", "zz", "[", "end.", "B", "b"]
    rows = [(i, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "é", None]),
             " ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 30))), 1) for i in range(150)]
    rows += [(0, "en", "none", None, 1), (0, "few", "a", "one two", 1), (0, "few", "b", "", 1), (0, "alone", "a", "x", 1)] * 2
    got = [tuple(r) for r in source_divergence.divergence(spark.createDataFrame(rows, SCHEMA), 5, 4, **limits).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 5, 4)


def test_an_empty_table_gives_an_empty_result(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_do_not_overflow():
    assert source_divergence.shares(9 * 10**14, 10**15, 7).tolist() == [1 + 10**9 * (9 * 10**14 + 2) // (10**15 + 14)]
