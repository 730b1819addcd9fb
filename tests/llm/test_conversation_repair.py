"""Conversation repair against trying out all edits, on invented chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from marinecarbon.llm import conversation_repair as repair

SHAPE = re.compile("(s?(ua)+)?")


def _tried(turns):
    """Least (cost, letters) and the roles' initials over every way to keep, rename, delete and insert."""
    gaps = ["", "u", "a", "uu", "ua", "au", "aa"]
    found = []
    for edits in itertools.product(*[["D"] if fault in (1, 2) else ["D", "K", "Ru", "Ra"] for _, fault in turns]):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            cost, letters, roles = 2 * len(inserted[0]), "I" * len(inserted[0]), inserted[0]
            for (initial, fault), edit, more in zip(turns, edits, inserted[1:]):
                cost += {"D": 3, "K": 0}.get(edit, 2) + 2 * len(more) + (fault == 3 and edit != "D")
                letters += edit[0] + "I" * len(more)
                roles += {"D": "", "K": initial}.get(edit, edit[1:]) + more
            if SHAPE.fullmatch(roles):
                found.append((cost, letters))
    return min(found)


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_edits_are_the_cheapest_of_all(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(60):
        turns = [(draw.choice("suaux "), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 3))]
        assert repair.cheapest_edits(turns) == _tried(turns), turns


def test_long_conversations_are_solved_in_stretches():
    turns = [("u", 0), ("a", 0)] * 400 + [("u", 0)] + [("u", 0), ("a", 0)] * 400
    assert repair.cheapest_edits(turns) == (2, "K" * 801 + "I" + "K" * 800)


SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, extra int"


def test_turns_are_audited_repaired_and_digested(spark):
    # The turns are made up for this test, faults included.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two"), (2, 1, "assistant", "Two"), (2, 2, "user", " \t\n"), (2, 3, "user", "End. "),
        (3, None, None, None), (3, 5, "assistant", ""),
        (4, 7, "user", "Same."), (4, 7, "user", "Same."), (4, 9, "assistant", "é! "),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    audits = repair.audit(turns)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 2, 9, "KKDDKI"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                   4: (1, 0, 1, 1, 1, 4, "KDK")}
    left = repair.repaired_turns(turns, audits)
    texts = {}
    for r in sorted(left.collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"],
                     2: ["user:One.", "assistant:Two", "user:End. ", "assistant:"], 4: ["user:Same.", "assistant:é! "]}
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(left).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_an_empty_table_gives_empty_results(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = repair.audit(turns)
    assert audits.count() == 0 and repair.repaired_turns(turns, audits).count() == 0
