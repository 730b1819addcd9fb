"""Cheapest repair of a conversation's structure, with the edits spelled out letter by letter.

A repaired conversation may open with a system turn and then alternates user and assistant turns, ending with the
assistant. Its turns are kept, given another role or deleted, and empty turns are inserted. What to do is a shortest
path through (turn, last role): an edit is one arc, and a path weighs a single whole number. The number's high digits
carry the cost, its low digits the letters of the edits from the first on, padded with zeros at the end. The smallest
number is then the cheapest repair and, among equally cheap ones, the first in alphabetical order.

Two light passes keep memory small. The first reads a few values of each turn, and a long conversation is solved in
stretches that meet at their last role. The second brings the edits to the texts as a stream in order of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = (USER, USER, ASSISTANT, USER)  # the role that an inserted or renamed turn takes after each state
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LETTERS = "\0DIKR"
DELETE, INSERT, KEEP, RENAME = range(1, 5)
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
BITS = 3
STRETCH = 256  # turns solved at once; a weight has digits for all of their edits
LEGAL = ("su", "ua", "au")

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_SPACE = " \t\n\x0b\x0c\r"


def _stretch(turns: Sequence[tuple[str, int]], last: int) -> list[int | None]:
    """For each state before ``turns`` (role initial, fault), the least weight of a way to the state ``last`` after them."""
    width = BITS * (3 * len(turns) + 3)
    letters = (1 << width) - 1

    def led_by(edit: int, weight: int | None, more: int = 0) -> int | None:
        """The weight once ``edit`` goes before everything in it."""
        if weight is None:
            return None
        return (((weight >> width) + COST[edit] + more) << width) | edit << (width - BITS) | (weight & letters) >> BITS

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_inserts(after: list[int | None]) -> list[int | None]:
        for _ in range(2):  # a third insert in a row would only come back to an earlier role
            after = [least(after[s], led_by(INSERT, after[INSERTED[s]])) for s in range(4)]
        return after

    best = with_inserts([0 if s == last else None for s in range(4)])
    for initial, fault in reversed(turns):
        ways = [led_by(DELETE, w) for w in best]
        if fault not in (BLANK, DUPLICATE):
            more = int(fault == TRUNCATED)
            for s in range(4):
                ways[s] = least(ways[s], led_by(RENAME, best[INSERTED[s]], more),
                                led_by(KEEP, best[KEPT[s, initial]], more) if (s, initial) in KEPT else None)
        best = with_inserts(ways)
    return best


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rename as R) of the cheapest repair, ties by the first in ASCII order."""
    best: dict[int, tuple[int, str]] = {START: (0, ""), ASSISTANT: (0, "")}
    for begin in range((max(len(turns), 1) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        part = turns[begin:begin + STRETCH]
        width = BITS * (3 * len(part) + 3)
        ways: dict[int, list[tuple[int, str]]] = {}
        for last, (cost, rest) in best.items():
            for state, weight in enumerate(_stretch(part, last)):
                if weight is not None:
                    digits = f"{weight & ((1 << width) - 1):0{width // BITS}o}".rstrip("0")
                    ways.setdefault(state, []).append(((weight >> width) + cost, "".join(LETTERS[int(d)] for d in digits) + rest))
        best = {state: min(found) for state, found in ways.items()}
    return best[START]


def _ordered(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and a digest of the text; a NULL role or text reads as one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("bigint"), role, text).withColumn("digest", F.sha2("text", 256))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (conv_id, turn, initial, fault) in order to one row per conversation."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind, out = None, []
    key, turns, numbers = None, [], []  # numbers: first, last and count of the different turn numbers

    def closed() -> tuple:
        faults = [sum(f == kind_ for _, f in turns) for kind_ in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:]))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return key, gaps, *faults, illegal, *cheapest_edits(turns)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv, turn, initial, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if turns and conv != key:
                out.append(closed())
                turns, numbers = [], []
            key = conv
            turns.append((initial, fault))
            if turn is not None:
                numbers = [turn, turn, 1] if not numbers else [numbers[0], turn, numbers[2] + (turn != numbers[1])]
        if out:
            yield batch_of(out)
            out = []
    if turns:
        yield batch_of([closed()])


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    Turns are read in order of turn, NULLs first, ties by role and text digest. A turn's first fault counts: blank,
    duplicate (role and text seen before in the conversation) or truncated (does not end in one of ``.!?``). Further:
    gaps in the turn numbers; illegal, the neighbouring roles that don't follow each other; cost; and audit, the
    repair as letters D (delete), I (insert), K (keep) and R (other role). Blank and duplicate turns are always
    deleted. Repeated rows are duplicates; an empty table gives an empty result.
    """
    ended = F.rtrim("text", F.lit(_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(ended == "", BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.substring(ended, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    rows = _ordered(turns).select("conv_id", "turn", "role", "digest", F.right(ended, F.lit(1)).alias("text"))
    rows = rows.repartition("conv_id").withColumn("again", seen).sortWithinPartitions("conv_id", "turn", "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).mapInArrow(
        _audit, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                "cost bigint, audit string")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, edits, role, text) to repaired turns; a conversation's first row holds its edits."""
    key, edits, at, state, place, out = None, "", 0, START, 0, []

    def put(role: str, text: str, edit: str) -> None:
        nonlocal place
        out.append((key, place, role, text, edit))
        place += 1

    def inserts() -> None:
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state = INSERTED[state]
            put(NAMES[state], "", "I")
            at += 1

    for batch in batches:
        for conv, plan, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if plan is not None:
                key, edits, at, state, place = conv, plan, 0, START, 0
                inserts()
                continue
            edit = edits[at]
            at += 1
            if edit != "D":
                state = KEPT[state, role[:1]] if edit == "K" else INSERTED[state]
                put(role if edit == "K" else NAMES[state], text, edit)
            inserts()
        if out:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["conv_id", "place", "role", "text", "edit"])
            out.clear()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that ``audits`` (a result of :func:`audit` of the same ``turns``) leave, as (conv_id, place, role,
    text, edit) with places from 0. A conversation's turns stand together and in order in one partition."""
    nothing = F.lit(None).cast("string")
    plans = audits.select("conv_id", F.lit(0).alias("first"), F.lit(None).cast("bigint").alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("edits"), nothing.alias("text"))
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("first"), "turn", "role", "digest", nothing.alias("edits"), "text")
    both = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "first", "turn", "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return both.select("conv_id", "edits", "role", "text").mapInArrow(
        _repair, f"conv_id {kind}, place bigint, role string, text string, edit string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over ``role:text`` of each conversation's turns joined by newlines, read as
    :func:`repaired_turns` leaves them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, key, digest = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if digest is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])],
                                                 ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
