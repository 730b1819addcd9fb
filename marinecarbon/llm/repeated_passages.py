"""Removal of passages that an earlier document already holds, by suffix automata.

1. Anchors: every window of ``window`` words is named by the smallest hash among its runs of five words. Equal
   windows have equal anchors, and neighbouring windows mostly share theirs, so there are few to shuffle.
   Anchors of one document alone are dropped.
2. Excerpts: each document is cut to the runs of words whose windows have a shared anchor, keyed by the first
   document with that anchor. Equal excerpts are merged and belong to their first document, so a passage that
   a third of all documents hold is one row from here on.
3. Automata: excerpts are dealt by owner into shards of bounded size. A shard streams them in document order
   through a suffix automaton of those before. Where the longest match that ends at a word spans a whole window,
   that window occurs in an earlier document.
4. An early document owns every common phrase it holds, so its excerpts grow with the corpus. Where they outgrow a
   shard, they are cut by anchor and dealt anew, and those of an anchor that still outgrows one, window by window.
   Equal windows have equal anchors, so they meet at every level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.llm.stored import stored
from marinecarbon.llm.text_units import Chunk, Words, shingles

ANCHOR_WORDS = 5
BYTES_PER_SHARD = 1 << 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class SuffixAutomaton:
    """All substrings of the sequences added so far. State 0 is the empty one."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict, link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _target(self, state: int, item) -> int:
        """Where ``item`` leads from ``state``, split off if that state also stands for longer strings."""
        to = self.next[state][item]
        if self.length[to] == self.length[state] + 1:
            return to
        own = self._state(self.next[to].copy(), self.link[to], self.length[state] + 1)
        self.link[to] = own
        while state >= 0 and self.next[state].get(item) == to:
            self.next[state][item] = own
            state = self.link[state]
        return own

    def add(self, sequence: list) -> None:
        last = 0
        for item in sequence:
            if item in self.next[last]:
                last = self._target(last, item)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and item not in self.next[state]:
                self.next[state][item] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, item)
            last = new

    def repeated(self, sequence: list, window: int) -> list[tuple[int, int]]:
        """Maximal ranges of ``sequence`` covered by windows that some added sequence holds."""
        ranges: list[tuple[int, int]] = []
        state, matched = 0, 0
        for i, item in enumerate(sequence, 1):
            while state and item not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if item in self.next[state]:
                state, matched = self.next[state][item], matched + 1
            if matched >= window:
                start = i - window
                if ranges and start <= ranges[-1][1]:
                    ranges[-1] = ranges[-1][0], i
                else:
                    ranges.append((start, i))
        return ranges


def _anchors(chunk: Chunk, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first word, text) of every window of the chunk."""
    runs = shingles(chunk.words, ANCHOR_WORDS)
    n, span = max(0, len(chunk.words) - window + 1), window - ANCHOR_WORDS + 1
    least = runs[:n].copy()
    for i in range(1, span):
        np.minimum(least, runs[i:i + n], out=least)
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.of_text))[:n]
    inside = np.arange(n) + window <= chunk.of_text[1:][text]
    return least[inside].view(np.int64), np.flatnonzero(inside), text[inside]


def _owners(docs: DataFrame, window: int) -> DataFrame:
    """(doc, anchors, owners): each document's shared anchors with the first document that has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            ids = batch["doc"].to_numpy()
            for chunk in words(batch["text"]):
                anchor, _, text = _anchors(chunk, window)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), pa.array(ids[chunk.first + text[new]])],
                                                 ["anchor", "doc"])

    rows = docs.select("doc", "text").mapInArrow(run, "anchor bigint, doc bigint")
    shared = (rows.groupBy("anchor").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
              .where("owner < last").select(F.col("anchor").alias("shared"), "owner"))
    return (rows.join(shared, F.col("anchor") == F.col("shared")).groupBy("doc")
            .agg(F.collect_set(F.struct("anchor", "owner")).alias("held"))
            .select(F.col("doc").alias("of"), F.col("held.anchor").alias("anchors"), F.col("held.owner").alias("owners")))


def _runs(chunk: Chunk, at: np.ndarray, text: np.ndarray, new: np.ndarray, window: int
          ) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Runs of the windows that start at words ``at``; one begins where ``new`` holds. Returns the first window and
    the row of each, and its columns start, n and words."""
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at))[:len(starts)] - 1
    low, high = at[starts], at[ends] + window
    parts = [b" ".join(chunk.data[a:b].tobytes().split())
             for a, b in zip(chunk.starts[low], chunk.ends[high - 1], strict=True)]
    return starts, chunk.first + text[starts], [
        pa.array(low - chunk.of_text[text[starts]], pa.int64()), pa.array(high - low, pa.int64()),
        pa.array(parts, pa.binary()).cast(pa.string())]


def _breaks(at: np.ndarray, text: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where a window does not follow the one before it in the same text and group."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(text) != 0) | (group[1:] != group[:-1])
    return new


def _excerpts(docs: DataFrame, owners: DataFrame, window: int) -> DataFrame:
    """(owner, doc, version, start, n, words): runs of words whose windows all have an anchor of one owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            ids, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
            anchors, first = np.unique(batch["anchors"].flatten().to_numpy(), return_index=True)
            owner_of = batch["owners"].flatten().to_numpy()[first]
            for chunk in words(batch["text"]) if len(anchors) else ():
                anchor, at, text = _anchors(chunk, window)
                place = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
                hit = anchors[place] == anchor
                at, text, owner = at[hit], text[hit], owner_of[place[hit]]
                starts, row, columns = _runs(chunk, at, text, _breaks(at, text, owner), window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[starts]), pa.array(ids[row]), pa.array(versions[row]), *columns],
                    ["owner", "doc", "version", "start", "n", "words"])

    return docs.join(owners, F.col("doc") == F.col("of")).select("doc", "version", "text", "anchors", "owners").mapInArrow(
        run, "owner bigint, doc bigint, version bigint, start bigint, n bigint, words string")


def _cut(excerpts: DataFrame, window: int, single: bool) -> DataFrame:
    """(owner, doc, whole_owner, whole_key, several, start, n, words): excerpts cut to runs of windows with one
    anchor, or with ``single`` to single windows. The anchor's or window's hash takes the place of the owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for chunk in words(batch["words"]):
                group, at, text = _anchors(chunk, window)
                if single:
                    group = shingles(chunk.words, window)[at].view(np.int64)
                new = np.ones(len(at), bool) if single else _breaks(at, text, group)
                starts, row, columns = _runs(chunk, at, text, new, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[starts]), *[batch[c].take(pa.array(row)) for c in ("doc", "owner", "key", "several")],
                     *columns], ["owner", "doc", "whole_owner", "whole_key", "several", "start", "n", "words"])

    return excerpts.select("owner", "key", "doc", "several", "words").mapInArrow(
        run, "owner bigint, doc bigint, whole_owner bigint, whole_key bigint, several boolean, start bigint, n bigint, "
             "words string")


def _matched(first: DataFrame, shards: int, window: int) -> DataFrame:
    """(o, k, first, found): ranges of each distinct excerpt that excerpts of earlier documents hold."""
    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        docs, texts = table["doc"].to_numpy(), [t.encode().split(b" ") for t in table["words"].to_pylist()]
        automaton, ranges, waiting = SuffixAutomaton(), [], 0
        for i, words in enumerate(texts):
            while docs[waiting] < docs[i]:  # a document is matched with earlier ones, never with itself
                automaton.add(texts[waiting])
                waiting += 1
            ranges.append([{"a": a, "b": b} for a, b in automaton.repeated(words, window)])
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return table.select(["owner", "key", "doc"]).append_column("found", pa.array(ranges, kind))

    return (first.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(shards))).groupBy("shard").applyInArrow(
        match, "owner bigint, key bigint, doc bigint, found array<struct<a: bigint, b: bigint>>")
        .select(F.col("owner").alias("o"), F.col("key").alias("k"), F.col("doc").alias("first"), "found"))


def _repeats(excerpts: DataFrame, of: list[str], window: int, level: int = 0) -> DataFrame:
    """(*of, ranges): word ranges that an earlier document holds, for each text that ``of`` names (doc among it).

    ``level`` says how excerpts are grouped: 0 by owner, 1 by anchor, 2 by window.
    """
    keyed = excerpts.withColumn("key", F.xxhash64("words"))
    several = F.min("doc") < F.max("doc")
    if level:
        several |= F.max(F.col("several") & (F.col("start") == 0))
    distinct = lambda rows: rows.groupBy("owner", "key", "words").agg(F.min("doc").alias("doc"), several.alias("several"))
    size = excerpts.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = size // BYTES_PER_SHARD + 1
    large = None
    if level < 2 and size > BYTES_PER_SHARD:
        sizes = keyed.groupBy("owner", "key").agg(F.max(F.octet_length("words")).alias("size"))
        large = stored(sizes.groupBy(F.col("owner").alias("large")).agg(F.sum("size").alias("size"))
                       .where(F.col("size") > BYTES_PER_SHARD).select("large"))
    if large is None or large.isEmpty():
        found = _matched(distinct(keyed), shards, window)
    else:
        outgrown = F.col("owner") == F.col("large")
        pieces = stored(_cut(distinct(keyed.join(large, outgrown, "left_semi")), window, single=level == 1))
        finer = _repeats(pieces, ["whole_owner", "whole_key", "doc"], window, level + 1)
        found = _matched(distinct(keyed.join(large, outgrown, "left_anti")), shards, window).union(finer)
    span = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    own = F.transform("found", lambda r: span(F.col("start") + r["a"], F.col("start") + r["b"]))
    whole = F.array(span(F.col("start"), F.col("start") + F.col("n")))
    # An excerpt that several documents hold goes from the later ones as a whole, so its first piece always answers.
    answers = F.size("r") > 0 if level == 0 else (F.size("r") > 0) | ((F.col("start") == 0) & F.col("several"))
    return (keyed.drop("words").join(found, (F.col("owner") == F.col("o")) & (F.col("key") == F.col("k")))
            .withColumn("r", F.when(F.col("doc") > F.col("first"), whole).otherwise(own))
            .where(answers)
            .groupBy(*of).agg(F.flatten(F.collect_list("r")).alias("ranges")))


def cut_out(text: bytes, keep: np.ndarray) -> bytes:
    """``text`` without each run of words that ``keep`` denies, from its first word to its last; all else stays as it is."""
    spans = np.array([m.span() for m in WORD.finditer(text)]).reshape(-1, 2)
    gone = np.flatnonzero(np.diff(~keep, prepend=False, append=False)).reshape(-1, 2)
    edges = [0, *np.stack([spans[gone[:, 0], 0], spans[gone[:, 1] - 1, 1]], 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def without_repeats(docs: DataFrame, keep: list[str], window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                    layout: bool = False) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with n_words, n_removed and kept_text (kept words joined by a space,
    or with ``layout`` the text as given, with only the removed passages cut out).

    A word (a run of characters other than space and U+0009 to U+000D) goes if a window of ``window`` consecutive
    words over it also starts in a document of smaller id; windows are judged on the texts as given. Rows with
    equal ids don't count as earlier than each other. NULL and empty texts have no words; a row without an id
    keeps all its words and removes none elsewhere. Texts with fewer words than a window stay whole. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    named = keyed.where("doc is not null")
    excerpts = stored(_excerpts(named, _owners(named, window), window))
    repeats = _repeats(excerpts, ["doc", "version"], window).select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "ranges")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), text.alias("text"),
                       F.col(id_col).cast("bigint").alias("doc"), F.xxhash64(text).alias("version"))
    met = rows.join(repeats, (rows["doc"] == repeats["_doc"]) & (rows["version"] == repeats["_version"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                data = text.as_py().encode()
                words = data.split()
                counts.append(len(words))
                if ranges.is_valid:
                    keep = np.ones(len(words), bool)
                    for r in ranges.as_py():
                        keep[r["a"]:r["b"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                    data = cut_out(data, keep) if layout else data
                removed.append(counts[-1] - len(words))
                kept.append(data if layout else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    kind = rows.schema["row"].dataType.simpleString()
    return (met.select("row", "text", "ranges")
            .mapInArrow(cut, f"row {kind}, n_words bigint, n_removed bigint, kept_text string")
            .select("row.*", "n_words", "n_removed", "kept_text"))
