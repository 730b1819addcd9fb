"""Groups of documents whose 5-word shingle sets are similar: an exact join in the metric space of Jaccard distance.

1. Equal sets are one from the start, so a third of all rows being copies of one text costs one row.
2. Pivots and regions. Two sets similar enough share a shingle among each set's first ones in any fixed order
   (a fifth of the set at a similarity of 0.8). The smallest document with such a shingle is its pivot, and every
   document with it belongs to the pivot's region. So each pair that can link meets in a region, and a document
   between several pivots is in each of their regions. Shingles that very many documents hold come last in the
   order, the rarest of them first: a licence line then makes no region.
3. Distances to the pivot, each found on its own, so a large region is spread over many tasks. A document within
   the limit is linked to its pivot. By the triangle inequality it can matter to another document of the region
   only if their distances to the pivot differ by no more than the limit.
4. What is left of a region, the documents that aren't linked to the pivot and those in reach of one of them, is
   joined in the same way on its own, with the order of shingles taken from the region itself.
5. A region too large for one task is split further. Several new pivots are drawn from it, and every document is
   measured against each of them. Documents that links connect to the first pivot need no comparison with each other.
   The others form one cell around each nearest new pivot. A document is copied to every cell whose distances to
   its pivot come within the limit of the document's own, and large cells are compared block by block.

Links then become components; pairs inside a group are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marinecarbon.llm.components import connected_components
from marinecarbon.llm.stored import stored
from marinecarbon.llm.text_units import Words, shingles

SHINGLE = 5
# A shingle is common if so large a part of all documents holds it. All shingles count, not only first ones: when
# some shingles of a line that many documents hold move to the end of the order, the rest of the line must follow.
COMMON = 1 / 25_000
MOST_COMMON = 500_000
PARTS = 512
REGION = 1000  # documents that one task compares with each other
PIVOTS = 8  # new pivots drawn at a time from a larger region
DRAWS = 3
PLACES = 1 << 22  # hashes of document ids by which most texts that no region needs are told without a join


def shingle_sets(words: Words, column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words than a shingle is one shingle as a whole."""
    for chunk in words(column):
        runs = shingles(chunk.words, SHINGLE)
        for a, b in zip(chunk.of_text[:-1], chunk.of_text[1:], strict=True):
            if b - a >= SHINGLE:
                own = np.sort(runs[a:b - SHINGLE + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield shingles(chunk.words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def first_ones(own: np.ndarray, percent: int, common: np.ndarray | None = None, holders: np.ndarray | None = None
               ) -> np.ndarray:
    """The shingles of which a set must share one with any set similar to it.

    ``common`` shingles come last in the order, those with the fewest ``holders`` first.
    """
    n = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
    if common is not None and len(common):
        place = np.minimum(np.searchsorted(common, own), len(common) - 1)
        late = common[place] == own
        if np.count_nonzero(~late) < n:
            own = np.concatenate([own[~late], own[late][np.argsort(holders[place[late]], kind="stable")]])
        else:
            own = own[~late]
    return own[:n]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> tuple[bool, float]:
    """Whether two sets reach the similarity, and their distance."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - both
    return 100 * both >= percent * union > 0, 1 - both / max(1, union)


def join_region(sets: list[np.ndarray], linked: np.ndarray, percent: int, asking: np.ndarray | None = None
                ) -> list[tuple[int, int]]:
    """Links that connect all similar sets of one region, where those of ``linked`` are connected from the start.

    Sets that are connected already aren't compared. Candidates share one of their first shingles, rarest first.
    Only pairs with a set of ``asking`` are looked for, by default those not in ``linked``.
    """
    asking = ~linked if asking is None else asking
    if len(sets) < 2 or not asking.any():
        return []
    size = np.array([len(own) for own in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    codes = [np.sort(own) for own in np.split(rank[code], np.cumsum(size)[:-1])]
    first = [first_ones(own, percent) for own in codes]
    keys, holders = np.concatenate(first), np.repeat(np.arange(len(sets)), [len(own) for own in first])
    order = np.argsort(keys, kind="stable")
    keys, holders = keys[order], holders[order]

    group, links, own = np.where(linked, len(sets), np.arange(len(sets))), [], np.zeros(len(count), bool)
    for i in np.flatnonzero(asking):
        own[codes[i]] = True
        spans = zip(np.searchsorted(keys, first[i]), np.searchsorted(keys, first[i], "right"), strict=True)
        near = np.zeros(len(sets), bool)
        for a, b in spans:
            near[holders[a:b]] = True
        near &= (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        for j in np.flatnonzero(near):
            if group[j] != group[i]:
                both = np.count_nonzero(own[codes[j]])
                if 100 * both >= percent * (size[i] + size[j] - both):
                    links.append((i, j))
                    group[group == group[i]] = group[j]
        own[codes[i]] = False
    return links


def _held_often(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that ``least`` sets or more hold (2 at least), and how many sets hold each."""
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    every.sort()
    keys = every[least - 1:][every[least - 1:] == every[:max(0, len(every) - least + 1)]]
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys, np.searchsorted(every, keys, "right") - np.searchsorted(every, keys)


def _cards(docs: DataFrame) -> DataFrame:
    """(doc, n, a, b, spread, often): each document's number of shingles, two hashes that stand for its set, and how
    many shingles lie in each of 512 equal parts of the hashes (255 stands for more).

    ``often``, in the first row of a batch, counts the shingles that a ``COMMON`` part of its different sets holds.
    """
    often_kind = pa.list_(pa.struct([("key", pa.int64()), ("count", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(fold=True)
        for batch in batches:
            rows, sets, spread = np.zeros((len(batch["doc"]), 3), np.uint64), {}, []
            for i, s in enumerate(shingle_sets(words, batch["text"])):
                rows[i] = len(s), s.sum(), np.bitwise_xor.reduce(s)
                sets.setdefault(rows[i].tobytes(), s)
                parts = np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=PARTS)
                spread.append(np.minimum(parts, 255).astype(np.uint8).tobytes())
            keys, count = _held_often(list(sets.values()), max(3, ceil(COMMON * len(rows))))
            often = [{"key": k, "count": c} for k, c in zip(keys.view(np.int64).tolist(), count.tolist(), strict=True)]
            n, a, b = np.ascontiguousarray(rows.T).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(n), pa.array(a), pa.array(b), pa.array(spread, pa.binary()),
                 pa.array(([often] + [None] * len(rows))[:len(rows)], often_kind)], ["doc", "n", "a", "b", "spread", "often"])

    return docs.select("doc", "text").mapInArrow(
        run, "doc bigint, n bigint, a bigint, b bigint, spread binary, often array<struct<key: bigint, count: bigint>>")


def _common(cards: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a ``COMMON`` part of all documents holds, and how many do. Such a shingle reaches that part in
    some batch, so only those that do are counted. Any order gives right results, this one small regions."""
    found = (cards.select(F.explode("often").alias("o")).groupBy("o.key").agg(F.sum("o.count").alias("n"))
             .where(F.col("n") >= COMMON * cards.count() / 2).orderBy(F.desc("n"), "key").limit(MOST_COMMON))
    found = found.toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order]


def _regions(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """(pivot, doc): the regions each document belongs to. Of equal sets in a batch only the smallest document counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(fold=True)
        for batch in batches:
            own, docs, seen = [], batch["doc"].to_numpy(), {}
            for i, s in enumerate(shingle_sets(words, batch["text"])):
                own.append(first_ones(s, percent, *common))
                equal = seen.setdefault((len(s), s.sum(), np.bitwise_xor.reduce(s)), i)
                if equal != i:
                    kept, left = (i, equal) if docs[i] < docs[equal] else (equal, i)
                    seen[len(s), s.sum(), np.bitwise_xor.reduce(s)], own[left] = kept, own[left][:0]
            docs = np.repeat(docs, [len(x) for x in own])
            # 40 bits travel well; two shingles that share them only add documents to a region.
            keys = (np.concatenate([np.zeros(0, np.uint64), *own]) >> np.uint64(24)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["key", "doc"])

    rows = docs.select("doc", "text").mapInArrow(run, "key bigint, doc bigint").repartition("key")
    pivots = (rows.groupBy("key").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last"))
              .where("pivot < last").select(F.col("key").alias("k"), "pivot"))
    return rows.join(pivots, F.col("key") == F.col("k")).select("pivot", "doc").distinct()


def in_reach(n: np.ndarray, spread: np.ndarray, pivot: int, percent: int) -> np.ndarray:
    """Which sets of a region may be similar to another one, from their sizes and counts in parts of the hashes.

    The counts of two sets differ by no more than the sets do, and similar sets differ by a bounded part of their
    sizes. Sums over 64 wider parts are compared first, the parts themselves where those leave it open: long sets
    differ clearly only there. Sets in reach of the pivot are found first; only the others are compared with all.
    """
    wide = spread.reshape(len(n), 64, -1).sum(2, dtype=np.int32)

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        most = (100 - percent) * (n[i][:, None] + n[j][None])
        may = np.abs(wide[i][:, None] - wide[j][None]).sum(2) * (100 + percent) <= most
        a, b = np.nonzero(may)
        for at in range(0, len(a), 4096):
            r, c = a[at:at + 4096], b[at:at + 4096]
            apart = np.abs(spread[i[r]] - spread[j[c]]).sum(1, dtype=np.int64)
            may[r, c] = apart * (100 + percent) <= most[r, c]
        return may

    every = np.arange(len(n))
    keep = np.concatenate([near(every[i:i + 4096], every[pivot:pivot + 1])[:, 0] for i in range(0, len(n), 4096)])
    others = np.flatnonzero(~keep)
    for rows in np.split(others, range(16, len(others), 16)):
        for j in range(0, len(n), 4096):
            some = every[j:j + 4096]
            keep[rows] |= (near(rows, some) & (rows[:, None] != some)).any(1)
    keep[pivot] = False
    return keep


def _in_reach(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(pivot, doc, crowded): the members that may be similar to another one, the pivot left out.
    ``crowded`` tells that there are several, so that comparing each with the pivot may not be enough. A region too
    large for one task keeps all its members: common shingles make no region, so it is a family of similar texts."""
    def run(table: pa.Table) -> pa.Table:
        docs, pivot = table["doc"].to_numpy(), table["pivot"][0].as_py()
        spread = np.frombuffer(b"".join(table["spread"].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16)
        keep = in_reach(table["n"].to_numpy(), spread, int(np.flatnonzero(docs == pivot)[0]), percent)
        return pa.table({"pivot": np.full(keep.sum(), pivot), "doc": docs[keep], "crowded": np.full(keep.sum(), keep.sum() > 1)})

    large = stored(regions.groupBy(F.col("pivot").alias("large")).count().where(F.col("count") > REGION).select("large"))
    known, outgrown = F.col("doc") == F.col("s"), F.col("pivot") == F.col("large")
    small = (regions.join(large, outgrown, "left_anti").join(sets, known).select("pivot", "doc", "n", "spread").groupBy("pivot")
             .applyInArrow(run, "pivot bigint, doc bigint, crowded boolean"))
    whole = regions.join(large, outgrown, "left_semi").where("doc <> pivot").join(sets, known, "left_semi")
    return small.union(whole.select("pivot", "doc", F.lit(True)))


def _bodies(docs: DataFrame, named: DataFrame) -> DataFrame:
    """(d, body): the text of each document in ``named`` (id), compressed, since it travels to every region of it."""
    place = lambda doc: F.pmod(F.xxhash64(doc), F.lit(PLACES)).cast("int").alias("place")
    wanted = np.zeros(PLACES, bool)
    wanted[named.select(place("id")).distinct().toArrow()["place"].to_numpy()] = True
    bits = np.packbits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, wanted = zstandard.ZstdCompressor(level=3).compress, np.unpackbits(bits).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["place"].to_numpy()]))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                bodies = [compress(t.as_buffer()) for t in part["text"].cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(bodies, pa.binary())], ["d", "body"])

    return (docs.select("doc", "text", place("doc")).mapInArrow(run, "d bigint, body binary")
            .join(named, F.col("d") == F.col("id"), "left_semi"))


def _texts(bodies: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array([expand(b.as_buffer()) for b in bodies], pa.large_binary()).cast(pa.large_string())


def _distances(docs: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """(pivot, doc, linked, distance, body) of every document of every region, the body only in crowded ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pivot, near = Words(fold=True), None, None
        for batch in batches:
            linked, distance, pivots = [], [], batch["pivot"].to_pylist()
            parts = (_texts(batch["body"].slice(at, 500)) for at in range(0, batch.num_rows, 500))
            for i, own in enumerate(s for part in parts for s in shingle_sets(words, part)):
                if pivots[i] != pivot:
                    pivot = pivots[i]
                    near = next(shingle_sets(words, _texts(batch["pivot_body"].slice(i, 1))))
                found = similar(own, near, percent)
                linked.append(found[0])
                distance.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [batch["pivot"], batch["doc"], pa.array(linked, pa.bool_()), pa.array(distance, pa.float64()),
                 pc.if_else(batch["crowded"], batch["body"], None)],
                ["pivot", "doc", "linked", "distance", "body"])

    of_doc = stored(_bodies(docs, regions.select(F.explode(F.array("pivot", "doc")).alias("id")).distinct()))
    of_pivot = of_doc.select(F.col("d").alias("p"), F.col("body").alias("pivot_body"))
    return (regions.join(of_doc, F.col("doc") == F.col("d")).join(of_pivot, F.col("pivot") == F.col("p"))
            .select("pivot", "doc", "crowded", "body", "pivot_body")
            .mapInArrow(run, "pivot bigint, doc bigint, linked boolean, distance double, body binary"))


def _compare(groups: GroupedData, percent: int) -> DataFrame:
    """(a, b): links that connect the similar documents of each group, from its rows (doc, linked, asking, body)."""
    def run(table: pa.Table) -> pa.Table:
        docs, words = table["doc"].to_numpy(), Words(fold=True)
        sets = list(shingle_sets(words, _texts(table["body"].combine_chunks())))
        links = join_region(sets, table["linked"].to_numpy(), percent, table["asking"].to_numpy())
        a, b = np.array(links, int).reshape(-1, 2).T
        return pa.table({"a": docs[a], "b": docs[b]})

    return groups.applyInArrow(run, "a bigint, b bigint")


def _rest(measured: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between documents of a region that its pivot does not show."""
    reach = 1 - percent / 100 + 1e-9
    far = (measured.groupBy("pivot").agg(F.min(F.when(~F.col("linked"), F.col("distance"))).alias("nearest"),
                                         F.count(F.lit(1)).alias("members"))
           .where("nearest is not null and members > 1").select(F.col("pivot").alias("p"), "nearest", "members"))
    left = (measured.join(far, F.col("pivot") == F.col("p"))
            .where(F.col("body").isNotNull()).where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - F.lit(reach))))
    small = left.where(F.col("members") <= REGION).select("pivot", "doc", "linked", (~F.col("linked")).alias("asking"), "body")
    links = _compare(small.groupBy("pivot"), percent)
    if far.where(F.col("members") > REGION).isEmpty():
        return links
    parts = F.ceil(F.col("members") / REGION).cast("int").alias("parts")
    return links.union(_split(left.where(F.col("members") > REGION).select("pivot", "doc", "linked", "body", parts), percent))


def _part() -> Column:
    """The part of its large region that a document is in; joins go by it, so that no region meets in one task."""
    return F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _measure(rows: DataFrame, draw: int, percent: int) -> DataFrame:
    """``rows`` of large regions measured against new pivots of their region, drawn by hash.

    ``away`` holds the distance to each new pivot, ``partners`` those it links to. ``hits`` has bit 0 for a link to the
    region's first pivot and one more bit for each new one. A region is measured in parts, each with all new pivots.
    """
    def run(members: pa.Table, pivots: pa.Table) -> pa.Table:
        words, hits, away, partners = Words(fold=True), [], [], []
        sets = lambda bodies: shingle_sets(words, _texts(bodies.combine_chunks())) if len(bodies) else iter(())
        new = list(zip(pivots["place"].to_pylist(), pivots["other"].to_pylist(), sets(pivots["other_body"]), strict=True))
        for own, linked in zip(sets(members["body"]), members["linked"].to_pylist(), strict=True):
            hits.append(int(linked))
            away.append([2.0] * PIVOTS)  # farther than any distance, for a place without a pivot
            partners.append([])
            for place, doc, other in new:
                near, away[-1][place] = similar(own, other, percent)
                if near:
                    hits[-1] |= 2 << place
                    partners[-1].append(doc)
        return members.select(["pivot", "doc", "body", "parts"]).append_column("hits", pa.array(hits, pa.int32())).append_column(
            "away", pa.array(away, pa.list_(pa.float64()))).append_column("partners", pa.array(partners, pa.list_(pa.int64())))

    by = F.xxhash64("doc", F.lit(draw))
    drawn = (rows.select("pivot", "doc", by.alias("h"), F.pmod(by, F.lit(PIVOTS)).cast("int").alias("place"))
             .groupBy("pivot", "place").agg(F.min_by("doc", "h").alias("doc")))
    pivots = (rows.drop("linked").join(drawn, ["pivot", "doc"]).dropDuplicates(["pivot", "place"])
              .select(F.col("pivot").alias("p"), _every("parts").alias("for_part"), "place",
                      F.col("doc").alias("other"), F.col("body").alias("other_body")))
    return rows.withColumn("part", _part()).groupBy("pivot", "part").cogroup(pivots.groupBy("p", "for_part")).applyInArrow(
        run, "pivot bigint, doc bigint, body binary, parts int, hits int, away array<double>, partners array<bigint>")


def _connected(rows: DataFrame) -> DataFrame:
    """Measured rows with ``linked``: whether links connect the document to its region's first pivot, directly or
    through new ones. Regions where that holds for all documents are done and left out."""
    grow = lambda group, hits: F.when(group.bitwiseAND(hits) != 0, group.bitwiseOR(hits)).otherwise(group)
    kinds = rows.groupBy(F.col("pivot").alias("p")).agg(
        F.collect_set("hits").alias("kinds"), F.max("parts").alias("n"))  # at most 2 ** (PIVOTS + 1) kinds
    group = F.aggregate(F.sequence(F.lit(0), F.lit(PIVOTS)), F.lit(1), lambda g, _: F.aggregate("kinds", g, grow))
    groups = (kinds.withColumn("group", group)
              .where(F.exists("kinds", lambda hits: hits.bitwiseAND(F.col("group")) == 0)).select("p", _every("n").alias("for_part"), "group"))
    return (rows.withColumn("part", _part()).join(groups, (F.col("pivot") == F.col("p")) & (F.col("part") == F.col("for_part")))
            .withColumn("linked", F.col("hits").bitwiseAND(F.col("group")) != 0).drop("p", "for_part", "group"))


def _split(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the similar documents of regions too large for one task."""
    links, rows = [], stored(rows)
    for draw in range(DRAWS):
        measured = stored(_measure(rows, draw, percent))
        links.append(measured.select(F.explode("partners").alias("a"), F.col("doc").alias("b")))
        rows = _connected(measured)
    return reduce(DataFrame.union, links, _cells(rows, percent))


def _cells(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): links of the documents that are not ``linked`` yet, each looked for in the cell of its nearest new pivot."""
    reach = 1 - percent / 100 + 1e-9
    nearest = (F.array_position("away", F.array_min("away")) - 1).cast("int")
    asking = rows.where(~F.col("linked")).withColumn("cell", nearest).withColumn("d", F.get("away", F.col("cell")))
    cells = (asking.groupBy(F.col("pivot").alias("p"), F.col("cell").alias("c"))
             .agg(F.min("d").alias("low"), F.max("d").alias("high"), F.max("parts").alias("n"),
                  F.ceil(F.count(F.lit(1)) / REGION).cast("int").alias("blocks"))
             .select("p", "c", "low", "high", "blocks", _every("n").alias("for_part")))
    here = (F.col("pivot") == F.col("p")) & (F.col("part") == F.col("for_part"))
    asked = (rows.join(cells, here).where(F.get("away", F.col("c")).between(F.col("low") - reach, F.col("high") + reach))
             .select("pivot", F.col("c").alias("cell"), _every("blocks").alias("block"), "part",
                     "doc", "linked", F.lit(False).alias("asking"), "body"))
    asks = (asking.join(cells, here & (F.col("cell") == F.col("c")))
            .select("pivot", "cell", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("block"),
                    _every("parts").alias("part"), "doc", "linked", F.lit(True).alias("asking"), "body"))
    return _compare(asks.union(asked).groupBy("pivot", "cell", "block", "part"), percent)


def linked_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, n_shingles and component_id (the smallest id reachable by links) of every row.

    Two documents link when ``100 * shared >= percent * all`` of their distinct shingles: five consecutive words,
    A-Z as a-z. A document of fewer words has its whole sequence as one shingle. NULL texts and texts without a
    word have none and link with nothing. Rows of one id count as one document; a row without an id has no
    component. An empty table gives an empty result.
    """
    every = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cards = stored(_cards(every))
    equal = (cards.where("n > 0 and doc is not null").groupBy("n", "a", "b").agg(F.min("doc").alias("first"))
             .select(F.col("n").alias("en"), F.col("a").alias("ea"), F.col("b").alias("eb"), "first"))
    same = (F.col("n") == F.col("en")) & (F.col("a") == F.col("ea")) & (F.col("b") == F.col("eb"))
    firsts = stored(cards.join(equal, same).select("doc", "n", "spread", "first").dropDuplicates(["doc", "first"]))

    named = every.where("doc is not null")
    regions = stored(_regions(named, _common(cards), percent))
    sets = firsts.where("doc = first").dropDuplicates(["doc"]).select(F.col("doc").alias("s"), "n", "spread")
    near = stored(_in_reach(regions, sets, percent))
    measured = stored(_distances(named, near, percent))
    links = measured.where("linked").select(F.col("pivot").alias("a"), F.col("doc").alias("b")).union(
        _rest(measured, percent)).union(firsts.where("doc <> first").select("first", "doc"))
    groups = connected_components(links)
    return (cards.join(groups, F.col("doc") == F.col("node"), "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))
