"""How the vocabulary of each source differs from the other sources of its language, term by term.

Terms are counted by single-pass in-memory indexing. A task counts terms in a block until the block is full, and
hands it on as a run sorted by term. The runs meet in hash shards by language and term, where Spark's external sort
merges them (it keeps sorted spills and takes the smallest head of each), and one pass over the merged stream adds
up the frequencies. Memory is bounded by a block, whatever a term, source or language holds.

Two sources differ at every kept term of their language, but most terms are missing in one or both. Their distance
is therefore taken as if every term were missing, and each posting then corrects the pairs of its source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.llm.stored import stored
from marinecarbon.llm.text_units import LETTERS, text_chunks

BLOCK_ROWS = 400_000  # postings that a task holds before it hands them on as a sorted run
PAIRS_AT_ONCE = 1 << 20
SCALE = 1_000_000_000  # shares are whole billionths

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def terms_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The text and the lower-cased letters of every term in texts given as bytes and bounds."""
    inside = LETTERS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, inside.sum()).astype(np.int64)
    letters = np.ascontiguousarray(_LOWER[data[inside]])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return np.searchsorted(bounds, starts, "right") - 1, terms


def _runs(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to runs of (lang, term, source, n, docs), each sorted and unique within its block."""
    groups: dict[tuple[str, str], int] = {}
    block: list[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]] = []

    def run() -> Iterator[pa.RecordBatch]:
        """The block sorted by numbers that stand for its terms and groups in order; each term is hashed once."""
        pairs = sorted(groups)
        place = np.empty(len(pairs), np.int64)
        place[[groups[pair] for pair in pairs]] = np.arange(len(pairs))
        langs, sources = (pa.array(names, pa.string()) for names in zip(*pairs, strict=True))
        lang = np.cumsum(np.array([a[0] != b[0] for a, b in zip(pairs, [pairs[0], *pairs])]))
        coded = pa.concat_arrays([terms for _, terms, _, _ in block]).dictionary_encode()
        spelled = coded.dictionary.take(pc.sort_indices(coded.dictionary))
        rank = pc.index_in(coded.dictionary, spelled).to_numpy().astype(np.int64)
        group = place[np.concatenate([b[0] for b in block])]
        key = rank[coded.indices.to_numpy()] * len(pairs) + group
        order = np.lexsort((key, lang[group]))
        key = key[order]
        at = np.flatnonzero(np.diff(key, prepend=-1))
        term, group = np.divmod(key[at], len(pairs))
        n, docs = (np.add.reduceat(np.concatenate([b[i] for b in block])[order], at) for i in (2, 3))
        yield from pa.table({"lang": langs.take(pa.array(group)), "term": spelled.take(pa.array(term)).cast(pa.string()),
                             "source": sources.take(pa.array(group)), "n": n, "docs": docs}).to_batches(20_000)

    for batch in batches:
        of = np.array([groups.setdefault(pair, len(groups))
                       for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
        for first, data, bounds in text_chunks(batch.column(2)):
            row, terms = terms_of(data, bounds)
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            own, n = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
            row, code = np.divmod(own, size)
            key = of[first + row] * size + code
            order = np.argsort(key, kind="stable")
            key = key[order]
            at = np.flatnonzero(np.diff(key, prepend=-1))
            group, code = np.divmod(key[at], size)
            block.append((group, coded.dictionary.take(pa.array(code)), np.add.reduceat(n[order], at),
                          np.diff(np.append(at, len(key)))))
            if sum(len(b[0]) for b in block) >= block_rows:
                yield from run()
                block.clear()
    if block:
        yield from run()


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    out = np.ones(len(column), bool)
    out[1:] = pc.not_equal(column[1:], column[:-1]).to_numpy()
    return out


def _frequencies(least_docs: int):
    """Merged runs to one row per kept term: (lang, term, sources, counts)."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: pa.Table, terms: np.ndarray) -> pa.RecordBatch:
            docs = np.add.reduceat(rows["docs"].to_numpy(), terms)
            kept = docs >= least_docs
            sizes = np.diff(np.append(terms, len(rows)))
            inner = rows.filter(pa.array(np.repeat(kept, sizes))).combine_chunks()
            offsets = pa.array(np.append(0, np.cumsum(sizes[kept])).astype(np.int32))
            heads = rows.take(pa.array(terms[kept]))
            lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays(inner[c].chunks) if len(inner)
                                              else pa.array([], inner.schema.field(c).type)) for c in ("source", "n")]
            return pa.RecordBatch.from_arrays(
                [pa.array(heads["lang"].to_pylist(), pa.string()), pa.array(heads["term"].to_pylist(), pa.string()), *lists],
                ["lang", "term", "sources", "counts"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not len(rows):
                continue
            rows = rows if held is None else pa.concat_tables([held, rows])
            term = _changes(rows["lang"]) | _changes(rows["term"])
            at = np.flatnonzero(term | _changes(rows["source"]))
            rows = rows.select(["lang", "term", "source"]).take(pa.array(at)) \
                .append_column("n", pa.array(np.add.reduceat(rows["n"].to_numpy(), at))) \
                .append_column("docs", pa.array(np.add.reduceat(rows["docs"].to_numpy(), at)))
            terms = np.flatnonzero(term[at])
            held = rows.slice(int(terms[-1]))  # the last term may go on in the next batch
            if len(terms) > 1:
                yield flush(rows.slice(0, int(terms[-1])), terms[:-1])
        if held is not None:
            yield flush(held, np.zeros(1, np.int64))
    return merge


def term_frequencies(docs: DataFrame, least_docs: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(lang, term, sources, counts) of every term found in ``least_docs`` documents of its language or more.

    ``docs`` has lang, source and text; NULLs count as ''. Terms are runs of letters A to Z, in either case, and of
    characters beyond ASCII. A term's counts stand in the order of its sources. An empty table gives an empty result.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = given.mapInArrow(partial(_runs, block_rows=block_rows), "lang string, term string, source string, n bigint, docs bigint")
    return (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
            .mapInArrow(_frequencies(least_docs), "lang string, term string, sources array<string>, counts array<bigint>"))


def shares(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """Smoothed shares 1 + floor(SCALE * (count + 2) / (total + 2 * kept)), by long division so that nothing overflows."""
    whole = np.maximum(np.asarray(total, np.int64) + 2 * kept, 1)
    rest, share = np.asarray(count, np.int64) + 2, np.zeros(1, np.int64)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(languages: dict[str, tuple[list[str], np.ndarray, int]], pairs_at_once: int):
    """Kept terms to (lang, source, item, value): what their postings change in the distance of two sources.

    ``languages`` gives each language's sources, their number of kept terms' occurrences and the kept terms.
    """
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                names, totals, kept = languages[lang]
                own = batch.filter(pc.equal(batch.column(0), lang))
                base = shares(np.zeros(len(names), np.int64), totals, kept)
                apart = _distance(base[:, None], base[None, :]) if len(names) ** 2 <= pairs_at_once else None
                term = pc.list_parent_indices(own.column(2)).to_numpy()
                source = pc.index_in(own.column(2).flatten(), pa.array(names, pa.string())).to_numpy()
                share = shares(own.column(3).flatten().to_numpy(), totals[source], kept)
                step = max(1, pairs_at_once // len(names))
                begin = 0
                while begin < len(term):
                    # Whole terms, at least one, so that every posting meets all others of its term.
                    end = max(int(np.searchsorted(term, term[min(begin + step, len(term) - 1)])),
                              int(np.searchsorted(term, term[begin], "right")))
                    end = len(term) if begin + step >= len(term) else end
                    t, i, p = term[begin:end] - term[begin], source[begin:end], share[begin:end]
                    table = np.tile(base, (int(t[-1]) + 1, 1))
                    table[t, i] = p
                    present = np.zeros(table.shape, bool)
                    present[t, i] = True
                    order = np.argsort(i, kind="stable")
                    t, i, p = t[order], i[order], p[order]
                    before = apart[i] if apart is not None else _distance(base[i][:, None], base[None, :])
                    change = _distance(p[:, None], table[t]) - before
                    change[present[t] & (np.arange(len(names)) <= i[:, None])] = 0  # a pair with both counts once
                    at = np.flatnonzero(np.diff(i, prepend=-1))
                    sums = np.add.reduceat(change, at, axis=0)
                    a, b = np.nonzero(sums)
                    labels = np.array(names, object)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(a), pa.string()), pa.array(labels[i[at][a]], pa.string()),
                         pa.array(labels[b], pa.string()), pa.array(sums[a, b])], ["lang", "source", "item", "value"])
                    begin = end
    return correct


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + coalesce((cast({count} + 2 as decimal(20,0)) * {SCALE}) div nullif({total} + 2 * kept, 0), 0)")


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, block_rows: int = BLOCK_ROWS,
               pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Each source's distance from the other sources of its language, and the terms that mark it most.

    ``docs`` has lang, source and text; NULLs count as ''. Rows of part ``pair`` give for a (lang, source) every
    other source of the language as item, and those of part ``term`` its ``top`` terms that are more frequent than in
    the language. Value sums (p - q)^2 / (p + q) over smoothed shares p and q in whole billionths, all in integers;
    rank runs from the highest value, ties by item. A source without terms still has its pairs. Repeated rows count
    each time; an empty table gives an empty result. ``block_rows`` and ``pairs_at_once`` bound a task's memory.

    The sources of a language with their totals go to every task. Their number is the square root of the result's.
    """
    terms = stored(term_frequencies(docs, least_docs, block_rows))
    postings = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("p"),
                            F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("everywhere"))
    postings = postings.select("lang", "term", F.col("p.sources").alias("source"), F.col("p.counts").alias("n"), "everywhere")
    counted = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = (groups.join(counted, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["total", "kept"])
              .withColumn("language_total", F.sum("total").over(Window.partitionBy("lang"))))
    groups = stored(groups)
    languages: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for lang, part in groups.toPandas().sort_values("source").groupby("lang"):
        languages[lang] = (part["source"].tolist(), part["total"].to_numpy(np.int64), int(part["kept"].iloc[0]))

    distance = F.expr("(p - q) * (p - q) div (p + q)")
    base = groups.select("lang", "source", "kept", _share("0", "total").alias("p"))
    other = base.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    changes = terms.mapInArrow(_corrections(languages, pairs_at_once), "lang string, source string, item string, value bigint")
    changes = changes.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (base.join(other, "lang").where("source <> item").select("lang", "source", "item", (F.col("kept") * distance).alias("value"))
             .unionByName(changes).unionByName(changes.select("lang", F.col("item").alias("source"),
                                                              F.col("source").alias("item"), "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    marks = (postings.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"),
                     _share("everywhere", "language_total").alias("q"))
             .where("p > q").select("lang", "source", "item", distance.alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns).unionByName(marks.select(*columns))
