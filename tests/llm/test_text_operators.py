"""Text operators on small invented texts, against brute force, exact round trips and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marinecarbon.llm import (byte_language, factorization, hash_tree, packed_matrix, piece_encoding,
                              repeated_passages, shingle_join, two_fit)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, score double, row string"


def _texts() -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages, NULLs, short, empty and long texts."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    base, passage = [word() for _ in range(60)], [word() for _ in range(20)]
    texts = [" ".join(base)] * 3
    for i in range(6):
        near = list(base)
        near[draw.randrange(60)] = word()
        texts.append(" ".join(near) if i % 2 else "\n".join(near).upper())
    texts += [" ".join([word() for _ in range(15)] + passage + [word() for _ in range(15)]) for _ in range(5)]
    texts += [None, None, "", "  \n", "one", "ONE", "one two three", "a b " * 40, "é ñ 日本語 😀 ▁ <s>", "x" * 30_000,
              " ".join(word() for _ in range(6000))]
    return [(i, t, 0.5, "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_linked_documents_match_all_pairs(docs, none):
    sets = {}
    for i, text, *_ in _texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.linked_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert shingle_join.linked_documents(none).count() == 0


@pytest.mark.parametrize("draws", [1, 3])
def test_a_family_too_large_for_one_task_is_split_exactly(spark, monkeypatch, draws):
    """A third of these made-up texts are edits of one text, some so far from it that only others link them."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(100)]
    texts = []
    for i in range(150):
        near = list(base)
        for _ in range(draw.choice([0, 1, 2, 3, 4, 6])):
            near[draw.randrange(100)] = word()
        texts += [" ".join(near), *[" ".join(word() for _ in range(30)) for _ in range(2)]]
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(sets)))
    pairs = [(a, b) for a, b in combinations(range(0, len(sets), 3), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert len({g for g in group[::3]}) > 5

    sizes = []
    compare = shingle_join._compare
    def counted(groups, percent):
        sizes.append(groups)
        return compare(groups, percent)
    monkeypatch.setattr(shingle_join, "_compare", counted)
    monkeypatch.setattr(shingle_join, "REGION", 20)
    monkeypatch.setattr(shingle_join, "DRAWS", draws)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in shingle_join.linked_documents(docs).collect()}
    assert got == dict(enumerate(group))
    assert len(sizes) == 2  # small regions, and the cells of the large ones
    assert max(r["count"] for r in sizes[1].count().collect()) < 80


def test_a_line_that_many_documents_hold_makes_no_region(spark, monkeypatch):
    """Made-up texts that share one line and nothing else."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    line = " ".join(word() for _ in range(14))
    docs = spark.createDataFrame([(i, " ".join([line, *[word() for _ in range(20)]])) for i in range(200)],
                                 "doc_id bigint, text string").repartition(2)
    met, in_reach = [], shingle_join._in_reach

    def watched(regions, *rest):
        met.append(regions.count())
        return in_reach(regions, *rest)
    monkeypatch.setattr(shingle_join, "_in_reach", watched)
    assert shingle_join.linked_documents(docs).where("doc_id = component_id").count() == 200
    assert met == [0]


def test_texts_that_no_region_needs_stay_out_of_the_join(spark):
    docs = spark.range(3000).selectExpr("id as doc", "concat('text ', id) as text")
    bodies = shingle_join._bodies(docs, spark.createDataFrame([(7,), (2048,)], "id bigint"))
    assert sorted(r.d for r in bodies.collect()) == [7, 2048]
    plan = bodies._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("MapInArrow") < plan.index("place")


def test_region_pruning_keeps_every_similar_pair():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 1 << 64, 300, np.uint64))
    sets = [np.unique(np.concatenate([draw.choice(base, 290, replace=False), draw.integers(0, 1 << 64, k, np.uint64)]))
            for k in range(0, 60, 3)] + [np.unique(draw.integers(0, 1 << 64, 300, np.uint64)) for _ in range(10)]
    spread = np.array([np.bincount((s >> np.uint64(58)).astype(int), minlength=64) for s in sets])
    keep = shingle_join.in_reach(np.array([len(s) for s in sets]), spread, len(sets) - 1, 80)
    for a, b in combinations(range(len(sets) - 1), 2):
        if shingle_join.similar(sets[a], sets[b], 80)[0]:
            assert keep[a] and keep[b]
    assert not keep[-10:].any()


def test_repeated_passages_match_a_search_of_all_windows(docs, none):
    first, want = {}, {}
    words = {i: WORD.findall(t or "") for i, t, *_ in _texts()}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = repeated_passages.without_repeats(docs, ["doc_id", "score", "row"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert any(n for _, n, _ in want.values())
    assert repeated_passages.without_repeats(none, ["doc_id"]).count() == 0


def test_excerpts_of_one_owner_are_split_to_fit_a_shard(spark, monkeypatch):
    """The first of these made-up texts owns all common phrases, one of them met in ever new surroundings."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    phrases = [[word() for _ in range(6)] for _ in range(12)]
    passages = [[word() for _ in range(5)] + draw.choice(phrases[:2]) + [word() for _ in range(5)] for _ in range(8)]
    texts = [sum(phrases, [])]
    for _ in range(120):
        parts = [draw.choice(phrases), phrases[0], draw.choice(passages), draw.choice(phrases)]
        texts.append(sum(([word() for _ in range(9)] + p for p in parts), []))
    for _ in range(12):
        opening = phrases[0] + [word() for _ in range(14)]
        texts += [opening + [word() for _ in range(9)] for _ in range(3)]
    first, want = {}, {}
    for i, w in enumerate(texts):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    largest, matched = [], repeated_passages._matched

    def watched(excerpts, *rest):
        sizes = excerpts.groupBy("owner").agg(F.sum(F.octet_length("words")).alias("size"))
        largest.append(sizes.agg(F.max("size")).first()[0] or 0)
        return matched(excerpts, *rest)

    monkeypatch.setattr(repeated_passages, "_matched", watched)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_SHARD", 2000)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    rows = repeated_passages.without_repeats(docs, ["doc_id"]).collect()
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in rows} == want
    assert len(largest) == 3 and max(largest) <= 2000


def test_frequent_parts_are_encoded_once_however_many_rare_ones_come():
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    codec, encoded = piece_encoding.PieceCodec(path), []
    one = codec.kept.find
    codec.kept.find, codec.kept.most = lambda part: encoded.append(part) or one(part), 20
    for i in range(200):
        assert codec.digest(f"the sea {i}") == piece_encoding.codec(path).digest(f"the sea {i}")
        assert len(codec.kept) <= 20 and len(codec.kept.older) <= 20
    assert len(encoded) == len(set(encoded)) == 202


def test_piece_encoding_matches_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    codec, library, draw = piece_encoding.codec(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    texts = [t or "" for _, t, *_ in _texts()]
    texts += ["".join(draw.choice("thesingorad  \n\té▁日.,<0x>") for _ in range(draw.randint(1, 70))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids)


@pytest.fixture(scope="module")
def ids():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return {i: [*t.encode(x or "", add_special_tokens=False).ids, 2] for i, x, *_ in _texts()}


def test_two_fit_places_every_id_once(docs, none, ids):
    rows = two_fit.pack_documents(docs, 1024).collect()
    at = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == at.get(r.doc_id, 0) and r.length <= 1024
        at[r.doc_id] = r.start + r.length
        assert zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert at == {i: len(x) for i, x in ids.items()}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and len(filled) <= sum(filled.values()) // 1024 + 2
    assert two_fit.pack_documents(none).count() == 0


def test_two_fit_swaps_the_smallest_piece_for_a_tighter_pair():
    sequence, _ = two_fit.pack(np.array([6, 3, 2, 2]), 10)
    assert sequence.max() == 1 and sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_packed_rows_hold_every_document_without_loss(docs, none, ids):
    found = {}
    for r in packed_matrix.packed_rows(docs, 1024).collect():
        row = np.frombuffer(r.ids, "<u2")
        assert len(row) == 1024 and r.cu_seqlens[-1] == r.n_ids and not row[r.n_ids:].any()
        where = np.frombuffer(r.position_ids, "<u2")
        assert where[:r.n_ids].tolist() == [i for a, b in zip(r.cu_seqlens, r.cu_seqlens[1:]) for i in range(b - a)]
        for k, key in enumerate(zip(r.doc_ids, r.pieces, strict=True)):
            found[key] = row[r.cu_seqlens[k]:r.cu_seqlens[k + 1]].tolist()
    whole = {}
    for doc, piece in sorted(found):
        whole.setdefault(doc, []).extend(found[doc, piece])
    assert whole == ids
    assert packed_matrix.packed_rows(none).count() == 0


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(spark, none):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 7 = 0, null, repeat('é', id % 5)) as text", "'x' as shard")
    got = hash_tree.place(rows, hash_tree.even_tree(40), hash_tree.even_tree(41)).toPandas()
    for _, g in got.groupby("shard"):
        assert sorted(g.slot) == list(range(len(g)))
    assert set(got.grown_shard[got.grown_shard != got.shard]) == {40}
    assert (got["size"] == [16 if i % 7 == 0 else 16 + 2 * (i % 5) for i in got.doc_id]).all()
    assert hash_tree.place(none, hash_tree.even_tree(4), hash_tree.even_tree(5)).count() == 0


def test_a_heavier_shard_moves_rows_only_towards_itself(spark):
    tree = hash_tree.even_tree(12, first_regions=3, racks=2)
    changed = next(s for s in tree if s.shard == 4)
    heavier = [hash_tree.Shard(s.shard, s.region, s.rack, 3.0 if s is changed else 1.0) for s in tree]
    place = {s.shard: s for s in tree}
    rows = spark.range(4000).select(hash_tree.tree_shard(F.col("id"), tree), hash_tree.tree_shard(F.col("id"), heavier)).collect()
    moved = [(place[a], place[b]) for a, b in rows if a != b]
    assert moved and sum(b == 4 for _, b in rows) > 1.5 * sum(a == 4 for a, _ in rows)
    for before, after in moved:
        assert after.region == changed.region
        if before.region == after.region:
            assert after.rack == changed.rack
            assert before.rack != after.rack or after == changed


def test_language_and_toxicity_are_learned_from_labels_alone(spark, none):
    """Invented words stand in for two languages and for insults."""
    draw = random.Random(4)
    kinds = {"aa": ["bola", "kima", "tora", "luma"], "bb": ["strk", "vlst", "prnd", "gzht"]}
    rows = []
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        words = [draw.choice(kinds[lang]) for _ in range(30)]
        toxic = i % 5 == 0
        rows.append((i, " ".join(words + ["zurgl", "dremp"][:1 + i % 2] * toxic), lang, int(toxic), "x"))
    docs = spark.createDataFrame([*rows, (900, None, None, None, "x"), (901, "123 ...", None, None, "x")],
                                 "doc_id bigint, text string, lang string, toxic int, score string")
    network = byte_language.fit(docs, docs.doc_id % 3 != 1)
    got = {r.doc_id: r for r in byte_language.predict(docs, network, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows if i % 3 == 1)
    assert got[900].lang_pred == got[901].lang_pred == "und" and byte_language.predict(none, network, ["doc_id"]).count() == 0
    labels = docs.select("doc_id", "toxic")
    machine = factorization.fit(docs, labels, labels.doc_id % 4 != 2)
    scores = {r.doc_id: r.score for r in factorization.score(docs, machine, ["doc_id"]).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, _, toxic, _ in rows if i % 4 == 2)
    assert 0 <= scores[900] < 0.3


def test_rows_are_chosen_as_by_a_plain_best_fit():
    draw = np.random.default_rng(9)
    for _ in range(100):
        lengths = draw.integers(1, 33, draw.integers(1, 60))
        row, offset = packed_matrix.best_fit(lengths, 32)
        free: list[int] = []
        for piece in np.argsort(-lengths, kind="stable"):
            fitting = [f for f in free if f >= lengths[piece]]
            space = min(fitting, default=32)
            if fitting:
                free.remove(space)
            free.append(space - lengths[piece])
            assert offset[piece] == 32 - space
        assert sorted(32 - np.bincount(row, lengths)) == sorted(free)


def test_toxicity_that_only_pairs_of_words_show(spark):
    """Invented words: each insult is harmless next to one group's name and toxic next to the other's."""
    draw = random.Random(5)
    rows = []
    for i in range(3000):
        insult, group = draw.randrange(2), draw.randrange(2)
        words = [draw.choice(["bola", "kima", "tora", "luma"]) for _ in range(12)]
        rows.append((i, " ".join([*words, ["zurgl", "vrank"][insult], ["dremps", "holts"][group]]), int(insult == group)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    machine = factorization.fit(docs, docs, docs.doc_id % 5 != 0)
    scores = {r.doc_id: r.score for r in factorization.score(docs, machine, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0]) > 0.98


def test_the_digests_of_whole_documents_match_sentencepiece(spark, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", None, "Hello  world", " été\n\tx ", "语言 \u0000 ok", "a" * 3000, "the end. " * 500, "the end. " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in piece_encoding.encoded_digests(docs).collect():
        ids = library.encode(texts[r.doc_id] or "") + [library.eos_id()]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert piece_encoding.encoded_digests(none).count() == 0
