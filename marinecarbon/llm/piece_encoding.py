"""SentencePiece BPE encoding and decoding by backtracking.

Merging pairs by score gives one encoding of a text. It is also the only one in which every two neighbouring
pieces are compatible: merged from scratch, their joint text falls back into the same two pieces. The encoder
walks forward with the longest piece at each place (found by an Aho-Corasick automaton), takes a shorter one where
two neighbours aren't compatible, and steps back where none is left; places that proved dead are remembered in a bit
field, so none is tried twice. Where all longest pieces are compatible, as in most words, the first walk is the answer.

No piece holds a space sign after another character, so texts fall apart before each run of space signs. Parts
are encoded on their own, and frequent ones are kept for reuse.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
PARTS_KEPT, PAIRS_KEPT = 400_000, 400_000  # per process, and up to as many older ones
LONGEST_KEPT = 64
NEVER = float("-inf")


class Kept(dict):
    """Results of ``find`` by key, found when first asked for.

    A full store starts anew and takes over what is asked for again, so frequent keys stay and rare ones go.
    """

    def __init__(self, find: Callable, most: int, worth: Callable = lambda key: True):
        super().__init__()
        self.find, self.most, self.worth, self.older = find, most, worth, {}

    def __missing__(self, key):
        found = self.older.pop(key, None)
        if found is None:
            found = self.find(key)
        if self.worth(key):
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a BPE model with byte fallback and a leading space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        if model.normalize(" a  Ａ\tﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}Ａ\tﬁ{SPACE}":
            raise ValueError(f"{path}: only models that keep texts as they are and add a leading space")
        self.end = model.eos_id()
        self.text = {i: "" if model.is_control(i) else model.id_to_piece(i) for i in ids}
        self.byte = {i: int(model.id_to_piece(i)[3:-1], 16) for i in ids if model.is_byte(i)}
        self.byte_id = {b: i for i, b in self.byte.items()}
        self.id = {self.text[i]: i for i in ids if not special(i)}
        self.score = {p: model.get_score(i) for p, i in self.id.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.id):
            raise ValueError(f"{path}: a piece holds a space sign after another character")
        # A character without a piece counts as a piece too, with a number above all ids.
        self.ids = len(self.text)
        # The next shorter piece that a piece starts with; its first character, known or not, ends the chain.
        self.shorter = {i: next((self._number(p[:n]) for n in range(len(p) - 1, 0, -1) if p[:n] in self.id or n == 1), None)
                        for p, i in self.id.items()}
        self.size = {i: len(p) for p, i in self.id.items()}
        self.automaton = ahocorasick.Automaton()
        for p, i in self.id.items():
            self.automaton.add_word(p, i)
        self.automaton.make_automaton()
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.id if len(p) > 1))
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]" * bool(alone))
        self.pairs = Kept(self._compatible, PAIRS_KEPT)
        self.kept = Kept(self._part, PARTS_KEPT, lambda part: len(part) <= LONGEST_KEPT)

    def _number(self, piece: str) -> int:
        return self.id[piece] if piece in self.id else self.ids + ord(piece)

    def _compatible(self, pair: int) -> bool:
        """Whether merging the text of two pieces (left << 24 | right) from its characters ends in these two."""
        left, right = [self.text[i] if i < self.ids else chr(i - self.ids) for i in (pair >> 24, pair & 0xFFFFFF)]
        score, symbols, edge = self.score.get, list(left + right), len(left)
        found = [score(a + b, NEVER) for a, b in zip(symbols, symbols[1:], strict=False)]
        while found and (best := max(found)) != NEVER:
            i = found.index(best)
            if i == edge - 1:  # a merge across the edge is never undone
                return False
            edge -= i < edge
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del found[i]
            if i:
                found[i - 1] = score(symbols[i - 1] + symbols[i], NEVER)
            if i < len(found):
                found[i] = score(symbols[i] + symbols[i + 1], NEVER)
        return edge == 1 and len(symbols) == 2

    def _walk(self, part: str) -> list[int]:
        """The pieces of one part, by number."""
        longest, size, pairs, shorter = {}, self.size, self.pairs, self.shorter
        for end, i in self.automaton.iter(part):
            longest[end + 1 - size[i]] = i
        out: list[int] = []
        at, dead, whole = 0, 0, len(part)
        piece = longest.get(0)
        while at < whole:
            if piece is None:
                piece = self.ids + ord(part[at])
            while piece is not None and (dead >> (at + size.get(piece, 1)) & 1 or (out and not pairs[out[-1] << 24 | piece])):
                piece = shorter.get(piece)
            if piece is not None:
                out.append(piece)
                at += size.get(piece, 1)
                piece = longest.get(at)
            else:
                dead |= 1 << at
                piece = out.pop()
                at -= size.get(piece, 1)
        return out

    def encode_part(self, part: str) -> list[int]:
        text, pairs = self.text, self.pairs
        ids = [i for _, i in self.automaton.iter_long(part)]
        if "".join([text[i] for i in ids]) == part:
            for a, b in zip(ids, ids[1:], strict=False):
                if not pairs[a << 24 | b]:
                    break
            else:
                return ids
        ids = self._walk(part)
        if max(ids) < self.ids:
            return ids
        return [i for p in ids for i in ([p] if p < self.ids else [self.byte_id[b] for b in chr(p - self.ids).encode()])]

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without an end id."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return [i for part in self.parts.findall(marked) for i in self.encode_part(part)]

    def _decode_pieces(self, ids: list[int]) -> str:
        if self.byte.keys().isdisjoint(ids):
            return "".join([self.text[i] for i in ids]).replace(SPACE, " ")
        out, run = [], bytearray()
        for i in [*ids, -1]:
            if i in self.byte:
                run.append(self.byte[i])
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            if i >= 0:
                out.append(self.text[i].replace(SPACE, " "))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the leading space that encoding adds."""
        return self._decode_pieces(ids).removeprefix(" ")

    def _part(self, part: str) -> tuple[str, str]:
        """(ids as text, decoded text) of a part."""
        ids = self.encode_part(part)
        return " ".join(map(str, ids)), self._decode_pieces(ids)

    def digest(self, text: str) -> tuple[int, str, str]:
        """(number of ids with the end id, SHA-256 of the ids joined by spaces, SHA-256 of the decoded text)."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        found = list(map(self.kept.__getitem__, self.parts.findall(marked)))
        ids = " ".join([*[f[0] for f in found], str(self.end)])
        decoded = "".join([f[1] for f in found]).removeprefix(" ")
        return ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@functools.cache
def codec(path: str) -> PieceCodec:
    """The codec of a model file; one per process."""
    return PieceCodec(path)


def encoded_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None
                    ) -> DataFrame:
    """Encodes every whole text with an end id and decodes it again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A NULL text counts as empty: the end id alone, and an empty decoded text. Every row is answered, repeated ones
    and those without an id too; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)).digest
        for batch in batches:
            n, ids, decoded = zip(*(digest(t.as_py() or "") for t in batch["text"]), strict=True) if len(batch) else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
