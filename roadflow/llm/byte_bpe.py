"""Byte-pair encoding to token ids, and decoding back to text.

Encoding uses per-prefix dynamic programming instead of repeated merging.  For
every prefix of a word exactly one token can end its encoding.  A suffix
automaton over the vocabulary lists the tokens that end at each position; the
one whose left neighbour is the stored last token of the shorter prefix, and
forms a *compatible pair* with it, is stored.  Following these back-pointers
from the end of the word gives the ids.

Two tokens are compatible when merging would never join text across their
border (see ``PairTest``).  Words repeat, so every worker keeps a bounded cache
of encoded words.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the words that byte-level vocabularies are merged within.
WORDS = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and token pairs that a worker remembers before it starts afresh.
CACHED_WORDS = 300_000
NEVER = 1 << 60


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairTest:
    """Whether byte-pair merging leaves a border between two neighbouring tokens.

    The pieces that touch the border while the left token is built are its
    *right spine*: its last byte, the piece that swallows it, and so on up to the
    token.  The right token has a left spine.  Each piece lives until the merge
    that swallows it.  The border falls if two pieces that touch it at the same
    time have a merge of their own that comes before both their ends.
    """

    def __init__(self, parts: dict[int, tuple[int, int]], ranks: dict[tuple[int, int], int]):
        self.parts, self.ranks = parts, ranks
        self.spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.known: dict[tuple[int, int], bool] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces at one border of ``token``, smallest first, each with the rank that ends it."""
        if (token, side) not in self.spines:
            out, end, piece = [], NEVER, token
            while True:
                out.append((piece, end))
                if piece not in self.parts:
                    break
                end = self.ranks[self.parts[piece]]
                piece = self.parts[piece][side]
            self.spines[token, side] = out[::-1]
        return self.spines[token, side]

    def meets_whole(self, left: int, right: int) -> bool:
        """Whether both tokens are completed before any merge joins text across their border."""
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while i < len(a) - 1 or j < len(b) - 1:
            (x, x_end), (y, y_end) = a[i], b[j]
            joined = self.ranks.get((x, y), NEVER)
            # Equal merges run from left to right: the left token's own comes first.
            if joined < x_end and joined <= y_end and joined != NEVER:
                return False
            if x_end <= y_end:
                i += 1
            else:
                j += 1
        return True

    def __call__(self, left: int, right: int) -> bool:
        key = (left, right)
        if key not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[key] = key not in self.ranks and self.meets_whole(left, right)
        return self.known[key]


class Encoder:
    """Encodes texts with the vocabulary of a tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        ranks = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in reversed(pairs)}
        self.compatible = PairTest(parts, ranks)
        self.letters = {b: c for b, c in enumerate(byte_alphabet())}
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.words = regex.compile(WORDS)
        self.automaton = ahocorasick.Automaton()
        whole: dict[int, bool] = {}
        for token, i in sorted(vocab.items(), key=lambda x: len(x[0])):
            # A token that merging never builds from its own text can't be in any encoding.
            whole[i] = i not in parts or (whole[parts[i][0]] and whole[parts[i][1]] and self.compatible.meets_whole(*parts[i]))
            if whole[i]:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.cache: dict[str, bytes] = {}

    def word(self, text: str) -> bytes:
        """The ids of one word, as 32-bit integers."""
        symbols = text.encode().decode("latin-1").translate(self.letters)
        last: list[tuple[int, int]] = [(0, 0)] * len(symbols)
        told, done = self.compatible.known.get, -1
        for end, found in self.automaton.iter(symbols):
            if end != done:
                start = end - found[1]
                if start >= 0:
                    pair = (last[start][0], found[0])
                    fits = told(pair)
                    if not (self.compatible(*pair) if fits is None else fits):
                        continue
                last[end], done = found, end
        ids, at = [], len(symbols) - 1
        while at >= 0:
            token, length = last[at]
            ids.append(token)
            at -= length
        return array("i", ids[::-1]).tobytes()

    def plain(self, text: str) -> bytes:
        words, cache = self.words.findall(text), self.cache
        if len(cache) > CACHED_WORDS:
            # The words met first are the frequent ones.
            cache = self.cache = dict(islice(cache.items(), CACHED_WORDS // 2))
        try:
            return b"".join(map(cache.__getitem__, words))
        except KeyError:
            for w in words:
                if w not in cache:
                    cache[w] = self.word(w)
            return b"".join(map(cache.__getitem__, words))

    def __call__(self, text: str) -> bytes:
        if not self.special or not self.special.search(text):
            return self.plain(text)
        return b"".join(np.int32(self.specials[part]).tobytes() if part in self.specials else self.plain(part) for part in self.special.split(text))


class Decoder:
    """Turns ids back into text; bytes that are not UTF-8 become replacement characters."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        known = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t, i in tokens.items()}
        self.bytes = pa.array([known.get(i, b"") for i in range(max(known, default=0) + 1)], pa.large_binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        """The texts of many lists of ids at once: all their bytes in one piece, cut at each list's end."""
        found = self.bytes.take(ids.flatten())
        _, ends, data = found.buffers()
        lists = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
        cuts = np.frombuffer(ends, np.int64)[found.offset :][lists] if len(found) else np.zeros(len(lists), np.int64)
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(cuts), data or pa.py_buffer(b""))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            whole = memoryview(data)
            return pa.array([bytes(whole[a:b]).decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())
        return texts.cast(pa.string())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and ``ids`` array<int>, one row per input row.

    ``tokenizer`` is the path of a byte-level tokenizer file.  Strings of special
    tokens inside a text become those tokens.  A null text counts as empty and has
    no ids; null and repeated document ids pass through.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [encoder(t.as_py()) for t in part.column(1)]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids)], [id_col, "ids"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of encoded rows: the id column, ``ids`` and ``text``, one row per input row.

    Null ids give an empty text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.select(F.col(id_col), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), decoder(part.column(1))], [id_col, "ids", "text"])

    return rows.mapInArrow(run, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, ids array<int>, text string")
