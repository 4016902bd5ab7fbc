"""Token counts of texts under a byte-pair vocabulary with word ends.

Every word starts as a linked list of symbols.  A heap holds the adjacent pairs
that can merge, lowest rank first; each pop joins one pair and offers the two new
neighbouring pairs.  The count is the number of initial symbols minus the number
of merges: no token ids are made.  Words repeat, so every worker keeps a bounded
cache of word counts.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.byte_bpe import byte_alphabet

#: Words that a worker remembers.
CACHED_WORDS = 1_000_000
#: Letters that the tokenizer lowers otherwise than Python: the final sigma, and two newer than Python's tables.
LOWERED = (("Σ", "σ"), ("\ua7cb", "\u0264"), ("\ua7dc", "\u019b"))


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens byte-pair merging leaves of ``symbols``."""
    n = len(symbols)
    right, left, merges = [*range(1, n), -1], list(range(-1, n - 1)), 0
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, a, b = heappop(heap)
        j = right[i]
        # Either part may have been merged since this pair was offered.
        if j < 0 or symbols[i] != a or symbols[j] != b:
            continue
        symbols[i], symbols[j], merges = a + b, "", merges + 1
        k = right[i] = right[j]
        if k >= 0:
            left[k] = i
            if (pair := (a + b, symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i, *pair))
        h = left[i]
        if h >= 0 and (pair := (symbols[h], a + b)) in ranks:
            heappush(heap, (ranks[pair], h, *pair))
    return n - merges


class Counter:
    """Counts tokens as the tokenizer file (its JSON text) defines them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(model["merges"])}
        self.end = model.get("end_of_word_suffix") or ""
        self.letters = {b: c for b, c in enumerate(byte_alphabet())}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        names = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.cache: dict[str, int] = {}

    def word(self, text: str) -> int:
        symbols = list(text.encode().decode("latin-1").translate(self.letters))
        symbols[-1] += self.end
        return merged_length(symbols, self.ranks)

    def plain(self, text: str) -> int:
        # Letters are lowered one by one, without the final form of sigma.
        text = unicodedata.normalize("NFC", text)
        for capital, small in LOWERED:
            text = text.replace(capital, small)
        text = text.lower()
        words, cache = self.words.findall(text), self.cache
        if len(cache) > CACHED_WORDS:
            # The words met first are the frequent ones.
            cache = self.cache = dict(islice(cache.items(), CACHED_WORDS // 2))
        try:
            return sum(map(cache.__getitem__, words))
        except KeyError:
            for w in words:
                if w not in cache:
                    cache[w] = self.word(w)
            return sum(map(cache.__getitem__, words))

    def __call__(self, text: str) -> int:
        if not self.special or not (found := self.special.findall(text)):
            return self.plain(text)
        return len(found) + sum(map(self.plain, self.special.split(text)))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens in every text: the id column, ``n_bytes`` and ``n_tokens``, one row per input row.

    ``tokenizer`` is the path of a tokenizer file whose words end in a marked
    symbol.  A string of a special token inside a text counts as one token.  A null
    text counts as empty: 0 bytes and 0 tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            counts = pa.array([counter(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], [id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
