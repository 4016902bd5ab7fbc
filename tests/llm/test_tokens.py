"""Token ids and counts must equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from roadflow.llm.byte_bpe import decode, encode
from roadflow.llm.token_counts import count_tokens

#: Made-up texts with odd spacing, special tokens and repeated letters.
TEXTS = [None, "", " ", "the thing's  end\n\n<|endoftext|>x", "aaaaaaaaaa aaaa", "É ñ ß 12345 ΑΣ", "a" * 5000, "\t\r\n 💡💡", "same", "same", "x\ua7cb \ua7dcy"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    parts = ["ab", "th", "ing", " ", "  ", "\n", "é", "'s", "01", ".,", "<|endoftext|>"]
    return TEXTS + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]


def test_ids_and_round_trip(spark, texts):
    file = path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    rows = {r.doc_id: r for r in decode(encode(docs, file), file).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].text == (text or "")


def test_counts(spark, texts):
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in count_tokens(docs, file).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode(none, path("byte_bpe_50k.json")).count() == 0
    assert count_tokens(none, path("word_bpe_49k.json")).count() == 0
