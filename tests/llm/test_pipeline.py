"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, doc string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(f"w{k}" for k in range(12))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def documents(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), 1, "d") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(seed, n=40):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(1000)}" for _ in range(n))


def test_one_of_each_group_stays(spark, tables):
    a, b, c = (sentence(k) for k in "abc")
    rows = [(1, a), (2, a), (3, a + " more"), (1, b), (4, None), (5, ""), (5, ""), (None, c), (None, c), (6, b.upper())]
    found = [(r.doc_id, r.text) for r in pipeline.one_of_each(spark, documents(spark, rows), tables).collect()]
    texts = [t for _, t in found]
    assert sum(t in (a, a + " more") for t in texts) == 1
    assert sum(t in (b, b.upper()) for t in texts) == 1  # shares an id with another text, and isn't lost
    assert texts.count(c) == 1 and texts.count(None) == 1 and texts.count("") == 1 and len(found) == 5


def test_benchmark_passages_go(spark, tables):
    held = "so " + " ".join(f"W{k}" for k in range(1, 11)) + " end"
    rows = [(1, held), (2, sentence(1)), (1, sentence(2)), (3, None)]
    found = pipeline.free_of_benchmarks(spark, documents(spark, rows), tables).collect()
    assert {(r.doc_id, r.text) for r in found} == set(rows[1:])


def test_secrets_are_masked(spark, tables):
    # Made-up credentials.  The second one is found by two rules whose places overlap.
    rows = [(1, "a password = hunter2x! b"), (2, "token: deadbeefdeadbeefdeadbeef0123 é end"), (3, "nothing"), (4, None)]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in pipeline.masked_secrets(spark, docs, tables).collect()}
    assert "hunter2x" not in found[1].text and found[1].text.startswith("a ") and found[1].text.endswith("! b")
    assert "deadbeef" not in found[2].text and found[2].text.endswith(" é end") and found[2].text.count(pipeline.MASK) == 1
    assert found[3].text == "nothing" and found[4].text is None
    assert all(r.n_chars == len(r.text or "") for r in found.values())


def test_documents_of_a_known_language_stay(spark, tables):
    words = "the river ran past an old mill and children played there until evening came over quiet fields".split()
    text = lambda k: " ".join(random.Random(k).choices(words, k=60))
    rows = [(k, text(k)) for k in range(40)] + [(100, None), (101, ""), (102, "12 34 !"), (103, "жук щёл через площадь объявлений " * 5)]
    docs = documents(spark, rows).withColumn("lang", pipeline.F.expr("if(doc_id < 100, 'en', null)"))
    found = pipeline.known_language(spark, docs, tables)
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == set(range(40))


@pytest.mark.parametrize("rows", [[], [(1, "one two"), (1, None)]])
def test_stages_keep_the_columns(spark, tables, rows):
    docs = documents(spark, rows)
    for name, stage in pipeline.STAGES[1:]:
        out = stage(spark, docs, tables)
        assert out.count() == len(rows)
        if name != "tokens":
            assert out.schema.simpleString() == docs.schema.simpleString()
    assert {"ids", "n_tokens"} <= set(out.columns)


def test_all_stages_in_a_row(spark, sf0001):
    out = pipeline.run(spark, sf0001)
    total = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    assert 0 < out.count() < total and out.where("n_tokens <> size(ids)").count() == 0
