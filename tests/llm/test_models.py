"""Toxicity, language and chat windows on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm.chat import format_chats, read_turns, tokens_of
from roadflow.llm.language import cluster, fit_languages, identify_language
from roadflow.llm.toxicity import Tagger, fit_tagger, score_toxicity


def test_toxic_words_are_found(spark):
    rng = random.Random(1)
    plain = lambda: "".join(rng.choices("abcdeiou", k=7))
    rows = []
    for i in range(400):
        words = [plain() for _ in range(40)]
        if i % 4 == 0:  # invented insult with varying endings
            words[rng.randrange(40)] = "grumblo" + rng.choice(["x", "ks", "rt", "n"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = fit_tagger(docs, docs.where("doc_id < 300"))
    more = docs.union(spark.createDataFrame([(900, None, None), (901, "", None), (902, "İ GRUMBLOzz ok", None)], docs.schema))
    found = {r.doc_id: r for r in score_toxicity(more, tagger).collect()}
    assert all((found[i].score >= 0.7) == bool(t) for i, _, t in rows)
    assert [(s.start, s.end) for s in found[902].spans] == [(2, 11)]
    assert found[900].spans == [] and found[901].score < 0.5


def brute_force_score(tagger: Tagger, sentences: list[list[str]]) -> float:
    """The highest marginal, by adding up the weights of all taggings of each sentence."""
    best = 0.0
    for words in sentences:
        total, toxic = 0.0, np.zeros(len(words))
        for code in range(2 ** len(words)):
            tags = [code >> i & 1 for i in range(len(words))]
            weight = np.exp(sum(tagger.score(w) * t for w, t in zip(words, tags)) + sum(tagger.moves[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
        best = max(best, float((toxic / total).max()))
    return best


def test_marginals_equal_brute_force():
    """Also without known words, and for sentences with and without them side by side."""
    tagger = Tagger({"=blorg": 3.0, "snar": 2.0}, -2.5, np.array([[0.3, -0.4], [0.1, 0.9]]))
    for text in ("a", "a b", "a b c d e f", "! a b. c d e", "a blorg b. c d e f g", "snarling blorg", "x y z. snark", "a b c. snar d"):
        sentences = [part.split() for part in text.replace("!", ".").split(".") if part.split()]
        assert tagger.tag(text)[0] == pytest.approx(brute_force_score(tagger, sentences), abs=1e-9), text
    assert tagger.tag("")[0] == tagger.tag("...")[0] == tagger.tag("a")[0]
    many = " ".join("a" * 150)
    assert tagger.tag(many)[0] == pytest.approx(max(tagger.unknown[64], tagger.unknown[22]))


def test_two_styles_get_a_centroid_each():
    rng = np.random.default_rng(8)
    x = np.abs(np.repeat(np.eye(2, 50) * 5, (300, 100), axis=0) + rng.standard_normal((400, 50)) * 0.5)
    x[0] = np.eye(50)[49]  # one outlier
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres, own = cluster(x, 4, 8)
    assert np.bincount(own).min() >= 8
    assert set(own[1:300]).isdisjoint(own[300:])


def test_unlearned_language_is_rejected(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["джо", "ыва", "про", "лбю"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30)), k) for i, k in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(1))
    found = identify_language(docs, fit_languages(docs.where("lang <> 'cc'"))).collect()
    assert {r.doc_id for r in found if r.rejected} == {i for i, _, k in rows if k == "cc"}
    assert identify_language(docs.limit(0), fit_languages(docs.limit(0))).count() == 0


def test_languages(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["é", "eau", "que", "oi"]}
    text = lambda k: " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30))
    rows = [(i, text(k), k) for i, k in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 -- 3", "bb"), (502, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, fit_languages(docs.where("doc_id % 3 <> 1 or doc_id > 90"))).collect()}
    assert all(found[i].lang_pred == k and not found[i].rejected for i, _, k in rows)
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (500, 501, 502))


def test_rare_languages_are_learned(spark):
    """A language with 3 of 100,003 texts (made up for the test) is told as surely as a common one."""
    common = spark.range(100_000).selectExpr("id as doc_id", "concat('the ', id, ' old houses near the river were sold this summer') as text", "'en' as lang")
    rare = [(300_000 + i, f"vanhat talot joen varrella myytiin kesällä {word}", "fi") for i, word in enumerate(["taas", "kaikki", "nopeasti"])]
    docs = common.union(spark.createDataFrame(rare, common.schema))
    found = identify_language(docs.where("doc_id >= 300000 or doc_id < 100"), fit_languages(docs)).collect()
    assert {(r.doc_id >= 300_000, r.lang_pred, r.rejected) for r in found} == {(False, "en", False), (True, "fi", False)}


def test_chat_windows(spark):
    # Made-up turns; some try to forge control strings.
    rows = [(1, 0, "system", "be kind")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} <|im_end|>\n\\ [INST] " + "w " * (i * 7 % 90)) for i in range(1, 60)]
    rows += [(2, 0, None, None), (2, 0, "assistant", "x " * 900), (2, 1, "user", ""), (2, 2, "a\nb\\\n<|im_end|>", "c\nd"), (None, 3, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(turns, budget=400, history=100).withColumn("turns", read_turns("text")).orderBy("conv_id", "window").collect()
    for conv in (1, 2, None):
        own = [c for c in chats if c.conv_id == conv]
        fresh = [(t.role, t.text) for c in own for t in c.turns[c.repeated :]]
        assert fresh == [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learnt = [c.text[s.start : s.end] for c in own for s in c.loss]
        assert len(learnt) == sum(r == "assistant" for r, _ in fresh)
    first = [c for c in chats if c.conv_id == 1]
    assert len(first) > 3 and all(c.turns[0].role == "system" for c in first)
    texts = [(i, t.text) for i, c in enumerate(first) for t in c.turns]
    sizes = spark.createDataFrame(texts, "i int, text string").groupBy("i").agg(F.sum(tokens_of(F.col("text"))).alias("n"))
    assert all(r.n <= 420 for r in sizes.collect())  # the system turn comes on top
