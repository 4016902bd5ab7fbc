"""Exact copies against plain grouping."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadflow.llm.exact_dedup import Exchange, exact_copies, merge_tree

SCHEMA = "doc_id long, text string, digest string, keep int, size int"


def expected(rows, best):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for text, ids in groups.items():
        keep = best([i for i in ids if i is not None], default=None)
        out += [(i, keep, len(ids), i == keep, sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("largest", [False, True])
def test_groups_equal_plain_grouping(spark, largest):
    rows = [(1, "a"), (2, "a "), (3, "A"), (4, None), (5, ""), (6, "a"), (7, "é" * 300_000), (8, "é" * 300_000), (9, "é"), (6, "a"), (None, "a"), (None, "b"), (None, "b"), (-3, "a")]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4)
    found = exact_copies(docs, largest=largest)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, max if largest else min)


def test_runs_meet_over_several_rounds(spark):
    """27 partners in three rounds: a text with a third of all rows, pairs, and single ones."""
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 2000).cast("string"))
    digests = spark.range(0, 5000, 1, 7).select("id", F.concat(F.unhex(F.sha2(text, 256)), F.lit(b"\0" * 8)).alias("digest"), text.alias("text"))
    found = {tuple(r) for r in merge_tree(digests.select("id", "digest"), Exchange(3, 3), False).collect()}
    told = digests.groupBy("digest").agg(F.min("id"), F.count("*").alias("n")).where("n > 1").collect()
    assert found == {tuple(r) for r in told} and len(found) > 1000


def test_number_of_partners_follows_the_rows():
    assert Exchange.of(0).partners == 16
    for rows in (10**7, 10**9, 10**11):
        exchange = Exchange.of(rows)
        assert exchange.fan <= 16 and rows / 65_536 <= exchange.partners < 4 * rows / 65_536


def test_no_documents(spark):
    found = exact_copies(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and found.count() == 0
