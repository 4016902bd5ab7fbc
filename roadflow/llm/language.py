"""Language identification by the nearest of several centroids per language.

A text becomes a vector: the trigrams of its letters, hashed to a fixed number of places,
weighted by TF-IDF and scaled to length 1.  The training texts of each language are
clustered, so that prose, lists or shouted headlines each have a centroid of their
own.  A text takes the language of the centroid with the highest cosine.  It is
*rejected* if even that centroid is much farther away than its own training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_rdd_checkpoint_dir

#: Places that trigrams are hashed to.
PLACES = 4096
#: Texts that are turned into vectors at once.
TOGETHER = 256
#: ASCII letters and all bytes of other letters stay, the rest becomes blank.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Language of texts without letters.
UNDETERMINED = "und"


def trigram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed trigram of lower-case letters occurs, one row per text."""
    data = [(" " + t.lower() + "  ").encode().translate(LETTERS) for t in texts]
    codes = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    places = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    rows = np.repeat(np.arange(len(data)), [len(d) for d in data])[: len(places)]
    told = (codes[:-2] | codes[1:-1] | codes[2:]) != 32  # three blanks say nothing
    return np.bincount((rows * PLACES + places)[told], minlength=len(data) * PLACES).reshape(len(data), PLACES)


@dataclass
class Centroids:
    """``vectors`` has a row per centroid, ``floors`` the lowest cosine each accepts."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        x = (np.log1p(counts) * self.idf).astype(np.float32)
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to the nearest centroid (0 to 1) and whether it is rejected."""
        if not len(self.vectors):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        near = self.weigh(trigram_counts(texts)) @ self.vectors.T
        best = near.argmax(1)
        score = near[np.arange(len(texts)), best].astype(float)
        letters = np.array([any(map(str.isalpha, t)) for t in texts])
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, letters, strict=True)]
        return names, np.where(letters, np.clip(score, 0, 1), 0.0), ~letters | (score < self.floors[best])


def cluster(x: np.ndarray, k: int, least: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of at most ``k`` clusters by cosine, and the cluster of each row.

    Starting rows are drawn in proportion to their distance from those drawn before.  The
    smallest cluster is given up, and its rows go to the others, until each has ``least`` rows.
    """
    draw = np.random.Generator(np.random.PCG64(len(x)))
    chosen = [int(draw.integers(len(x)))]
    for _ in range(k - 1):
        far = np.clip(1 - (x @ x[chosen].T).max(1), 0, None).astype(float)
        if far.sum() < 1e-3:
            break
        chosen.append(int(draw.choice(len(x), p=far / far.sum())))
    centres = x[chosen]
    while True:
        for _ in range(rounds):
            own = (x @ centres.T).argmax(1)
            centres = np.array([x[own == i].mean(0) if (own == i).any() else centres[i] for i in range(len(centres))])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        own = (x @ centres.T).argmax(1)
        sizes = np.bincount(own, minlength=len(centres))
        if len(centres) == 1 or sizes.min() >= least:
            return centres, own
        centres = np.delete(centres, sizes.argmin(), 0)


def fit_languages(docs: DataFrame, sample: int = 2000, text_col: str = "text", lang_col: str = "lang", clusters: int = 4, smallest: float = 0.02, slack: float = 0.4) -> Centroids:
    """Learn from about ``sample`` different texts of each language, or from all if it has fewer.

    So every language is learned, however rare it is among the others.  Texts are chosen
    by their hashes, so the choice doesn't depend on the order of rows.  Texts without
    letters teach nothing.  A cluster holds at least the share ``smallest`` of its language's
    texts.  The floor of a centroid is ``slack`` times the cosine that all but 1 in 100 texts
    of its cluster reach.  Each language is learned in a task of its own.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    known = known.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    shares = known.select("lang", "key").distinct().groupBy("lang").agg((sample / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(F.col("key") / 2.0**64 + 0.5 <= F.col("share"))
    chosen = chosen.dropDuplicates(["lang", "key"]).select("lang", "key", "text").checkpoint()

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, holding = 0, np.zeros(PLACES, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                holding += (trigram_counts(batch.column(0).slice(start, TOGETHER).to_pylist()) > 0).sum(0)
            texts += batch.num_rows
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([texts], pa.int64()), pa.array([holding])], ["texts", "holding"])

    held = chosen.select("text").mapInArrow(hold, "texts long, holding array<long>").collect()
    holding = sum((np.array(h.holding) for h in held), np.zeros(PLACES, np.int64))
    model = Centroids(np.log((1 + sum(h.texts for h in held)) / (1 + holding)) + 1, np.zeros((0, PLACES), np.float32), [], np.zeros(0))

    def learn(table: pa.Table) -> pa.Table:
        texts = table.sort_by("key")["text"].to_pylist()
        x = np.empty((len(texts), PLACES), np.float32)
        for i in range(0, len(texts), TOGETHER):
            x[i : i + TOGETHER] = model.weigh(trigram_counts(texts[i : i + TOGETHER]))
        centres, own = cluster(x, min(clusters, len(x)), int(np.ceil(smallest * len(x))))
        near = (x @ centres.T).max(1)
        floors = [slack * float(np.quantile(near[own == i], 0.01)) for i in range(len(centres))]
        names = [table["lang"][0].as_py()] * len(centres)
        return pa.table({"lang": names, "vector": pa.array(list(centres.astype(np.float32)), pa.list_(pa.float32())), "floor": floors})

    found = sorted(chosen.groupBy("lang").applyInArrow(learn, "lang string, vector array<float>, floor double").collect())
    if not found:
        return model
    return Centroids(model.idf, np.array([c.vector for c in found], np.float32), [c.lang for c in found], np.array([c.floor for c in found]))


def identify_language(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: the id column, ``lang_pred``, ``score`` and ``rejected``, one row per input row.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                found = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found)], [id_col, "lang_pred", "score", "rejected"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
