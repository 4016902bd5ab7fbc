"""Jobs that apply each operator to its table and sum its output up in digests.

Every job takes ``(spark, tables_dir)`` and returns one row per document or vector.
Digests let two runs be compared without keeping the texts, ids or spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import byte_bpe, decontaminate, exact_dedup, language, pii, secrets, shingle_join, spans, token_counts, toxicity, vector_dedup, whitening
from roadflow.session import table_path

#: Texts of more tokens than this don't fit a context window.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in the folder that ``TOKENIZER_DIR`` names unless one is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A stable fold number of each id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % folds


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of ids and text."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = table(spark, tables_dir, "documents")
    tagger = toxicity.fit_tagger(docs, table(spark, tables_dir, "labels").where(fold(3) != 1))
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of word shingles and component of every document."""
    return shingle_join.similar_texts(table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_dedup.similar_vectors(table(spark, tables_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items concerned."""
    found = decontaminate.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def _digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(spans.span_list(base), 256).alias("base_sha256"), spans.span_list(F.col("spans")).alias("spans"))


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest and all places."""
    return _digests(pii.find_pii(table(spark, tables_dir, "documents")), ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest and all places."""
    return _digests(secrets.find_secrets(table(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(fold(4) != 2))
    return language.identify_language(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; the latest one, with the largest id, stays."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"), largest=True)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on a grid of 1/64."""
    return whitening.whiten_vectors(table(spark, tables_dir, "embeddings"), steps=64, offset=1_000_000)
