"""Turn a folder's documents into training tokens, stage by stage.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)`` and
returns what it keeps of ``docs``; all but the last return the columns they got.  ``run``
applies them to the ``documents`` table, writing each result as Parquet so that a
lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import byte_bpe, decontaminate, language, secrets, shingle_join
from roadflow.llm.jobs import table, tokenizer_path
from roadflow.session import new_work_dir

#: Key tables of up to so many rows are copied to every executor; larger ones are shuffled.
BROADCAST_ROWS = 5_000_000
MASK = "[secret]"


def without(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` isn't among ``keys`` (one column); null keys stay."""
    keys = keys.toDF("_key").distinct().checkpoint()
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
    return docs.join(keys, key == F.col("_key"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told; null texts and texts without letters go."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    told = language.identify_language(rows, language.fit_languages(docs), id_col="doc")
    return told.where(~F.col("rejected")).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents are told apart by id and text, so different texts that share an id are judged
    each by itself, and rows that repeat both count as one.  Which one of a group stays is
    decided by a hash, the same in every run.
    """
    key = F.xxhash64("doc_id", "text")
    found = shingle_join.similar_texts(docs.select(key.alias("key"), "text"), id_col="key").checkpoint()
    kept = without(docs, key, found.where("key <> component_id").select("key"))
    repeated = found.groupBy("key").count().where("count > 1").select("key").checkpoint()
    if repeated.isEmpty():
        return kept
    again = kept.withColumn("_key", key).join(repeated.withColumnRenamed("key", "_key"), "_key", "left_semi")
    return without(kept, key, repeated).unionByName(again.dropDuplicates(["_key"]).drop("_key"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    key = F.xxhash64("text")
    found = decontaminate.find_contamination(docs.select(key.alias("key"), "text"), table(spark, tables_dir, "benchmark"), id_col="key")
    return without(docs, key, found.where("contaminated").select("key"))


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret inside a text by a mask; no document goes."""
    found = secrets.find_secrets(docs.select(F.struct(*docs.columns).alias("doc"), "text"), id_col="doc")
    text = F.col("doc.text")

    def mask(done: Column, s: Column) -> Column:
        before = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        fresh = F.struct(F.concat(done["out"], before, F.lit(MASK)).alias("out"), s["end"].alias("at"))
        return F.when(s["start"] >= done["at"], fresh).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate("spans", start, mask, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    masked = F.when(F.size("spans") > 0, masked).otherwise(text)
    changed = {"text": masked, "n_chars": F.when(F.size("spans") > 0, F.length(masked)).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, tokenizer_path("byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", free_of_benchmarks),
    ("secrets", masked_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
