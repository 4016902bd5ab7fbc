"""Benchmark passages inside training texts, found by winnowing.

Every text is a sequence of words.  From each run of consecutive k-word hashes only
the lowest is kept as a fingerprint, so two texts that share a passage of
``window`` words always share a fingerprint, at about a quarter of the rows that all
hashes would take.  Texts that share a fingerprint with a benchmark item go on to the
exact step: all their word windows are joined with those of the items, and hits
extend over every word inside a shared window.  Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrays are exploded with the outer form throughout: for the inner form the optimizer
# adds a test for empty arrays, and would repeat the array's whole making inside it.

#: Characters between words: ASCII other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of a benchmark table (windows or fingerprints) that are copied to every executor.
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Words of an already lowered text."""
    return F.filter(F.split(text, BETWEEN, -1), lambda w: w != "")


def combined(df: DataFrame, source: str, length: int, target: str, join) -> DataFrame:
    """Add ``target``: ``join`` folded over every ``length`` neighbours of array ``source``.

    Doubling needs about log2(length) passes over the array.  An array shorter than
    ``length`` gives an empty one.
    """

    def paired(left: str, right: str, offset: int) -> Column:
        n = F.greatest(F.size(right) - offset, F.lit(0))
        return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(offset + 1), n), join)

    df, power, done, added = df.withColumn(target, F.col(source)), source, 0, []
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            # The longer stretch stands first, so each array starts where its windows do.
            df = df.withColumn(target, paired(target, power, done) if done else F.col(power))
            done += 1 << bit
        if length >> (bit + 1):
            wider = f"_{target}_{2 << bit}"
            df = df.withColumn(wider, paired(power, power, 1 << bit))
            added.append(wider)
            power = wider
    return df.drop(*added)


def add_fingerprints(df: DataFrame, words: str, window: int) -> DataFrame:
    """Replace column ``words`` by ``prints``: the winnowed hashes that guarantee ``window`` words."""
    k = (window + 1) // 2
    df = df.withColumn(words, F.transform(words, lambda w: F.xxhash64(w)))
    df = combined(df, words, k, "grams", lambda a, b: F.xxhash64(a, b)).drop(words)
    df = combined(df, "grams", window - k + 1, "prints", lambda a, b: F.least(a, b)).drop("grams")
    return df.withColumn("prints", F.array_distinct("prints"))


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for copying to every executor if it has few enough rows."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def lowered(text: Column) -> Column:
    """``text`` with only A to Z made small."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def folded(text: Column) -> Column:
    """``text`` with all letters made small, one by one.

    The capital sigma has two small forms, told by what follows, so it is replaced first.
    """
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def gram_at(length: int | Column):
    """Hash of ``length`` words of column ``words`` from a place on, as a function of the place."""
    return lambda i: F.xxhash64(F.array_join(F.slice("words", i, length), " "))


def benchmark_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct word windows of every item: ``item``, ``length`` and the hash ``gram``.

    An item of fewer than ``window`` words is one window of its own length.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(lowered(F.col(text_col))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    grams = F.transform(starts, gram_at(length))
    return items.select("item", length.alias("length"), F.explode_outer(grams).alias("gram")).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Benchmark passages in every text, one row per input row.

    Returns the id column, ``n_words``, ``n_hit`` (words inside a window that a
    benchmark item has too), ``items`` (distinct ids of those items as strings, sorted)
    and ``contaminated``.  Words are compared with A to Z made small.  Null and empty
    texts have no words and no hits; null item ids count as no item but still mark
    words.  An item shorter than ``window`` lowers the length that the fingerprints
    must guarantee, which keeps more of them.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, window, item_col, item_text_col)
    sizes = windows.groupBy("length").count().collect()  # at most ``window`` rows
    n_windows, lengths = sum(r["count"] for r in sizes), sorted(r["length"] for r in sizes)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows with equal id and text share one result.
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    counted = rows.select("id", "text_key", F.regexp_count(F.lower("text"), F.lit(WORD)).cast("long").alias("n_words"))
    if not lengths:
        hits = spark.createDataFrame([], "id long, text_key long, n_hit long, items array<string>").withColumn("id", F.lit(None).cast(docs.schema[id_col].dataType))
    else:
        # All letters are lowered for the fingerprints: cheaper, and equal windows stay equal.
        shortest = lengths[0]
        tested = add_fingerprints(rows.select("text_key", words_of(folded(F.col("text"))).alias("words")), "words", shortest)
        items = benchmark.select(words_of(folded(F.col(item_text_col))).alias("words"))
        prints = add_fingerprints(items, "words", shortest).select(F.explode_outer("prints").alias("print")).distinct()
        suspects = tested.select("text_key", F.explode_outer("prints").alias("print")).join(sized(prints, n_windows), "print", "left_semi").select("text_key").distinct()
        exact = rows.join(suspects, "text_key", "left_semi").select("id", "text_key", words_of(lowered(F.col("text"))).alias("words"))
        hits = extended(exact, sized(windows, n_windows), lengths)
    found = counted.join(hits, counted["id"].eqNullSafe(hits["id"]) & (counted["text_key"] == hits["text_key"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select(
        counted["id"].alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def extended(exact: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Words inside shared windows and the items they come from, for texts split into ``words``."""
    parts = []
    for length in lengths:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)).otherwise(F.array().cast("array<int>"))
        grams = F.transform(starts, gram_at(length))
        parts.append(exact.select("id", "text_key", F.lit(length).alias("length"), F.posexplode_outer(grams).alias("at", "gram")))
    found = reduce(DataFrame.unionByName, parts).join(windows, ["length", "gram"])
    items = found.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    words = found.select("id", "text_key", F.explode_outer(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word")).distinct()
    counts = words.groupBy("id", "text_key").agg(F.count("*").alias("n_hit"))
    same = counts["id"].eqNullSafe(items["id"]) & (counts["text_key"] == items["text_key"])
    return counts.join(items, same).select(counts["id"], counts["text_key"], "n_hit", "items")
