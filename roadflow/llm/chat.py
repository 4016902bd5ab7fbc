"""Chat windows for fine-tuning: conversations cut to a token budget, with a loss mask.

Running sums of turn tokens place every turn on a ruler that is marked every
``budget - history`` tokens.  The turns between two marks make one window, and a
turn that lies across a mark makes one of its own, so spans always end with a turn.
Later windows start with the system turn and with the last few turns before them, as
far as these fit ``history`` tokens.  Repeated turns are masked: every assistant text is
a target exactly once.  Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.spans import running_totals

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of this and other common templates; inside texts they are broken up.
CONTROL = r"([<\[])(\||/?s>|/?INST\]|</?SYS>>)"
#: Turns in a row that are numbered together, so that no conversation is one task's work.
TOGETHER = 1000
#: Tokens of a turn besides its text.
FRAME = 4


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\$2")


def escaped_role(role: Column) -> Column:
    """``role`` without control strings, and with a sign before each line break, as a bare one ends the role."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\\n"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def tokens_of(text: Column) -> Column:
    """Approximate token count of a turn: words and signs, plus its frame."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + FRAME


def numbered(turns: DataFrame, stride: int) -> DataFrame:
    """Add each turn's ``place`` in its conversation, its first token ``start`` and its ``window``."""
    turns = turns.withColumn("bundle", F.floor(F.coalesce("turn", F.lit(0)) / TOGETHER))
    sums = turns.groupBy("conv", "bundle").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
    before = Window.partitionBy("conv").orderBy("bundle").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("conv").alias("c"), F.col("bundle").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum"))
    inside = Window.partitionBy("conv", "bundle").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    own = turns.withColumn("place", F.count("*").over(inside)).withColumn("end", F.sum("tokens").over(inside))
    own = own.join(sums, F.col("conv").eqNullSafe(F.col("c")) & (F.col("bundle") == F.col("b")))
    own = own.withColumn("end", F.col("end") + F.col("sum")).withColumn("start", F.col("end") - F.col("tokens")).withColumn("place", F.col("place") + F.col("n"))
    first, last = F.floor(F.col("start") / stride), F.floor((F.col("end") - 1) / stride)
    return own.withColumn("window", 2 * first + (first != last).cast("int")).select("conv", "place", "role", "text", "tokens", "start", "window")


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    repeat: int = 2,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Windows of every conversation, one row each.

    Returns the conversation column, ``window`` (increasing within a conversation),
    ``text``, ``repeated`` (how many turns at its start were in earlier windows) and
    ``loss``, an array of ``start`` and ``end`` (code points, end exclusive) of the
    assistant texts to learn from.  Up to ``repeat`` turns are repeated.  A turn larger
    than the budget has a window of its own, uncut.  Turns go by number, then role and
    text; repeated rows are turns of their own.  A null text or role counts as empty;
    rows without conversation id form one conversation.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), tokens_of(text).alias("tokens"))
    placed = numbered(rows, budget - history)
    windows = placed.groupBy("conv", "window").agg(F.min("place").alias("first"), F.min("start").alias("from"))
    fields = ("place", "role", "text", "fresh")
    later = windows.where("first > 1").select(F.col("conv").alias("c"), F.col("window").alias("w"), "first", "from")
    same = F.col("conv").eqNullSafe(F.col("c"))
    steps = later.withColumn("at", F.explode(F.sequence(F.col("first") - repeat, F.col("first") - 1)))
    earlier = placed.join(steps, same & (F.col("place") == F.col("at"))).where((F.col("start") >= F.col("from") - history) & ~((F.col("place") == 1) & (F.col("role") == "system")))
    system = placed.where("place = 1 and role = 'system'").join(later, same)
    again = earlier.select("conv", F.col("w").alias("window"), "place", "role", "text").union(system.select("conv", "w", "place", "role", "text")).withColumn("fresh", F.lit(False))
    every = placed.withColumn("fresh", F.lit(True)).select("conv", "window", *fields).unionByName(again)
    held = every.groupBy("conv", "window").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escaped_role(t["role"]), F.lit("\n")))
    held = held.withColumn("heads", heads).withColumn("bodies", F.transform("turns", lambda t: escaped(t["text"])))
    frame = len(END) + 1
    held = held.withColumn("ends", running_totals(F.zip_with("heads", "bodies", lambda h, b: F.length(h) + F.length(b) + frame)))
    spans = F.transform("turns", lambda t, i: F.when(t["fresh"] & (t["role"] == "assistant"), F.struct(
        (F.get("ends", i) - frame - F.length(F.get("bodies", i))).alias("start"), (F.get("ends", i) - frame).alias("end"))))
    return held.select(
        F.col("conv").alias(conv_col),
        "window",
        F.array_join(F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END + "\n"))), "").alias("text"),
        F.size(F.filter("turns", lambda t: ~t["fresh"])).alias("repeated"),
        F.filter(spans, lambda s: s.isNotNull()).alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of ``role`` and ``text``."""
    turn = r"(?s)<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*?)<\|im_end\|>\n"
    roles, texts = (F.regexp_extract_all(text, F.lit(turn), F.lit(g)) for g in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))


def read_back(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What formatted windows hold, one row per conversation.

    Returns the conversation column, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars``, ``loss_sha256`` (code points and digest of
    all text to learn from) and ``formatted_chars``.
    """
    own = chats.withColumn("turns", read_turns(F.col("text")))
    fresh = F.slice("turns", F.col("repeated") + 1, F.size("turns"))
    told = F.array_join(F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("text", s["start"] + 1, s["end"] - s["start"]))), "")
    own = own.select(conv_col, "window", F.size(fresh).alias("n"), told.alias("told"), learnt.alias("learnt"), F.length("text").alias("chars"))
    parts = F.array_sort(F.collect_list(F.struct("window", "told", "learnt")))
    whole = own.groupBy(conv_col).agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), parts.alias("parts"))
    whole = whole.withColumn("told", F.array_join("parts.told", "")).withColumn("learnt", F.array_join("parts.learnt", ""))
    return whole.select(
        conv_col, "n_turns", F.sha2("told", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"
    )
