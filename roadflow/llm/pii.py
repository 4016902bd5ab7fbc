"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Regular expressions propose e-mail addresses, IP addresses, payment cards, phone
numbers and bank accounts (IBAN).  Validators confirm them: the Luhn sum for cards,
the remainder by 97 for accounts, value or length ranges for the others.  Each
confirmed span has a score, raised when a word such as "card" or "call" stands
shortly before it.  Only Spark's own functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.spans import add_matches

#: Code points before a span in which context words count.
CONTEXT = 40
#: What a context word adds to a score.
CONTEXT_SCORE = 0.2


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``score`` is that of a confirmed span without context."""

    name: str
    pattern: str
    score: float
    context: str


# The patterns start only where a run of their first characters starts (or where the
# last match ended), and never give characters back, so long runs cost linear time.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.5, "ip|host|server|address"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+", 0.7, "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.8, "iban|account|bank"),
)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    number = digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number, its first four characters moved to its end, leaves 1 by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)).cast("int")) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether the validator of ``kind`` accepts a proposed span."""
    n = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        # The outer test keeps long digit runs away from the checksum.
        return F.when(n.between(13, 19), luhn_valid(value)).otherwise(F.lit(False))
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return mod97_valid(value)
    return F.lit(True)


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.0) -> DataFrame:
    """Personal data in every text: the id column and ``spans``, one row per input row.

    ``spans`` is an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive), ``value`` and ``score``, ordered by kind as in ``KINDS``, then start;
    spans scored below ``min_score`` are left out.  A null or empty text has none.
    """
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cheap = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    for kind in KINDS:
        df = add_matches(df, "text", kind.name, kind.pattern, where=cheap.get(kind.name))

    def rated(kind: Kind) -> Column:
        def one(s: Column) -> Column:
            start = F.greatest(s["start"] - CONTEXT, F.lit(0))
            before = F.lower(F.substr(F.col("text"), start + 1, s["start"] - start))
            score = F.lit(kind.score) + F.when(F.rlike(before, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], s["value"], score.alias("score"))

        return F.transform(F.filter(F.col(kind.name), lambda s: confirmed(kind.name, s["value"])), one)

    spans = F.filter(F.concat(*map(rated, KINDS)), lambda s: s["score"] >= min_score)
    return df.select(F.col("id").alias(id_col), spans.alias("spans"))
