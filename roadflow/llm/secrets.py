"""Credentials in texts: known forms, and strings that look random.

Patterns find assignments to names such as "password", access key ids and long
hexadecimal strings.  Any other long run of letters and digits goes through a
battery of randomness tests, after its encoding (hexadecimal, base 32 or base 64) is
inferred from its characters:

* *uniformity*: the chi-squared statistic of its characters against equal use of
  the alphabet, compared with the value that ordinary words give;
* *runs*: how often digits, small and capital letters alternate;
* *serial correlation* of neighbouring characters, which exposes sequences such as
  "abcdefgh..." that use their alphabet evenly without being random.

The first two give the probability that ordinary text of that length looks as
random.  Within a text, the Benjamini-Hochberg rule turns these into findings, so
that the expected share of ordinary strings among them stays below a rate however
many candidates there are.  Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.spans import add_matches

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Order of kinds among spans with the same start.
KINDS = ("assign", "access", "hex", "random")
#: Chance that two letters of ordinary words are equal, and that three are.
SAME_TWO, SAME_THREE = 0.065, 0.006
#: Changes between digits, small and capital letters per character of ordinary names.
CHANGES = 0.12
#: Serial correlation, in standard errors, beyond which a string isn't random.
CORRELATED = 3.3


def below(z: Column) -> Column:
    """Probability that a standard normal value lies below ``z`` (logistic approximation)."""
    x = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(-1.5976 * x - 0.07056 * x * x * x))


def alphabet_size(value: Column) -> Column:
    """Number of characters in the encoding that ``value`` seems to use."""
    return F.when(F.rlike(value, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), 16.0).when(F.rlike(value, F.lit("^[A-Z2-7]+=*$")), 32.0).otherwise(64.0)


def chi_squared(value: Column, size: Column) -> Column:
    """The chi-squared statistic of the characters against equal use of ``size`` characters."""
    n = F.length(value)
    letters = F.filter(F.array_distinct(F.split(value, "")), lambda c: c != "")
    squares = F.aggregate(letters, F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    return size / n * squares - n


def looks_like_text(value: Column) -> Column:
    """Probability that ordinary text of this length looks at least as random as ``value``."""
    n, size = F.length(value).cast("double"), alphabet_size(value)
    # The statistic restated as the number of equal pairs of characters.
    pairs = ((chi_squared(value, size) + n) * n / size - n) / 2
    spread = n * (n - 1) / 2 * (SAME_TWO - SAME_TWO**2) + n * (n - 1) * (n - 2) * (SAME_THREE - SAME_TWO**2)
    uniform = (pairs - n * (n - 1) / 2 * SAME_TWO) / F.sqrt(spread)
    classes = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A"), "+/_=-", "")
    expected = CHANGES * n
    runs = (expected - (F.length(classes) - 1)) / F.sqrt(expected)
    return below((uniform + runs) / F.sqrt(F.lit(2.0)))


def serial_correlation(value: Column) -> Column:
    """Correlation of neighbouring character codes, in standard errors; large when all are equal."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c).cast("double"))

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    n = F.length(value).cast("double")
    mean = total(codes) / n
    products = total(F.zip_with(F.slice(codes, F.lit(1), F.length(value) - 1), F.slice(codes, F.lit(2), F.length(value) - 1), lambda a, b: (a - mean) * (b - mean)))
    spread = total(F.transform(codes, lambda a: (a - mean) * (a - mean)))
    return F.when(spread > 0, products / spread * F.sqrt(n)).otherwise(F.lit(1e9))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_rate: float = 0.01) -> DataFrame:
    """Secrets in every text: the id column and ``spans``, one row per input row.

    ``spans`` is an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``value``, ordered by start, then kind as in ``KINDS``; for
    assignments ``value`` is the assigned string.  ``false_rate`` bounds the expected
    share of ordinary strings among the ``random`` spans of a text.  A null or empty
    text has no spans.
    """
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = add_matches(df, "text", "assign", ASSIGN, group=1)
    df = add_matches(df, "text", "access", ACCESS, where=F.contains("text", F.lit("AKIA")))
    df = add_matches(df, "text", "hex", HEX)
    df = add_matches(df, "text", "candidate", CANDIDATE)
    rated = F.transform("candidate", lambda s: F.struct(s["start"], s["end"], s["value"], looks_like_text(s["value"]).alias("p")))
    df = df.withColumn("candidate", rated)
    ordered = F.array_sort(F.transform("candidate", lambda s: s["p"]))
    passing = F.filter(F.transform(ordered, lambda p, i: F.when(p <= (i + 1) / F.size("candidate") * false_rate, p)), lambda p: p.isNotNull())
    df = df.withColumn("limit", F.array_max(passing))
    random = F.filter("candidate", lambda s: (s["p"] <= F.coalesce("limit", F.lit(-1.0))) & (F.abs(serial_correlation(s["value"])) <= CORRELATED))
    found = {"assign": F.filter("assign", lambda s: F.length(s["value"]) >= 6), "access": F.col("access"), "hex": F.col("hex"), "random": random}

    def ranked(rank: int) -> Column:
        return F.transform(found[KINDS[rank]], lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], s["value"]))

    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(*map(ranked, range(len(KINDS))))), lambda s: F.struct(F.element_at(names, s["rank"] + 1).alias("kind"), s["start"], s["end"], s["value"]))
    return df.select(F.col("id").alias(id_col), spans.alias("spans"))
