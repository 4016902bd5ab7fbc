"""Sort keys that rank null and NaN the way the document store did.

For "largest" questions any number beats NaN, and NaN beats null.  Spark on its
own ranks NaN above every number, so the class of the value is sorted first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _value_class(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).when(F.isnan(c), F.lit(1)).otherwise(F.lit(2))


def largest_first(c: Column) -> list[Column]:
    """Sort expressions putting numbers (descending) first, then NaN, then null."""
    return [_value_class(c).desc(), c.desc()]


def smallest_first(c: Column) -> list[Column]:
    """Sort expressions putting numbers (ascending) first, then NaN, then null."""
    return [_value_class(c).desc(), c.asc()]
