"""Region measures: clamping, equal-width classes over the observed range, long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import scalars


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; a missing value stays missing."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def equal_classes(df: DataFrame, value: str, classes: int = 100) -> Column:
    """Class 1..classes of ``value`` over its observed (non-null) range, right-closed; min is class 1.

    A constant column puts everything in class 1; null stays null. The range is one small
    aggregation read back as constants.
    """
    b = scalars(df, lo=F.min(value), hi=F.max(value))
    lo, hi = b["lo"], b["hi"]
    w = (hi - lo) / F.lit(classes)
    idx = F.least(F.greatest(F.ceil((F.col(value) - lo) / w), F.lit(1)), F.lit(classes))
    return F.when(F.col(value).isNull(), F.lit(None)).when(hi > lo, idx).otherwise(F.lit(1)).cast("int")


def measures_long(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    return df.select(key, *measures).unpivot(ids=[key], values=list(measures), variableColumnName="measure",
                                             valueColumnName="value")
