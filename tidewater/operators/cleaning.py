"""Cleaning of raw records: sentinel rows and fills."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_missing


def drop_sentinel_rows(df: DataFrame, cols: Iterable[str], token: str = "NA") -> DataFrame:
    """Keep rows where none of ``cols`` is null or, compared as text, exactly ``token``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(F.col(c), token)
    return df.where(cond)


def fill_floor_mean(df: DataFrame, col: str, out: str | None = None, fallback: int = 10) -> DataFrame:
    """Nulls become ``floor(avg(col))`` over all rows, or ``fallback`` when every value is null.

    The mean is a scalar subquery: Spark runs one aggregation and inlines the value, so no join
    and no driver round trip is needed.
    """
    mean_floor = df.select(F.floor(F.avg(col)).cast("int")).scalar()
    fill = F.coalesce(mean_floor, F.lit(fallback))
    return df.withColumn(out or col, F.coalesce(F.col(col), fill).cast("int"))
