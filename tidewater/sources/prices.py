"""Stored daily prices and the monthly consumer price index."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

PRICE_BARS_SCHEMA = (
    "symbol string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, adjusted double"
)
PRICE_INDEX_SCHEMA = "month date, cpi double"


def read_price_series(spark: SparkSession, base: str, symbols: Sequence[str] | None,
                      start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows of the listed symbols (exact, case-sensitive) with start <= trade_date <= end.

    Both predicates are pushed to the Parquet scan. ``symbols=None`` keeps every symbol.
    """
    df = read_table(spark, base, "price_bars", PRICE_BARS_SCHEMA)
    cond = F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return df.where(cond)


def read_price_index(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_index", PRICE_INDEX_SCHEMA)
