"""Price-chart jobs: stored series by symbol and date range, inflation adjustment, log axis."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ...operators.prices import adjust_for_inflation, log_scale
from ...sources.prices import read_price_index, read_price_series
from ...sources.tables import read_table

SLICE_START, SLICE_END = "2015-01-01", "2016-12-31"
ALL_TIME = ("0001-01-01", "9999-12-31")


def price_series_slice(spark: SparkSession, base: str, symbols: Sequence[str] | None = None,
                       start: str | dt.date = SLICE_START, end: str | dt.date = SLICE_END) -> DataFrame:
    """Stored daily prices of the listed symbols (all when None) between start and end inclusive."""
    return read_price_series(spark, base, symbols, start, end)


def price_inflation_adjust(spark: SparkSession, base: str, symbols: Sequence[str] | None = None,
                           start: str | dt.date = ALL_TIME[0], end: str | dt.date = ALL_TIME[1]) -> DataFrame:
    """Requested prices adjusted to the latest month of the price index; volume unchanged."""
    prices = read_price_series(spark, base, symbols, start, end)
    index = read_price_index(spark, base)
    return adjust_for_inflation(prices, index)


def price_log_scale(spark: SparkSession, base: str) -> DataFrame:
    prices = read_table(spark, base, "price_bars").select("symbol", "trade_date", "close", "adjusted")
    return log_scale(prices, ["close", "adjusted"])
