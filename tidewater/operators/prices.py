"""Price-series transforms: inflation adjustment to the latest index month and log axes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted")


def adjust_for_inflation(prices: DataFrame, index: DataFrame, cols: Sequence[str] = PRICE_COLUMNS,
                         date: str = "trade_date") -> DataFrame:
    """Multiply ``cols`` by ``L / cpi(m)``: L is the latest index value, m the trade month capped at
    the latest index month. A month missing from the index gives null prices.

    The index has one row per month, so it is read once and becomes a local table; the latest month
    comes from the same rows.
    """
    months = [(r["month"], r["cpi"]) for r in index.select("month", "cpi").where("month is not null").collect()]
    last, latest = max(months, default=(None, None), key=lambda m: m[0])
    keyed = prices.withColumn("_m", F.least(F.trunc(F.col(date), "month"), F.lit(last).cast("date")))
    joined = keyed.join(prices.sparkSession.createDataFrame(months, "_m date, _cpi double"), "_m", "left")
    factor = F.lit(latest).cast("double") / F.col("_cpi")
    return joined.withColumns({c: F.col(c) * factor for c in cols}).drop("_m", "_cpi")


def log_scale(df: DataFrame, cols: Sequence[str], prefix: str = "log_") -> DataFrame:
    """Base-10 logarithm columns; null for missing or non-positive values."""
    return df.withColumns({f"{prefix}{c}": F.when(F.col(c) > 0, F.log10(F.col(c))) for c in cols})
