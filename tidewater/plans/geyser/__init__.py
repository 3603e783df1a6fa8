"""Eruption waiting-time histogram: equal-width, right-closed bins from minimum to maximum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ...operators.stats import equal_width_histogram
from ...sources.tables import read_table


def waiting_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    if not 5 <= bins <= 50:
        raise ValueError("bins must be between 5 and 50")
    return equal_width_histogram(read_table(spark, base, "eruptions").select("waiting_min"), "waiting_min", bins)
