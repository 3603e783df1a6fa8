"""County choropleth jobs: one clamped measure in 100 classes, and all measures in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.regions import clamp, equal_classes, measures_long
from ...sources.tables import read_table

MEASURES = ("white", "black", "hispanic", "asian")


def county_choropleth_classes(spark: SparkSession, base: str, measure: str = "white", lo: float = 0.0,
                              hi: float = 100.0, classes: int = 100) -> DataFrame:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    counties = read_table(spark, base, "counties").select("county_id", clamp(F.col(measure), lo, hi).alias("value"))
    return counties.select("county_id", "value", equal_classes(counties, "value", classes).alias("class"))


def county_measures_long(spark: SparkSession, base: str) -> DataFrame:
    return measures_long(read_table(spark, base, "counties"), "county_id", MEASURES)
