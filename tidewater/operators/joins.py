"""Dimension lookups for the flight table.

The airport and aircraft dimensions are small, but their size is not assumed: no broadcast hint
is given, so Spark's size estimate (``autoBroadcastJoinThreshold``) decides, and adaptive
execution re-plans from the real shuffle sizes. A dimension that outgrows the threshold falls
back to a sort-merge join, whose hot keys (a hub airport) adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUILD_YEAR_TEXT = r"\A[0-9]+\z"


def enrich_airports(flights: DataFrame, airports: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Add ``origin_city``, ``origin_state``, ``dest_city`` and ``dest_state`` by exact code match."""
    dim = airports.select("iata", "city", "state")
    o = dim.select(F.col("iata").alias("_o_iata"), F.col("city").alias("origin_city"),
                   F.col("state").alias("origin_state"))
    d = dim.select(F.col("iata").alias("_d_iata"), F.col("city").alias("dest_city"),
                   F.col("state").alias("dest_state"))
    out = flights.join(o, flights[origin] == o["_o_iata"], "left")
    out = out.join(d, out[dest] == d["_d_iata"], "left")
    return out.drop("_o_iata", "_d_iata")


def enrich_origin_state(flights: DataFrame, airports: DataFrame, origin: str = "origin") -> DataFrame:
    dim = airports.select(F.col("iata").alias("_o_iata"), F.col("state").alias("origin_state"))
    return flights.join(dim, flights[origin] == dim["_o_iata"], "left").drop("_o_iata")


def enrich_planes(flights: DataFrame, planes: DataFrame, tail: str = "tail_num", year: str = "year") -> DataFrame:
    """Add ``build_year`` (register year text when only digits) and ``plane_age = year - build_year``.

    There is no range guard: a build year of 0 gives an age of about 2008.
    """
    dim = planes.select(F.col("tailnum").alias("_tailnum"),
                        F.when(F.col("year").rlike(BUILD_YEAR_TEXT), F.col("year").try_cast("int"))
                        .alias("build_year"))
    out = flights.join(dim, flights[tail] == dim["_tailnum"], "left").drop("_tailnum")
    return out.withColumn("plane_age", (F.col(year) - F.col("build_year")).cast("int"))
