"""Flight record, airport and aircraft register readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

# The raw flight layout as a header scan types it: columns that can say NA are text.
FLIGHT_RECORDS_SCHEMA = (
    "record_id bigint, year int, month int, day_of_month int, day_of_week int, dep_time string, "
    "crs_dep_time int, arr_time string, crs_arr_time int, unique_carrier string, flight_num int, "
    "tail_num string, actual_elapsed_time string, crs_elapsed_time string, air_time string, "
    "arr_delay string, dep_delay string, origin string, dest string, distance int, taxi_in string, "
    "taxi_out string, cancelled int, cancellation_code string, diverted int, carrier_delay string, "
    "weather_delay string, nas_delay string, security_delay string, late_aircraft_delay string"
)

AIRPORTS_SCHEMA = "iata string, airport string, city string, state string, country string, lat double, long double"

PLANES_SCHEMA = (
    "tailnum string, type string, manufacturer string, issue_date string, model string, status string, "
    "aircraft_type string, engine_type string, year string"
)

# Code columns: kept as text by the typed landing.
FLIGHT_CODE_COLUMNS = ("unique_carrier", "tail_num", "origin", "dest", "cancellation_code")


def read_flight_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flight_records", FLIGHT_RECORDS_SCHEMA)


def read_airports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "airports", AIRPORTS_SCHEMA)


def read_planes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "planes", PLANES_SCHEMA)
