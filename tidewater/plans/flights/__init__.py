"""Flight-delay jobs: typed landing, cleaning, enrichment, profiling, features, models and reports.

The feature table is the centre: raw records are typed leniently (integer text or null), the
label must be present, clock times become minutes and their sine and cosine, and the flight
date becomes Unix seconds. All of it is one projection over one filter, with no shuffle.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.clock import DAYS_PER_WEEK, MINUTES_PER_DAY, cyclic_cos, cyclic_sin, epoch_midnight, is_weekend, minute_of_day
from ...functions.numbers import is_integer_text, strict_double, strict_int
from ...operators import profile, stats
from ...operators.cleaning import drop_sentinel_rows, fill_floor_mean
from ...operators.joins import enrich_airports, enrich_origin_state, enrich_planes
from ...session import run_folder
from ...sources.flights import FLIGHT_CODE_COLUMNS, read_airports, read_flight_records, read_planes

# Columns the original cleaning required to be present (neither null nor the text NA).
COMPLETE_ROW_COLUMNS = (
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "crs_elapsed_time", "arr_delay", "dep_delay", "origin",
    "dest", "distance", "taxi_out",
)

# Raw columns whose distinct values the data exploration counted.
VALUE_COUNT_COLUMNS = (
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "crs_elapsed_time", "arr_delay", "dep_delay", "origin",
    "dest", "distance", "taxi_out", "cancelled", "cancellation_code",
)

# Numeric features correlated with the arrival delay.
CORRELATION_FEATURES = (
    "year", "flight_num", "crs_elapsed_time", "dep_delay", "distance", "taxi_out", "is_weekend", "date",
    "dep_time_sin", "dep_time_cos", "crs_dep_time_sin", "crs_dep_time_cos", "crs_arr_time_sin",
    "crs_arr_time_cos", "day_of_week_sin",
)


DEFAULT_TAXI_OUT = 15


# ---------------------------------------------------------------- transforms on DataFrames

def type_flight_records(raw: DataFrame) -> DataFrame:
    """Codes stay text with exact ``NA`` as null; every other column becomes a lenient int."""
    kinds = dict((f.name, f.dataType) for f in raw.schema.fields)
    cols = []
    for c in raw.columns:
        if c == "record_id":
            cols.append(F.col(c))
        elif c in FLIGHT_CODE_COLUMNS:
            cols.append(F.when(F.col(c) != F.lit("NA"), F.col(c)).alias(c))
        else:
            cols.append(strict_int(F.col(c), kinds[c]).alias(c))
    return raw.select(*cols)


def flight_features(raw: DataFrame, taxi_out_default: int = DEFAULT_TAXI_OUT) -> DataFrame:
    """The delay models' feature table: rows with a numeric arrival delay, typed and derived."""
    return feature_columns(raw.where(is_integer_text(F.col("arr_delay"))), taxi_out_default)


def feature_columns(flights: DataFrame, taxi_out_default: int = DEFAULT_TAXI_OUT) -> DataFrame:
    """The feature table's columns for all given flights, with or without an arrival delay."""
    dep = strict_int(F.col("dep_time"))
    clocks = {"dep_time": dep, "crs_dep_time": F.col("crs_dep_time"), "crs_arr_time": F.col("crs_arr_time")}
    derived = {}
    for name, v in clocks.items():
        m = minute_of_day(v)
        derived[f"{name}_sin"] = cyclic_sin(m, MINUTES_PER_DAY)
        derived[f"{name}_cos"] = cyclic_cos(m, MINUTES_PER_DAY)
    return flights.select(
        "record_id", "year", "unique_carrier", "flight_num", "tail_num",
        strict_int(F.col("crs_elapsed_time")).alias("crs_elapsed_time"),
        strict_int(F.col("dep_delay")).alias("dep_delay"),
        strict_double(F.col("arr_delay")).alias("arr_delay"),
        "origin", "dest", "distance",
        F.coalesce(strict_int(F.col("taxi_out")), F.lit(taxi_out_default)).alias("taxi_out"),
        is_weekend(F.col("day_of_week")).alias("is_weekend"),
        epoch_midnight(F.col("year"), F.col("month"), F.col("day_of_month")).alias("date"),
        *[derived[k].alias(k) for k in ("dep_time_sin", "dep_time_cos", "crs_dep_time_sin", "crs_dep_time_cos",
                                       "crs_arr_time_sin", "crs_arr_time_cos")],
        cyclic_sin(F.col("day_of_week"), DAYS_PER_WEEK).alias("day_of_week_sin"),
    )


# ---------------------------------------------------------------- registered jobs

def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_flight_records(spark, base)


def _features(spark: SparkSession, base: str) -> DataFrame:
    return flight_features(_raw(spark, base))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table (lineage cut there)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def flight_records_typed(spark: SparkSession, base: str) -> DataFrame:
    """Land raw flight records under the declared schema and write the typed table."""
    return write_table(type_flight_records(_raw(spark, base)), run_folder(spark, "flight_records_typed"))


def flight_feature_build(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the feature table the delay models train on."""
    return write_table(_features(spark, base), run_folder(spark, "flight_features"))


def flight_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    return drop_sentinel_rows(_raw(spark, base), COMPLETE_ROW_COLUMNS, token="NA")


def flight_airport_enrich(spark: SparkSession, base: str) -> DataFrame:
    flights = _raw(spark, base).select("record_id", "origin", "dest")
    out = enrich_airports(flights, read_airports(spark, base))
    return out.select("record_id", "origin", "dest", "origin_city", "origin_state", "dest_city", "dest_state")


def flight_plane_age(spark: SparkSession, base: str) -> DataFrame:
    flights = _raw(spark, base).select("record_id", "year", "tail_num")
    out = enrich_planes(flights, read_planes(spark, base))
    return out.select("record_id", "tail_num", "build_year", "plane_age")


# Tail numbers that name no aircraft: missing, or only zeros.
NO_AIRCRAFT = r"\A(NA|0*)\z"


def inbound_flights(flights: DataFrame) -> DataFrame:
    """For each flight the one that brought its aircraft: the latest scheduled departure before its own, not cancelled.

    Returns ``record_id``, ``inbound_id``, ``inbound_date``, ``inbound_arr_delay`` and ``connects`` (whether it
    ended where this flight begins); all null without an inbound flight. Of flights scheduled at the same
    time the highest ``record_id`` counts. Flights without an aircraft are spread by their own ids.
    """
    named = F.col("tail_num").isNotNull() & ~F.col("tail_num").rlike(NO_AIRCRAFT)
    departure = ((F.col("year").cast("long") * 100 + F.col("month")) * 100 + F.col("day_of_month")) * 10_000 + F.col("crs_dep_time")
    own = flights.select(
        "record_id", "origin", departure.alias("departure"), F.when(named, F.col("tail_num")).alias("aircraft"),
        F.when(named, F.lit(0)).otherwise(F.col("record_id")).alias("alone"),
        F.when(named & ~F.col("cancelled").eqNullSafe(1), F.struct(
            "record_id", F.date_from_unix_date((epoch_midnight(F.col("year"), F.col("month"), F.col("day_of_month")) / 86400).cast("int")).alias("date"),
            strict_double(F.col("arr_delay")).alias("arr_delay"), "dest")).alias("flown"))
    before = Window.partitionBy("aircraft", "alone").orderBy("departure").rangeBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("flown").isNotNull(), F.struct("departure", "record_id"))
    inbound = own.withColumn("inbound", F.max_by("flown", place).over(before))
    return inbound.select("record_id", F.col("inbound.record_id").alias("inbound_id"), F.col("inbound.date").alias("inbound_date"),
                          F.col("inbound.arr_delay").alias("inbound_arr_delay"), (F.col("inbound.dest") == F.col("origin")).alias("connects"))


def flight_inbound_delay(spark: SparkSession, base: str) -> DataFrame:
    """How late each flight's aircraft arrived from its flight before."""
    return inbound_flights(_raw(spark, base))


def plane_age_fill(spark: SparkSession, base: str) -> DataFrame:
    ages = flight_plane_age(spark, base).select("record_id", "plane_age")
    return fill_floor_mean(ages, "plane_age", out="plane_age_filled", fallback=10)


def flight_features_enriched(spark: SparkSession, base: str) -> DataFrame:
    """The delay models' feature table with airport places, aircraft details and a filled aircraft age."""
    planes = read_planes(spark, base)
    ages = enrich_planes(_raw(spark, base).select("year", "tail_num"), planes)
    mean = ages.select(F.floor(F.avg("plane_age")).cast("int")).scalar()
    details = planes.select(F.col("tailnum").alias("_tail"), "manufacturer", "model", "aircraft_type")
    out = enrich_airports(_features(spark, base), read_airports(spark, base))
    out = enrich_planes(out.join(details, F.col("tail_num") == F.col("_tail"), "left"), planes)
    return out.withColumn("plane_age", F.coalesce("plane_age", mean, F.lit(10))).drop("_tail", "build_year")


def cleaning_counts(raw: DataFrame) -> DataFrame:
    return profile.stage_counts(raw, {"before_filtering": None,
                                      "before_training": is_integer_text(F.col("arr_delay"))})


def flight_cleaning_counts(spark: SparkSession, base: str) -> DataFrame:
    return cleaning_counts(_raw(spark, base))


def flight_column_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    cols = profile.lenient_numeric_columns(raw, exclude=FLIGHT_CODE_COLUMNS)
    return profile.numeric_summary(raw, cols)


def flight_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(_raw(spark, base), VALUE_COUNT_COLUMNS)


def flight_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.missing_profile(_raw(spark, base), token="NA")


def delay_by_plane_age(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base).select("tail_num", "year", "arr_delay")
    aged = enrich_planes(feats, read_planes(spark, base))
    return aged.groupBy("plane_age").agg(F.count(F.lit(1)).alias("flights"),
                                         F.avg("arr_delay").alias("mean_arr_delay"))


def delay_by_origin_state(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base).select("origin", "arr_delay")
    st = enrich_origin_state(feats, read_airports(spark, base))
    return st.groupBy("origin_state").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.avg(F.when(F.col("arr_delay") >= 15, 1.0).otherwise(0.0)).alias("late_share"))


def delay_correlations(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base)
    cols = {c: F.col(c).cast("int") if c == "is_weekend" else F.col(c) for c in CORRELATION_FEATURES}
    return stats.pearson_correlations(feats, "arr_delay", cols)


def flight_feature_preview(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    return _features(spark, base).orderBy("record_id").limit(n)


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base).select(F.col("arr_delay").alias("label"),
                                          F.col("dep_delay").cast("double").alias("prediction"))
    return stats.regression_metrics(feats)


# ---------------------------------------------------------------- models
