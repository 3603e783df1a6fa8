"""Flight jobs against their reference SQL, plus edge cases on small literal rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from pyspark.sql import functions as F

from tidewater.functions.clock import epoch_midnight, minute_of_day
from tidewater.operators import stats
from tidewater.operators.cleaning import fill_floor_mean
from tidewater.plans import flights
from tidewater.plans.flights import reference_sql as ref

ORACLE_CASES = [
    (flights.flight_features_enriched, ref.FLIGHT_FEATURES_ENRICHED),
    (flights.flight_records_typed, ref.FLIGHT_RECORDS_TYPED),
    (flights.flight_feature_build, ref.FLIGHT_FEATURE_BUILD),
    (flights.flight_complete_rows, ref.FLIGHT_COMPLETE_ROWS),
    (flights.flight_airport_enrich, ref.FLIGHT_AIRPORT_ENRICH),
    (flights.flight_plane_age, ref.FLIGHT_PLANE_AGE),
    (flights.plane_age_fill, ref.PLANE_AGE_FILL),
    (flights.flight_cleaning_counts, ref.FLIGHT_CLEANING_COUNTS),
    (flights.flight_column_summary, ref.FLIGHT_COLUMN_SUMMARY),
    (flights.flight_value_counts, ref.FLIGHT_VALUE_COUNTS),
    (flights.flight_missing_profile, ref.FLIGHT_MISSING_PROFILE),
    (flights.delay_by_plane_age, ref.DELAY_BY_PLANE_AGE),
    (flights.delay_by_origin_state, ref.DELAY_BY_ORIGIN_STATE),
    (flights.delay_correlations, ref.DELAY_CORRELATIONS),
    (flights.flight_feature_preview, ref.FLIGHT_FEATURE_PREVIEW),
    (flights.regression_metrics, ref.REGRESSION_METRICS),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, base, job, sql):
    actual = job(spark, base).toPandas()
    expected = duck_for(base).sql(sql).df()
    assert_same_rows(actual, expected)


def test_minute_of_day_arithmetic(spark):
    df = spark.createDataFrame([(1345,), (754,), (5,), (2400,), (None,)], "v int")
    got = df.select(minute_of_day(F.col("v")).alias("m")).collect()
    assert [r.m for r in got] == [825, 474, 5, 1440, None]


def test_epoch_midnight_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2008, 1, 3), (2008, 2, 30), (2008, 13, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(epoch_midnight(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [1199318400, None, None]


def test_features_keep_only_integer_labels_and_fill_taxi_out(spark):
    rows = [(1, "10", "NA", 1), (2, "NA", "5", 6), (3, "-3", None, 7), (4, "12.7", "5", 1), (5, "", "5", 1)]
    raw = spark.createDataFrame(rows, "record_id bigint, arr_delay string, taxi_out string, day_of_week int")
    raw = raw.select(
        "record_id", F.lit(2008).alias("year"), F.lit(1).alias("month"), F.lit(1).alias("day_of_month"),
        "day_of_week", F.lit("1200").alias("dep_time"), F.lit(1200).alias("crs_dep_time"),
        F.lit(1300).alias("crs_arr_time"), F.lit("AA").alias("unique_carrier"), F.lit(1).alias("flight_num"),
        F.lit("NA").alias("tail_num"), F.lit("60").alias("crs_elapsed_time"), "arr_delay",
        F.lit("1").alias("dep_delay"), F.lit("X").alias("origin"), F.lit("Y").alias("dest"),
        F.lit(100).alias("distance"), "taxi_out")
    got = {r.record_id: r for r in flights.flight_features(raw).collect()}
    assert sorted(got) == [1, 3]
    assert got[1].taxi_out == 15 and got[3].taxi_out == 15
    assert got[3].arr_delay == -3.0 and got[3].is_weekend is True and got[1].is_weekend is False
    assert got[1].tail_num == "NA"
    assert math.isclose(got[1].dep_time_cos, -1.0)


def test_fill_floor_mean_and_fallback(spark):
    df = spark.createDataFrame([(1, 3), (2, 4), (3, None)], "id int, age int")
    assert [r.f for r in fill_floor_mean(df, "age", out="f").orderBy("id").collect()] == [3, 4, 3]
    empty = spark.createDataFrame([(1, None), (2, None)], "id int, age int")
    assert [r.f for r in fill_floor_mean(empty, "age", out="f").collect()] == [10, 10]


def test_correlation_example_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 10.0, 5.0)], "y double, x double, c double")
    got = {r.feature: r for r in stats.pearson_correlations(df, "y", {"x": F.col("x"), "c": F.col("c")}).collect()}
    assert got["x"].pairs == 3 and math.isclose(got["x"].correlation, 0.5)
    assert got["c"].correlation is None


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(float(i), float(i + 3)) for i in range(10)] + [(None, 1.0)], "label double, prediction double")
    r = stats.regression_metrics(df).first()
    assert r.rows == 10 and r.rows_skipped == 1
    assert math.isclose(r.mse, 9.0) and math.isclose(r.rmse, 3.0) and math.isclose(r.r2, 1 - 90 / 82.5)
