"""Price, county and eruption jobs against their reference SQL, plus literal edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from pyspark.sql import functions as F

from tidewater.operators.prices import adjust_for_inflation
from tidewater.operators.regions import clamp
from tidewater.plans import census, geyser, markets
from tidewater.plans.census import reference_sql as census_sql
from tidewater.plans.geyser import reference_sql as geyser_sql
from tidewater.plans.markets import reference_sql as markets_sql

ORACLE_CASES = [
    (markets.price_series_slice, markets_sql.PRICE_SERIES_SLICE),
    (markets.price_log_scale, markets_sql.PRICE_LOG_SCALE),
    (markets.price_inflation_adjust, markets_sql.PRICE_INFLATION_ADJUST),
    (census.county_choropleth_classes, census_sql.COUNTY_CHOROPLETH_CLASSES),
    (census.county_measures_long, census_sql.COUNTY_MEASURES_LONG),
    (geyser.waiting_histogram, geyser_sql.WAITING_HISTOGRAM),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, base, job, sql):
    actual = job(spark, base).toPandas()
    expected = duck_for(base).sql(sql).df()
    assert_same_rows(actual, expected, rel=1e-9)


def test_inflation_example(spark):
    index = spark.createDataFrame([(dt.date(2020, 1, 1), 100.0), (dt.date(2020, 3, 1), 125.0)], "month date, cpi double")
    days = [dt.date(2020, 1, 15), dt.date(2020, 2, 15), dt.date(2020, 3, 15), dt.date(2020, 4, 15)]
    prices = spark.createDataFrame([(d, 10.0) for d in days], "trade_date date, close double")
    got = [r.close for r in adjust_for_inflation(prices, index, ["close"]).orderBy("trade_date").collect()]
    assert got == [12.5, None, 10.0, 10.0]


def test_clamp_keeps_missing(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (120.0,), (None,)], "v double")
    assert [r[0] for r in df.select(clamp(F.col("v"), 0, 100)).collect()] == [0.0, 50.0, 100.0, None]
