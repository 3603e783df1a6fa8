"""The delay models at work: saved models, tuning, monthly tests and encoded categories."""

from __future__ import annotations

import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from tidewater.plans import flights
from tidewater.plans.flights import reference_sql as ref
from tidewater.sources.tables import typed_by_content

ORACLE_CASES = [
    (flights.flight_inbound_delay, ref.FLIGHT_INBOUND_DELAY),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, base, job, sql):
    assert_same_rows(job(spark, base).toPandas(), duck_for(base).sql(sql).df())


def test_columns_are_typed_by_all_their_values(spark):
    rows = [("1", "2147483648", "NA", "", "7\n", "-5", "9223372036854775808"), ("-2147483648", "3", "4", None, "8", "", "1"), (None, "", "5", "", "9", "05", "2")]
    texts = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, `g.h` string")
    typed, report = typed_by_content(texts)
    assert [tuple(r) for r in report.collect()] == [
        ("a", 1, "int", 3, 1), ("b", 2, "bigint", 3, 1), ("c", 3, "string", 3, 0), ("d", 4, "string", 3, 3),
        ("e", 5, "string", 3, 0), ("f", 6, "int", 3, 1), ("g.h", 7, "string", 3, 0)]
    assert [tuple(r)[:2] for r in typed.collect()] == [(1, 2147483648), (-2147483648, 3), (None, None)]
    assert [r[5] for r in typed.collect()] == [-5, None, 5]
