"""Reference SQL (DuckDB dialect) stating what each flight job returns, over tables named as landed.

Tests run these over the same Parquet tables and compare with the Spark jobs.
"""

# Integer text test, then a cast that yields null on overflow.
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _int(c: str) -> str:
    return _INT.format(c=c)


def _minutes(v: str) -> str:
    return f"(({v}) // 100) * 60 + ({v}) % 100"


FLIGHT_FEATURE_BUILD = f"""
SELECT record_id, year, unique_carrier, flight_num, tail_num,
       {_int('crs_elapsed_time')} AS crs_elapsed_time,
       {_int('dep_delay')} AS dep_delay,
       CAST(arr_delay AS DOUBLE) AS arr_delay,
       origin, dest, distance,
       COALESCE({_int('taxi_out')}, 15) AS taxi_out,
       COALESCE(day_of_week > 5, false) AS is_weekend,
       CAST(epoch(try_strptime(year || '-' || month || '-' || day_of_month, '%Y-%m-%d')) AS BIGINT) AS date,
       sin(2 * pi() * ({_minutes(_int('dep_time'))}) / 1440) AS dep_time_sin,
       cos(2 * pi() * ({_minutes(_int('dep_time'))}) / 1440) AS dep_time_cos,
       sin(2 * pi() * ({_minutes('crs_dep_time')}) / 1440) AS crs_dep_time_sin,
       cos(2 * pi() * ({_minutes('crs_dep_time')}) / 1440) AS crs_dep_time_cos,
       sin(2 * pi() * ({_minutes('crs_arr_time')}) / 1440) AS crs_arr_time_sin,
       cos(2 * pi() * ({_minutes('crs_arr_time')}) / 1440) AS crs_arr_time_cos,
       sin(2 * pi() * day_of_week / 7) AS day_of_week_sin
FROM flight_records
WHERE regexp_full_match(arr_delay, '-?[0-9]+')
"""

_TEXT_INT_COLUMNS = ("dep_time", "arr_time", "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
                     "dep_delay", "taxi_in", "taxi_out", "carrier_delay", "weather_delay", "nas_delay",
                     "security_delay", "late_aircraft_delay")
_CODES = ("unique_carrier", "tail_num", "origin", "dest", "cancellation_code")
_RAW_ORDER = ("record_id", "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
              "crs_arr_time", "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time",
              "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
              "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
              "late_aircraft_delay")


def _typed(c: str) -> str:
    if c in _TEXT_INT_COLUMNS:
        return f"{_int(c)} AS {c}"
    if c in _CODES:
        return f"CASE WHEN {c} <> 'NA' THEN {c} END AS {c}"
    return c


FLIGHT_RECORDS_TYPED = "SELECT " + ", ".join(_typed(c) for c in _RAW_ORDER) + " FROM flight_records"

_COMPLETE = ("year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time",
             "unique_carrier", "flight_num", "tail_num", "crs_elapsed_time", "arr_delay", "dep_delay", "origin",
             "dest", "distance", "taxi_out")

FLIGHT_COMPLETE_ROWS = ("SELECT * FROM flight_records WHERE "
                        + " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'NA'" for c in _COMPLETE))

FLIGHT_AIRPORT_ENRICH = """
SELECT f.record_id, f.origin, f.dest, o.city AS origin_city, o.state AS origin_state,
       d.city AS dest_city, d.state AS dest_state
FROM flight_records f
LEFT JOIN airports o ON o.iata = f.origin
LEFT JOIN airports d ON d.iata = f.dest
"""

_PLANE_AGE = """
SELECT f.record_id, f.tail_num,
       CASE WHEN regexp_full_match(p.year, '[0-9]+') THEN TRY_CAST(p.year AS INTEGER) END AS build_year,
       f.year - CASE WHEN regexp_full_match(p.year, '[0-9]+') THEN TRY_CAST(p.year AS INTEGER) END AS plane_age
FROM flight_records f LEFT JOIN planes p ON p.tailnum = f.tail_num
"""

FLIGHT_PLANE_AGE = _PLANE_AGE

PLANE_AGE_FILL = f"""
WITH a AS ({_PLANE_AGE})
SELECT record_id, plane_age,
       CAST(COALESCE(plane_age, (SELECT COALESCE(CAST(floor(avg(plane_age)) AS INTEGER), 10) FROM a)) AS INTEGER)
         AS plane_age_filled
FROM a
"""

FLIGHT_CLEANING_COUNTS = """
SELECT 'before_filtering' AS stage, CAST(count(*) AS BIGINT) AS rows FROM flight_records
UNION ALL
SELECT 'before_training', CAST(count(*) AS BIGINT) FROM flight_records WHERE regexp_full_match(arr_delay, '-?[0-9]+')
"""


def _num(c: str) -> str:
    if c in _TEXT_INT_COLUMNS:
        return f"CAST(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN {c} END AS DOUBLE)"
    return f"CAST({c} AS DOUBLE)"


FLIGHT_COLUMN_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count({_num(c)}) AS BIGINT) AS count, avg({_num(c)}) AS mean, "
    f"stddev_samp({_num(c)}) AS stddev, min({_num(c)}) AS min, max({_num(c)}) AS max FROM flight_records"
    for c in _RAW_ORDER if c not in _CODES)

_VALUE_COUNT = ("year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time",
                "unique_carrier", "flight_num", "tail_num", "crs_elapsed_time", "arr_delay", "dep_delay", "origin",
                "dest", "distance", "taxi_out", "cancelled", "cancellation_code")

FLIGHT_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM flight_records GROUP BY 2" for c in _VALUE_COUNT)

_STRING_COLUMNS = _TEXT_INT_COLUMNS + _CODES

FLIGHT_MISSING_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {c} = 'NA'" if c in _STRING_COLUMNS else "")
    + ") AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows FROM flight_records"
    for c in _RAW_ORDER)

DELAY_BY_PLANE_AGE = f"""
WITH f AS ({FLIGHT_FEATURE_BUILD})
SELECT f.year - CASE WHEN regexp_full_match(p.year, '[0-9]+') THEN TRY_CAST(p.year AS INTEGER) END AS plane_age,
       CAST(count(*) AS BIGINT) AS flights, avg(f.arr_delay) AS mean_arr_delay
FROM f LEFT JOIN planes p ON p.tailnum = f.tail_num
GROUP BY 1
"""

DELAY_BY_ORIGIN_STATE = f"""
WITH f AS ({FLIGHT_FEATURE_BUILD})
SELECT a.state AS origin_state, CAST(count(*) AS BIGINT) AS flights, avg(f.arr_delay) AS mean_arr_delay,
       avg(CASE WHEN f.arr_delay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM f LEFT JOIN airports a ON a.iata = f.origin
GROUP BY 1
"""

_CORR_FEATURES = ("year", "flight_num", "crs_elapsed_time", "dep_delay", "distance", "taxi_out", "is_weekend", "date",
                  "dep_time_sin", "dep_time_cos", "crs_dep_time_sin", "crs_dep_time_cos", "crs_arr_time_sin",
                  "crs_arr_time_cos", "day_of_week_sin")


def _corr(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)" if c != "is_weekend" else "CAST(CAST(is_weekend AS INTEGER) AS DOUBLE)"
    pair = f"({x} IS NOT NULL AND arr_delay IS NOT NULL)"
    return (f"SELECT '{c}' AS feature, CAST(count(*) FILTER (WHERE {pair}) AS BIGINT) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {pair}) >= 2 "
            f"AND stddev_samp(CASE WHEN {pair} THEN {x} END) > 0 "
            f"AND stddev_samp(CASE WHEN {pair} THEN arr_delay END) > 0 "
            f"THEN corr(CASE WHEN {pair} THEN {x} END, CASE WHEN {pair} THEN arr_delay END) END AS correlation FROM f")


DELAY_CORRELATIONS = f"WITH f AS ({FLIGHT_FEATURE_BUILD})\n" + "\nUNION ALL\n".join(_corr(c) for c in _CORR_FEATURES)

FLIGHT_FEATURE_PREVIEW = f"SELECT * FROM ({FLIGHT_FEATURE_BUILD}) ORDER BY record_id LIMIT 15"

_SPLIT = ("CASE WHEN CAST('0x' || substr(md5('tidewater-split:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) "
          "% 10000 < 7000 THEN 'train' ELSE 'test' END")

FLIGHT_TRAIN_TEST_SPLIT = f"SELECT record_id, {_SPLIT} AS split FROM ({FLIGHT_FEATURE_BUILD})"

ORIGIN_FREQUENCY_INDEX = f"""
SELECT origin, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, origin ASC) - 1 AS DOUBLE) AS index
FROM (SELECT origin, CAST(count(*) AS BIGINT) AS flights FROM ({FLIGHT_FEATURE_BUILD})
      WHERE origin IS NOT NULL GROUP BY origin)
"""

ORIGIN_ONE_HOT = f"""
WITH i AS ({ORIGIN_FREQUENCY_INDEX}), k AS (SELECT count(*) AS k FROM i)
SELECT origin, index,
       CASE WHEN k.k >= 2 THEN list_transform(range(0, k.k - 1), lambda j: CASE WHEN j = CAST(index AS BIGINT)
            THEN 1.0 ELSE 0.0 END)::DOUBLE[] ELSE []::DOUBLE[] END AS vector
FROM i, k
"""

FLIGHT_FEATURE_VECTORS = f"""
WITH f AS ({FLIGHT_FEATURE_BUILD}), i AS ({ORIGIN_FREQUENCY_INDEX}),
v AS (
  SELECT f.record_id,
         [CAST(dep_delay AS DOUBLE), CAST(taxi_out AS DOUBLE), dep_time_sin, dep_time_cos, day_of_week_sin,
          i.index, CAST(date AS DOUBLE)] AS features,
         f.arr_delay AS label
  FROM f JOIN i ON i.origin = f.origin
)
SELECT * FROM v WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
"""

FEATURE_SCALING = f"""
WITH v AS ({FLIGHT_FEATURE_VECTORS}),
s AS (SELECT {', '.join(f'stddev_samp(features[{j + 1}]) AS s{j}' for j in range(7))} FROM v)
SELECT record_id,
       [{', '.join(f'CASE WHEN s{j} > 0 THEN features[{j + 1}] / s{j} ELSE 0.0 END' for j in range(7))}] AS scaled
FROM v, s
"""

REGRESSION_METRICS = f"""
WITH f AS (SELECT arr_delay AS y, CAST(dep_delay AS DOUBLE) AS p FROM ({FLIGHT_FEATURE_BUILD})),
s AS (SELECT y, p FROM f WHERE y IS NOT NULL AND p IS NOT NULL),
m AS (SELECT avg(y) AS my FROM s)
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM f) - (SELECT count(*) FROM s) AS BIGINT) AS rows_skipped,
       (SELECT avg((y - p) * (y - p)) FROM s) AS mse,
       sqrt((SELECT avg((y - p) * (y - p)) FROM s)) AS rmse,
       CASE WHEN (SELECT sum((y - my) * (y - my)) FROM s, m) > 0
            THEN 1 - (SELECT sum((y - p) * (y - p)) FROM s) / (SELECT sum((y - my) * (y - my)) FROM s, m) END AS r2
"""

FLIGHT_FEATURES_ENRICHED = f"""
WITH f AS ({FLIGHT_FEATURE_BUILD}),
b AS (SELECT tailnum, manufacturer, model, aircraft_type, CASE WHEN regexp_full_match(year, '[0-9]+') THEN CAST(year AS INTEGER) END AS built FROM planes),
m AS (SELECT CAST(floor(avg(r.year - built)) AS INTEGER) AS age FROM flight_records r LEFT JOIN b ON b.tailnum = r.tail_num)
SELECT f.*, o.city AS origin_city, o.state AS origin_state, d.city AS dest_city, d.state AS dest_state,
       manufacturer, model, aircraft_type, CAST(COALESCE(f.year - built, (SELECT age FROM m), 10) AS INTEGER) AS plane_age
FROM f LEFT JOIN airports o ON o.iata = f.origin LEFT JOIN airports d ON d.iata = f.dest LEFT JOIN b ON b.tailnum = f.tail_num
"""

FLIGHT_INBOUND_DELAY = f"""
WITH f AS (
  SELECT *, CASE WHEN tail_num <> 'NA' AND NOT regexp_full_match(tail_num, '0*') THEN tail_num END AS aircraft,
         [year, month, day_of_month, crs_dep_time] AS departure
  FROM flight_records
),
flown AS (
  SELECT aircraft, departure, max(record_id) AS inbound_id FROM f WHERE aircraft IS NOT NULL AND cancelled IS DISTINCT FROM 1 GROUP BY ALL
),
times AS (
  SELECT aircraft, departure, last_value(inbound_id IGNORE NULLS) OVER
         (PARTITION BY aircraft ORDER BY departure ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inbound_id
  FROM (SELECT DISTINCT aircraft, departure FROM f WHERE aircraft IS NOT NULL) LEFT JOIN flown USING (aircraft, departure)
),
records AS (SELECT DISTINCT record_id, year, month, day_of_month, arr_delay, dest FROM flight_records)
SELECT f.record_id, r.record_id AS inbound_id,
       CAST(try_strptime(r.year || '-' || r.month || '-' || r.day_of_month, '%Y-%m-%d') AS DATE) AS inbound_date,
       CASE WHEN regexp_full_match(r.arr_delay, '-?[0-9]+') THEN CAST(r.arr_delay AS DOUBLE) END AS inbound_arr_delay,
       r.dest = f.origin AS connects
FROM f LEFT JOIN times t ON t.aircraft = f.aircraft AND t.departure = f.departure
LEFT JOIN records r ON r.record_id = t.inbound_id
"""

_ENCODED = {"carrier_mean": "unique_carrier", "dest_mean": "dest", "origin_city_mean": "origin_city",
            "origin_state_mean": "origin_state", "dest_city_mean": "dest_city", "dest_state_mean": "dest_state"}

FLIGHT_CATEGORY_MEANS = f"""
WITH f AS (
  SELECT b.*, o.city AS origin_city, o.state AS origin_state, d.city AS dest_city, d.state AS dest_state, b.record_id % 5 AS fold
  FROM ({FLIGHT_FEATURE_BUILD}) b LEFT JOIN airports o ON o.iata = b.origin LEFT JOIN airports d ON d.iata = b.dest
),
usual AS (SELECT fold, (SELECT avg(arr_delay) FROM f g WHERE g.fold <> k.fold) AS mean FROM (SELECT DISTINCT fold FROM f) k),
{", ".join(f'''{out} AS (
  SELECT a.v, k.fold, avg(a.arr_delay) AS mean FROM (SELECT {c} AS v, fold, arr_delay FROM f WHERE {c} IS NOT NULL) a, (SELECT DISTINCT fold FROM f) k
  WHERE a.fold <> k.fold GROUP BY ALL)''' for out, c in _ENCODED.items())}
SELECT f.record_id, {", ".join(f"COALESCE({out}.mean, usual.mean) AS {out}" for out in _ENCODED)}
FROM f JOIN usual USING (fold)
{" ".join(f"LEFT JOIN {out} ON {out}.v = f.{c} AND {out}.fold = f.fold" for out, c in _ENCODED.items())}
"""
