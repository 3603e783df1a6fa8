"""Reference SQL (DuckDB dialect) for the waiting-time histogram."""

WAITING_HISTOGRAM = """
WITH v AS (SELECT waiting_min AS x FROM eruptions WHERE waiting_min IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
n AS (SELECT lo, hi, CASE WHEN hi > lo THEN 30 ELSE 1 END AS nb, (hi - lo) / CASE WHEN hi > lo THEN 30 ELSE 1 END AS w FROM b),
c AS (SELECT CASE WHEN hi > lo THEN least(greatest(CAST(ceil((x - lo) / w) AS BIGINT), 1), nb) ELSE 1 END AS bin,
             count(*) AS cnt FROM v, n GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (s.bin - 1) * w END AS lower,
       CASE WHEN nb = 1 AND w = 0 THEN hi ELSE lo + s.bin * w END AS upper,
       CAST(COALESCE(c.cnt, 0) AS BIGINT) AS count
FROM n, range(1, nb + 1) s(bin) LEFT JOIN c ON c.bin = s.bin
"""
