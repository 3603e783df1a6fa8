"""Reference SQL (DuckDB dialect) for the county jobs."""

COUNTY_CHOROPLETH_CLASSES = """
WITH v AS (SELECT county_id, CASE WHEN white IS NULL THEN NULL ELSE least(greatest(white, 0.0), 100.0) END AS value
           FROM counties),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM v)
SELECT county_id, value,
       CAST(CASE WHEN value IS NULL THEN NULL WHEN hi > lo
                 THEN least(greatest(ceil((value - lo) / ((hi - lo) / 100)), 1), 100) ELSE 1 END AS INTEGER) AS class
FROM v, b
"""

COUNTY_MEASURES_LONG = """
SELECT county_id, 'white' AS measure, white AS value FROM counties
UNION ALL SELECT county_id, 'black', black FROM counties
UNION ALL SELECT county_id, 'hispanic', hispanic FROM counties
UNION ALL SELECT county_id, 'asian', asian FROM counties
"""
