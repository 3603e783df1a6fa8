"""Reference SQL (DuckDB dialect) for the price jobs."""

PRICE_SERIES_SLICE = ("SELECT * FROM price_bars WHERE symbol IN (SELECT DISTINCT symbol FROM price_bars) "
                      "AND trade_date BETWEEN DATE '2015-01-01' AND DATE '2016-12-31'")

PRICE_LOG_SCALE = """
SELECT symbol, trade_date, close, adjusted,
       CASE WHEN close > 0 THEN log10(close) END AS log_close,
       CASE WHEN adjusted > 0 THEN log10(adjusted) END AS log_adjusted
FROM price_bars
"""

PRICE_INFLATION_ADJUST = """
WITH latest AS (SELECT month AS lm, cpi AS lc FROM price_index ORDER BY month DESC LIMIT 1),
p AS (SELECT price_bars.*, least(date_trunc('month', trade_date)::DATE, lm) AS m, lc FROM price_bars, latest)
SELECT symbol, trade_date, open * lc / i.cpi AS open, high * lc / i.cpi AS high, low * lc / i.cpi AS low,
       close * lc / i.cpi AS close, volume, adjusted * lc / i.cpi AS adjusted
FROM p LEFT JOIN price_index i ON i.month = p.m
"""
