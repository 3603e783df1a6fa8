"""DuckDB views over the test tables, for comparing jobs with their reference SQL."""

from __future__ import annotations

import os

import duckdb

TABLES = ("flight_records", "airports", "planes", "post_export", "post_stream", "price_bars", "price_index",
          "counties", "eruptions", "word_lists")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    if base_dir not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(base_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[base_dir] = con
    return _duck_cache[base_dir]
