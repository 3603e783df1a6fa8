"""Column profiles: missing cells, value counts, summaries and row totals.

Each profile is one aggregation over one scan, however many columns it covers: a wide ``agg``
for per-column scalars, or an ``unpivot`` feeding one ``groupBy`` for per-value counts. Spark
pre-aggregates map-side, so a hot value never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.numbers import strict_double


def _unpivot_one_row(row_df: DataFrame, names: Sequence[str], fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Turn a one-row frame of ``{field}__{name}`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias("column"), *[F.col(f"{k}__{i}").alias(k) for k in fields])
               for i, n in enumerate(names)]
    return row_df.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None, token: str | None = "NA") -> DataFrame:
    """Missing cells per column: null, or for text columns exactly ``token``.

    Output ``(column, missing, rows)`` with ``rows`` the table's row count.
    """
    cols = list(cols or df.columns)
    kinds = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        miss = F.col(c).isNull()
        if token is not None and isinstance(kinds[c], StringType):
            miss = miss | (F.col(c) == F.lit(token))
        aggs.append(F.count_if(miss).alias(f"missing__{i}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"missing__{i}").alias("missing"), F.col("rows"))
               for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value as text); null is its own group. One scan, one shuffle."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column", valueColumnName="value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def numeric_summary(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """count, mean, sample stddev, min and max per named numeric expression, in one pass."""
    names = list(cols)
    aggs = []
    for i, n in enumerate(names):
        x = cols[n].cast("double")
        aggs += [F.count(x).alias(f"count__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.stddev_samp(x).alias(f"stddev__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}")]
    return _unpivot_one_row(df.agg(*aggs), names, {k: () for k in ("count", "mean", "stddev", "min", "max")})


def lenient_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> dict[str, Column]:
    """Every column not excluded, read as a number: integer text counts, other text is missing."""
    skip = set(exclude)
    kinds = dict((f.name, f.dataType) for f in df.schema.fields)
    return {c: strict_double(F.col(c), kinds[c]) for c in df.columns if c not in skip}


def stage_counts(df: DataFrame, stages: Mapping[str, Column | None]) -> DataFrame:
    """Row totals per named stage in one pass; a stage is a row predicate (None: every row)."""
    names = list(stages)
    aggs = [(F.count(F.lit(1)) if p is None else F.count_if(p)).alias(f"rows__{i}")
            for i, (n, p) in enumerate(stages.items())]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("stage"), F.col(f"rows__{i}").cast("bigint").alias("rows"))
               for i, n in enumerate(names)]
    return one.select(F.inline(F.array(*structs)))
