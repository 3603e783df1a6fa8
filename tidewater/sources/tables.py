"""Reading the landed Parquet tables.

Every table is read with a declared schema, so a change upstream fails loudly instead of
silently re-typing a column, and Parquet gives column pruning and predicate pushdown for free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.numbers import is_integer_text


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_pattern(base: str, name: str) -> str:
    """A path pattern for reading a table as a stream, which takes a single file only by a pattern."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """One landed table; with ``schema`` the declared types are used instead of the file's."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = False,
             null_value: str = "NA", encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """Header CSV. With a schema nothing is inferred; ``infer=True`` runs Spark's type inference pass."""
    reader = (spark.read.option("header", True).option("nullValue", null_value)
              .option("encoding", encoding).option("multiLine", multiline).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


#: Types that a text column can turn out to have, each holding all values of those before it.
CONTENT_TYPES = ("int", "bigint", "string")


def typed_by_content(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give text columns the narrowest type that holds all their values, found in one pass over all rows.

    ``int`` and ``bigint`` columns have only whole numbers of 32 or 64 bits; every other column, also an empty
    one, stays ``string``. Returns the typed table and one row per column: ``column``, ``position``, ``type``,
    ``rows`` and ``empty`` (nulls and empty texts, which a number column has as null).
    """
    def kind(c: Column) -> Column:
        whole = F.coalesce(is_integer_text(c), F.lit(False))
        return (F.when(c == "", None).when(whole & c.try_cast("int").isNotNull(), 0)
                .when(whole & c.try_cast("bigint").isNotNull(), 1).when(c.isNotNull(), 2))

    columns = [F.col(f"`{c}`") for c in texts.columns]
    found = texts.agg(F.count(F.lit(1)).alias("rows"), *(F.max(kind(c)).alias(f"kind{i}") for i, c in enumerate(columns)),
                      *(F.count_if(c.isNull() | (c == "")).alias(f"empty{i}") for i, c in enumerate(columns))).first()
    types = [CONTENT_TYPES[2 if found[f"kind{i}"] is None else found[f"kind{i}"]] for i in range(len(columns))]
    typed = texts.select(*(c if t == "string" else c.try_cast(t).alias(n) for c, t, n in zip(columns, types, texts.columns, strict=True)))
    report = [(n, i + 1, types[i], found["rows"], found[f"empty{i}"]) for i, n in enumerate(texts.columns)]
    return typed, texts.sparkSession.createDataFrame(report, "column string, position int, type string, rows bigint, empty bigint")
