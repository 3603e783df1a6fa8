"""The dashboard's post export: Parquet landing, CSV export and CSV re-load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import read_csv, read_table

POST_EXPORT_SCHEMA = (
    "post_id bigint, date string, hour string, user_name string, nickname string, bio string, "
    "text string, favs int, rts int, lat double, lon double, country string, place_on_bio string, "
    "profile_picture string, followers int, following int, listed int, lang string, post_url string"
)

# Columns the dashboard needs after cleaning, in export order.
CLEAN_POST_SCHEMA = "date string, hour string, text string, lat double, lon double, lang string"


# Marks a null where a text may well be ``NA``: a control character that no post consists of.
NULL_MARK = "\x1a"


def read_post_export(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_export", POST_EXPORT_SCHEMA)


def write_posts_csv(df: DataFrame, path: str, encoding: str = "UTF-8", null_value: str = "NA",
                    mode: str = "errorifexists") -> None:
    """CSV with a header, nulls written as ``NA``, every field quoted so multi-line text survives.

    No row-number column is written. Characters outside the chosen encoding are replaced by the
    encoder's substitute character ('?').
    """
    (df.write.mode(mode).option("header", True).option("nullValue", null_value)
       .option("quoteAll", True).option("escape", '"').option("encoding", encoding)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_posts_csv(spark: SparkSession, path: str, schema: str = CLEAN_POST_SCHEMA,
                   encoding: str = "UTF-8", null_value: str = "NA") -> DataFrame:
    """Re-load exported posts: multi-line quoted records under a declared schema."""
    return read_csv(spark, path, schema=schema, null_value=null_value, encoding=encoding, multiline=True)
