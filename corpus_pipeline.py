"""From raw documents to training tokens: five stages over a table of documents.

Each stage takes a session, the documents so far and the folder of the other tables, and returns
the documents it keeps, with their columns; the last returns their tokens. ``run`` writes every
stage's result to the shared folder and reads it again for the next one. A stage is called once the
result of the one before it has been written: it then removes that one's intermediate tables.

``doc_id``, ``text``, ``lang`` and ``source`` are needed; other columns may have any name. A null text counts as
empty. Texts of fewer than twenty words, empty ones too, fail the quality rules; a null language or source
is one of its own. Of repeated rows one stays. Without documents there are no tokens.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_pairs, personal_data, quality_rules, simhash, source_mix
from tidewater.llm.queries import vocabulary_text
from tidewater.llm.work_tables import remove_tables, small_batches, stored, tables_written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The intermediate tables of the stage that a thread ran last; runs in other threads have their own.
_last = threading.local()


def stage(work: Stage) -> Stage:
    """Run a stage with small Arrow batches, without the intermediate tables of the stage before it."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        small_batches(spark)
        remove_tables(spark, getattr(_last, "tables", []))
        before = set(tables_written())
        kept = work(spark, docs, folder)
        _last.tables = [t for t in tables_written() if t not in before]
        return kept

    return run_stage


@stage
def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    plain = [f"column_{i}" for i in range(len(docs.columns))]  # no column can clash with those that the rules add
    of = dict(zip(docs.columns, plain, strict=True))
    judged = quality_rules.judge_quality(docs.toDF(*plain), of["text"], of["lang"], tuple(plain))
    return judged.where("kept").select(*plain).toDF(*docs.columns)


@stage
def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, and all that have none."""
    row = "_".join(["row", *docs.columns])  # longer than any of the columns' names
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = simhash.near_copies(numbered, key=row)
    first = groups.where(F.col(row) == F.col("component_id")).select(row)
    return numbered.join(first, row, "left_semi").select(*docs.columns)


@stage
def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_texts(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the shares that their sources' weights ask for."""
    return source_mix.mix_texts(docs)


@stage
def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_column(docs, vocabulary_text(), keep=("doc_id", "source"))


STAGES = [
    ("quality rules", keep_sound),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, work in STAGES:
        docs = stored(work(spark, docs, folder), name.replace(" ", "-"))
    return docs
