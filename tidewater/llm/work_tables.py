"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder

#: Each thread keeps its own list, so that jobs side by side never take each other's tables for theirs.
_own = threading.local()


def _tables() -> list[str]:
    if not hasattr(_own, "written"):
        _own.written = []
    return _own.written


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the written table.

    Later reads start from the files, so a lost executor costs no recomputation of what came before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    _tables().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python this many rows at once: whole texts are long rows, and Spark counts rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def tables_written() -> list[str]:
    """Folders of all intermediate tables that this thread has written so far."""
    return list(_tables())


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables that :func:`stored` wrote in this thread and that nothing reads any more."""
    for path in paths:
        if path in _tables():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
            _tables().remove(path)
