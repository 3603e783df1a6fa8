"""Saved statuses that arrive as text files in a landing folder.

The folder is read as a stream of whole files. Each micro-batch writes, into folders of its own number, an
outcome for every file, the broken files' content unchanged, and the statuses that no earlier batch has
archived; a batch that is run again overwrites the same folders. Spark skips files of no bytes, so those
are found by name. At its end a run moves the files that have an outcome out of the landing folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.statuses import json_objects
from .capture import _has_rows

OUTCOME_SCHEMA = "file_no bigint, outcome string, statuses bigint, batch bigint"
ARCHIVE_SCHEMA = "id bigint, body string, batch bigint"
WHITE_SPACE = r"\A[ \t\r\n]*\z"


class LandingRun:
    """Locations of one capture from text files: what became of each file, the archive, broken and finished files."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.outcomes = f"{self.root}/outcomes"
        self.archive = f"{self.root}/archive"
        self.broken = f"{self.root}/broken"
        self.finished = f"{self.root}/finished"
        self.checkpoint = f"{self.root}/checkpoint"


def judged_files(files: DataFrame) -> DataFrame:
    """Files (``file_no``, ``content``) with their ``outcome`` and ``found``, the statuses (``id``, ``body``) in them.

    ``empty``: only white space; ``loaded``: wholly JSON objects, one after another; else ``broken``.
    """
    status_id = lambda body: F.from_json(body, "id bigint").getField("id")
    found = F.transform(json_objects(F.col("content")), lambda body: F.struct(status_id(body).alias("id"), body.alias("body")))
    blank = F.coalesce(F.col("content"), F.lit("")).rlike(WHITE_SPACE)
    judged = files.withColumn("objects", F.when(~blank, found))
    outcome = F.when(blank, "empty").when(F.col("objects").isNotNull(), "loaded").otherwise("broken")
    statuses = F.filter("objects", lambda o: o["id"].isNotNull())
    return judged.select("file_no", "content", outcome.alias("outcome"), F.coalesce(statuses, F.array().cast("array<struct<id:bigint,body:string>>")).alias("found"))


def land_batch(batch: DataFrame, batch_id: int, run: LandingRun) -> None:
    """Account for a batch's files and archive the statuses that are new in it, one copy of each."""
    judged = judged_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = judged.select(F.inline("found")).groupBy("id").agg(F.min("body").alias("body"))
        if _has_rows(batch.sparkSession, run.archive):
            earlier = read_landed(batch.sparkSession, run).where(F.col("batch") < batch_id)
            new = new.join(earlier.select("id"), "id", "left_anti")
        new.write.mode("overwrite").parquet(f"{run.archive}/batch={batch_id}")
        judged.where("outcome = 'broken'").select("file_no", "content").write.mode("overwrite").parquet(f"{run.broken}/batch={batch_id}")
        (judged.select("file_no", "outcome", F.size("found").cast("bigint").alias("statuses"))
         .write.mode("overwrite").parquet(f"{run.outcomes}/batch={batch_id}"))
    finally:
        judged.unpersist()


#: Settings for reading very many small files: few listing tasks, and many files in each reading task.
SMALL_FILE_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32", "spark.sql.files.openCostInBytes": "65536"}
MOVED_AT_ONCE = 1000


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_landing(spark: SparkSession, folder: str, run: LandingRun, files_per_batch: int = 50_000) -> None:
    """Take in all files (``<number>.txt``) that have arrived in ``folder`` since the last run."""
    reader = (spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.txt")
              .option("maxFilesPerTrigger", files_per_batch))
    number = F.regexp_extract(F.col("_metadata.file_name"), r"\A([0-9]+)\.txt\z", 1).try_cast("bigint")
    files = reader.load(folder).select(number.alias("file_no"), F.col("value").alias("content")).where("file_no is not null")
    with _settings(spark, SMALL_FILE_SETTINGS):
        query = (files.writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, run))
                 .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    waiting = _landed_files(spark, folder)
    known = {r["file_no"] for r in _outcomes_of(spark, run, waiting).collect()}
    empty = _without_bytes(spark, folder, [name for number, name in waiting.items() if number not in known])
    if empty:
        rows = [(int(name.removesuffix(".txt")), "empty", 0) for name in empty]
        spark.createDataFrame(rows, "file_no bigint, outcome string, statuses bigint").write.parquet(f"{run.outcomes}/batch=-1", mode="append")
    _move_files(spark, folder, [name for number, name in waiting.items() if number in known] + empty, run.finished)


def _landed_files(spark: SparkSession, folder: str) -> dict[int, str]:
    """Names of the files that stand in the landing folder now, by number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{folder}/*.txt")
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(hadoop.FileUtil.stat2Paths(found)) if found else ""  # one text, not a call for each file
    return {int(name): f"{name}.txt" for name in re.findall(r"/([0-9]+)\.txt(?=,|\}\Z)", listed)}


def _without_bytes(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Those of the named files that have no bytes."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    system = new_path(folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [name for name in names if system.getFileStatus(new_path(f"{folder}/{name}")).getLen() == 0]


def _outcomes_of(spark: SparkSession, run: LandingRun, numbers: Iterable[int]) -> DataFrame:
    asked = spark.createDataFrame([(n,) for n in numbers], "file_no bigint")
    return read_outcomes(spark, run).join(asked, "file_no", "left_semi") if _has_rows(spark, run.outcomes) else asked.limit(0)


def _move_files(spark: SparkSession, folder: str, names: list[str], target: str) -> None:
    """Move the named files to ``target``, many with each call; one that can't be moved stays for the next run."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsparkSession.sessionState().newHadoopConf()
    place = hadoop.fs.Path(target)
    place.getFileSystem(conf).mkdirs(place)

    def move(start: int) -> None:
        paths = [f"{folder}/{name}" for name in names[start:start + MOVED_AT_ONCE]]
        hadoop.fs.FsShell(conf).run(hadoop.util.StringUtils.getStrings("\n".join(["-mv", *paths, target]), "\n"))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(move, range(0, len(names), MOVED_AT_ONCE)))


def read_outcomes(spark: SparkSession, run: LandingRun) -> DataFrame:
    """One row per file taken in: ``file_no``, ``outcome`` and ``statuses``."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(run.outcomes).drop("batch")


def read_landed(spark: SparkSession, run: LandingRun) -> DataFrame:
    """The archived statuses: ``id``, ``body`` and the ``batch`` that brought them."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(run.archive)
