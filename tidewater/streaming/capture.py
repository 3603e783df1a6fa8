"""Live capture of the geofenced post stream, as Structured Streaming queries.

* The **capture** query reads raw messages and archives, partitioned by UTC date, each status id once:
  its lowest arrival number, if that copy lies inside the capture box. Each micro-batch reduces its
  copies per id and drops ids that an earlier batch has seen, accepted or not, by a join with the
  stored table of seen ids. Ids rise with time, so the batch's range of ids limits what is read of
  that table. Everything stays in the JVM; a replayed batch finds its own rows and adds nothing.
* With ``deletions`` the ids that the feed's delete notices name are stored too. Such posts are
  no longer archived, and :func:`remove_deleted` rewrites the parts of the archive that hold one.
* Unusable messages are set aside in the same micro-batch with a reason (one JSON parse serves
  both outputs); nothing stops the capture.
* The **minute counts** read the archive itself as a stream (each id is already there once). Each
  micro-batch writes its own counts to a log, and readers add them up, so a status counts
  however late it comes. A replayed batch overwrites its own folder, so restarts neither lose nor
  repeat counts.

All sinks are checkpointed under one run folder on shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.statuses import POST_STREAM_SCHEMA, classify, first_copies

# The capture box: west, south, east, north, edges inclusive.
CAPTURE_BOX = (-11.949371, 35.650688, 4.354341, 44.144845)

ARCHIVE_SCHEMA = ("id bigint, seq bigint, created_at timestamp, body string, lon double, lat double, "
                  "by_point boolean, ms bigint, date date")
ARCHIVE_COLUMNS = ("id", "seq", "created_at", "body", "lon", "lat", "by_point", "ms", "date")
QUARANTINE_SCHEMA = "seq bigint, kind string, body string"


def read_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Raw messages from a landing folder of Parquet files, under the declared schema."""
    reader = spark.readStream.schema(POST_STREAM_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def geofence_columns(s: Column, box=CAPTURE_BOX) -> tuple[Column, Column, Column, Column]:
    """(keep, lon, lat, by_point) for a parsed status.

    A point in ``coordinates`` ([lon, lat]) decides when present; otherwise the place's bounding
    box must intersect the capture box (touching counts). ``geo`` ([lat, lon]) is ignored.
    """
    west, south, east, north = box
    point = s.getField("coordinates").getField("coordinates")
    has_point = point.isNotNull() & (F.size(point) >= 2) & point[0].isNotNull() & point[1].isNotNull()
    lon, lat = point[0], point[1]
    in_box = (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)
    corners = F.flatten(s.getField("place").getField("bounding_box").getField("coordinates"))
    lons = F.transform(corners, lambda p: p[0])
    lats = F.transform(corners, lambda p: p[1])
    has_box = corners.isNotNull() & (F.size(corners) > 0)
    overlaps = ((F.array_min(lons) <= east) & (F.array_max(lons) >= west)
                & (F.array_min(lats) <= north) & (F.array_max(lats) >= south))
    keep = F.when(has_point, in_box).when(has_box, F.coalesce(overlaps, F.lit(False))).otherwise(F.lit(False))
    return keep, F.when(has_point, lon), F.when(has_point, lat), has_point


def accepted_statuses(messages: DataFrame, box=CAPTURE_BOX) -> DataFrame:
    """Statuses whose first copy lies inside the box, with creation time and geofence columns."""
    return first_statuses(classify(messages), box).where("inside").drop("inside")


def first_statuses(classified: DataFrame, box=CAPTURE_BOX) -> DataFrame:
    """The lowest-seq copy of each status among messages run through ``classify``; ``inside`` tells if it lies in the box."""
    c = classified.where(F.col("kind") == "status")
    keep, lon, lat, by_point = geofence_columns(F.col("s"), box)
    ms = F.col("s").getField("timestamp_ms").try_cast("bigint")
    return first_copies(c.select(
        F.col("s").getField("id").alias("id"), "seq", F.timestamp_millis(ms).alias("created_at"), "body", lon.alias("lon"),
        lat.alias("lat"), by_point.alias("by_point"), ms.alias("ms"), utc_date_of_millis(ms).alias("date"), keep.alias("inside")))


def deleted_ids(classified: DataFrame) -> DataFrame:
    """Ids of the posts that delete notices name."""
    notice = F.from_json("body", "delete struct<status: struct<id: bigint>>")
    ids = classified.where("kind = 'notice'").select(notice.getField("delete").getField("status").getField("id").alias("id"))
    return ids.where("id is not null").distinct()


def utc_date_of_millis(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / 86400000).cast("int"))


def archive_batch(batch: DataFrame, archive: str) -> None:
    """Append accepted statuses (:func:`accepted_statuses`) to the archive, unless an earlier try of the batch did.

    A batch without any still makes the archive's folder, so readers find an empty archive. One without a readable creation
    time has a null date and a partition of its own. The dates in one batch are few
    (statuses arrive within hours of creation), so they are listed on the driver and used as a
    partition filter on the archive. Copies share their creation time, so the batch's range of
    times limits which parts of those partitions are read.
    """
    spans = batch.groupBy("date").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).collect()
    dates = [r["date"] for r in spans]
    spark = batch.sparkSession
    if dates and _has_rows(spark, archive):
        seen = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
        known = [r for r in spans if r["date"] is not None]
        touched = F.lit(False)
        if known:
            touched = (F.col("date").isin([r["date"] for r in known])
                       & F.col("created_at").between(min(r["first"] for r in known), max(r["last"] for r in known)))
        seen = (seen.where(touched | F.col("date").isNull() if None in dates else touched)
                .select(F.col("date").alias("seen_date"), F.col("id").alias("seen_id")))
        same = (F.col("id") == F.col("seen_id")) & F.col("date").eqNullSafe(F.col("seen_date"))
        batch = batch.join(seen, same, "left_anti")
    batch.select(*ARCHIVE_COLUMNS).write.mode("append").partitionBy("date").parquet(archive)


def _has_rows(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def unseen_statuses(firsts: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Those of a batch's first copies whose id no earlier batch has had, in the box or not."""
    lowest, highest = firsts.agg(F.min("id"), F.max("id")).first()
    if lowest is None or not _has_rows(firsts.sparkSession, seen):
        return firsts
    earlier = firsts.sparkSession.read.schema("id bigint, batch bigint").parquet(seen)
    earlier = earlier.where((F.col("batch") < batch_id) & F.col("id").between(lowest, highest)).select("id")
    again = earlier.join(firsts.select("id"), "id", "left_semi")  # few, so neither side's rows need to move for them
    return firsts.join(again, "id", "left_anti")


def remove_deleted(spark: SparkSession, run: CaptureRun) -> None:
    """Take posts that delete notices name out of the stored archive.

    Only date partitions that hold such a post are rewritten. Their remaining rows are first written
    aside; if the run stops while partitions are replaced, the next call ends the work from there.
    """
    done = _numbers(spark, f"{run.cleaning}/done")
    for step in _numbers(spark, f"{run.cleaning}/kept") - done:
        _replace_dates(spark, run, step)
    if not (_has_rows(spark, run.deleted) and _has_rows(spark, run.archive)):
        return
    deleted = spark.read.schema("id bigint").parquet(f"{run.deleted}/batch=*").distinct()
    archive = read_archive(spark, run)
    dates = archive.join(deleted, "id", "left_semi").select("date").distinct()
    step = 1 + max(done | _numbers(spark, f"{run.cleaning}/kept"), default=0)
    dates = [r["date"] for r in dates.collect()]  # one for each day with a deletion
    if dates:
        touched = F.col("date").isin([d for d in dates if d]) | (F.col("date").isNull() if None in dates else F.lit(False))
        spark.createDataFrame([(d,) for d in dates], "date date").coalesce(1).write.mode("overwrite").parquet(f"{run.cleaning}/dates/step={step}")
        archive.where(touched).join(deleted, "id", "left_anti").write.mode("overwrite").parquet(f"{run.cleaning}/kept/step={step}")
        _replace_dates(spark, run, step)


def _replace_dates(spark: SparkSession, run: CaptureRun, step: int) -> None:
    """Write the rows kept in a cleaning step over their date partitions."""
    kept = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{run.cleaning}/kept/step={step}")
    for row in spark.read.schema("date date").parquet(f"{run.cleaning}/dates/step={step}").collect():
        partition = f"{run.archive}/date={row['date'] or '__HIVE_DEFAULT_PARTITION__'}"
        kept.where(F.col("date").eqNullSafe(F.lit(row["date"]))).drop("date").write.mode("overwrite").parquet(partition)
    spark.range(1).write.mode("overwrite").parquet(f"{run.cleaning}/done/step={step}")


def _numbers(spark: SparkSession, folder: str) -> set[int]:
    """Numbers of the complete ``step=N`` folders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/step=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return {int(f.getPath().getParent().getName().removeprefix("step=")) for f in found}


def quarantine_stream(messages: DataFrame) -> DataFrame:
    """Messages that are not usable statuses: 'blank', 'malformed' or 'notice'."""
    return quarantined_from(classify(messages))


def quarantined_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") != "status").select("seq", "kind", "body")


def capture_batch(batch: DataFrame, batch_id: int, run: CaptureRun) -> None:
    """One micro-batch: classify once, set aside unusable messages, archive new statuses.

    The classified batch and its first copies are written to the run's folder and removed at the end: all
    outputs share one JSON parse, and no task holds many messages in memory. What batch N sets aside, the ids
    it has seen and the deletions it announces overwrite its own folders, and the archive skips rows it holds,
    so a replayed batch repeats nothing.
    """
    spark = batch.sparkSession
    work = f"{run.root}/work/{uuid.uuid4().hex}"
    try:
        classified = _written(classify(batch), f"{work}/classified")
        firsts = _written(first_statuses(classified), f"{work}/firsts")
        quarantined_from(classified).write.mode("overwrite").parquet(f"{run.quarantine}/batch={batch_id}")
        accepted = unseen_statuses(firsts, run.seen, batch_id).where("inside").drop("inside")
        if run.deletions:
            deleted_ids(classified).write.mode("overwrite").parquet(f"{run.deleted}/batch={batch_id}")
            accepted = accepted.join(spark.read.schema("id bigint").parquet(f"{run.deleted}/batch=*"), "id", "left_anti")
        archive_batch(accepted, run.archive)
        firsts.select("id").sortWithinPartitions("id").write.mode("overwrite").parquet(f"{run.seen}/batch={batch_id}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, read again from ``folder`` after they have been written there."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class CaptureRun:
    """Locations of one capture: archive, quarantine, seen and deleted ids, count logs and checkpoints.

    With ``deletions`` posts named by delete notices leave the archive. Counts that follow the archive as a
    stream need a capture without, since rewritten files would count again.
    """

    def __init__(self, root: str, deletions: bool = False):
        self.root = root.rstrip("/")
        self.deletions = deletions
        self.seen = f"{self.root}/seen"
        self.deleted = f"{self.root}/deleted"
        self.cleaning = f"{self.root}/cleaning"
        self.archive = f"{self.root}/archive"
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoints = f"{self.root}/checkpoints"

    def counts(self, name: str) -> str:
        return f"{self.root}/counts/{name}"


def run_capture(messages: DataFrame, run: CaptureRun, available_now: bool = True):
    """Start (or resume) the capture query; with ``available_now`` wait until it has caught up.

    A capture that runs on calls :func:`remove_deleted` itself, between two runs.
    """
    q = (messages.writeStream.foreachBatch(lambda batch, batch_id: capture_batch(batch, batch_id, run))
         .option("checkpointLocation", f"{run.checkpoints}/capture"))
    if available_now:
        q = q.trigger(availableNow=True)
    started = q.start()
    if available_now:
        started.awaitTermination()
        if started.exception() is not None:
            raise started.exception()
        if run.deletions:
            remove_deleted(messages.sparkSession, run)
    return started


def read_archive(spark: SparkSession, run: CaptureRun) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(run.archive)


def read_quarantine(spark: SparkSession, run: CaptureRun) -> DataFrame:
    if not _has_rows(spark, run.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA + ", batch bigint").parquet(run.quarantine).drop("batch")


def archive_as_stream(spark: SparkSession, run: CaptureRun) -> DataFrame:
    return spark.readStream.schema(ARCHIVE_SCHEMA).parquet(run.archive)


def minute_counts(archived: DataFrame) -> DataFrame:
    """Statuses per minute of creation time; the archive holds each id once. Those without a time count nowhere."""
    return (archived.where(F.col("created_at").isNotNull()).groupBy(F.date_trunc("minute", "created_at").alias("time"))
            .agg(F.count(F.lit(1)).alias("posts")))


def hashtag_counts(archived: DataFrame) -> DataFrame:
    """Statuses per (minute, lower-cased hashtag), each tag once per status."""
    parsed = F.from_json(F.col("body"), "entities struct<hashtags: array<struct<text: string>>>")
    tags = F.array_distinct(F.transform(parsed.getField("entities").getField("hashtags"), lambda h: F.lower(h.getField("text"))))
    used = archived.where(F.col("created_at").isNotNull()).select(
        F.date_trunc("minute", "created_at").alias("minute"), F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("tag"))
    return used.groupBy("minute", "tag").agg(F.count(F.lit(1)).alias("posts"))


def run_count_log(archived: DataFrame, counts: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str,
                  available_now: bool = True):
    """Log the counts of each micro-batch of the archive stream: batch N overwrites ``folder/batch=N`` only."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    q = archived.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        q = q.trigger(availableNow=True)
    started = q.start()
    if available_now:
        started.awaitTermination()
        if started.exception() is not None:
            raise started.exception()
    return started


def read_count_log(spark: SparkSession, folder: str, keys: str) -> DataFrame:
    """Sum of ``posts`` per key over all batches; ``keys`` declares the key columns."""
    schema = f"{keys}, posts bigint"
    if not _has_rows(spark, folder):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(f"{folder}/batch=*")
    return log.groupBy(*(c for c in log.columns if c != "posts")).agg(F.sum("posts").alias("posts"))
