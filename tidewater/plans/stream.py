"""Registered streaming jobs over the landed message table, read as a stream.

Each call captures the table into a fresh run folder on shared storage with ``availableNow``
triggers, then returns the batch view of the sink it asked about. The table is taken in as one
micro-batch: its files need not be in the order of arrival, and the lowest arrival number decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import table_pattern
from ..streaming import capture


def _capture(spark: SparkSession, base: str, deletions: bool = False) -> capture.CaptureRun:
    run = capture.CaptureRun(run_folder(spark, "post_capture"), deletions)
    messages = capture.read_stream(spark, table_pattern(base, "post_stream"))
    capture.run_capture(messages, run)
    return run


def stream_capture_archive(spark: SparkSession, base: str) -> DataFrame:
    run = _capture(spark, base)
    return capture.read_archive(spark, run).select("id", "seq", "created_at", "date", "body")


def stream_archive_deletions(spark: SparkSession, base: str) -> DataFrame:
    """The archive without the posts that the feed's delete notices name, before or after the post itself."""
    run = _capture(spark, base, deletions=True)
    return capture.read_archive(spark, run).select("id", "seq", "created_at", "date", "body")


def stream_corrupt_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return capture.read_quarantine(spark, _capture(spark, base))


def stream_geofence(spark: SparkSession, base: str) -> DataFrame:
    run = _capture(spark, base)
    return capture.read_archive(spark, run).select("id", "seq", "lon", "lat", "by_point")


def stream_posts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    run = _capture(spark, base)
    archived = capture.archive_as_stream(spark, run)
    capture.run_count_log(archived, capture.minute_counts, run.counts("minute"), f"{run.checkpoints}/minute")
    out = capture.read_count_log(spark, run.counts("minute"), "time timestamp")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    return out.select("time", day.alias("date"), "posts")


def stream_hashtags_per_minute(spark: SparkSession, base: str) -> DataFrame:
    run = _capture(spark, base)
    archived = capture.archive_as_stream(spark, run)
    capture.run_count_log(archived, capture.hashtag_counts, run.counts("hashtags"), f"{run.checkpoints}/hashtags")
    return capture.read_count_log(spark, run.counts("hashtags"), "minute timestamp, tag string")
