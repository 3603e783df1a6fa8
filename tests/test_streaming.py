"""Streaming capture: final state against reference SQL, stream equals batch, restarts are clean."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from pyspark.sql import functions as F

from tidewater.plans import stream
from tidewater.plans import stream_reference_sql as ref
from tidewater.streaming import capture

ORACLE_CASES = [
    (stream.stream_capture_archive, ref.STREAM_CAPTURE_ARCHIVE),
    (stream.stream_archive_deletions, ref.STREAM_ARCHIVE_DELETIONS),
    (stream.stream_geofence, ref.STREAM_GEOFENCE),
    (stream.stream_corrupt_quarantine, ref.STREAM_CORRUPT_QUARANTINE),
    (stream.stream_posts_per_minute, ref.STREAM_POSTS_PER_MINUTE),
    (stream.stream_hashtags_per_minute, ref.STREAM_HASHTAGS_PER_MINUTE),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_final_state_matches_reference_sql(spark, base, job, sql):
    actual = job(spark, base).toPandas()
    expected = duck_for(base).sql(sql).df()
    assert_same_rows(actual, expected)


SPLIT_CASES = [c for c in ORACLE_CASES if c[0] in (
    stream.stream_archive_deletions,
    stream.stream_capture_archive,
    stream.stream_geofence,
    stream.stream_hashtags_per_minute,
    stream.stream_posts_per_minute,
)]


@pytest.mark.parametrize("job,sql", SPLIT_CASES, ids=[j.__name__ for j, _ in SPLIT_CASES])
def test_a_table_of_several_files(spark, tmp_path, small_base, job, sql):
    table = pq.read_table(os.path.join(small_base, "post_stream.parquet")).sort_by([("seq", "descending")])
    (tmp_path / "post_stream.parquet").mkdir()
    for i, start in enumerate(range(0, table.num_rows, 60)):  # the last messages come in the first files
        pq.write_table(table.slice(start, 60), tmp_path / f"post_stream.parquet/part-{i}.parquet")
    assert_same_rows(job(spark, str(tmp_path)).toPandas(), duck_for(small_base).sql(sql).df())


def test_a_table_without_accepted_statuses(spark, tmp_path):
    pq.write_table(pa.table({"seq": [1], "received_at": pa.array([None], pa.timestamp("us", "UTC")), "body": ["{}"]}), tmp_path / "post_stream.parquet")
    for job, _ in ORACLE_CASES:
        assert job(spark, str(tmp_path)).count() == (job is stream.stream_corrupt_quarantine)


LONG_CASES = ["stream_capture_archive", "stream_geofence", "stream_hashtags_per_minute", "stream_posts_per_minute"]

SMALL_MEMORY_RUN = """
import sys
from pyspark.sql import SparkSession
from tidewater.plans import stream
folder, *jobs = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.driver.memory", "768m").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", folder + "/shared").getOrCreate())
for job in jobs:
    print(job, getattr(stream, job)(spark, folder).count())
"""


def test_messages_need_not_fit_into_memory(tmp_path):
    # Made-up messages of 1 GB in all, for a session with less than that.
    text = "hola " * 800
    point = '"coordinates": {"type": "Point", "coordinates": [-3.7, 40.4]}, "entities": {"hashtags": [{"text": "Sol"}]}'
    (tmp_path / "post_stream.parquet").mkdir()
    for i in range(0, 240_000, 20_000):
        bodies = [f'{{"id": {n}, "timestamp_ms": "1579392000000", {point}, "text": "{text}"}}' for n in range(i, i + 20_000)]
        rows = pa.table({"seq": range(i, i + 20_000), "received_at": pa.nulls(20_000, pa.timestamp("us", "UTC")), "body": bodies})
        pq.write_table(rows, tmp_path / f"post_stream.parquet/part-{i}.parquet", compression="zstd")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", SMALL_MEMORY_RUN, str(tmp_path), *LONG_CASES], env=os.environ | {"PYTHONPATH": root},
                         capture_output=True, text=True, timeout=300)
    counts = dict(line.split() for line in run.stdout.splitlines() if line.startswith("stream_"))
    rows = {"stream_capture_archive": "240000", "stream_geofence": "240000"}
    assert counts == {job: rows.get(job, "1") for job in LONG_CASES}, run.stderr[-2000:]


def _land_in_slices(src: str, folder: str, slices: int):
    table = pq.read_table(src).sort_by("seq")
    size = -(-table.num_rows // slices)
    for i in range(slices):
        yield lambda i=i: pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_restarts_neither_lose_nor_repeat(spark, tmp_path, small_base):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = capture.CaptureRun(str(tmp_path / "run"))
    for land in _land_in_slices(os.path.join(small_base, "post_stream.parquet"), str(landing), 3):
        land()
        # Each slice is a fresh start of the same query from its checkpoint.
        capture.run_capture(capture.read_stream(spark, str(landing)), run)
    capture.run_capture(capture.read_stream(spark, str(landing)), run)
    archived = capture.read_archive(spark, run)
    assert archived.groupBy("id").count().where("count > 1").count() == 0
    expected = duck_for(small_base).sql(ref.STREAM_CAPTURE_ARCHIVE).df()
    assert_same_rows(archived.select("id", "seq", "created_at", "date", "body").toPandas(), expected)
    capture.run_count_log(capture.archive_as_stream(spark, run), capture.minute_counts, run.counts("minute"), f"{run.checkpoints}/minute")
    got = capture.read_count_log(spark, run.counts("minute"), "time timestamp")
    got = got.select("time", F.to_date("time").alias("date"), "posts").toPandas()
    assert_same_rows(got, duck_for(small_base).sql(ref.STREAM_POSTS_PER_MINUTE).df())


def test_replayed_batch_adds_nothing(spark, tmp_path, small_base):
    # A batch written but not yet committed to the checkpoint is run again after a restart.
    messages = spark.read.schema(capture.POST_STREAM_SCHEMA).parquet(os.path.join(small_base, "post_stream.parquet"))
    accepted = capture.accepted_statuses(messages)
    archive = str(tmp_path / "archive")
    capture.archive_batch(accepted, archive)
    first = capture.read_archive(spark, capture.CaptureRun(str(tmp_path))).count()
    capture.archive_batch(accepted, archive)
    archived = spark.read.schema(capture.ARCHIVE_SCHEMA).parquet(archive)
    assert archived.count() == first
    assert archived.groupBy("id").count().where("count > 1").count() == 0
    assert first == accepted.select("id").distinct().count()


def test_copies_within_one_batch_keep_lowest_seq(spark, tmp_path):
    body = ('{"id": 7, "timestamp_ms": "1579392000000", "text": "hola", '
            '"coordinates": {"type": "Point", "coordinates": [-3.7, 40.4]}}')
    rows = [(5, None, body), (3, None, body), (9, None, body)]
    messages = spark.createDataFrame(rows, capture.POST_STREAM_SCHEMA)
    archive = str(tmp_path / "archive")
    capture.archive_batch(capture.accepted_statuses(messages), archive)
    got = spark.read.schema(capture.ARCHIVE_SCHEMA).parquet(archive).select("id", "seq").collect()
    assert [(r["id"], r["seq"]) for r in got] == [(7, 3)]


def test_replayed_capture_batch_repeats_no_quarantine_rows(spark, tmp_path, small_base):
    messages = spark.read.schema(capture.POST_STREAM_SCHEMA).parquet(os.path.join(small_base, "post_stream.parquet"))
    run = capture.CaptureRun(str(tmp_path / "run"))
    capture.capture_batch(messages, 0, run)
    capture.capture_batch(messages, 0, run)
    expected = capture.quarantine_stream(messages).count()
    assert capture.read_quarantine(spark, run).count() == expected
    archived = capture.read_archive(spark, run)
    assert archived.count() == archived.select("id").distinct().count()


def test_late_and_undated_statuses_are_kept(spark, tmp_path):
    # Made-up messages: the second batch has a status created long before the first and one without a time.
    point = '"coordinates": {"type": "Point", "coordinates": [-3.7, 40.4]}'
    first = [(1, None, f'{{"id": 1, "timestamp_ms": "1579392000000", {point}}}')]
    second = [(2, None, f'{{"id": 2, "timestamp_ms": "1579370000000", {point}}}'), (3, None, f'{{"id": 3, {point}}}')]
    landing, run = str(tmp_path / "landing"), capture.CaptureRun(str(tmp_path / "run"))
    for rows in (first, second, second):
        spark.createDataFrame(rows, capture.POST_STREAM_SCHEMA).write.mode("append").parquet(landing)
        capture.run_capture(capture.read_stream(spark, landing), run)
        capture.run_count_log(capture.archive_as_stream(spark, run), capture.minute_counts, run.counts("minute"),
                              f"{run.checkpoints}/minute")
    archived = {r["id"]: r["date"] for r in capture.read_archive(spark, run).collect()}
    assert sorted(archived) == [1, 2, 3] and archived[3] is None
    assert capture.read_archive(spark, run).count() == 3
    assert [r["posts"] for r in capture.read_count_log(spark, run.counts("minute"), "time timestamp").collect()] == [1, 1]


def _captured(spark, tmp_path, batches: list[list[str]], deletions: bool = False) -> list[int]:
    """Capture made-up messages batch by batch, each in a run of its own; ids in the stored archive."""
    landing, run, seq = str(tmp_path / "landing"), capture.CaptureRun(str(tmp_path / "run"), deletions), 0
    for bodies in batches:
        rows = [(seq + i, None, body) for i, body in enumerate(bodies)]
        seq += len(rows)
        spark.createDataFrame(rows, capture.POST_STREAM_SCHEMA).write.mode("append").parquet(landing)
        capture.run_capture(capture.read_stream(spark, landing), run)
    return sorted(r["id"] for r in capture.read_archive(spark, run).collect())


def _status(number: int, lon: float = -3.7, ms: int = 1579392000000) -> str:
    return f'{{"id": {number}, "timestamp_ms": "{ms}", "coordinates": {{"type": "Point", "coordinates": [{lon}, 40.4]}}}}'


def test_the_first_copy_decides(spark, tmp_path):
    """Later copies with another time or place, in the same batch or a later one, change nothing."""
    batches = [[_status(1), _status(2, lon=80), _status(2)], [_status(1, ms=1579592000000), _status(2), _status(3)], [_status(3, lon=80)]]
    assert _captured(spark, tmp_path, batches) == [1, 3]


def test_deleted_posts_leave_the_stored_archive(spark, tmp_path):
    delete = lambda number: f'{{"delete": {{"status": {{"id": {number}}}}}}}'
    batches = [[_status(1), _status(2), delete(4), _status(6, ms=1579592000000)], [delete(2), delete(2), _status(4), _status(5)],
               [_status(2), delete(99), delete(6), '{"delete": {"status": {"id": "5"}}}'], [_status(4), _status(6)]]
    assert _captured(spark, tmp_path, batches, deletions=True) == [1, 5]


def test_a_stopped_cleaning_is_ended_by_the_next_run(spark, tmp_path):
    delete = '{"delete": {"status": {"id": 2}}}'
    assert _captured(spark, tmp_path, [[_status(1), _status(2)], [delete]], deletions=True) == [1]
    run = capture.CaptureRun(str(tmp_path / "run"), deletions=True)
    # As if the run had stopped while it replaced the partition: the step is not marked as done and its rows are gone.
    spark.createDataFrame([], capture.ARCHIVE_SCHEMA).drop("date").write.mode("overwrite").parquet(f"{run.archive}/date=2020-01-19")
    (tmp_path / "run/cleaning/done/step=1/_SUCCESS").unlink()
    capture.remove_deleted(spark, run)
    assert [r["id"] for r in capture.read_archive(spark, run).collect()] == [1]
