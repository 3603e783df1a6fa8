"""Text files that land in a folder between restarts: all are accounted for, none is lost or taken twice."""

from __future__ import annotations

from tidewater.streaming import landing

# Made-up files, good and broken ones, in three deliveries.
DELIVERIES = [
    {5: '{"id": 1, "text": "a } { b"}{"id": 2}', 9: "", 7: '{"id": 3, "te'},
    {1: '{"id": 2, "text": "copy"}\n{"id": 2}', 2: " \r\n\t", 3: "[1]"},
    {4: '{"limit": {"track": 1}}', 6: '{"id": 4}', 8: '{"id": "5"} {"id": 6}'},
]
OUTCOMES = {(5, "loaded", 2), (9, "empty", 0), (7, "broken", 0), (1, "loaded", 2), (2, "empty", 0), (3, "broken", 0),
            (4, "loaded", 0), (6, "loaded", 1), (8, "loaded", 1)}


def test_files_land_between_restarts(spark, tmp_path):
    folder, run = tmp_path / "landing", landing.LandingRun(str(tmp_path / "run"))
    folder.mkdir()
    for delivery in DELIVERIES:
        for number, content in delivery.items():
            (folder / f"{number}.txt").write_bytes(content.encode())
        landing.run_landing(spark, str(folder), run, files_per_batch=2)
    landing.run_landing(spark, str(folder), run)
    outcomes = [tuple(r) for r in landing.read_outcomes(spark, run).collect()]
    assert len(outcomes) == len(OUTCOMES) and set(outcomes) == OUTCOMES
    assert sorted(r.id for r in landing.read_landed(spark, run).collect()) == [1, 2, 3 + 1, 6]
    broken = {(r.file_no, r.content) for r in spark.read.parquet(run.broken).collect()}
    assert broken == {(7, '{"id": 3, "te'), (3, "[1]")}
    assert not list(folder.glob("*.txt"))
    assert {p.name: p.read_bytes().decode() for p in (tmp_path / "run/finished").glob("*.txt")} == {
        f"{number}.txt": content for delivery in DELIVERIES for number, content in delivery.items()}


def test_small_files_share_tasks(spark, tmp_path, monkeypatch):
    folder, parts = tmp_path / "landing", []
    folder.mkdir()
    for number in range(400):
        (folder / f"{number}.txt").write_text(f'{{"id": {number}}}')  # made up for the test
    land = landing.land_batch
    monkeypatch.setattr(landing, "land_batch", lambda batch, *rest: (parts.append(batch.rdd.getNumPartitions()), land(batch, *rest)))
    run, before = landing.LandingRun(str(tmp_path / "run")), spark.conf.get("spark.sql.files.openCostInBytes")
    landing.run_landing(spark, str(folder), run)
    assert len(parts) == 1 and parts[0] <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    assert landing.read_outcomes(spark, run).count() == 400 and not list(folder.glob("*.txt"))
