"""The mix does not depend on how its table is read, and its draws are random but whole."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import source_mix


def test_other_splits_give_the_same_mix(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    taken = lambda rows: {r.doc_id: r.taken for r in source_mix.mix_plan(rows).collect()}
    first = taken(docs.coalesce(1))
    assert first == taken(docs.repartition(7)) and len(set(first.values())) > 50


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_a_permutation_keeps_every_number(spark, size):
    slots = spark.range(size).select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("key"), F.col("id").alias("n"))
    rows = slots.select("*", source_mix.permuted(F.col("n"), F.lit(size).cast("long"), F.col("key"), F.lit(3)).alias("m")).collect()
    images = {key: [r.m for r in sorted(rows, key=lambda r: r.n) if r.key == key] for key in "ab"}
    assert all(sorted(image) == list(range(size)) for image in images.values())
    if size == 1000:
        steps = Counter((b - a) % size for a, b in zip(images["a"], images["a"][1:], strict=False))
        assert images["a"] != images["b"] and max(steps.values()) < 10


def test_counts_per_shard_vary_and_meet_the_target(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 100)
    sources = spark.createDataFrame([(1, 64_000, 96_000.0), (2, 32_000, 32_000.0)], "rank long, source_size long, target double")
    slots = source_mix.drawn_slots(sources, 64, 2, 7).collect()
    per_source = Counter(r.rank for r in slots)
    assert abs(per_source[1] - 1500) <= 1 and abs(per_source[2] - 500) <= 1
    counts = [n for (rank, _), n in Counter((r.rank, r.shard) for r in slots).items() if rank == 1]
    mean = sum(counts) / len(counts)
    assert len(counts) == 21 and 0.2 < sum((n - mean) ** 2 for n in counts) / len(counts) / mean < 3  # near a multinomial's
    assert max(Counter(r.block for r in slots if r.rank == 1).values()) == 2


def test_extra_columns_may_have_any_name(spark):
    rows = [(i, "word " * 100, "ab"[i % 2], *"rlmpsw") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, least string, most string, pieces string, size string, words string")
    mixed = source_mix.mix_texts(docs)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert got and {tuple(r)[3:] for r in got} == {tuple("rlmpsw")}
