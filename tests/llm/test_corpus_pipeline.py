"""The whole pipeline on small made-up tables: odd rows, clashing column names, and no rows."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, least string, kept string, spans string"


def test_from_documents_to_tokens(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    texts = [prose(rng.randrange(60, 200)) for _ in range(60)]
    texts[7] += " Write to anna.lind@post.example.org today."
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "a"), (101, None, None, None), (102, "", "en", "b"), (103, "too short", None, "a"),
             (104, prose(30_000), "en", None), (105, "spam " * 500, "en", "b"), rows[5]]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", None, "z") for r in rows], DOCS)
    docs.write.parquet(str(tmp_path / "odd/documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path / "odd"))
    got = [r.doc_id for r in tokens.collect()]
    assert {3, 100} & set(got) and not {3, 100} <= set(got) and not {101, 102, 103, 105} & set(got)
    assert len(got) == len(set(got)) and len(set(range(60)) & set(got)) > 50
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
