"""Captured-status jobs against their reference SQL, plus literal edge cases."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from pyspark.sql import functions as F

from tidewater.functions.porter import stem
from tidewater.operators import stats, text
from tidewater.plans import capture
from tidewater.plans.capture import reference_sql as ref
from tidewater.sources.statuses import captured_statuses, classify

ORACLE_CASES = [
    (capture.captured_posts_flatten, ref.CAPTURED_POSTS_FLATTEN),
    (capture.captured_clean_term_matrix, ref.CAPTURED_CLEAN_TERM_MATRIX),
    (capture.captured_language_counts, ref.CAPTURED_LANGUAGE_COUNTS),
    (capture.sensitive_flag_posts, ref.SENSITIVE_FLAG_POSTS),
    (capture.captured_hashtag_daily, ref.CAPTURED_HASHTAG_DAILY),
    (capture.follower_range, ref.FOLLOWER_RANGE),
    (capture.follower_quartiles, ref.FOLLOWER_QUARTILES),
    (capture.stopword_removal, ref.STOPWORD_REMOVAL),
    (capture.captured_term_frequencies, ref.CAPTURED_TERM_FREQUENCIES),
    (capture.captured_bigram_top, ref.CAPTURED_BIGRAM_TOP),
    (capture.captured_sentiment, ref.CAPTURED_SENTIMENT),
    (capture.polar_posts, ref.POLAR_POSTS),
    (capture.joy_word_counts, ref.JOY_WORD_COUNTS),
    (capture.friend_count_histogram, ref.FRIEND_COUNT_HISTOGRAM),
    (capture.capture_time_histogram, ref.CAPTURE_TIME_HISTOGRAM),
    (capture.follower_density_curve, ref.FOLLOWER_DENSITY_CURVE),
    (capture.sentiment_density_curve, ref.SENTIMENT_DENSITY_CURVE),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, base, job, sql):
    actual = job(spark, base).toPandas()
    expected = duck_for(base).sql(sql).df()
    assert_same_rows(actual, expected, rel=1e-6)


def _bodies(spark, rows):
    return spark.createDataFrame([(i, None, b) for i, b in rows], "seq bigint, received_at timestamp, body string")


def test_body_kinds(spark):
    # Made-up stream messages for the test.
    rows = [(1, ' {"id": 5, "text": "a"} '), (2, '{"id": 6}{"id": 7}'), (3, '{"id": 8, "text":'), (4, ""),
            (5, "\r\n"), (6, '{"limit": {"track": 3}}'), (7, '{"id": "9"}'), (8, '{"delete": {"status": {"id": 1}}}'),
            (9, "[1, 2]"), (10, '{"id": 5, "text": "a"}'), (11, '{"id": 12} ] junk'), (12, '{"id": 13}, {"id": 14}')]
    got = {r.seq: r.kind for r in classify(_bodies(spark, rows)).collect()}
    assert got == {1: "status", 2: "malformed", 3: "malformed", 4: "blank", 5: "blank", 6: "notice", 7: "notice",
                   8: "notice", 9: "notice", 10: "status", 11: "malformed", 12: "malformed"}
    kept = captured_statuses(_bodies(spark, rows)).collect()
    assert [(r.id, r.seq) for r in kept] == [(5, 1)]


def test_quartile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = stats.quartile_summary(df, {"v": "v"}).first()
    assert (r.q1, r.median, r.q3, r.min, r.max, r.mean) == (1.75, 2.5, 4.75, 1.0, 10.0, 4.0)


def test_approx_quartiles_within_rank_tolerance(spark):
    vals = [float(i % 997) * 3 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = stats.quartile_summary(df, {"v": "v"}, approx=True).first()
    s = sorted(vals)
    n = len(s)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert s[int((p - 0.01) * (n - 1))] <= q <= s[int(math.ceil((p + 0.01) * (n - 1)))]


def test_sentiment_example(spark):
    docs = spark.createDataFrame([(1, "good good bad day"), (2, "a b")], "id int, text string")
    pos = spark.createDataFrame([("good",)], "term string")
    neg = spark.createDataFrame([("bad",)], "term string")
    got = {r.id: r for r in text.lexicon_scores(docs, "id", "text", pos, neg).collect()}
    assert (got[1].positivity, got[1].negativity, got[1].sentiment) == (0.5, 0.25, 0.25)
    assert got[2].tokens == 0 and got[2].sentiment is None


def test_stopword_removal_example(spark):
    df = spark.createDataFrame([("red and blue sky And, and",)], "t string")
    got = df.select(text.remove_stopword_tokens(F.col("t"), F.array(F.lit("and")))).first()[0]
    assert got == "red blue sky"


def test_centered_histogram_counts_sum_and_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 10, 10, 29)], "v double")
    h = stats.centered_histogram(df, F.col("v"), 30).toPandas()
    assert h["count"].sum() == 7
    w = 1.0
    assert math.isclose(h.lower.iloc[0], -0.5) and math.isclose(h.upper.iloc[-1], 29.5)
    assert (h.upper - h.lower).round(9).eq(w).all()


def test_equal_width_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (3.0,), (10.0,)], "v double")
    h = stats.equal_width_histogram(df, "v", 5).orderBy("bin").toPandas()
    assert h["count"].tolist() == [2, 1, 0, 0, 1]


def test_density_curve_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 8.0, 8.5, 20.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    d = stats.gaussian_density_curve(df, F.col("v"), 64).toPandas()
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    h = 0.9 * min(s.std(), (q3 - q1) / 1.34) * len(vals) ** -0.2
    for r in d.itertuples():
        exact = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in vals) / (len(vals) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, exact, rel_tol=1e-9, abs_tol=1e-15)
    assert math.isclose(d.bandwidth.iloc[0], h)


def test_stemmed_frequencies_keep_token_total(spark, small_base):
    stems = capture.stemmed_term_frequencies(spark, small_base)
    total = stems.agg(F.sum("freq")).first()[0]
    words = capture._words(spark, small_base)
    stop = text.word_list(words, ["stop"], "en").toPandas().term.tolist()
    flat = capture.flat(spark, small_base).select(text.stripped_tokens(F.col("text")).alias("t")).toPandas()
    expected = sum(1 for toks in flat.t for tok in toks if tok not in stop)
    assert total == expected


def test_porter_examples():
    assert [stem(w) for w in ("caresses", "ponies", "relational", "generalizations", "oscillators", "sky")] == [
        "caress", "poni", "relat", "gener", "oscil", "sky"]
    assert [stem(w) for w in ("es", "as", "s", "a")] == ["e", "a", "", "a"]


def test_json_docs_read_whole_files_in_arrival_order(spark, tmp_path):
    import os
    import time

    from tidewater.sources.statuses import captured_statuses, read_json_docs

    # Made-up status documents for the test, one per file; the second spans lines.
    docs = ['{"id": 1, "text": "uno"}', '{"id": 2,\n "text": "dos"}', '{"id": 1, "text": "copia"}', "not json"]
    for i, d in enumerate(docs):
        path = tmp_path / f"{10 - i}.txt"
        path.write_text(d)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
    (tmp_path / "skip.json").write_text('{"id": 9}')
    raw = read_json_docs(spark, str(tmp_path))
    rows = raw.orderBy("seq").select("body").collect()
    assert [r["body"] for r in rows] == docs
    got = {r["id"]: r["text"] for r in captured_statuses(raw).collect()}
    assert got == {1: "uno", 2: "dos"}


def test_global_row_numbers_match_a_single_sort(spark):
    from pyspark.sql import Window

    from tidewater.operators.text import global_row_numbers

    rows = [(f"t{i:04d}", (i * 7919) % 97) for i in range(2000)] + [("tie", 5), ("tia", 5)]
    df = spark.createDataFrame(rows, "term string, freq bigint").repartition(7)
    order = [F.desc("freq"), F.asc("term")]
    # Keep several sorted partitions so offsets between partitions are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = global_row_numbers(df, order, "rank")
        assert numbered.rdd.getNumPartitions() > 1
        got = {r["term"]: r["rank"] for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {r["term"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_saved_files_with_several_statuses(spark, tmp_path):
    """Made-up files: appended, indented, cut off and empty ones, and braces and quotes inside strings."""
    from tidewater.sources.statuses import read_saved_files, saved_statuses

    files = {10: '{"id": 1, "text": "uno } { \\" } {"}{"id": 2, "text": "dos"}', 9: '{"id": 3,\n "user": {"id": 5}}\n\n{"id": 1, "text": "first"}\n',
             8: '{"id": 4}{"id": 6, "te', 7: "", 6: '{"id": 7} x', 5: '[{"id": 8}]', 4: '{"id": 9}, {"id": 10}', 3: "{'id': 11}",
             2: '{"limit": {"track": 1}} {"id": 12}{"id": 12, "text": "again"}', 1: '{"id": 13, "text": "a\nb"}', 12: '{"id": 1, "text": "later"}'}
    for number, content in files.items():
        (tmp_path / f"{number}.txt").write_text(content)
    (tmp_path / "notes.txt").write_text('{"id": 99}')
    got = {(r.id, r.file_no, r.text, r.user_id) for r in saved_statuses(read_saved_files(spark, str(tmp_path))).collect()}
    assert got == {(1, 9, "first", None), (2, 10, "dos", None), (3, 9, None, 5), (12, 2, None, None)}


def test_only_strict_json_is_a_status(spark):
    rows = [(1, "{'id': 1}"), (2, '{"id": 2, "text": "a\nb"}'), (3, '{"id": 3, }'), (4, '{id: 4}'), (5, '{"id": 5}\n')]
    assert {r.seq: r.kind for r in classify(_bodies(spark, rows)).collect()} == {
        1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "status"}


def test_word_search_equals_looking_through_every_status(spark, base):
    matrix = {}
    for r in capture.captured_clean_term_matrix(spark, base).collect():
        matrix.setdefault(r.id, {})[r.term] = r.tf
    common = max((t for own in matrix.values() for t in own), key=lambda t: (sum(t in own for own in matrix.values()), t))
    rare = next(t for own in matrix.values() if common in own and len(own) > 1 for t in own if t != common)
    searches = {common: [common], f"{rare.upper()} {common}, {common} 20": [rare, common], "la": [], "": [], "no such words": ["such", "words"]}
    got = sorted(tuple(r) for r in capture.captured_word_search(spark, base, list(searches) * 2).collect())
    assert got == sorted((s, i, sum(own[w] for w in words)) for s, words in searches.items() if words
                         for i, own in matrix.items() if all(w in own for w in words))
    assert any(r[0] == common for r in got) and any(rare.upper() in r[0] for r in got)


def test_a_search_reads_only_its_terms_lists(spark, small_base, tmp_path):
    path = str(tmp_path / "index")
    text.write_term_index(capture.captured_clean_term_matrix(spark, small_base), path)
    searches = spark.createDataFrame([("gala", "gala")], "search string, term string")
    plan = text.search_terms(spark.read.parquet(path), searches)._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,gala)]" in plan or "In(term, [gala])" in plan
