"""Post-export jobs against their reference SQL, plus literal edge cases."""

from __future__ import annotations

import math

import pytest
from duck_tables import duck_for
from frame_compare import assert_same_rows
from pyspark.sql import functions as F

from tidewater.functions.dates import combine_date_time
from tidewater.functions.text import extract_hashtags
from tidewater.operators import spatial, text
from tidewater.plans import dashboard
from tidewater.plans.dashboard import reference_sql as ref

ORACLE_CASES = [
    (dashboard.post_export_clean, ref.POST_EXPORT_CLEAN),
    (dashboard.language_day_digest, ref.LANGUAGE_DAY_DIGEST),
    (dashboard.dashboard_posts_unified, ref.DASHBOARD_POSTS_UNIFIED),
    (dashboard.post_export_csv_roundtrip, ref.POST_EXPORT_CSV_ROUNDTRIP),
    (dashboard.post_export_missing_profile, ref.POST_EXPORT_MISSING_PROFILE),
    (dashboard.post_head_tail_sample, ref.POST_HEAD_TAIL_SAMPLE),
    (dashboard.post_hashtags, ref.POST_HASHTAGS),
    (dashboard.post_term_document_matrix, ref.POST_TERM_DOCUMENT_MATRIX),
    (dashboard.keyword_post_search, ref.KEYWORD_POST_SEARCH),
    (dashboard.post_text_cleaning, ref.POST_TEXT_CLEANING),
    (dashboard.when_posts_per_minute, ref.WHEN_POSTS_PER_MINUTE),
    (dashboard.posts_per_minute_by_language, ref.POSTS_PER_MINUTE_BY_LANGUAGE),
    (dashboard.what_posts_top_hashtags, ref.WHAT_POSTS_TOP_HASHTAGS),
    (dashboard.hashtag_top_per_language_day, ref.HASHTAG_TOP_PER_LANGUAGE_DAY),
    (dashboard.post_grid_binning, ref.POST_GRID_BINNING),
    (dashboard.post_density_grid, ref.POST_DENSITY_GRID),
    (dashboard.where_posts_density, ref.WHERE_POSTS_DENSITY),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, base, job, sql):
    actual = job(spark, base).toPandas()
    expected = duck_for(base).sql(sql).df()
    assert_same_rows(actual, expected, rel=1e-6)


def test_hashtag_example(spark):
    df = spark.createDataFrame([("#España #a_1 # x#y",)], "t string")
    assert df.select(extract_hashtags(F.col("t"))).first()[0] == ["#España", "#a_1", "#y"]


def test_hashtag_terms_example(spark):
    df = spark.createDataFrame([("#Gala1 #gala2 #sol #com #de",)], "t string")
    got = df.select(text.hashtag_terms(F.col("t"), F.array(F.lit("de")))).first()[0]
    assert got == ["gala", "gala", "sol"]


def test_combine_date_time_accepts_unpadded_hours_only_when_valid(spark):
    rows = [("2016-04-14", "9:05"), ("2016-04-14", "09:05"), ("2016-04-14", "24:00"), ("14/04/2016", "09:05"),
            ("2016-02-30", "10:00"), ("2016-04-14", "9:5")]
    df = spark.createDataFrame(rows, "d string, h string")
    got = [r[0] for r in df.select(combine_date_time(F.col("d"), F.col("h"))).collect()]
    assert got[0] == got[1] and got[0] is not None
    assert got[2:] == [None, None, None, None]


def test_keyword_pattern_is_not_lower_cased(spark):
    df = spark.createDataFrame([(1, "ab"), (2, " ")], "id int, t string")
    assert [r.id for r in df.where(F.col("t").rlike("(?iu)" + r"\S")).collect()] == [1]


def test_clean_text_removes_stop_words_as_whole_letter_runs(spark):
    df = spark.createDataFrame([("Lo de/la CASA@dela 2016 https://t.co/x ¿qué?",)], "t string")
    got = df.select(text.dashboard_clean(F.col("t"), F.array(F.lit("de"), F.lit("la")))).first()[0]
    assert got == "lo casa dela x qué"


def test_binning_example_point_at_cell_centre(spark):
    pts = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    p = pts.select(F.struct(F.lit(0.0).alias("ax"), F.lit(1.0).alias("dx"), F.lit(0.0).alias("ay"),
                            F.lit(1.0).alias("dy")).alias("p")).first()[0]
    params = F.struct(F.lit(p.ax).alias("ax"), F.lit(p.dx).alias("dx"), F.lit(p.ay).alias("ay"), F.lit(p.dy).alias("dy"))
    got = sorted((r.ix, r.iy, r.weight) for r in spatial.bin_points_2d(pts, "x", "y", params).collect())
    assert got == [(0, 0, 0.25), (0, 1, 0.25), (1, 0, 0.25), (1, 1, 0.25)]


def test_density_integrates_to_one_and_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    xs = rng.normal(0, 1, 400)
    ys = rng.normal(0, 2, 400)
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    hx, hy, m = 0.4, 0.6, 40
    d = spatial.density_2d(pts, "x", "y", hx, hy, m).toPandas()
    ax, bx = xs.min() - 1.5 * hx, xs.max() + 1.5 * hx
    ay, by = ys.min() - 1.5 * hy, ys.max() + 1.5 * hy
    dx, dy = (bx - ax) / (m - 1), (by - ay) / (m - 1)
    grid = np.zeros((m, m))
    for x, y in zip(xs, ys):
        ux, uy = (x - ax) / dx, (y - ay) / dy
        i, j = int(np.floor(ux)), int(np.floor(uy))
        fx, fy = ux - i, uy - j
        for di, wx in ((0, 1 - fx), (1, fx)):
            for dj, wy in ((0, 1 - fy), (1, fy)):
                if 0 <= i + di < m and 0 <= j + dj < m:
                    grid[i + di, j + dj] += wx * wy

    def kernel(h, delta):
        L = min(int(np.floor(3.4 * h / delta)), m - 1)
        l = np.arange(-L, L + 1)
        k = np.exp(-0.5 * (l * delta / h) ** 2)
        return k / (k.sum() * delta)
    kx, ky = kernel(hx, dx), kernel(hy, dy)
    conv = np.apply_along_axis(lambda r: np.convolve(r, kx, mode="same"), 0, grid)
    conv = np.apply_along_axis(lambda r: np.convolve(r, ky, mode="same"), 1, conv) / len(xs)
    for r in d.itertuples():
        assert math.isclose(r.density, conv[r.ix, r.iy], rel_tol=1e-9, abs_tol=1e-12)
    assert abs(d.density.sum() * dx * dy - 1) < 0.02


def test_contour_rings_use_every_segment_once(spark, small_base):
    segs = dashboard.density_contour_segments(spark, small_base).toPandas()
    rings = dashboard.density_contour_rings(spark, small_base).toPandas()
    assert len(segs) > 0
    for level, g in rings.groupby("level"):
        used = sum(len(p) - 1 for p in g.points)
        assert used == (segs.level == level).sum()


def test_minute_series_ignores_session_time_zone(spark, small_base):
    def rows():
        out = dashboard.when_posts_per_minute(spark, small_base)
        return sorted(out.select(F.unix_seconds("time").alias("t"), F.col("date").cast("string").alias("d"),
                                 "posts").collect())

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc and utc == shifted


def test_exported_rows_do_not_depend_on_the_stream(spark, small_base):
    from tidewater.sources.posts import read_post_export
    from tidewater.sources.statuses import read_post_stream

    export, stream = read_post_export(spark, small_base), read_post_stream(spark, small_base)
    first = export.where("lat is not null and lon is not null").select("post_id").limit(1).first()[0]
    # A made-up captured copy of an exported post.
    copy = spark.createDataFrame([(0, None, f'{{"id": {first}, "timestamp_ms": "1579392000000", "coordinates": {{"coordinates": [1.0, 2.0]}}}}')], stream.schema)
    exported = [dashboard.unified_posts(export, s).where("source = 'export'").count() for s in (stream, stream.limit(0), stream.union(copy))]
    assert exported[0] == exported[1] == exported[2] > 0
