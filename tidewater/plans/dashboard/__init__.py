"""Post-export jobs behind the dashboard: where (density map), when (minute series), what (hashtags).

Posts are filtered first (box, language, dates, keyword) so predicates reach the Parquet scan,
then aggregated. Word lists are data, joined by language, never shipped inside code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.dates import combine_date_time, parse_iso_date
from ...functions.text import extract_hashtags
from ...operators import profile, spatial, text
from ...session import run_folder
from ...sources.posts import NULL_MARK, read_post_export, read_posts_csv, write_posts_csv
from ...sources.statuses import located_statuses, read_post_stream
from ...sources.tables import read_table

# The dashboard's languages: code and name, in the dashboard's menu order.
DASHBOARD_LANGUAGES = (
    ("es", "Spanish"), ("en", "English"), ("pt", "Portuguese"), ("da", "Danish"), ("fr", "French"),
    ("it", "Italian"), ("de", "German"), ("tr", "Turkish"), ("nl", "Dutch"), ("hu", "Hungarian"),
    ("fi", "Finnish"), ("ru", "Russian"), ("sv", "Swedish"),
)

# The study box of the map (strict bounds), and the dashboard's date range.
STUDY_LON = (-12.0, 7.0)
STUDY_LAT = (35.0, 44.0)
FIRST_DAY, LAST_DAY = "2016-04-14", "2016-04-22"

# Columns dropped by the export cleaning: identity and engagement fields.
DROPPED_EXPORT_COLUMNS = ("post_id", "user_name", "nickname", "bio", "favs", "rts", "country", "place_on_bio",
                          "profile_picture", "followers", "following", "listed", "post_url")
CLEAN_COLUMNS = ("date", "hour", "text", "lat", "lon", "lang")


def language_table(spark: SparkSession) -> DataFrame:
    """The dashboard's 13 languages as ``(name, code)``."""
    return spark.createDataFrame([(n, c) for c, n in DASHBOARD_LANGUAGES], "name string, code string")


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return read_post_export(spark, base)


def _words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lists", "term string, category string, lang string")


def distinct_posts(posts: DataFrame, cols) -> DataFrame:
    """One row per post id: copies of a post are identical, so a distinct on the needed columns
    (pre-aggregated per task, so a heavily copied post is collapsed before the shuffle) suffices."""
    return posts.select(*cols).distinct()


# ---------------------------------------------------------------- cleaning and export

def clean_export(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*CLEAN_COLUMNS)


def post_export_clean(spark: SparkSession, base: str) -> DataFrame:
    """Drop identity and engagement columns and posts without coordinates; save as CSV."""
    cleaned = clean_export(_posts(spark, base))
    write_posts_csv(cleaned, run_folder(spark, "post_export_csv"))
    return cleaned


def post_export_csv_roundtrip(spark: SparkSession, base: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Write the cleaned posts as ISO-8859-1 CSV and load them back as the dashboard does."""
    path = run_folder(spark, "post_export_latin1")
    write_posts_csv(clean_export(_posts(spark, base)), path, encoding=encoding, null_value=NULL_MARK)
    return read_posts_csv(spark, path, encoding=encoding, null_value=NULL_MARK)


def post_export_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.missing_profile(_posts(spark, base), token=None)


def post_head_tail_sample(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    """First and last ``n`` posts by id, stacked; each half is a top-k, not a full sort."""
    posts = _posts(spark, base)
    return posts.orderBy(F.asc("post_id")).limit(n).unionByName(posts.orderBy(F.desc("post_id")).limit(n))


# ---------------------------------------------------------------- text

def post_hashtags(spark: SparkSession, base: str) -> DataFrame:
    posts = distinct_posts(_posts(spark, base), ["post_id", "text"])
    out = posts.select("post_id", F.posexplode(extract_hashtags(F.col("text"))).alias("pos", "tag"))
    return out.select("post_id", (F.col("pos") + 1).cast("int").alias("position"), "tag")


def post_term_document_matrix(spark: SparkSession, base: str) -> DataFrame:
    posts = distinct_posts(_posts(spark, base), ["post_id", "text"])
    return text.term_document_matrix(posts, "post_id", "text")


def keyword_post_search(spark: SparkSession, base: str, pattern: str = "fiesta") -> DataFrame:
    """Posts whose text matches ``pattern`` anywhere, case ignored in the Unicode sense."""
    posts = _posts(spark, base)
    return posts.where(F.col("text").isNotNull() & F.col("text").rlike("(?iu)" + pattern)).select("post_id", "text")


def post_text_cleaning(spark: SparkSession, base: str) -> DataFrame:
    posts = distinct_posts(_posts(spark, base), ["post_id", "lang", "text"])
    with_stops = text.with_stop_list(posts, text.stop_lists(_words(spark, base)))
    return with_stops.select("post_id", "lang", text.dashboard_clean(F.col("text"), F.col("stops")).alias("clean_text"))


# ---------------------------------------------------------------- when

def timed_posts(posts: DataFrame) -> DataFrame:
    """Posts with a parseable date and clock time: ``time`` (UTC minute) and ``post_date``.

    ``post_date`` is the parsed date text itself, so the session time zone cannot move it.
    """
    t = posts.select("*", combine_date_time(F.col("date"), F.col("hour")).alias("time"),
                     parse_iso_date(F.col("date")).alias("post_date"))
    return t.where(F.col("time").isNotNull())


def posts_per_minute(posts: DataFrame, start: str | None = FIRST_DAY, end: str | None = LAST_DAY) -> DataFrame:
    """Posts per UTC minute with a parseable date and time, between ``start`` and ``end`` inclusive.

    Only strict ``YYYY-MM-DD`` text parses, and for such text string order is date order, so the
    range is also applied to the raw text: the scan can push it down and skip row groups.
    """
    posts = posts.select("date", "hour")
    if start is not None:
        lo = dt.date.fromisoformat(start).isoformat()
        hi = dt.date.fromisoformat(end or start).isoformat()
        posts = posts.where(F.col("date").between(lo, hi))
    t = timed_posts(posts)
    if start is not None:
        t = t.where(F.col("post_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return t.groupBy("time", F.col("post_date").alias("date")).agg(F.count(F.lit(1)).alias("posts"))


def when_posts_per_minute(spark: SparkSession, base: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    return posts_per_minute(_posts(spark, base), start, end)


def posts_per_minute_by_language(spark: SparkSession, base: str) -> DataFrame:
    t = timed_posts(_posts(spark, base).select("date", "hour", "lang"))
    return t.groupBy("time", "lang").agg(F.count(F.lit(1)).alias("posts"))


# ---------------------------------------------------------------- what

def hashtag_term_counts(posts: DataFrame, words: DataFrame, keys) -> DataFrame:
    """``(*keys, term, freq)``: cleaned hashtag terms counted per group, repeats counted."""
    with_stops = text.with_stop_list(posts, text.stop_lists(words))
    terms = with_stops.select(*keys, F.explode(text.hashtag_terms(F.col("text"), F.col("stops"))).alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("freq"))


def what_posts_top_hashtags(spark: SparkSession, base: str, lang: str = "es", day: str = FIRST_DAY,
                            k: int = 25) -> DataFrame:
    posts = _posts(spark, base).where((F.col("lang") == lang) & (F.col("date") == day)).select("lang", "text")
    counts = hashtag_term_counts(posts, _words(spark, base), ["lang"])
    return counts.orderBy(F.desc("freq"), F.asc("term")).limit(k).select("term", "freq")


def hashtag_top_per_language_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top-``k`` hashtag terms for every dashboard language and day, in one job.

    ``row_number() <= k`` over (lang, day) lets Spark insert a per-partition group limit before
    the shuffle, so only ``k`` candidates per group and task move.
    """
    codes = [c for c, _ in DASHBOARD_LANGUAGES]
    posts = _posts(spark, base).where(F.col("lang").isin(codes))
    posts = posts.select("lang", parse_iso_date(F.col("date")).alias("day"), "text").where(F.col("day").isNotNull())
    counts = hashtag_term_counts(posts, _words(spark, base), ["lang", "day"])
    w = Window.partitionBy("lang", "day").orderBy(F.desc("freq"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("lang", "day", "rank", "term", "freq")


def language_day_digest(spark: SparkSession, base: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Per language, chosen by name, and day: posts, the busiest minute (the first of equals) and the leading hashtag.

    ``languages`` are names as the dashboard shows them; by default all. Unknown names give no rows.
    """
    names = language_table(spark)
    if languages is not None:
        names = names.where(F.col("name").isin(list(languages)))
    minutes = (timed_posts(_posts(spark, base).select("date", "hour", "lang")).where(F.col("post_date").isNotNull())
               .groupBy("lang", F.col("post_date").alias("day"), "time").agg(F.count(F.lit(1)).alias("n")))
    days = minutes.groupBy("lang", "day").agg(F.sum("n").alias("posts"), F.min(F.struct(-F.col("n"), "time")).alias("first"))
    tags = hashtag_top_per_language_day(spark, base, k=1).select("lang", "day", F.col("term").alias("top_hashtag"), F.col("freq").alias("top_freq"))
    return (days.join(names, F.col("lang") == F.col("code")).join(tags, ["lang", "day"], "left")
            .select(F.col("name").alias("language"), "day", "posts", F.col("first.time").alias("busiest_minute"), "top_hashtag", "top_freq"))


# ---------------------------------------------------------------- where

def map_points(posts: DataFrame, lang: str = "All", start: str = FIRST_DAY, end: str = LAST_DAY,
               keyword: str = "") -> DataFrame:
    """Posts inside the study box, in the date range, of the language (``All``: any) and keyword."""
    pts = spatial.filter_bbox(posts, "lon", "lat", STUDY_LON, STUDY_LAT)
    d = parse_iso_date(F.col("date"))
    # Text that parses sorts as its dates do, so the scan can skip by the raw text.
    pts = pts.where(F.col("date").between(dt.date.fromisoformat(start).isoformat(), dt.date.fromisoformat(end).isoformat()))
    pts = pts.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if lang != "All":
        pts = pts.where(F.col("lang") == lang)
    if keyword:
        pts = pts.where(F.col("text").rlike("(?iu)" + keyword))
    else:
        pts = pts.where(F.col("text").isNotNull())
    return pts.select("lon", "lat")


def where_posts_density(spark: SparkSession, base: str, lang: str = "All", start: str = FIRST_DAY,
                        end: str = LAST_DAY, keyword: str = "", h: float = 0.001, grid: int = 100,
                        threshold: float = 0.001) -> DataFrame:
    pts = map_points(_posts(spark, base), lang, start, end, keyword)
    dens = spatial.density_2d(pts, "lon", "lat", h, h, grid)
    return spatial.density_raster(dens, threshold).select("ix", "iy", "x", "y", "density", "scaled")


def _box_points(spark: SparkSession, base: str) -> DataFrame:
    return spatial.filter_bbox(_posts(spark, base), "lon", "lat", STUDY_LON, STUDY_LAT).select("lon", "lat")


def post_grid_binning(spark: SparkSession, base: str, h: float = 0.001, grid: int = 100) -> DataFrame:
    return spatial.grid_nodes(_box_points(spark, base), "lon", "lat", h, grid)


# The notebook's density settings: a 1000 x 1000 grid, bandwidths in degrees of lon and lat.
NOTEBOOK_GRID = 1000
NOTEBOOK_BANDWIDTH = (0.0045, 0.0068)


def post_density_grid(spark: SparkSession, base: str) -> DataFrame:
    hx, hy = NOTEBOOK_BANDWIDTH
    return spatial.density_2d(_box_points(spark, base), "lon", "lat", hx, hy, NOTEBOOK_GRID)


def density_contour_segments(spark: SparkSession, base: str, levels: int = 10) -> DataFrame:
    """Iso-density segments of the notebook grid at about ten round levels, with each level's rank."""
    hx, hy = NOTEBOOK_BANDWIDTH
    dens, grid = spatial.density_grid(_box_points(spark, base), "lon", "lat", hx, hy, NOTEBOOK_GRID)
    # The grid (at most NOTEBOOK_GRID squared nodes) is read twice: for the levels and the segments.
    dens = dens.checkpoint()
    return spatial.contour_segments(dens, spatial.contour_levels(dens, levels), grid)


def density_contour_rings(spark: SparkSession, base: str, levels: int = 10) -> DataFrame:
    """Segments chained into closed rings or open lines, one id per chain within its level."""
    return spatial.contour_rings(density_contour_segments(spark, base, levels))


# ---------------------------------------------------------------- exported and captured posts together

def unified_posts(export: DataFrame, stream: DataFrame) -> DataFrame:
    """Exported and captured posts with a place and a time, one row per post id; the export's row stands.

    ``source`` is ``export`` or ``capture``, ``time`` the UTC minute and ``date`` its date.
    """
    exported = timed_posts(export.where("lat is not null and lon is not null"))
    exported = distinct_posts(exported, ["post_id", "time", "text", "lang", "lon", "lat"]).withColumn("source", F.lit("export"))
    captured = located_statuses(stream).where("created_at is not null").select(
        F.col("id").alias("post_id"), F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 60) * 60).alias("time"),
        "text", "lang", "lon", "lat", F.lit("capture").alias("source"))
    both = exported.unionByName(captured.join(exported.select("post_id"), "post_id", "left_anti"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    return both.select("post_id", "source", "time", day.alias("date"), "text", "lang", "lon", "lat")


def dashboard_posts_unified(spark: SparkSession, base: str) -> DataFrame:
    """Write the unified posts by date; days of any size are cut into files of even size."""
    posts = unified_posts(_posts(spark, base), read_post_stream(spark, base))
    path = run_folder(spark, "unified_posts")
    posts.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.schema(posts.schema).parquet(path).select(*posts.columns)
