"""Analyses of captured statuses: profile, terms, bigrams, stems, lexicon sentiment, distributions.

Every job starts from the same usable-status table: bodies that are one JSON object with a
numeric id, each id once from its lowest arrival number, parsed under a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ...functions.porter import stem
from ...functions.text import strip_edge_punct, tokens
from ...operators import stats, text
from ...session import run_folder
from ...sources.statuses import captured_statuses, read_post_stream, read_saved_files, saved_statuses
from ...sources.tables import read_table

ASCII_WORD = r"^[a-z]+$"


def flat(spark: SparkSession, base: str) -> DataFrame:
    return captured_statuses(read_post_stream(spark, base))


def _words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lists", "term string, category string, lang string")


def _list_scalar(words: DataFrame):
    """A (small, fixed) word list as one array scalar, for array lookups without a join."""
    return words.select(F.collect_set("term")).scalar()


def captured_posts_flatten(spark: SparkSession, base: str) -> DataFrame:
    return flat(spark, base)


def saved_file_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses of an older capture that was saved as text files, in the same columns."""
    return saved_statuses(read_saved_files(spark, folder))


def captured_language_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = flat(spark, base).groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
    return counts.orderBy(F.desc("posts"), F.asc_nulls_first("lang"))


def sensitive_flag_posts(spark: SparkSession, base: str) -> DataFrame:
    return flat(spark, base).where(F.col("possibly_sensitive").isNotNull()).select("id", "possibly_sensitive")


def follower_range(spark: SparkSession, base: str) -> DataFrame:
    f = flat(spark, base)
    return f.agg(F.count("user_followers_count").alias("statuses"), F.min("user_followers_count").alias("min"),
                 F.avg("user_followers_count").alias("mean"), F.max("user_followers_count").alias("max"))


def follower_quartiles(spark: SparkSession, base: str, approx: bool = False) -> DataFrame:
    cols = {"followers": "user_followers_count", "friends": "user_friends_count"}
    return stats.quartile_summary(flat(spark, base), cols, approx=approx)


def follower_quartiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """The same summary from Spark's one-pass quantile sketch (rank error at most n/10000)."""
    return follower_quartiles(spark, base, approx=True)


def stopword_removal(spark: SparkSession, base: str) -> DataFrame:
    stops = text.stop_lists(_words(spark, base), extra={"es": ["stop_custom"]})
    s = text.with_stop_list(flat(spark, base).select("id", "lang", "text"), stops)
    return s.select("id", "lang", text.remove_stopword_tokens(F.col("text"), F.col("stops")).alias("clean_text"))


def captured_term_frequencies(spark: SparkSession, base: str, min_freq: int = 75) -> DataFrame:
    toks = flat(spark, base).select(text.term_tokens(F.col("text")).alias("tokens"))
    freq = text.term_frequencies(toks, "tokens", "term").where(F.col("freq") >= min_freq)
    return text.ranked(freq, "freq", "term").select("term", "freq", "rank")


def captured_bigram_top(spark: SparkSession, base: str, k: int = 75) -> DataFrame:
    words = _words(spark, base)
    stop = text.word_list(words.where(((F.col("category") == "stop") & (F.col("lang") == "es"))
                                      | (F.col("category") == "stop_custom")), ["stop", "stop_custom"])
    f = flat(spark, base).select("text").withColumn("_stops", _list_scalar(stop))
    kept = F.filter(text.stripped_tokens(F.col("text")), lambda t: ~F.array_contains(F.col("_stops"), t))
    grams = f.select(kept.alias("kept")).select(text.ngrams(F.col("kept"), 2).alias("tokens"))
    freq = text.term_frequencies(grams, "tokens", "bigram")
    return text.ranked(freq, "freq", "bigram", k=k).select("bigram", "freq", "rank")


def _english(spark: SparkSession, base: str) -> DataFrame:
    return flat(spark, base).where(F.col("lang") == "en").select("id", "text")


def captured_sentiment(spark: SparkSession, base: str) -> DataFrame:
    words = _words(spark, base)
    pos = text.word_list(words, ["positive"], "en")
    neg = text.word_list(words, ["negative"], "en")
    return text.lexicon_scores(_english(spark, base), "id", "text", pos, neg)


def polar_posts(spark: SparkSession, base: str) -> DataFrame:
    s = captured_sentiment(spark, base)
    return s.where(F.col("sentiment").isNotNull() & (F.col("sentiment") != 0))


@F.pandas_udf(StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    return words.map(stem)


def stemmed_term_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """English Porter stems of every status's cleaned tokens, counted.

    Tokens are counted first, so the stemmer (a small Python function in an Arrow-batched
    pandas UDF) runs once per distinct word, not once per occurrence.
    """
    stop = text.word_list(_words(spark, base), ["stop"], "en")
    f = flat(spark, base).select("text").withColumn("_stops", _list_scalar(stop))
    kept = F.filter(text.stripped_tokens(F.col("text")), lambda t: ~F.array_contains(F.col("_stops"), t))
    vocab = text.term_frequencies(f.select(kept.alias("tokens")), "tokens", "word")
    stemmed = vocab.select(F.when(F.col("word").rlike(ASCII_WORD), porter_stem(F.col("word")))
                           .otherwise(F.col("word")).alias("stem"), "freq")
    return stemmed.groupBy("stem").agg(F.sum("freq").alias("freq"))


def clean_terms(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Explode ``text`` into ``term``: no digits, punctuation, Spanish stop words or terms under three letters."""
    stop = text.word_list(words.where((F.col("category") == "stop_custom") | (F.col("lang") == "es")), ["stop", "stop_custom"])
    others = [c for c in texts.columns if c != "text"]
    terms = texts.select(*others, F.explode(text.stripped_tokens(F.col("text"))).alias("term")).where(F.length("term") >= 3)
    return terms.groupBy(*others, "term").agg(F.count(F.lit(1)).alias("tf")).join(stop, "term", "left_anti").select(*others, "term", "tf")


def captured_clean_term_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Term counts per status after cleaning."""
    return clean_terms(flat(spark, base).select("id", "text"), _words(spark, base))


SEARCHES = ("gala", "#FiestaVerdeña GALA", "la")


def captured_word_search(spark: SparkSession, base: str, searches: Sequence[str] | None = None) -> DataFrame:
    """Statuses that have all words of a search, from a stored index of the cleaned terms.

    ``searches`` are texts, cleaned like the statuses; by default three examples and the joy words. One left
    without words finds nothing.
    """
    words = _words(spark, base)
    if searches is None:
        searches = [*SEARCHES, *(r["term"] for r in words.where("category = 'joy'").select("term").distinct().collect())]
    asked = spark.createDataFrame([(s, s) for s in dict.fromkeys(searches)], "search string, text string")
    path = run_folder(spark, "term_index")
    text.write_term_index(captured_clean_term_matrix(spark, base), path)
    return text.search_terms(spark.read.schema("id bigint, term string, tf bigint").parquet(path), clean_terms(asked, words).drop("tf"))


def joy_word_counts(spark: SparkSession, base: str) -> DataFrame:
    joy = text.word_list(_words(spark, base), ["joy"])
    words = _english(spark, base).select(F.explode(tokens(F.lower(F.col("text")))).alias("w"))
    words = words.select(strip_edge_punct(F.col("w")).alias("term")).where(F.col("term") != "")
    counts = words.join(joy, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    return counts.orderBy(F.desc("freq"), F.asc("term"))


def captured_hashtag_daily(spark: SparkSession, base: str) -> DataFrame:
    """Statuses using each hashtag per UTC day and language; a tag counts once per status.

    Tags are lower-cased. The day comes from the creation instant itself, so the session time
    zone does not move statuses between days. Tags are exploded after dedup and counted with a
    map-side partial aggregate, so a trending tag is reduced inside each task.
    """
    f = flat(spark, base)
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda t: F.lower(t)), lambda t: t.isNotNull()))
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))
    used = f.select(day.alias("day"), "lang", F.explode(tags).alias("tag"))
    return used.groupBy("day", "lang", "tag").agg(F.count(F.lit(1)).alias("posts"))


def friend_count_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    return stats.centered_histogram(flat(spark, base), F.col("user_friends_count"), bins)


def capture_time_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    return stats.centered_histogram(flat(spark, base), F.unix_millis("created_at"), bins, lower="lower_ms", upper="upper_ms")


def follower_density_curve(spark: SparkSession, base: str, points: int = 512) -> DataFrame:
    return stats.gaussian_density_curve(flat(spark, base), F.col("user_followers_count"), points)


def sentiment_density_curve(spark: SparkSession, base: str, points: int = 512) -> DataFrame:
    return stats.gaussian_density_curves(captured_sentiment(spark, base), ["positivity", "negativity", "sentiment"],
                                         points)
