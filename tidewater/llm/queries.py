"""The operators applied to whole tables of a folder: each function takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_pairs,
    language_id,
    license_scan,
    neighbour_search,
    ngram_scores,
    personal_data,
    phrase_index,
    quality_rules,
    simhash,
    source_mix,
    url_filter,
)

#: Policy for page URLs: (host, path, verdict).
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_text(folder: str | None = None) -> str:
    """The byte-level vocabulary file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _remainder(divisor: int) -> Column:
    """A stable split of documents by id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return byte_pairs.encode_column(table(spark, folder, "documents"), vocabulary_text(), with_ids=False)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_copies(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page; listed are the URLs of pages whose document is labelled toxic.

    A page holds the document whose id ends its URL's path; ``page_id`` numbers the pages themselves.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    toxic = table(spark, folder, "labels").where("toxic = 1").select("doc_id")
    document = F.regexp_extract(url_filter.url_path(F.col("url")), r"/([0-9]+)(?:\.html)?/?$", 1).try_cast("long")
    holding = pages.select("url", document.alias("doc_id"))
    return url_filter.judge_urls(pages, holding.join(toxic, "doc_id", "left_semi").select("url"), URL_RULES)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    return ngram_scores.score_texts(table(spark, folder, "documents"), _remainder(5) == 1)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much the training mix takes of every document."""
    return source_mix.mix_plan(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbour_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    return quality_rules.judge_quality(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans as text."""
    found = personal_data.personal_spans(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and its differences from the usual wording."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    return language_id.identify_languages(table(spark, folder, "documents"), _remainder(4) == 2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ten benchmark words in every document: how many words they cover, and a digest of the items."""
    found = phrase_index.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
