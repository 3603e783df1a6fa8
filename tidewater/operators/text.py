"""Text analytics: hashtags, cleaning, stop words, term counts, n-grams, lexicon sentiment, stems.

Documents stay one row each and word lists are joined as data: a per-language stop list is
aggregated into one array per language and joined on the language code, so each document is
filtered with array functions and never exploded and regrouped. Counting explodes tokens and
aggregates with a map-side combine, so a very common term is pre-summed per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (DIGITS, HASHTAG, LINK_WORDS, PUNCT_OR_SYMBOL, delete_pattern, squeeze_spaces,
                              strip_edge_punct, tokens)

# A letter run or a run of anything else, so text can be split into words and the rest and rejoined.
LETTER_RUN_OR_OTHER = r"\p{L}+|[^\p{L}]+"


def word_list(words: DataFrame, categories: Iterable[str], lang: str | None = None) -> DataFrame:
    """Distinct ``term`` of the given categories (and language), trimmed and lower-cased."""
    w = words.where(F.col("category").isin(list(categories)))
    if lang is not None:
        w = w.where(F.col("lang") == lang)
    return w.select(F.lower(F.trim(F.col("term"))).alias("term")).distinct()


def stop_lists(words: DataFrame, extra: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """``(lang, stops)``: one array of trimmed, lower-cased stop words per language.

    ``extra`` maps a language to further categories joined into its list (for example the
    custom Spanish list).
    """
    base = words.where(F.col("category") == "stop").select("lang", "term")
    for lang, cats in (extra or {}).items():
        base = base.unionByName(words.where(F.col("category").isin(list(cats))).select(F.lit(lang).alias("lang"), "term"))
    return (base.select("lang", F.lower(F.trim(F.col("term"))).alias("term"))
            .groupBy("lang").agg(F.array_distinct(F.collect_list("term")).alias("stops")))


def with_stop_list(df: DataFrame, stops: DataFrame, lang: str = "lang") -> DataFrame:
    """Attach each row's language stop array (empty where the language has no list)."""
    s = stops.select(F.col("lang").alias("_stop_lang"), "stops")
    out = df.join(s, df[lang] == s["_stop_lang"], "left").drop("_stop_lang")
    return out.withColumn("stops", F.coalesce(F.col("stops"), F.array().cast("array<string>")))


def remove_letter_words(text: Column, stops: Column) -> Column:
    """Remove whole words (maximal letter runs) found in ``stops``, keeping everything else."""
    parts = F.regexp_extract_all(text, F.lit(LETTER_RUN_OR_OTHER), 0)
    kept = F.filter(parts, lambda p: ~F.array_contains(stops, p))
    return F.when(text.isNotNull(), F.array_join(kept, ""))


def dashboard_clean(text: Column, stops: Column) -> Column:
    """The dashboard's cleaning chain, in order.

    Separators '/', '@', '|' to spaces; lower-case; delete digits; remove stop words; delete
    punctuation and symbols; remove the link fragments https, tco and com; squeeze spaces.
    """
    t = F.translate(text, "/@|", "   ")
    t = F.lower(t)
    t = delete_pattern(t, DIGITS)
    t = remove_letter_words(t, stops)
    t = delete_pattern(t, PUNCT_OR_SYMBOL)
    kept = F.filter(tokens(t), lambda w: ~w.isin(*LINK_WORDS))
    return F.when(text.isNotNull(), squeeze_spaces(F.array_join(kept, " ")))


def remove_stopword_tokens(text: Column, stops: Column) -> Column:
    """Drop white-space tokens whose lower-cased, edge-punctuation-stripped form is a stop word.

    Remaining tokens keep their order, case and repeats, joined by single spaces.
    """
    kept = F.filter(tokens(text), lambda t: ~F.array_contains(stops, strip_edge_punct(F.lower(t))))
    return F.array_join(kept, " ")


def term_tokens(text: Column, min_len: int = 3) -> Column:
    """Lower-cased white-space tokens of at least ``min_len`` code points; punctuation kept."""
    return F.filter(tokens(F.lower(text)), lambda t: F.length(t) >= min_len)


def term_document_matrix(df: DataFrame, doc: str, text: str, min_len: int = 3) -> DataFrame:
    """``(doc, term, tf)``: term counts per document."""
    exploded = df.select(doc, F.explode(term_tokens(F.col(text), min_len)).alias("term"))
    return exploded.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_frequencies(token_arrays: DataFrame, col: str = "tokens", out: str = "term") -> DataFrame:
    """Total occurrences of each token over all rows (not document frequency)."""
    return (token_arrays.select(F.explode(F.col(col)).alias(out))
            .groupBy(out).agg(F.count(F.lit(1)).alias("freq")))


def stripped_tokens(text: Column) -> Column:
    """Lower-case, delete digits and punctuation or symbols, split on white space."""
    t = delete_pattern(delete_pattern(F.lower(text), DIGITS), PUNCT_OR_SYMBOL)
    return tokens(t)


def ngrams(tok: Column, n: int = 2) -> Column:
    """Adjacent n-grams of a token array, joined by one space.

    The i-th gram zips position i of ``n`` shifted slices, so ``tok`` is only read at the top
    level (never inside a lambda, where it would be recomputed per element).
    """
    count = F.greatest(F.size(tok) - (n - 1), F.lit(0))
    grams = F.slice(tok, 1, count)
    for j in range(1, n):
        grams = F.zip_with(grams, F.slice(tok, j + 1, count), lambda a, b: F.concat_ws(" ", a, b))
    return grams


def ranked(df: DataFrame, by: str, key: str, k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Most frequent first, ties by key ascending, with a 1-based rank; at most ``k`` rows.

    With ``k`` Spark plans a top-k (TakeOrderedAndProject) and numbers those ``k`` rows. Without
    it the whole table is numbered by :func:`global_row_numbers`, which never gathers it into
    one task.
    """
    order = [F.desc(by), F.asc(key)]
    if k is not None:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_row_numbers(df, order, rank_col)


_POSITION_BITS = 33


def global_row_numbers(df: DataFrame, order: list[Column], out: str = "row") -> DataFrame:
    """Number rows 1..n in ``order`` (a total order) across the cluster.

    The table is range-partitioned and sorted, then checkpointed so every later read sees the same
    partitions. ``monotonically_increasing_id`` carries each row's partition and position; the
    per-partition row counts (one row per partition) give each partition's offset and are
    broadcast back.
    """
    mid = F.monotonically_increasing_id()
    ordered = df.orderBy(*order).withColumn("_mid", mid).checkpoint()
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    located = ordered.select("*", part.alias("_part"), pos.alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_mid", "_part", "_pos", "_offset")


def hashtag_terms(text: Column, stops: Column) -> Column:
    """Dashboard hashtag terms: lower-cased tags without digits, stop words, punctuation or link words.

    A tag is dropped when, without '#', it equals a stop word; then punctuation and symbols are
    deleted and terms 'https', 'tco', 'com' and terms shorter than 3 characters are dropped.
    """
    tags = F.regexp_extract_all(text, F.lit(HASHTAG), 0)
    tags = F.transform(tags, lambda t: delete_pattern(F.lower(t), DIGITS))
    tags = F.filter(tags, lambda t: ~F.array_contains(stops, F.substring(t, 2, 1 << 30)))
    terms = F.transform(tags, lambda t: delete_pattern(t, PUNCT_OR_SYMBOL))
    return F.filter(terms, lambda t: ~t.isin(*LINK_WORDS) & (F.length(t) >= 3))


def lexicon_scores(docs: DataFrame, doc: str, text: str, positive: DataFrame, negative: DataFrame,
                   min_len: int = 3) -> DataFrame:
    """Per document: token count and positive, negative and net shares by dictionary lookup.

    Tokens are exploded and left-joined to the (small, size-checked by the planner) lexicon; a
    term in both lists counts for both. Shares are null for a document with no tokens.
    """
    lex = (positive.select("term", F.lit(1).alias("pos"), F.lit(0).alias("neg"))
           .unionByName(negative.select("term", F.lit(0).alias("pos"), F.lit(1).alias("neg")))
           .groupBy("term").agg(F.max("pos").alias("pos"), F.max("neg").alias("neg")))
    toks = docs.select(doc, F.explode_outer(term_tokens(F.col(text), min_len)).alias("term"))
    scored = toks.join(lex, "term", "left")
    per = scored.groupBy(doc).agg(F.count("term").cast("int").alias("tokens"),
                                  F.coalesce(F.sum("pos"), F.lit(0)).alias("p"),
                                  F.coalesce(F.sum("neg"), F.lit(0)).alias("n"))
    t = F.col("tokens").cast("double")
    return per.select(doc, "tokens",
                      F.when(t > 0, F.col("p") / t).alias("positivity"),
                      F.when(t > 0, F.col("n") / t).alias("negativity"),
                      F.when(t > 0, (F.col("p") - F.col("n")) / t).alias("sentiment"))


def write_term_index(matrix: DataFrame, path: str, doc: str = "id") -> None:
    """Store term counts per document (``doc``, ``term``, ``tf``) as an index from terms to documents.

    Rows are sorted by term and document over all files, so a lookup of some terms reads only the row groups
    and pages with them. Document ids are stored as gaps: Parquet's delta encoding, in place of a dictionary.
    """
    (matrix.repartitionByRange("term", doc).sortWithinPartitions("term", doc).write
     .option("parquet.writer.version", "PARQUET_2_0").option(f"parquet.enable.dictionary#{doc}", "false").parquet(path))


def search_terms(index: DataFrame, searches: DataFrame, doc: str = "id") -> DataFrame:
    """Documents that have all words of a search: ``search``, the document and ``occurrences`` of those words in it.

    ``searches`` has a row per ``search`` and distinct ``term`` of it. There are as many as a user asks for; their
    terms go to the scan of the index as a filter.
    """
    terms = [r["term"] for r in searches.select("term").distinct().collect()]
    wanted = searches.join(searches.groupBy("search").agg(F.count(F.lit(1)).alias("words")), "search")
    found = index.where(F.col("term").isin(terms)).join(wanted, "term").groupBy("search", doc, "words").agg(
        F.count(F.lit(1)).alias("found"), F.sum("tf").alias("occurrences"))
    return found.where("found = words").select("search", doc, "occurrences")
