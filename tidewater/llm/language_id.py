"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Each position of the filter holds one bit per language. Looking up an n-gram ands a few positions and
gives the set of all languages that have it. A text's n-grams are counted per language, what false
positives add to a language's count is taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_arrays import LOWER, per_document, scrambled, text_slices
from tidewater.llm.work_tables import stored

GRAM_BYTES = 4
#: Positions of the filter; with 8 bytes for up to 64 languages each, this bounds its size (32 MB).
POSITION_BITS = 22
PROBES = 3
#: A language has an n-gram if its rate there is at least this share of the highest rate in any language.
LEAST_SHARE = 0.2

_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)
UNKNOWN = "und"


def letter_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of letters with at most one gap, and each document's first (one more at the end)."""
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    letters = _LETTERS[data]
    grams, gaps = np.zeros(n, np.uint32), np.zeros(n, np.uint8)
    for i in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | letters[i:n + i]
        gaps += letters[i:n + i] == 32
    whole = gaps <= 1
    for i in range(1, GRAM_BYTES):
        crossing = bounds[1:-1] - i
        whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    return grams[whole], np.concatenate([[0], np.cumsum(whole)])[np.clip(bounds, 0, n)]


def _positions(grams: np.ndarray, probe: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = scrambled(grams.astype(np.uint64) + np.uint64(probe + 1) * np.uint64(0x9E3779B97F4A7C15))
    return (mixed >> np.uint64(64 - POSITION_BITS)).astype(np.int64)


def gram_rates(training: DataFrame) -> DataFrame:
    """Counts (``lang``, ``gram``, ``n``) over a table of ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            own = np.array([langs.setdefault(x, len(langs)) for x in batch.column(0).to_pylist()], np.uint64)
            parts = [(keys, counts)]
            for row, data, bounds in text_slices(batch.column(1)):
                grams, first = letter_grams(data, bounds)
                lang = np.repeat(own[row:row + len(bounds) - 1], np.diff(first))
                parts.append(np.unique(grams | lang << np.uint64(32), return_counts=True))
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
        names = pa.array(list(langs), pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
        grams = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([names, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    return training.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """Bit-sliced filter: ``planes`` of 64 languages each, and how often a language's bits are all set by chance."""

    def __init__(self, langs: list[str], usual: str, rows: pa.Table):
        self.langs, self.usual = langs, usual
        self.planes = np.zeros((max(1, -(-len(langs) // 64)), 1 << POSITION_BITS), np.uint64)
        self.planes[rows.column("plane").to_numpy(), rows.column("position").to_numpy()] = (
            rows.column("mask").to_numpy().view(np.uint64))
        used = [np.count_nonzero(self.planes[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(langs))]
        self.by_chance = (np.array(used, float) / (1 << POSITION_BITS)) ** PROBES

    def hits(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per language and document, the n-grams that the language has, less those expected by chance."""
        place, distinct = pd.factorize(grams)
        sets = np.full((len(self.planes), len(distinct)), np.uint64(0xFFFFFFFFFFFFFFFF))
        for probe in range(PROBES):
            sets &= self.planes[:, _positions(distinct, probe)]
        n = np.diff(first)
        counts = np.empty((len(self.langs), len(n)))
        for i, chance in enumerate(self.by_chance):
            has = (sets[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
            counts[i] = (per_document(has[place], first) - n * chance) / (1 - min(chance, 0.99))
        return np.maximum(counts, 0.0)


def language_filter(training: DataFrame) -> LanguageFilter:
    """Filter of all languages in a table of ``lang`` (not null) and ``text``; reads one row per language and the filter's positions."""
    counted = stored(gram_rates(training), "language-grams")
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    seen = {r["lang"] for r in training.select("lang").distinct().collect()}
    langs = sorted(seen)
    spark = training.sparkSession
    index = spark.createDataFrame([(x, i // 64, _bit(i % 64), float(max(1, totals.get(x, 0)))) for i, x in enumerate(langs)],
                                  "lang string, plane int, bit long, total double")
    rated = counted.join(F.broadcast(index), "lang").select("gram", "plane", "bit", (F.col("n") / F.col("total")).alias("rate"))
    highest = rated.groupBy("gram").agg(F.max("rate").alias("top"))
    held = (rated.join(highest, "gram").where(F.col("rate") >= LEAST_SHARE * F.col("top"))
            .groupBy("gram", "plane").agg(F.bit_or("bit").alias("mask")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(0).to_numpy()
            for probe in range(PROBES):
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(_positions(grams, probe)), batch.column(2)],
                                                 ["plane", "position", "mask"])

    bits = (held.select("gram", "plane", "mask").mapInArrow(place, "plane int, position long, mask long")
            .groupBy("plane", "position").agg(F.bit_or("mask").alias("mask")))
    usual = max(langs, key=lambda x: (totals.get(x, 0), x), default=UNKNOWN)
    return LanguageFilter(langs, usual, bits.toArrow())


def _bit(place: int) -> int:
    return -(1 << 63) if place == 63 else 1 << place


def identify_languages(docs: DataFrame, held_out: Column, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """Predict every text's language from the labelled rows where ``held_out`` is false.

    Returns the key, ``held_out``, ``lang_pred`` and ``score``, the predicted language's share of all
    corrected counts. Null texts and texts without a letter are ``und`` with score 0; a text whose
    n-grams no language has gets the language with most training text and score 0; of equal
    counts the first language in order wins. Without labelled rows all are ``und``. Repeated rows stay.
    """
    rows = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"),
                       F.col(lang).alias("_lang"))
    labelled = rows.where("not held_out and _lang is not null").select(F.col("_lang").alias("lang"), F.col("_text").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(language_filter(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array([*known.langs, known.usual, UNKNOWN], object)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(2)):
                n = len(bounds) - 1
                counts = known.hits(*letter_grams(data, bounds)) if known.langs else np.zeros((1, n))
                total, best = counts.sum(axis=0), counts.argmax(axis=0)
                score = counts.max(axis=0) / np.where(total > 0, total, 1)
                best[total == 0] = len(known.langs)
                plain = per_document((LOWER[data] >= 97) & (LOWER[data] <= 122), bounds) > 0
                for i in np.flatnonzero(~plain):
                    if not any(map(str.isalpha, data[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace"))):
                        best[i], score[i] = len(known.langs) + 1, 0.0
                yield pa.RecordBatch.from_arrays([*(c.slice(row, n) for c in batch.columns[:2]), pa.array(names[best], pa.string()),
                                                  pa.array(score)], [key, "held_out", "lang_pred", "score"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.drop("_lang").mapInArrow(predict, f"`{key}` {kind}, held_out boolean, lang_pred string, score double")
