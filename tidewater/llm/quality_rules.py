"""Quality rules: simple counts per text, and perplexity bands per language.

The language model is a modified Kneser-Ney model of character 4-grams. Characters are first mapped
to 64 symbols, so that there are at most 2**24 n-grams whatever the corpus: Spark counts them over
all texts, and the probabilities fit into a few sorted arrays that are broadcast. A text is rejected
if its perplexity lies outside the band of its language, which the median and the spread over
all of that language's texts set. Copies of a text count once in the model and in the bands, so that
a text that stands in the corpus many times does not decide what is usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_arrays import LOWER, per_document, scrambled, span_hashes, text_slices, word_spans
from tidewater.llm.work_tables import stored

ORDER = 4
SYMBOL_BITS = 6

#: Fewer words than this, or a larger share of words in repeated windows, fail whatever the model says.
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30

#: Width of a language's band above and below its median, in spreads (median absolute deviations) of the
#: log2 perplexity, and the least width in bits. Short texts vary more: at this many characters a
#: text's deviation counts half as a variance.
BAND_SPREADS = 7.0
LEAST_BAND = 0.1
SHORT_CHARS = 1000

#: Words of 64 bits in the filter that tells which texts may have copies.
COPY_WORDS = 1 << 18


def _symbols() -> np.ndarray:
    """Symbol of each byte: 0 white space, then letters, a digit, punctuation, and the bytes of other characters."""
    table = np.full(256, 39, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = 27
    for i, mark in enumerate(".,'\"-!?:()"):
        table[ord(mark)] = 28 + i
    table[128:192] = 41 + np.arange(64) % 23
    table[192:] = 40
    return table[LOWER]


SYMBOLS = _symbols()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def symbol_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed symbol n-grams that lie within one document, and each document's first (one more at the end)."""
    if len(data) < ORDER:
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    symbols = SYMBOLS[data].astype(np.uint32)
    n = len(data) - ORDER + 1
    grams = symbols[:n].copy()
    for i in range(1, ORDER):
        grams <<= np.uint32(SYMBOL_BITS)
        grams |= symbols[i:n + i]
    whole = np.ones(n, bool)
    for i in range(1, ORDER):
        crossing = bounds[1:-1] - i
        whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    return grams[whole], np.concatenate([[0], np.cumsum(whole)])[np.clip(bounds, 0, n)]


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Every text of a one-column table once.

    Only texts that may have copies are shuffled: a small filter, made from the hashes that occur
    again, is broadcast and tells the others apart where they are read.
    """
    text = texts.columns[0]
    word = F.pmod("_hash", F.lit(COPY_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("_hash", 58).cast("int"))
    hashed = texts.withColumn("_hash", F.xxhash64(text))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marks = stored(again.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")), "quality")
    probed = hashed.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left")
    copied = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return probed.where(~copied).select(text).unionByName(probed.where(copied).select(text).distinct())


def gram_counts(texts: DataFrame) -> DataFrame:
    """Counts (``gram``, ``n``) of the symbol n-grams of a one-column table of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            parts = [(grams, counts)]
            for _, data, bounds in text_slices(batch.column(0)):
                parts.append(np.unique(symbol_grams(data, bounds)[0], return_counts=True))
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int32)), pa.array(counts)], ["gram", "n"])

    return texts.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Modified Kneser-Ney probabilities of packed n-grams in sorted arrays.

    For each order: the n-grams with their interpolated probability, and the histories with the
    weight that they leave to the next lower order.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order].astype(np.int64), counts[order]
        levels = []
        for n in range(ORDER, 0, -1):
            levels.append((n, grams, counts))
            grams, counts = np.unique(grams & ((1 << SYMBOL_BITS * (n - 1)) - 1), return_counts=True)
        self.grams, self.chances = {}, {}
        self.histories, self.weights = {}, {}
        for n, grams, counts in reversed(levels):
            seen = np.bincount(np.minimum(counts, 5), minlength=6).astype(float)
            y = seen[1] / max(1.0, seen[1] + 2 * seen[2])
            cuts = [k - (k + 1) * y * seen[k + 1] / seen[k] if seen[k] else 0.5 * k for k in (1, 2, 3)]
            taken = np.clip(np.array([0.0, *cuts]), 0.0, [0, 0.95, 1.9, 2.85])[np.minimum(counts, 3)]
            self.histories[n], place = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
            total = np.bincount(place, counts, len(self.histories[n]))
            self.weights[n] = np.bincount(place, taken, len(total)) / np.maximum(total, 1)
            lower = self.chance(grams & ((1 << SYMBOL_BITS * (n - 1)) - 1), n - 1)
            self.grams[n] = grams
            self.chances[n] = (counts - taken) / total[place] + self.weights[n][place] * lower

    def chance(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last symbol after the others."""
        if n == 0:
            return np.full(len(grams), 2.0**-SYMBOL_BITS)
        found, at = _located(self.grams[n], grams)
        out = np.empty(len(grams))
        out[found] = self.chances[n][at[found]]
        rest = grams[~found]
        if len(rest):
            known, at = _located(self.histories[n], rest >> SYMBOL_BITS)
            weight = np.ones(len(rest))
            weight[known] = self.weights[n][at[known]]
            out[~found] = weight * self.chance(rest & ((1 << SYMBOL_BITS * (n - 1)) - 1), n - 1)
        return np.maximum(out, 1e-12)


def _located(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word is in a window of words that its document has twice or more."""
    n = len(hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(len(hashes), bool)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    with np.errstate(over="ignore"):
        windows = document[:n].astype(np.uint64) * _STEP
        for i in range(WINDOW_WORDS):
            windows = scrambled(windows * np.uint64(3) + hashes[i:n + i])
    inside = document[:n] == document[WINDOW_WORDS - 1:]
    repeated = np.zeros(n, bool)
    repeated[inside] = pd.Series(windows[inside]).duplicated(keep=False)
    begins = np.flatnonzero(repeated)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + WINDOW_WORDS, -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    begins, ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, begins)
    begins, ends = begins[worded], ends[worded]
    document = np.searchsorted(bounds, begins, "right") - 1
    with np.errstate(over="ignore"):
        keys = scrambled(span_hashes(data, begins, ends) + document.astype(np.uint64) * _STEP)
    return np.bincount(document[pd.Series(keys).duplicated().to_numpy(bool)], minlength=len(bounds) - 1)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MARKS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def text_measures(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The simple counts of each document, in the order of MEASURES."""
    starts, ends, first = word_spans(data, bounds)
    in_words = np.zeros(len(data) + 1, np.int64)
    in_words[starts] += 1
    in_words[ends] -= 1
    letters = (np.cumsum(in_words[:-1]) > 0) & _FIRST_BYTE[data]
    if len(starts):
        letters[starts] = True  # a word may begin where another text's word ends
    return [np.diff(first), per_document(letters, bounds), per_document(_MARKS[data], bounds),
            _repeated_lines(data, bounds, starts), per_document(_repeated_words(span_hashes(data, starts, ends), first), first)]


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counts, perplexity and verdict of every row.

    Returns the ``keep`` columns, ``lang``, the counts of MEASURES, ``log2_perplexity`` (null for fewer than
    four bytes), ``base_failed`` (too few words or too many in repeated windows) and ``kept``: false if
    the base failed or the perplexity is outside the language's band. A null text has no words and
    fails; rows with a null language are a group of their own; repeated rows stay and are judged
    alike, but a text counts once in the model and once in its language's band; an empty table gives
    an empty table.
    """
    counted = gram_counts(distinct_texts(docs.select(F.col(text)))).toArrow()
    model = docs.sparkSession.sparkContext.broadcast(
        KneserNey(counted.column("gram").to_numpy(), counted.column("n").to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(place_of_text)):
                grams, first = symbol_grams(data, bounds)
                place, distinct = pd.factorize(grams)
                bits = -np.log2(model.value.chance(distinct.astype(np.int64)))[place] if len(grams) else np.zeros(0)
                n = np.diff(first)
                mean = per_document(bits, first) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(n)) for c in batch.columns[:len(keep) + 2]),
                     *(pa.array(m.astype(np.int64)) for m in text_measures(data, bounds)), pa.array(mean, mask=n == 0)], names)

    rows = docs.select(*keep, F.col(lang).alias("_lang"), F.xxhash64(text).alias("_hash"), *([] if text in keep else [F.col(text).alias("_text")]))
    place_of_text = keep.index(text) if text in keep else len(keep) + 2
    names = [*keep, "_lang", "_hash", *MEASURES, "log2_perplexity"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(keep) + 2]),
                        *(f"{m} long" for m in MEASURES), "log2_perplexity double"])
    measured = rows.mapInArrow(measure, schema)
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = stored(measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated), "quality")
    sound = (measured.where("not base_failed and log2_perplexity is not null").groupBy("_lang", "_hash")
             .agg(F.min("log2_perplexity").alias("log2_perplexity"), F.min("word_chars").alias("word_chars")))
    middle = stored(sound.groupBy("_lang").agg(F.percentile_approx("log2_perplexity", 0.5).alias("middle")), "quality")
    away = F.abs(F.col("log2_perplexity") - F.col("middle")) / F.sqrt(1 + SHORT_CHARS / F.greatest(F.col("word_chars"), F.lit(1)))
    # Written, so that the planner sees the size of the table of languages before it moves any text.
    spread = (sound.join(middle.withColumnRenamed("_lang", "_of"), F.col("_lang").eqNullSafe(F.col("_of")))
              .groupBy("_of").agg(F.percentile_approx(away, 0.5).alias("spread"), F.first("middle").alias("middle")))
    width = F.greatest(F.lit(LEAST_BAND), BAND_SPREADS * F.col("spread"))
    judged = measured.join(stored(spread, "quality"), F.col("_lang").eqNullSafe(F.col("_of")), "left")
    return judged.select(*keep, *([] if lang in keep else [F.col("_lang").alias(lang)]), *MEASURES, "log2_perplexity", "base_failed",
                         (~F.col("base_failed") & F.coalesce(away <= width, F.lit(False))).alias("kept"))
