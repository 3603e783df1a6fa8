"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of single words and word pairs over the training texts are rounded to levels that widen with the
count; an n-gram of level q is put into the filter q times, once for each level up to its own. The filter is
filled in slices by the tasks that read the counts, put together and broadcast. A lookup asks for level 1, 2,
3... until one is missing, and the smoothed probabilities come from those levels and from the exact counts of
common words.

The filter's size is bounded. N-grams too rare to fit stay in a table on shared storage: tokens whose
probability may depend on one of them are joined with it. So the scores do not depend on the bound.

A text's tokens are its words with A-Z lower-cased and one end token, which also stands before the
first word. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_arrays import LOWER, per_document, scrambled, span_hashes, text_slices, word_spans
from tidewater.llm.work_tables import stored

END = np.uint64(0x1D872B41C3A5E96F)
_PAIR, _LEVEL = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)

#: The filter is built in this many slices, chosen by an n-gram's top bits.
SLICE_BITS = 12
#: Each entry sets three bits in each of two words; about one absent entry in a thousand is taken for present.
BITS_PER_ENTRY, PROBED_WORDS, PROBED_BITS = 16, 2, 3
#: Bound of the broadcast filter. The counts of n-grams that do not fit, the rarest of each slice, are joined.
MAX_FILTER_BYTES = 192 << 20
#: Bound of the broadcast table of exact counts; the counts of rarer words are joined.
MAX_COMMON_WORDS = 1 << 20
#: Weight of the single-word probability in words of history.
SMOOTHING = 64.0


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, the hash of the token before each, and each document's first token (one more at the end)."""
    lowered = LOWER[data]
    starts, ends, first = word_spans(lowered, bounds)
    at = np.arange(len(bounds) - 1)
    tokens = np.full(len(starts) + len(at), END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] + at] = False
    tokens[inside] = span_hashes(lowered, starts, ends)
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, before, first + np.arange(len(bounds))


def pairs_of(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return scrambled(before * _PAIR + tokens)


#: The lowest count of each level: counts up to 6 have their own, then every level is 15 % wider than the last.
LEVEL_STARTS = np.unique(np.concatenate([np.arange(8), np.ceil(7 * 1.15 ** np.arange(1, 290)).astype(np.int64)]))
#: The middle of the counts that share a level; level 0 is for none.
LEVEL_COUNTS = (LEVEL_STARTS + np.append(LEVEL_STARTS[1:] - 1, LEVEL_STARTS[-1])) / 2


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_STARTS, counts, "right") - 1


def _entry(grams: np.ndarray, level: int | np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of the slice and the bits in them that stand for an n-gram at a level."""
    with np.errstate(over="ignore"):
        mixed = scrambled(grams + np.asarray(level, np.uint64) * _LEVEL)
        for _ in range(PROBED_WORDS):
            mask = np.zeros(len(grams), np.uint64)
            for n in range(PROBED_BITS):
                mask |= np.uint64(1) << ((mixed >> np.uint64(6 * n)) & np.uint64(63))
            yield ((mixed >> np.uint64(32)) * sizes) >> np.uint64(32), mask
            mixed = scrambled(mixed + _LEVEL)


def filter_slice(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The filter's 64-bit words for distinct n-grams of one slice."""
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    left, level = np.arange(len(grams)), 1
    while len(left):
        for at, mask in _entry(grams[left], level, np.uint64(len(words))):
            np.bitwise_or.at(words, at.astype(np.int64), mask)
        level += 1
        left = left[levels[left] >= level]
    return words


class SliceBuilder:
    """Takes the n-grams of one slice, the most frequent first, until its part of the filter is full.

    It holds no more than fit there; the others, from a whole level downwards, are handed back.
    """

    def __init__(self, most_words: int):
        self.most = most_words * 64 // BITS_PER_ENTRY
        self.grams, self.levels = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lowest = 1

    def add(self, grams: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take more n-grams, none more frequent than those before; returns what does not fit."""
        if self.lowest > 1:
            return grams, levels
        grams, levels = np.append(self.grams, grams), np.append(self.levels, levels)
        over = np.cumsum(levels) > self.most
        if over.any():
            self.lowest = int(levels[over.argmax()]) + 1
        held = levels >= self.lowest
        self.grams, self.levels = grams[held], levels[held]
        return grams[~held], levels[~held]


@dataclass
class CountFilter:
    """All slices behind each other, where each begins, and the lowest level of which each holds the n-grams."""

    words: np.ndarray
    begins: np.ndarray
    lowest: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Rounded counts by repeated lookups: up a level as long as the last one was found."""
        part = (grams >> np.uint64(64 - SLICE_BITS)).astype(np.int64)
        begin, size = self.begins[part], (self.begins[part + 1] - self.begins[part]).astype(np.uint64)
        levels = np.zeros(len(grams), np.int64)
        left = np.flatnonzero(size)
        level = 1
        while len(left) and level < len(LEVEL_STARTS):
            found = np.ones(len(left), bool)
            for at, mask in _entry(grams[left], level, size[left]):
                found &= (self.words[begin[left] + at.astype(np.int64)] & mask) == mask
            left = left[found]
            levels[left] = level
            level += 1
        return LEVEL_COUNTS[levels]

    def unsure(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether an n-gram that was not found may be one of those left out."""
        return (counts == 0) & (self.lowest[(grams >> np.uint64(64 - SLICE_BITS)).astype(np.int64)] > 1)


def _counted(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = []
        for _, data, bounds in text_slices(batch.column(0), 4 << 20):
            tokens, before, _ = token_hashes(data, bounds)
            words.append(np.unique(tokens, return_counts=True))
            if pairs:
                yield _gram_rows(*np.unique(pairs_of(before, tokens), return_counts=True))
        if words:
            found, place = np.unique(np.concatenate([w for w, _ in words]), return_inverse=True)
            yield _gram_rows(found, np.bincount(place, np.concatenate([n for _, n in words])))


def _gram_rows(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count of every distinct token (``gram``, ``n``) of a one-column table of texts."""
    rows = texts.mapInArrow(lambda batches: _counted(batches, pairs=False), "gram long, n long")
    return rows.groupBy("gram").agg(F.sum("n").alias("n"))


def count_filter(texts: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> tuple[CountFilter, DataFrame]:
    """Log-frequency filter of the words and word pairs of a one-column table of texts, and the rounded counts (``gram``, ``n``) left out.

    Spark adds up the counts and sorts them by slice, the highest first, so a task holds one slice's part of the filter.
    """
    most_words = max(1, max_bytes // 8 >> SLICE_BITS)
    schema = pa.schema({"part": pa.int32(), "lowest": pa.int32(), "words": pa.binary(), "gram": pa.int64(), "n": pa.float64()})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, builder = None, SliceBuilder(most_words)
        done = lambda: pa.RecordBatch.from_pylist([{"part": part, "lowest": builder.lowest, "words": filter_slice(
            builder.grams, builder.levels).astype("<u8").tobytes()}], schema)
        for batch in batches:
            parts, grams, n = (c.to_numpy() for c in batch.columns)
            levels = levels_of(n)
            edges = np.flatnonzero(np.diff(parts, prepend=-1))
            for a, b in zip(edges, [*edges[1:], len(parts)], strict=True):
                if parts[a] != part:
                    if part is not None:
                        yield done()
                    part, builder = int(parts[a]), SliceBuilder(most_words)
                left, rough = builder.add(grams[a:b].view(np.uint64), levels[a:b])
                if len(left):
                    yield pa.RecordBatch.from_arrays([*(pa.nulls(len(left), f.type) for f in list(schema)[:3]), pa.array(left.view(np.int64)),
                                                      pa.array(LEVEL_COUNTS[rough])], schema=schema)
        if part is not None:
            yield done()

    rows = texts.mapInArrow(lambda batches: _counted(batches, pairs=True), "gram long, n long")
    part = F.shiftrightunsigned("gram", 64 - SLICE_BITS).cast("int")
    counts = rows.withColumn("part", part).repartition("part").groupBy("part", "gram").agg(F.sum("n").alias("n"))
    built = stored(counts.sortWithinPartitions("part", F.desc("n")).mapInArrow(
        build, "part int, lowest int, words binary, gram long, n double"), "pair-counts")
    slices, lowest = [np.zeros(0, np.uint64)] * (1 << SLICE_BITS), np.ones(1 << SLICE_BITS, np.int64)
    held = built.where(F.col("part").isNotNull()).select("part", "lowest", "words").toArrow()
    for at, least, words in zip(held["part"].to_pylist(), held["lowest"].to_pylist(), held["words"], strict=True):
        slices[at], lowest[at] = np.frombuffer(words.as_buffer(), "<u8"), least
    begins = np.concatenate([[0], np.cumsum([len(words) for words in slices])])
    return CountFilter(np.concatenate(slices), begins, lowest), built.where(F.col("gram").isNotNull()).select("gram", "n")


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words in order of hash, with their exact counts; whole powers of two of counts, at most the bound."""
    powers = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("words")).collect()
    held, least = 0, 64
    for power, words in sorted(((r["power"], r["words"]) for r in powers), reverse=True):
        held += words
        if held > MAX_COMMON_WORDS:
            break
        least = power
    table = counts.where(F.floor(F.log2("n")) >= least).toArrow()
    words = table.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table.column("n").to_numpy()[order]


def smoothed(both, before, word, space: float, least=np.minimum):
    """Probability of a word after another one, from the rounded count of the pair and the counts of the two words.

    A word's pairs add up to its own count but for rounding, so its probabilities add up to one.
    """
    return (least(both, before) + SMOOTHING * (word + 0.5) / space) / (before + SMOOTHING)


def _late_scores(waiting: DataFrame, left_out: DataFrame, space: float) -> DataFrame:
    """``late_score`` per ``row``: log10 probability of the tokens that wait for counts left out of the filter.

    A word's hash is null if its count is known; the pair's then takes its place in the join, which spreads these rows.
    """
    found = left_out.select(F.col("gram").alias("_gram"), F.col("n").alias("_n"))
    for gram in ("pair", "before", "word"):
        count = f"{gram}_n"
        waiting = (waiting.join(found, F.coalesce(gram, "pair") == F.col("_gram"), "left")
                   .withColumn(count, F.when(F.col(gram).isNotNull() & (F.col(count) == 0), F.coalesce("_n", F.lit(0.0)))
                               .otherwise(F.col(count))).drop("_gram", "_n"))
    chance = smoothed(F.col("pair_n"), F.col("before_n"), F.col("word_n"), space, F.least)
    return waiting.groupBy("row").agg(F.sum(F.log10(chance)).alias("late_score"))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id",
                filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Score every text with counts learned from the rows where ``held_out`` is false.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability from exact word counts alone, half a count added to each) and
    ``score`` (log10 probability under the filter's smoothed word-pair model). A null text is an empty
    one: its end token alone. Repeated rows stay; without training rows every token is unknown and
    the base score is 0. An empty table gives an empty table.
    """
    rows = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"))
    training = rows.where(~F.col("held_out")).select("_text")
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pair_filter, left_out = count_filter(training, filter_bytes)
    model = docs.sparkSession.sparkContext.broadcast((pair_filter, *_common_words(counts)))
    space = total + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, common, common_counts = model.value
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(2)):
                tokens, before, first = token_hashes(data, bounds)
                place, words = pd.factorize(tokens)
                at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                exact = np.where(known, common_counts[at], 0) if len(common) else np.zeros(len(words))
                rough = exact.astype(float)
                rough[~known] = grams.counts(words[~known])
                previous = np.roll(place, 1)  # an end token, like the last one, stands before each first word
                pairs = pairs_of(before, tokens)
                unsure = grams.unsure(words, rough)
                seen = (rough > 0) | unsure
                asked = seen[previous] & seen[place]  # an unseen word has no pairs
                both = np.zeros(len(pairs))
                at_pair, distinct = pd.factorize(pairs[asked])
                both[asked] = grams.counts(distinct)[at_pair]
                chance = smoothed(both, rough[previous], rough[place], space)
                waits = asked & grams.unsure(pairs, both) | unsure[previous] | unsure[place]
                at_before, at_word = previous[waits], place[waits]
                waiting = pa.StructArray.from_arrays(
                    [pa.array(pairs[waits].view(np.int64)), pa.array(words[at_before].view(np.int64), mask=~unsure[at_before]),
                     pa.array(words[at_word].view(np.int64), mask=~unsure[at_word]),
                     pa.array(both[waits]), pa.array(rough[at_before]), pa.array(rough[at_word])],
                    ["pair", "before", "word", "pair_n", "before_n", "word_n"])
                rare = ~known[place]
                ends = lambda chosen: pa.array(np.concatenate([[0], np.cumsum(per_document(chosen, first))]).astype(np.int32))
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(row, n) for c in batch.columns[:2]), pa.array(np.diff(first)),
                    pa.array(per_document(known[place], first)),
                    pa.array(per_document(np.where(known, np.log10(exact + 0.5), 0.0)[place], first)),
                    pa.array(per_document(np.where(waits, 0.0, np.log10(chance)), first)),
                    pa.ListArray.from_arrays(ends(rare), pa.array(tokens[rare].view(np.int64))),
                    pa.ListArray.from_arrays(ends(waits), waiting)], names)

    names = [key, "held_out", "n_tokens", "known", "common_sum", "score", "rare", "waiting"]
    schema = (f"`{key}` {rows.schema[0].dataType.simpleString()}, held_out boolean, n_tokens long, known long, "
              "common_sum double, score double, rare array<long>, waiting array<struct<pair: long, before: long, word: long, "
              "pair_n: double, before_n: double, word_n: double>>")
    scored = stored(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    looked_up = (scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").agg(F.count(F.lit(1)).alias("times"))
                 .join(counts, "gram", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    rare = looked_up.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                                        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("rare_sum"))
    late = _late_scores(scored.select("row", F.inline("waiting")), left_out, float(space))
    zero = F.lit(0)
    return (scored.drop("rare", "waiting").join(rare, "row", "left").join(late, "row", "left")
            .select(key, "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", zero)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0))
                     - F.col("n_tokens") * F.log10(F.lit(float(space)))).alias("base_score"),
                    (F.col("score") + F.coalesce("late_score", F.lit(0.0))).alias("score")))
