"""Benchmark passages in training text, found with a positional inverted index.

The index has a row for every few megabytes of documents: the distinct words as sorted hashes and, for
each, the ascending places where it stands. A phrase is looked up from its rarest word in the row: each
of that word's places, less its offset in the phrase, is a possible start, and the other words' lists,
the rarer first, must hold the places that follow from it. The same lists answer whether words stand
near each other in any order. A word is a run of ASCII letters and digits and of characters
beyond ASCII, with A-Z in lower case; two words are taken for equal with a chance of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_arrays import LOWER, span_hashes, text_slices, word_spans
from tidewater.llm.work_tables import stored

BETWEEN_WORDS = np.ones(256, bool)
BETWEEN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

INDEX_BYTES = 4 << 20
#: Places left free after each document; words of different documents are never this near.
GAP = 64
#: Phrases are sent to the index in parts of about this many, some 20 MB.
PART_PHRASES = 200_000
#: Possible places compared at once.
STEP_PLACES = 1 << 20


class Phrases(NamedTuple):
    """Word sequences of one length, and for each the number of an item that has it."""

    words: np.ndarray
    item: np.ndarray
    names: list[str]


class Postings(NamedTuple):
    """One row of the index; ``keys`` holds (word number, place) pairs as ascending integers."""

    terms: np.ndarray
    starts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, terms: bytes, starts: bytes, places: bytes) -> Postings:
        begin = np.frombuffer(starts, np.int32)
        number = np.repeat(np.arange(len(begin) - 1, dtype=np.int64), np.diff(begin))
        return cls(np.frombuffer(terms, np.uint64), begin, (number << 32) + np.frombuffer(places, np.int32))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in this row, -1 if it has none."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)


def _words_of(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a few megabytes of texts at a time: (first row, hashes, first word of each row)."""
    for row, data, bounds in text_slices(column, limit):
        data = LOWER[data]
        starts, ends, first = word_spans(data, bounds, BETWEEN_WORDS)
        yield row, span_hashes(data, starts, ends), first


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words, first in _words_of(batch.column(1), INDEX_BYTES):
            sizes = np.diff(first)
            places = (np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)).astype(np.int32)
            order = np.argsort(words, kind="stable")
            terms, starts = np.unique(words[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0).slice(row, len(sizes)).to_pylist()], pa.list_(batch.column(0).type)),
                 pa.array([sizes.tolist()], pa.list_(pa.int64())),
                 *(pa.array([a.tobytes()], pa.binary()) for a in (terms, np.append(starts, len(words)).astype(np.int32), places[order]))],
                ["docs", "sizes", "terms", "starts", "places"])


def word_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all texts to the shared folder and return it.

    Every row of ``docs`` is a document of its own, repeated ones too; a null text has no words.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.col(text).cast("string")).mapInArrow(
        _index_rows, f"docs array<{kind}>, sizes array<bigint>, terms binary, starts binary, places binary")
    return stored(rows.withColumn("block", F.monotonically_increasing_id()), "word-index")


def _phrase_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words, first in _words_of(batch.column(1), INDEX_BYTES // 8):
            for i, (begin, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
                if begin < end:
                    phrases = np.lib.stride_tricks.sliding_window_view(words[begin:end].view(np.int64), min(length, end - begin))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[row + i].as_py()] * len(phrases), pa.string()), pa.array(list(phrases), pa.list_(pa.int64()))],
                        ["item", "words"])


def _phrase_parts(items: DataFrame, length: int, key: str, text: str) -> Iterator[list[Phrases]]:
    """The items' phrases in parts of bounded size, each as one table per phrase length."""
    named = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text).cast("string"))
    rows = stored(named.mapInArrow(partial(_phrase_rows, length=length), "item string, words array<bigint>").distinct(), "phrases")
    parts = 1 + rows.count() // PART_PHRASES
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).toArrow()
        names, item = np.unique(own.column("item").to_numpy(), return_inverse=True)
        words = own.column("words").combine_chunks()
        sizes = words.value_lengths().to_numpy()
        yield [Phrases(words.filter(pa.array(sizes == n)).flatten().to_numpy().view(np.uint64).reshape(-1, n), item[sizes == n], names.tolist())
               for n in np.unique(sizes)]


def _from_rarest(index: Postings, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases whose words all occur, with every place of the rarest one.

    Yields the phrase numbers, the places, and for each of them the phrase's word numbers and offsets,
    rarest first; about ``STEP_PLACES`` places at a time.
    """
    distinct, at = np.unique(phrases.words, return_inverse=True)
    numbers = index.numbers(distinct)[at].reshape(phrases.words.shape)
    possible = np.flatnonzero((numbers >= 0).all(axis=1))
    numbers = numbers[possible]
    counts = np.diff(index.starts)[numbers] if len(numbers) else numbers
    order = np.argsort(counts, axis=1, kind="stable")
    numbers = np.take_along_axis(numbers, order, axis=1)
    total = np.cumsum(np.take_along_axis(counts, order, axis=1)[:, 0])
    row = 0
    while row < len(possible):
        stop = max(row + 1, int(np.searchsorted(total, STEP_PLACES + (total[row - 1] if row else 0), "right")))
        begin, end = index.starts[numbers[row:stop, 0]], index.starts[numbers[row:stop, 0] + 1]
        phrase = np.repeat(np.arange(row, stop), end - begin)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
        places = index.keys[np.repeat(begin, end - begin) + within] & 0xFFFFFFFF
        yield possible[phrase], places, numbers[phrase], order[phrase]
        row = stop


def exact_places(index: Postings, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, first place and end of every occurrence."""
    found = []
    for phrase, places, numbers, offsets in _from_rarest(index, phrases):
        start = places - offsets[:, 0]
        for j in range(1, offsets.shape[1]):
            wanted = (numbers[:, j] << 32) + start + offsets[:, j]
            at = np.minimum(np.searchsorted(index.keys, wanted), len(index.keys) - 1)
            kept = index.keys[at] == wanted
            phrase, start, numbers, offsets = phrase[kept], start[kept], numbers[kept], offsets[kept]
        found.append((phrase, start, start + phrases.words.shape[1]))
    return _joined(found)


def near_places(index: Postings, phrases: Phrases, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, first place and end of stretches of at most ``within`` places with all of a phrase's words.

    One stretch for each place of the rarest word, the one that begins last.
    """
    found = []
    for phrase, places, numbers, _ in _from_rarest(index, phrases):
        for back in range(within):
            begin = places - back
            first, last = places, places
            every = np.ones(len(places), bool)
            for j in range(1, numbers.shape[1]):
                wanted = (numbers[:, j] << 32) + np.maximum(begin, 0)
                key = index.keys[np.minimum(np.searchsorted(index.keys, wanted), len(index.keys) - 1)]
                every &= (key >= wanted) & (key < (numbers[:, j] << 32) + begin + within)
                first, last = np.minimum(first, key & 0xFFFFFFFF), np.maximum(last, key & 0xFFFFFFFF)
            found.append((phrase[every], first[every], last[every] + 1))
            phrase, places, numbers = phrase[~every], places[~every], numbers[~every]
    return _joined(found)


def _joined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


Search = Callable[[Postings, Phrases], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _search(batches: Iterator[pa.RecordBatch], search: Search, part) -> Iterator[pa.RecordBatch]:
    """Per document: its number in the index row, the words that occurrences cover, and the items found with their places."""
    for batch in batches:
        for block, docs, sizes, *lists in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            index, sizes = Postings.of(*lists), np.array(sizes, np.int64)
            begin = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
            edges = np.zeros(int(sizes.sum()) + len(sizes) * GAP + 1, np.int64)
            matches: list[list[dict]] = [[] for _ in docs]
            for phrases in part.value:
                phrase, start, end = search(index, phrases)
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
                doc = np.searchsorted(begin, start, "right") - 1
                seen = np.unique(np.stack([doc, phrases.item[phrase], start - begin[doc], end - begin[doc]]), axis=1)
                for d, item, first, last in seen.T.tolist():
                    matches[d].append({"item": phrases.names[item], "start": first, "end": last})
            covered = np.cumsum(edges) > 0
            hit = [np.flatnonzero(covered[b:b + n]).tolist() if m else [] for b, n, m in zip(begin, sizes, matches, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(docs), pa.int64()), pa.array(range(len(docs)), pa.int32()), pa.array(docs, batch.column(1).type.value_type),
                 pa.array(sizes), pa.array(hit, pa.list_(pa.int32())),
                 pa.array(matches, pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                ["block", "number", "doc", "n_words", "hit", "matches"])


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10, within: int | None = None,
                 key: str = "item_id", text: str = "text") -> DataFrame:
    """Where passages of ``items`` stand in the documents of an index from :func:`word_index`.

    A passage is ``words`` consecutive words of an item's text; an item of fewer, but not none, is one
    passage. It is found where it stands word for word or, with ``within``, where its words stand in any
    order among so many consecutive words. Returns one row per indexed document: ``doc``, ``n_words``,
    ``hit`` (the numbers of the words in found passages) and ``matches`` (``item``, the item's key as text,
    with the first word's number and the end of each occurrence). Items with the same key are one item,
    a null key is empty text, and items without words are never found.
    """
    if within is not None and not 0 < within <= GAP:
        raise ValueError(f"within must lie between 1 and {GAP} words")
    search = exact_places if within is None else partial(near_places, within=within)
    kind = index.schema["docs"].dataType.elementType.simpleString()
    schema = (f"block long, number int, doc {kind}, n_words long, hit array<int>,"
              " matches array<struct<item: string, start: bigint, end: bigint>>")
    columns = index.select("block", "docs", "sizes", "terms", "starts", "places")
    found = [columns.mapInArrow(partial(_search, search=search, part=index.sparkSession.sparkContext.broadcast(part)), schema)
             for part in _phrase_parts(items, words, key, text)]
    if len(found) == 1:
        return found[0].drop("block", "number")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    merged = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    return every.groupBy("block", "number").agg(F.first("doc").alias("doc"), F.first("n_words").alias("n_words"),
                                                merged("hit"), merged("matches")).drop("block", "number")


def benchmark_overlap(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Which documents hold passages of a benchmark: one row per document, clean ones too.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in passages of ``words`` words that an item has too),
    ``items`` (the keys of those items as text, sorted) and ``contaminated``.
    """
    found = find_phrases(word_index(docs), items, words)
    n_hit = F.size("hit").cast("long")
    return found.select(F.col("doc").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.array_sort(F.array_distinct("matches.item")).alias("items"), (n_hit > 0).alias("contaminated"))
