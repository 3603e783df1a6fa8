"""Words of a text column as numpy arrays: byte spans, per-document bounds and 64-bit hashes.

Operators that look at every word of every text read Arrow batches and work on the UTF-8 bytes
of about a megabyte of documents at a time, so a task's memory does not follow its partition. A
word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; these are ASCII, so byte runs and character runs are the same. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of rows of about ``limit`` bytes; one row at least.

    Row ``first + i`` has the bytes from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, whole[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the index of its first word (one more at the end).

    ``between`` tells of each byte value whether it stands between words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that near inputs share no bits."""
    with np.errstate(over="ignore"):
        x = values ^ (values >> np.uint64(30))
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and do not overlap.

    Prefix sums of a polynomial give every span's value in one pass; two different words agree
    with a chance of about 2**-62.
    """
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        begin, end = int(starts[at]), int(ends[stop - 1])
        up, down = _power_table("up", _BASE, end - begin), _power_table("down", _BASE_INVERSE, end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[begin:end]] * up[:end - begin], out=sums[1:])
        lo, hi = starts[at:stop] - begin, ends[at:stop] - begin
        out[at:stop] = (sums[hi] - sums[lo]) * down[lo] + (hi - lo).astype(np.uint64) * _STEP
        at = stop
    return scrambled(out)


def _power_table(kind: str, base: int, length: int) -> np.ndarray:
    if len(_powers[kind]) < length:
        factors = np.full(max(length, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind]


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; zero where a document has none."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
