"""Near copies by SimHash: fingerprints of word shingles that differ in a few bits are linked.

Two fingerprints at most ``radius`` bits apart have a common one within half the radius of both.
So every distinct fingerprint sends out all its variants within half the radius, and those that
meet in a variant are linked. A variant can hold no more fingerprints than there are variants
around it (65 for a radius of 2), however many documents are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.components import components
from tidewater.llm.word_arrays import LOWER
from tidewater.llm.work_tables import stored

SHINGLE_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes have it.

    Words are lower-cased in A-Z and joined by spaces; a text with fewer words than a shingle is one
    shingle, a text without words has fingerprint zero. Repeated shingles count each time.
    """
    words = (text or "").encode().translate(LOWER.tobytes()).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate([len(w) + 1 for w in words])]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts, ends[min(len(words), shingle_words) - 1:], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle_words: int = 3) -> DataFrame:
    """The ``keep`` columns and each text's ``fingerprint`` as a long with the same 64 bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(batch.num_columns - 1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], [*keep, "fingerprint"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(hashed, f"{kept}, fingerprint long")


def flips(bits: int) -> list[int]:
    """All patterns of at most ``bits`` set bits, as signed 64-bit numbers."""
    found = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links between distinct fingerprints at most ``radius`` bits apart: ``left``, ``right`` and their ``distance``.

    ``prints`` has one row per distinct ``fingerprint`` with its ``head``, an id. Those that meet
    in a variant are linked to the one with the smallest head there; as all of them lie within the
    radius of each other, no chain of near fingerprints is broken. ``radius`` must be even.
    """
    if radius % 2 or radius < 0:
        raise ValueError("radius must be an even number of bits: variants reach half of it from both sides")
    sent = prints.select("head", "fingerprint", F.explode(F.array(*map(F.lit, flips(radius // 2)))).alias("_flip"))
    sent = sent.select("head", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_flip")).alias("variant"))
    first = F.min(F.struct("head", "fingerprint")).over(Window.partitionBy("variant"))
    met = sent.withColumn("first", first).where(F.col("head") != F.col("first.head"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint")))
    return (met.select(F.col("first.head").alias("left"), F.col("head").alias("right"), distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Each row's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable over near fingerprints.

    Null texts are texts without words; they share fingerprint zero. Repeated rows stay and share a
    component. Rows with a null key take part as members and never name a component. An empty table
    gives an empty table.
    """
    prints = stored(with_fingerprints(docs, text, (key,), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("head"), F.count(F.lit(1)).alias("n")), "fingerprints")
    joined = components(near_links(distinct.where("head is not null"), radius))
    shared = stored(distinct.join(joined, F.col("head") == F.col("node"), "left")
                    .where("n > 1 or component is not null")
                    .select("fingerprint", F.coalesce("component", "head").alias("component_id")), "fingerprints")
    return (prints.join(shared, "fingerprint", "left")
            .select(key, hex_digits(F.col("fingerprint")).alias("fingerprint"),
                    F.coalesce("component_id", key).alias("component_id")))


def hex_digits(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))
