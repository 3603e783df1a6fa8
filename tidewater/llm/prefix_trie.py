"""Shared beginnings of conversations: a trie over their turns, with what each prefix could save.

Conversations are cut into shards of consecutive ids. A shard keeps a vertical index: for every position
and turn, the bitset of its conversations that have this turn there. A depth-first walk starts with all
of them; the bitset of a node and a posting intersect to the bitset of a child, whose set bits count its
members and list those that end there. Nodes of different shards are the same if their turns are; they
are then added up, and each one's contribution to the nodes above it is counted in one shard only.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.source_mix import word_count
from tidewater.llm.work_tables import stored

SHARD_CONVERSATIONS = 4096

NODES = ("shard long, number int, parent int, node binary, depth long, first_id long, members long, ended long,"
         " words long, end_ids string")
SUMS = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_tokens long")


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """All prefixes of a shard's conversations, each before those that continue it.

    ``ids`` ascend; ``turns[i]`` has the code and the words of each turn of conversation ``i``. Yields the
    columns of a node but the shard.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    lengths: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        lengths[len(own)] |= 1 << i
        for depth, (code, _) in enumerate(own):
            postings[depth, code] |= 1 << i
    waiting = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    number = 0
    while waiting:
        members, depth, node, parent, words = waiting.pop()
        ended = members & lengths.get(depth, 0)
        yield (number, parent, node, depth, ids[_lowest(members)], members.bit_count(), ended.bit_count(), words,
               ",".join(str(ids[i]) for i in _set_bits(ended)) if ended else None)
        going = members ^ ended
        while going:
            code, own_words = turns[_lowest(going)][depth]
            child = going & postings[depth, code]
            going ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(node + code, digest_size=16).digest(), number, own_words))
        number += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _tries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's turns, sorted by conversation, into shards of ``most`` conversations and return their nodes."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    columns = [f.split()[0] for f in NODES.split(",")][1:]

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 5, pa.string()]
        found = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([ids[0]] * len(rows), pa.int64()), *found], ["shard", *columns])

    for batch in batches:
        conversation, has_turn, low, high, words = batch.columns
        codes = np.stack([low.to_numpy(zero_copy_only=False), high.to_numpy(zero_copy_only=False)], axis=1).tobytes()
        for row, (own, real, n) in enumerate(zip(conversation.to_pylist(), has_turn.to_pylist(), words.to_pylist(), strict=True)):
            if not ids or ids[-1] != own:
                if len(ids) == most:
                    yield from nodes()
                    ids.clear()
                    turns.clear()
                ids.append(own)
                turns.append([])
            if real:
                turns[-1].append((codes[16 * row:16 * row + 16], n))
    if ids:
        yield from nodes()


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Children, leaves and savings below each node of a shard; only nodes that the shard counts add to them."""
    shard = shard.sort_by("number")
    column = lambda name: shard.column(name).to_numpy()
    parent, n_convs, ended, conv_id, counts = (column(c) for c in ("parent", "n_convs", "n_ended", "conv_id", "counts"))
    saved = np.where(counts, (n_convs - 1) * column("words"), 0).tolist()
    leaves = (counts & (n_convs == ended)).astype(np.int64).tolist()
    below = parent >= 0
    children = np.bincount(parent[below & counts], minlength=len(parent))
    above = parent.tolist()
    for node in range(len(above) - 1, 0, -1):  # those that continue a node come after it
        saved[above[node]] += saved[node]
        leaves[above[node]] += leaves[node]
    return pa.table({
        "node": shard.column("node"), "depth": shard.column("depth"), "conv_id": conv_id,
        "parent_conv_id": pa.array(conv_id[parent], mask=~below), "n_convs": n_convs,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its end lists, sorted by node and shard; holds one list at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for own, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        yield _digest_batch(done)
    if node is not None:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["node", "ends_sha256"])


def conversation_prefixes(turns: DataFrame, key: str = "conv_id", place: str = "place",
                          shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``place``, ``role``, ``text``).

    A node is a sequence of first turns; the root has none. Returns one row per node: ``conv_id`` (the
    smallest member, which with ``depth`` names the node), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (nodes without children
    at or below it), ``saved_tokens`` (words that need not be read again if each prefix at or below it is
    read once: its last text's words for every member but one) and ``ends_sha256``, the SHA-256 digest of
    the ascending, comma-joined ids of the members that end there.

    Turns are ordered by ``place``; rows equal in it by their content. A null role or text is empty. A row
    with a null ``place`` only names a conversation, which may have no turns at all and then ends at
    the root. Repeated rows are repeated turns; rows with a null id are left out; an empty table has no
    nodes. A conversation's turns must fit one task as codes of about 100 bytes each.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    coded = stored(turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(place).alias("place"), F.xxhash64(role, text).alias("low"),
        F.xxhash64(F.lit("turn"), role, text).alias("high"), word_count(text).alias("words")), "turns")
    ordered = coded.repartitionByRange("id").sortWithinPartitions("id", "place", "low", "high")
    ordered = ordered.select("id", F.col("place").isNotNull(), "low", "high", "words")
    nodes = stored(ordered.mapInArrow(partial(_tries, most=shard_conversations), NODES), "prefixes")
    whole = nodes.groupBy("node").agg(F.min("first_id").alias("conv_id"), F.sum("members").alias("n_convs"),
                                      F.sum("ended").alias("n_ended"), F.min("shard").alias("counted_in"))
    placed = nodes.drop("end_ids").join(whole, "node").withColumn("counts", F.col("shard") == F.col("counted_in"))
    sums = placed.groupBy("shard").applyInArrow(_subtree_sums, SUMS)
    same = ["node", "depth", "conv_id", "parent_conv_id", "n_convs"]
    sums = sums.groupBy(*same).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = nodes.where("end_ids is not null").repartition("node").sortWithinPartitions("node", "shard")
    digests = ends.select("node", "end_ids").mapInArrow(_end_digests, "node binary, ends_sha256 string")
    return sums.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
