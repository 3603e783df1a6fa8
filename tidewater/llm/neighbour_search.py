"""Approximate nearest neighbours with learned partitions.

On a bounded sample, a graph links each vector to its nearest ones, and the graph is cut into parts of
equal size that keep neighbours together. A small network learns to tell a vector's part. It assigns
every vector of the table to its most probable part and sends a query to as many parts as the
sample needed for the wanted recall; the vectors there are ranked by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.work_tables import stored

SAMPLE_ROWS = 8192
PARTS = 16
GRAPH_NEIGHBOURS = 20
WANTED_RECALL = 0.96
#: Parts are searched in tiles of at most about this many vectors and queries.
TILE_VECTORS, TILE_QUERIES = 8192, 2048


@dataclass
class PartRouter:
    """A network with one hidden layer; ``probes`` is the number of parts that a query visits."""

    inner: np.ndarray
    outer: np.ndarray
    probes: int = 1

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(_with_one(vectors) @ self.inner, 0)
        return np.argsort(-(_with_one(hidden) @ self.outer), axis=1, kind="stable")


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each vector's ``k`` largest inner products with others."""
    found = []
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of at most 5 % over equal size, each vector with most of its neighbours."""
    part = np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):  # start from halves along directions of large spread
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            upper = own[np.argsort(centred @ axis, kind="stable")[len(own) // 2:]]
            part[upper] = p + (1 << level)
    most = int(np.ceil(1.05 * len(vectors) / parts))
    for _ in range(rounds):
        votes = part_votes(neighbours, part, parts)
        order = np.argsort(-votes.max(axis=1), kind="stable")
        wishes = np.argsort(-votes, axis=1, kind="stable")
        free = np.full(parts, most)
        for i in order:
            p = next(p for p in wishes[i] if free[p])
            part[i] = p
            free[p] -= 1
    return part


def part_votes(neighbours: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    votes = np.zeros((len(neighbours), parts), np.float32)
    for column in neighbours.T:
        votes[np.arange(len(votes)), part[column]] += 1
    return votes + np.eye(parts, dtype=np.float32)[part] * 0.5


def train_router(vectors: np.ndarray, k: int, parts: int = PARTS, hidden: int = 128, rounds: int = 150, seed: int = 5) -> PartRouter:
    """Fit the router on a sample: it learns how a vector's neighbours spread over the parts."""
    rng = np.random.default_rng(seed)
    if len(vectors) < 8 * parts:  # too few to cut: one part holds all
        return PartRouter(np.zeros((vectors.shape[1] + 1, 1), np.float32), np.zeros((2, 1), np.float32))
    scale = float(np.sqrt((vectors**2).sum(axis=1).mean())) or 1.0
    neighbours = nearest_in_sample(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
    part = balanced_parts(neighbours, vectors, parts)
    wanted = part_votes(neighbours, part, parts)
    wanted /= wanted.sum(axis=1, keepdims=True)
    weights = [rng.normal(0, 1 / scale, (vectors.shape[1] + 1, hidden)).astype(np.float32) * 0.5,
               np.zeros((hidden + 1, parts), np.float32)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    inputs = _with_one(vectors)
    for step in range(1, rounds + 1):
        raw = inputs @ weights[0]
        inner = _with_one(np.maximum(raw, 0))
        scores = inner @ weights[1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - wanted) / len(vectors)
        slopes = [inputs.T @ ((error @ weights[1][:-1].T) * (raw > 0)), inner.T @ error]
        for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    router = PartRouter(*weights)
    ranked = router.ranked_parts(vectors)
    near = nearest_in_sample(vectors, min(k, len(vectors) - 1))
    place = np.argsort(ranked, axis=1)  # when a vector visits each part
    needed = np.take_along_axis(place, ranked[:, 0][near], axis=1)
    reached = [(needed < n).mean() for n in range(1, parts + 1)]
    router.probes = 1 + int(np.argmax(np.array(reached) >= min(WANTED_RECALL, reached[-1])))
    return router


def usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components and is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int = -1) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size if size else 1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products found for each row where ``queries`` holds: ``query_id``, ``rank``, the key and ``score``.

    Scores are exact, in double precision; ties go to the smaller key and a row is no neighbour of its
    own key. Null, zero and non-finite vectors and those not of the sample's commonest length take no
    part, nor do null keys. Equal vectors beyond the ``k + 1`` smallest keys cannot be among the
    nearest and are not compared; each is still a query. Fewer candidates give fewer rows. Repeated
    rows count once. A key with different vectors is one query and one neighbour: its score with
    another key is the largest over the vectors of both.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = stored(rows.groupBy("id", "vector").agg(F.max("asks").alias("asks")), "vectors")
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column("vector")
    lengths = pc.list_value_length(sample).to_numpy()
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    router = train_router(_matrix(sample.filter(pa.array(lengths == size)), size).astype(np.float32), k)
    model = vectors.sparkSession.sparkContext.broadcast(router)

    def route(batches):
        for batch in batches:
            parts = model.value.ranked_parts(_matrix(batch.column(1)).astype(np.float32))[:, :model.value.probes]
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, parts.size + 1, parts.shape[1]), pa.int32()), pa.array(parts.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], ["id", "vector", "asks", "parts"])

    element = rows.schema["vector"].dataType.simpleString()
    routed = stored(rows.where(F.size("vector") == size).mapInArrow(route, f"id long, vector {element}, asks boolean, parts array<int>"), "vectors")
    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    held = routed.select("id", "vector", F.col("parts")[0].alias("part")).withColumn("_same", same).where(F.col("_same") <= k + 1).drop("_same")
    counts = routed.groupBy(F.col("parts")[0].alias("part")).agg(F.count(F.lit(1)).alias("n"))
    asked = routed.where("asks").count()
    tiles = counts.select("part", (1 + F.floor(F.col("n") / TILE_VECTORS)).cast("int").alias("tiles"))
    blocks = 1 + asked // TILE_QUERIES
    held = (held.join(F.broadcast(tiles), "part").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
            .select("id", "vector", "part", "tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    sent = (routed.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.explode("parts").alias("part"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
            .join(F.broadcast(tiles), "part").select("query_id", "query", "part", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "block"))

    def rank(asking: pa.Table, held_here: pa.Table) -> pa.Table:
        ids = held_here.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and asking.num_rows:
            own, asks = asking.column("query_id").to_numpy(), _matrix(asking.column("query")).astype(np.float64)
            found = _tile_best(own, asks, ids[order], _matrix(held_here.column("vector"))[order].astype(np.float64), k)
        return pa.table({"query_id": found[0], "id": found[1], "score": found[2]})

    tile = ["part", "tile", "block"]
    best = sent.groupBy(*tile).cogroup(held.groupBy(*tile)).applyInArrow(rank, "query_id long, id long, score double")
    best = best.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def _tile_best(own: np.ndarray, asks: np.ndarray, ids: np.ndarray, held: np.ndarray, k: int) -> list[np.ndarray]:
    """Each query's ``k`` best keys in one tile, whose sorted ``ids`` may repeat. Candidates come from one matrix product; their scores are then summed alike for all."""
    out = []
    keys, first, key_of = np.unique(ids, return_index=True, return_inverse=True)
    for at in range(0, len(own), 256):
        rough = asks[at:at + 256] @ held.T
        rough[own[at:at + 256, None] == ids] = -np.inf
        by_key = rough if len(keys) == len(ids) else np.maximum.reduceat(rough, first, axis=1)
        least = np.partition(by_key, max(0, len(keys) - k), axis=1)[:, max(0, len(keys) - k)]
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0.0)))
        query, other = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
        score = np.einsum("ij,ij->i", asks[at + query], held[other])
        order = np.lexsort((ids[other], -score, query))
        if len(keys) < len(ids):  # of a key's vectors, the best one
            order = order[np.sort(np.unique((query * len(keys) + key_of[other])[order], return_index=True)[1])]
        query, other, score = query[order], other[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < k
        out.append((own[at + query[keep]], ids[other[keep]], score[keep]))
    return [np.concatenate(x) for x in zip(*out, strict=True)]
