"""Hard negatives for contrastive training, searched in R-trees of vectors.

The vectors are packed sort-tile-recursively: cut into slabs along one coordinate, each slab into groups
along the next, and inside a group on along further coordinates into leaves. A node's bounding box
gives an interval for each coordinate's part of an inner product, so their sum bounds all scores below
it. A search takes the node with the highest bound first, skips nodes outside the wanted scores, and ends
once no bound reaches the last place of the results. Scores are exact, so is the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.work_tables import stored

#: A group is held by one task; with 64 components it takes 64 MB, and twice that while it is packed.
GROUP_VECTORS = 1 << 17
LEAST_GROUP = 1024
LEAF_VECTORS, FAN_OUT = 128, 8
#: Coordinates that order the leaves of a group.
LEAF_COORDINATES = 4

PACKED = "group int, place int, id long, label string, vector array<double>, asks boolean"
FOUND = "anchor_id long, window int, id long, score long"


def packed_order(vectors: np.ndarray) -> np.ndarray:
    """Row numbers such that runs of ``LEAF_VECTORS`` rows lie near each other."""
    spread = np.argsort(-vectors.var(axis=0), kind="stable")[:LEAF_COORDINATES] if len(vectors) else []

    def tile(rows: np.ndarray, axes: list[int]) -> np.ndarray:
        leaves = -(-len(rows) // LEAF_VECTORS)
        if leaves < 2 or not axes:
            return rows
        slabs = int(np.ceil(leaves ** (1 / len(axes)) - 1e-9))
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        size = LEAF_VECTORS * -(-leaves // slabs)
        return np.concatenate([tile(rows[i:i + size], axes[1:]) for i in range(0, len(rows), size)])

    return tile(np.arange(len(vectors)), list(spread))


class VectorTree:
    """Packed vectors of one length under levels of bounding boxes; level 0 has the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        at = np.arange(0, len(vectors), LEAF_VECTORS)
        self.levels = [(np.minimum.reduceat(vectors, at), np.maximum.reduceat(vectors, at))]
        while len(self.levels[-1][0]) > FAN_OUT:
            low, high = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def _bounds(self, query: np.ndarray, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product below each node."""
        low, high = (box[nodes] for box in self.levels[level])
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return low @ up + high @ down, high @ up + low @ down

    def best(self, own: int, label: int, query: np.ndarray, same: bool, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the ``k`` best (ids, scores), ties by id, among the others of the same or of other labels."""
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        wanted = windows.copy()  # the lower ends rise to each result's last place
        queue: list[tuple[float, int, int, float]] = []

        def push(level: int, nodes: slice) -> None:
            lowest, highest = self._bounds(query, level, nodes)
            for i, (a, b) in enumerate(zip(lowest.tolist(), highest.tolist(), strict=True), nodes.start):
                heapq.heappush(queue, (-b, level, i, a))

        push(len(self.levels) - 1, slice(0, len(self.levels[-1][0])))
        while queue:
            highest, level, node, lowest = heapq.heappop(queue)
            if -highest < wanted[:, 0].min():
                break
            open_windows = np.flatnonzero((-highest >= wanted[:, 0]) & (lowest <= wanted[:, 1]))
            if not len(open_windows):
                continue
            if level:
                push(level - 1, slice(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0]))))
                continue
            leaf = slice(node * LEAF_VECTORS, (node + 1) * LEAF_VECTORS)
            allowed = ((self.labels[leaf] == label) == same) & (self.ids[leaf] != own)
            ids, scores = self.ids[leaf][allowed], self.vectors[leaf][allowed] @ query
            for w in open_windows:
                inside = (scores >= wanted[w, 0]) & (scores <= wanted[w, 1])
                if inside.any():
                    more, value = np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside])
                    order = np.lexsort((more, -value))[:k]
                    found[w] = more[order], value[order]
                    if len(order) == k:
                        wanted[w, 0] = value[order[-1]]
        return found


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a partition's groups and the places of their vectors; each group has vectors of one length."""
    held = list(batches)
    if not held:
        return
    group, ids, labels, vectors, asks = pa.Table.from_batches(held).combine_chunks().columns
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    place = np.zeros(len(sizes), np.int32)
    for n in np.unique(sizes):
        own = np.flatnonzero(sizes == n)
        place[own[packed_order(_matrix(vectors.take(pa.array(own)), n))]] = np.arange(len(own))
    yield from pa.table([group, pa.array(place), ids, labels, vectors, asks],
                        ["group", "place", "id", "label", "vector", "asks"]).to_batches(10_000)


def _search(batches: Iterator[pa.RecordBatch], k: int, same: bool) -> Iterator[pa.RecordBatch]:
    """Answer a group's requests, which follow its vectors; sorted by group, vectors first, length and place."""
    group, held, trees, names = None, [], {}, {}
    for batch in batches:
        groups, is_request = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(is_request.astype(np.int8)) != 0)) + 1
        out: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for begin, end in zip([0, *cuts], [*cuts, len(groups)], strict=True):
            if begin == end:
                continue
            if groups[begin] != group:
                group, held, trees = groups[begin], [], {}
            part = batch.slice(begin, end - begin)
            if not is_request[begin]:
                held.append(part)
                continue
            if held:
                trees, names = _trees(held)
                held = []
            out.extend(_answers(part, trees, names, k, same))
        found = [(a, w, i, s) for a, w, ids, scores in out for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                         ["anchor_id", "window", "id", "score"])


def _trees(held: list[pa.RecordBatch]) -> tuple[dict[int, VectorTree], dict[str, int]]:
    rows = pa.Table.from_batches(held).combine_chunks()
    labels = rows.column("label").combine_chunks().dictionary_encode()
    codes, ids = labels.indices.to_numpy(), rows.column("id").to_numpy()
    vectors = rows.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    trees = {int(n): VectorTree(ids[sizes == n], codes[sizes == n], _matrix(vectors.filter(pa.array(sizes == n)), n))
             for n in np.unique(sizes)}
    return trees, {name: code for code, name in enumerate(labels.dictionary.to_pylist())}


def _answers(requests: pa.RecordBatch, trees: dict[int, VectorTree], names: dict[str, int], k: int, same: bool) -> Iterator[tuple]:
    ids, labels, vectors, windows = (requests.column(c) for c in ("id", "label", "vector", "windows"))
    for i in range(len(requests)):
        query = vectors[i].values.to_numpy(zero_copy_only=False)
        if tree := trees.get(len(query)):
            limits = windows[i].values.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
            own = ids[i].as_py()
            for w, (found, scores) in enumerate(tree.best(own, names.get(labels[i].as_py(), -1), query, same, limits, k)):
                yield own, w, found, np.clip(scores, -2.0**63, 2.0**63 - 1024).astype(np.int64)


def _searched(packed: DataFrame, groups: int, chosen: Callable[[Column], Column], requests: DataFrame, k: int, same: bool) -> DataFrame:
    """Send every request to the chosen groups; each returns its ``k`` best for every window."""
    held = packed.where(chosen(F.col("group"))).select(
        "group", F.lit(False).alias("request"), "place", "id", "label", "vector", F.lit(None).cast("array<array<double>>").alias("windows"))
    numbers = F.filter(F.sequence(F.lit(0), F.lit(groups - 1)), chosen)
    sent = requests.select(F.explode(numbers).alias("group"), F.lit(True).alias("request"), F.lit(0).alias("place"),
                           "id", "label", "vector", "windows")
    rows = held.union(sent).repartition(groups, "group").sortWithinPartitions("group", "request", "place")
    return rows.drop("place").mapInArrow(partial(_search, k=k, same=same), FOUND)


def _best(packed: DataFrame, groups: int, requests: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best of each request's windows over all groups: ``anchor_id``, ``window``, ``rank``, ``id`` and ``score``.

    About the square root of the groups go first; the others then only return what can still come
    before the last place there, instead of ``k`` rows each.
    """
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    ranked = lambda found: found.withColumn("rank", place).where(F.col("rank") <= k)
    step = max(1, round(groups**0.5))
    found = stored(ranked(_searched(packed, groups, lambda g: g % step == 0, requests, k, same)), "negatives")
    reached = found.where(F.col("rank") == k).groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("reached"))
    raised = F.transform("windows", lambda w, i: F.array(F.greatest(w[0], F.try_element_at("reached", i)), w[1]))
    requests = (requests.join(reached, requests["id"] == reached["anchor_id"], "left")
                .select("id", "label", "vector", raised.alias("windows")))
    return ranked(found.drop("rank").union(_searched(packed, groups, lambda g: g % step != 0, requests, k, same)))


def packed_groups(rows: DataFrame, group_vectors: int = GROUP_VECTORS) -> DataFrame:
    """Vectors (``id``, ``label``, ``vector``, ``asks``) in groups of near ones, placed in the order of their leaves.

    There are as many groups as keep the requests sent to all of them no more than the vectors
    themselves, and at least so many that a group fits one task. Equal vectors may be in several groups.
    """
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    groups = 1 + max(n // group_vectors, min(n // max(1, asking), n // LEAST_GROUP))
    slabs = round(groups**0.5)
    first, second = (F.coalesce(F.get("vector", i), F.lit(0.0)) for i in (0, 1))
    cuts = rows.agg(F.percentile_approx(first, [i / slabs for i in range(1, slabs)] or [0.5], 10_000)).first()[0] or []
    slab = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < first)) if cuts else F.lit(0)
    near = rows.repartitionByRange(groups, F.size("vector"), slab, second, F.col("id"))
    near = near.select(F.spark_partition_id().alias("group"), "id", "label", "vector", "asks")
    return stored(near.mapInArrow(_pack, PACKED), "packed-vectors")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: float = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   group_vectors: int = GROUP_VECTORS) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its nearest rows of the same label.

    Components become ``floor(scale * x)`` in double precision, and a row's score is its inner product
    with the anchor. ``anchors`` tells which rows are anchors. An anchor's positives are its ``positives``
    best other rows of the same label. For each, the result has the ``negatives`` best rows of other labels
    that score from ``least`` to ``most`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller key.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part. Vectors of
    different lengths do not meet. Of rows with the same key, the one with the lowest label, then the
    lowest vector, counts. Fewer candidates give fewer rows. Scores are exact up to 2**53 and rounded beyond.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("double"))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("label", "vector"))
    rows = stored(rows.withColumn("copy", copy).where("copy = 1").select("id", F.col("label").cast("string"), "vector", "asks"), "vectors")
    packed = packed_groups(rows, group_vectors)
    groups = 1 + (packed.agg(F.max("group")).first()[0] or 0)
    asking = rows.where("asks").select("id", "label", "vector")
    every = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_best(packed, groups, asking.withColumn("windows", every), positives, same=True), "positives").select(
        F.col("anchor_id").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    window = F.struct("place", F.ceil(share(least)).cast("double").alias("low"), F.floor(share(most)).cast("double").alias("high"))
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    windows = asking.join(windows, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.transform("windows", lambda w: F.array(w["low"], w["high"])).alias("windows"))
    found = _best(packed, groups, windows, negatives, same=False)
    return found.join(near, (F.col("anchor_id") == F.col("anchor")) & (F.col("window") == F.col("place") - 1)).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
