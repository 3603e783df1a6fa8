"""Hard negatives against all scores of small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import LEAF_VECTORS, VectorTree, hard_negatives, packed_order

VECTORS = "vec_id long, embedding array<float>, label int, id string, group string"


def plain_negatives(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> set[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = set()
    for own, query, label in whole:
        if own not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i, other) for i, v, other in whole if i != own and len(v) == len(query))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out |= {(own, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("group", [1 << 19, 200])
def test_negatives_equal_all_scores(spark, group):
    """Few distinct values make many ties; a third of the rows are one vector."""
    rng = random.Random(11)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(4)] if i % 3 else [0.25] * 4, rng.randrange(3)) for i in range(900)]
    rows += [(900, [0.3, 0.3], 1), (901, [0.2, 0.3], 2), (902, [0.4, 0.3], 1), (903, [1e30, 1.0, 1.0, 1.0, 1.0], 1)]
    odd = [(904, None, 1), (905, [0.1, None, 0.1, 0.1], 1), (906, [float("nan"), 0.1, 0.1, 0.1], 1), (907, [float("inf"), 0.1, 0.1, 0.1], 2),
           (908, [0.3] * 4, None), (None, [0.3] * 4, 1), (5, rows[5][1], rows[5][2]), (0, rows[0][1], 7)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], VECTORS).repartition(4)
    got = hard_negatives(frame, (F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 899), group_vectors=group).collect()
    exact = [(i, np.array(v, np.float32).astype(float).tolist(), label) for i, v, label in rows]
    expected = plain_negatives(exact, {i for i, *_ in rows if i % 50 == 0 or i > 899}, 5, 10)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_a_search_skips_boxes_outside_the_window():
    """Clusters far apart: only leaves of the nearest one are compared."""
    rng = np.random.default_rng(2)
    vectors = np.floor(np.concatenate([rng.normal(centre, 1, (LEAF_VECTORS, 3)) for centre in (-500, 0, 100, 900)]))
    order = packed_order(vectors)
    tree = VectorTree(order, np.zeros(len(order), int), vectors[order])
    looked_at = []
    tree.ids = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: (looked_at.append(at), np.asarray(self)[at])[1]})(order.shape, order.dtype, order.copy())
    found = tree.best(-1, 0, np.array([1.0, 1.0, 1.0]), True, np.array([[-np.inf, np.inf]]), 5)
    scores = vectors @ np.ones(3)
    assert found[0][0].tolist() == sorted(range(len(vectors)), key=lambda i: (-scores[i], i))[:5]
    assert len({(at.start, at.stop) for at in looked_at if isinstance(at, slice)}) == 1


def test_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
