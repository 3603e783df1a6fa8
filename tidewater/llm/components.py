"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work_tables import stored


def components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``component``.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until every component is one star around its smallest node; the number of rounds
    grows with the logarithm of the longest path. A node's smallest neighbour is found by a
    pre-aggregated minimum and joined back, so a node with very many links is never one task's
    group. Each round's links are written to the shared folder. Links with a null end and links
    of a node to itself are ignored; repeated links count once; no links give an empty table.
    """
    a, b = F.col(left), F.col(right)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(),
                   "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        if not now[0]:
            break
        both = links.union(links.select("near", "node"))
        links = stored(_hang(both, larger=True), "links")
        links = stored(_hang(links, larger=False), "links")
    roots = links.select("near").distinct().select(F.col("near").alias("node"), F.col("near").alias("component"))
    return links.select("node", F.col("near").alias("component")).union(roots)


def _summary(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("node", "near")), F.lit(0))).first()
    return row[0], row[1]


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours (the larger ones, or all of them and itself) on its smallest neighbour."""
    lowest = stored(links.groupBy("node").agg(F.min("near").alias("low")), "links")
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    joined = links.join(lowest, "node")
    if larger:
        hung = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("low").alias("near"))
    else:
        hung = (joined.select(F.col("near").alias("node"), F.col("low").alias("near"))
                .union(lowest.select("node", F.col("low").alias("near"))))
    return hung.where("node != near").distinct()
