"""2-D binned kernel density, threshold raster, iso-density segments and rings.

The density follows the binned approximation of Wand (1994): each point's unit mass is split
linearly over the four surrounding grid nodes, then the node masses are convolved with a
truncated Gaussian kernel, one axis at a time. Both steps are ``explode`` plus ``groupBy().sum()``,
so the work after binning depends on the number of occupied nodes, not on the number of points.
Grid bounds come from the points themselves, as scalar subqueries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kernel reach in bandwidths.
KERNEL_REACH = 3.4
# Bounds pad in bandwidths beyond the extreme points.
BOUNDS_PAD = 1.5


def filter_bbox(df: DataFrame, x: str = "lon", y: str = "lat", xlim=(-12.0, 7.0), ylim=(35.0, 44.0)) -> DataFrame:
    """Points strictly inside the box; a missing coordinate fails the test."""
    return df.where((F.col(x) > xlim[0]) & (F.col(x) < xlim[1]) & (F.col(y) > ylim[0]) & (F.col(y) < ylim[1]))


def grid_params(points: DataFrame, x: str, y: str, hx: float, hy: float, m: int) -> Column:
    """One struct of constants: per-axis origin ``a``, spacing ``d``, kernel reach ``L`` and kernel
    sum ``s``, and the point count ``n``.

    The bounds come from one aggregation over the points (a single row reaches the driver), so the
    binning and convolution stages see plain literals and stay inside whole-stage code generation.
    The kernel of an axis is ``exp(-(l*d/h)^2/2) / (s*d)`` for ``l = -L..L``, so it sums to 1/d.
    """
    if m < 2 or hx <= 0 or hy <= 0:
        raise ValueError("grid needs at least 2 nodes per axis and positive bandwidths")
    b = points.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
                   F.count(F.lit(1)).alias("n")).first()
    fields = {"ax": None, "dx": None, "lx": None, "sx": None, "ay": None, "dy": None, "ly": None, "sy": None}
    if b["n"]:
        for axis, lo, hi, h in (("x", b["x0"], b["x1"], hx), ("y", b["y0"], b["y1"], hy)):
            a = lo - BOUNDS_PAD * h
            d = (hi + BOUNDS_PAD * h - a) / (m - 1)
            reach = min(math.floor(KERNEL_REACH * h / d), m - 1)
            total = sum(math.exp(-0.5 * (l * d / h) ** 2) for l in range(-reach, reach + 1))
            fields.update({f"a{axis}": a, f"d{axis}": d, f"l{axis}": reach, f"s{axis}": total})
    types = {"lx": "int", "ly": "int"}
    cols = [F.lit(v).cast(types.get(k, "double")).alias(k) for k, v in fields.items()]
    return F.struct(*cols, F.lit(int(b["n"])).cast("bigint").alias("n"))


def _axis_split(u: Column) -> tuple[Column, Column]:
    i = F.floor(u).cast("int")
    return i, u - i


def bin_points_2d(points: DataFrame, x: str, y: str, params: Column) -> DataFrame:
    """``(ix, iy, weight)``: linear binning of unit masses onto the grid; weights sum to the count."""
    ux = (F.col(x) - params.getField("ax")) / params.getField("dx")
    uy = (F.col(y) - params.getField("ay")) / params.getField("dy")
    ix, fx = _axis_split(ux)
    iy, fy = _axis_split(uy)
    corners = F.array(
        F.struct(ix.alias("ix"), iy.alias("iy"), ((1 - fx) * (1 - fy)).alias("w")),
        F.struct((ix + 1).alias("ix"), iy.alias("iy"), (fx * (1 - fy)).alias("w")),
        F.struct(ix.alias("ix"), (iy + 1).alias("iy"), ((1 - fx) * fy).alias("w")),
        F.struct((ix + 1).alias("ix"), (iy + 1).alias("iy"), (fx * fy).alias("w")),
    )
    spread = points.select(F.inline(corners)).where(F.col("w") > 0)
    return spread.groupBy("ix", "iy").agg(F.sum("w").alias("weight"))


def _kernel_pass(cells: DataFrame, axis: str, reach: Column, d: Column, norm: Column, h: float, m: int,
                 value: str) -> DataFrame:
    """Convolve ``value`` along one axis with the normalised, truncated Gaussian kernel."""
    other = "iy" if axis == "ix" else "ix"
    spread = cells.select(axis, other, value, F.explode(F.sequence(-reach, reach)).alias("l"))
    kernel = F.exp(-0.5 * F.pow(F.col("l") * d / F.lit(h), 2)) / (norm * d)
    moved = spread.select((F.col(axis) + F.col("l")).alias(axis), other, (F.col(value) * kernel).alias(value))
    moved = moved.where((F.col(axis) >= 0) & (F.col(axis) < m))
    return moved.groupBy(axis, other).agg(F.sum(value).alias(value))


def density_2d(points: DataFrame, x: str = "lon", y: str = "lat", hx: float = 0.001, hy: float = 0.001,
               m: int = 100) -> DataFrame:
    """``(ix, iy, x, y, density)`` for every node with positive density.

    Density is the binned masses convolved with the lon kernel along ``ix`` and the lat kernel
    along ``iy``, divided by the point count, so it integrates to 1 over the grid.
    """
    return density_grid(points, x, y, hx, hy, m)[0]


def density_grid(points: DataFrame, x: str = "lon", y: str = "lat", hx: float = 0.001, hy: float = 0.001,
                 m: int = 100) -> tuple[DataFrame, Column]:
    """The density table of :func:`density_2d` together with its grid parameters scalar."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    p = grid_params(pts, x, y, hx, hy, m)
    binned = bin_points_2d(pts, x, y, p)
    conv = _kernel_pass(binned, "ix", p.getField("lx"), p.getField("dx"), p.getField("sx"), hx, m, "weight")
    conv = _kernel_pass(conv, "iy", p.getField("ly"), p.getField("dy"), p.getField("sy"), hy, m, "weight")
    out = conv.select(
        F.col("ix").cast("int"), F.col("iy").cast("int"),
        (p.getField("ax") + F.col("ix") * p.getField("dx")).alias("x"),
        (p.getField("ay") + F.col("iy") * p.getField("dy")).alias("y"),
        (F.col("weight") / p.getField("n")).alias("density"))
    return out.where(F.col("density") > 0), p


def grid_nodes(points: DataFrame, x: str = "lon", y: str = "lat", h: float = 0.001, m: int = 100) -> DataFrame:
    """``(ix, iy, x, y, weight)``: the binned masses with node coordinates."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    p = grid_params(pts, x, y, h, h, m)
    binned = bin_points_2d(pts, x, y, p)
    return binned.select(F.col("ix").cast("int"), F.col("iy").cast("int"),
                         (p.getField("ax") + F.col("ix") * p.getField("dx")).alias("x"),
                         (p.getField("ay") + F.col("iy") * p.getField("dy")).alias("y"), "weight")


def density_raster(density: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Keep nodes at or above ``threshold``; ``scaled`` maps their range linearly to 0..1 (0 if flat)."""
    kept = density.where(F.col("density") >= threshold).checkpoint()
    b = kept.select(F.struct(F.min("density").alias("lo"), F.max("density").alias("hi")).alias("b")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    scaled = F.when(hi > lo, (F.col("density") - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return kept.withColumn("scaled", scaled)


# ------------------------------------------------------------------------------- contours

def contour_levels(density: DataFrame, n: int = 10) -> Column:
    """Round levels strictly between 0 and the maximum density, as a struct scalar
    ``(step, count)``: the levels are ``step * k`` for ``k = 1..count`` (no levels when count is 0).

    The step is a multiple of 1, 2 or 5 times a power of ten near ``max / n``.
    """
    mx = F.max("density")
    raw = mx / F.lit(n)
    mag = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    r = raw / mag
    step = F.when(r < 1.5, mag).when(r < 3.5, mag * 2).when(r < 7.5, mag * 5).otherwise(mag * 10)
    stepped = density.agg(step.alias("step"), mx.alias("mx"))
    count = F.coalesce(F.ceil(F.col("mx") / F.col("step")).cast("int") - 1, F.lit(0))
    return stepped.select(F.struct("step", count.alias("count")).alias("levels")).scalar()


def contour_segments(density: DataFrame, levels: Column, grid: Column) -> DataFrame:
    """Marching-squares segments per level over the node grid; absent nodes count as 0.

    Every present node is exploded to the four cells it is a corner of, cells gather their four
    corners with one ``groupBy``, and each (cell, level) crossing yields one or two segments by
    the standard case table (saddles resolved by the mean of the corners). Endpoints are
    interpolated linearly along cell edges and keyed by grid edge, so rings chain on integers.
    ``grid`` is the parameter scalar of :func:`density_grid`.
    Output: ``level, level_rank, cx, cy, x1, y1, x2, y2, e1, e2``; edges are coded ``'h:i:j'``
    (node (i, j) to (i+1, j)) or ``'v:i:j'`` (node (i, j) to (i, j+1)).
    """
    corner_of = F.array(
        F.struct(F.col("ix").alias("cx"), F.col("iy").alias("cy"), F.lit(0).alias("k")),
        F.struct((F.col("ix") - 1).alias("cx"), F.col("iy").alias("cy"), F.lit(1).alias("k")),
        F.struct((F.col("ix") - 1).alias("cx"), (F.col("iy") - 1).alias("cy"), F.lit(2).alias("k")),
        F.struct(F.col("ix").alias("cx"), (F.col("iy") - 1).alias("cy"), F.lit(3).alias("k")),
    )
    spread = density.select(F.inline(corner_of), "density")
    cells = spread.groupBy("cx", "cy").agg(
        *[F.coalesce(F.max(F.when(F.col("k") == k, F.col("density"))), F.lit(0.0)).alias(f"v{k}") for k in range(4)])
    ks = F.when(levels.getField("count") >= 1, F.sequence(F.lit(1), levels.getField("count")))
    lv = cells.select("*", F.posexplode(ks).alias("rank0", "k"))
    lv = lv.withColumn("level", F.col("k") * levels.getField("step")).drop("k")
    v = [F.col(f"v{k}") for k in range(4)]
    lvl = F.col("level")
    above = [(c >= lvl).cast("int") for c in v]
    case = above[0] + above[1] * 2 + above[2] * 4 + above[3] * 8
    lv = lv.withColumn("case", case).where((F.col("case") > 0) & (F.col("case") < 15))
    lv = lv.withColumn("centre_above", ((v[0] + v[1] + v[2] + v[3]) / 4 >= lvl))
    segs = None
    for code, (normal, alt) in _segment_table().items():
        val = F.array(*[F.struct(F.lit(a).alias("ea"), F.lit(b).alias("eb")) for a, b in normal])
        if alt is not None:
            alt_val = F.array(*[F.struct(F.lit(a).alias("ea"), F.lit(b).alias("eb")) for a, b in alt])
            val = F.when(F.col("centre_above"), alt_val).otherwise(val)
        segs = F.when(F.col("case") == code, val) if segs is None else segs.when(F.col("case") == code, val)
    exploded = lv.select("cx", "cy", "level", "rank0", "v0", "v1", "v2", "v3", F.inline(segs))
    vals = F.array(*v)
    # Edges of a cell: 0 bottom (c0-c1), 1 right (c1-c2), 2 top (c3-c2), 3 left (c0-c3).
    edge_a = F.array(F.lit(0), F.lit(1), F.lit(3), F.lit(0))
    edge_b = F.array(F.lit(1), F.lit(2), F.lit(2), F.lit(3))
    off_x = F.array(F.lit(0), F.lit(1), F.lit(1), F.lit(0))
    off_y = F.array(F.lit(0), F.lit(0), F.lit(1), F.lit(1))

    def edge_point(e: Column):
        ca, cb = F.element_at(edge_a, e + 1), F.element_at(edge_b, e + 1)
        va, vb = F.element_at(vals, ca + 1), F.element_at(vals, cb + 1)
        t = (lvl - va) / (vb - va)
        ax, ay = F.col("cx") + F.element_at(off_x, ca + 1), F.col("cy") + F.element_at(off_y, ca + 1)
        bx, by = F.col("cx") + F.element_at(off_x, cb + 1), F.col("cy") + F.element_at(off_y, cb + 1)
        gx, gy = ax + t * (bx - ax), ay + t * (by - ay)
        horizontal = (e == 0) | (e == 2)
        key = F.when(horizontal, F.concat_ws(":", F.lit("h"), F.least(ax, bx), ay)).otherwise(
            F.concat_ws(":", F.lit("v"), ax, F.least(ay, by)))
        return (grid.getField("ax") + gx * grid.getField("dx"), grid.getField("ay") + gy * grid.getField("dy"), key)

    x1, y1, k1 = edge_point(F.col("ea"))
    x2, y2, k2 = edge_point(F.col("eb"))
    return exploded.select("level", (F.col("rank0") + 1).cast("int").alias("level_rank"),
                           F.col("cx").cast("int"), F.col("cy").cast("int"),
                           x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
                           k1.alias("e1"), k2.alias("e2"))


def _segment_table() -> dict[int, tuple[list[tuple[int, int]], list[tuple[int, int]] | None]]:
    """Marching-squares cases: corner bits c0=1 (bottom-left), c1=2, c2=4, c3=8 (top-left).

    Each case lists segments as pairs of crossed edges; saddles (5 and 10) carry an alternative
    used when the cell centre is above the level.
    """
    return {
        1: ([(3, 0)], None), 2: ([(0, 1)], None), 3: ([(3, 1)], None), 4: ([(1, 2)], None),
        5: ([(3, 0), (1, 2)], [(3, 2), (1, 0)]), 6: ([(0, 2)], None), 7: ([(3, 2)], None),
        8: ([(2, 3)], None), 9: ([(2, 0)], None), 10: ([(0, 1), (2, 3)], [(0, 3), (2, 1)]),
        11: ([(2, 1)], None), 12: ([(1, 3)], None), 13: ([(1, 0)], None), 14: ([(0, 3)], None),
    }


RING_SCHEMA = "level double, level_rank int, ring_id int, closed boolean, points array<struct<x:double,y:double>>"


def chain_rings(segments: pd.DataFrame) -> pd.DataFrame:
    """Chain one level's segments into rings or open lines by shared edge keys.

    Each segment is used exactly once; a chain is closed when it returns to its first edge.
    """
    if segments.empty:
        return pd.DataFrame({"level": [], "level_rank": [], "ring_id": [], "closed": [], "points": []})
    level = float(segments["level"].iloc[0])
    rank = int(segments["level_rank"].iloc[0])
    e1 = segments["e1"].to_numpy()
    e2 = segments["e2"].to_numpy()
    p1 = list(zip(segments["x1"].to_numpy(), segments["y1"].to_numpy()))
    p2 = list(zip(segments["x2"].to_numpy(), segments["y2"].to_numpy()))
    by_edge: dict[str, list[int]] = {}
    for i in range(len(e1)):
        by_edge.setdefault(e1[i], []).append(i)
        by_edge.setdefault(e2[i], []).append(i)
    used = np.zeros(len(e1), dtype=bool)
    out = []
    # Start open lines at edges used once, then the remaining (closed) rings.
    starts = [i for i in range(len(e1)) if len(by_edge[e1[i]]) == 1 or len(by_edge[e2[i]]) == 1]
    order = starts + list(range(len(e1)))
    for s in order:
        if used[s]:
            continue
        used[s] = True
        if len(by_edge[e2[s]]) == 1 and len(by_edge[e1[s]]) > 1:
            head_edge, tail_edge, pts = e1[s], e2[s], [p2[s], p1[s]]
        else:
            head_edge, tail_edge, pts = e2[s], e1[s], [p1[s], p2[s]]
        cur = head_edge
        while True:
            nxt = [j for j in by_edge[cur] if not used[j]]
            if not nxt:
                break
            j = nxt[0]
            used[j] = True
            if e1[j] == cur:
                pts.append(p2[j])
                cur = e2[j]
            else:
                pts.append(p1[j])
                cur = e1[j]
        closed = cur == tail_edge and len(pts) > 2
        out.append((level, rank, len(out) + 1, bool(closed), [{"x": float(x), "y": float(y)} for x, y in pts]))
    return pd.DataFrame(out, columns=["level", "level_rank", "ring_id", "closed", "points"])


def contour_rings(segments: DataFrame) -> DataFrame:
    """Rings per level: segments are grouped by level and chained in pandas (bounded by the grid)."""
    return segments.groupBy("level", "level_rank").applyInPandas(chain_rings, RING_SCHEMA)
