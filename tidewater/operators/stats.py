"""Distributions and statistics: correlations, regression metrics, quantiles, histograms, densities.

Global bounds of a histogram come from one small aggregation whose single row is read back as
constants, so the binning stage is plain generated code. Density curves compute their
per-curve statistics with one ``groupBy`` (one row per curve) joined back by curve key. Per-value
work is done on the distinct values with their counts, so repeated values cost nothing extra.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def scalars(df: DataFrame, **exprs: Column) -> dict[str, Column]:
    """Several aggregates from one job over ``df``; its single row comes back as typed literals."""
    one = df.agg(*[e.alias(k) for k, e in exprs.items()])
    row = one.first()
    return {f.name: F.lit(row[f.name]).cast(f.dataType) for f in one.schema.fields}


def pearson_correlations(df: DataFrame, target: str, features: Mapping[str, Column]) -> DataFrame:
    """Sample Pearson correlation of ``target`` with each feature over pairwise-complete rows.

    Output ``(feature, pairs, correlation)``; correlation is null with fewer than two pairs or
    zero variance on either side. One aggregation covers every feature.
    """
    y = F.col(target).cast("double")
    names = list(features)
    aggs = []
    for i, n in enumerate(names):
        x = features[n].cast("double")
        both = x.isNotNull() & y.isNotNull()
        xp, yp = F.when(both, x), F.when(both, y)
        aggs += [F.count_if(both).alias(f"pairs__{i}"), F.covar_samp(xp, yp).alias(f"cov__{i}"),
                 F.stddev_samp(xp).alias(f"sx__{i}"), F.stddev_samp(yp).alias(f"sy__{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        denom = F.col(f"sx__{i}") * F.col(f"sy__{i}")
        corr = F.when((F.col(f"pairs__{i}") >= 2) & (denom > 0), F.col(f"cov__{i}") / denom)
        structs.append(F.struct(F.lit(n).alias("feature"), F.col(f"pairs__{i}").cast("bigint").alias("pairs"),
                                corr.alias("correlation")))
    return one.select(F.inline(F.array(*structs)))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, rows_skipped, MSE, RMSE and R2 = 1 - SSE/SST in one pass.

    Scored rows have both values non-null. SST is expanded as ``sum(y^2) - n*mean(y)^2`` so a
    single aggregation suffices; it is computed from ``var_pop`` for numerical stability.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    both = y.isNotNull() & p.isNotNull()
    yy = F.when(both, y)
    err = F.when(both, (y - p) * (y - p))
    one = df.agg(F.count_if(both).alias("rows"), F.count_if(~both).alias("rows_skipped"),
                 F.sum(err).alias("sse"), F.var_pop(yy).alias("vpop"))
    mse = F.col("sse") / F.col("rows")
    sst = F.col("vpop") * F.col("rows")
    return one.select(F.col("rows").cast("bigint").alias("rows"),
                      F.col("rows_skipped").cast("bigint").alias("rows_skipped"),
                      mse.alias("mse"), F.sqrt(mse).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def quartile_summary(df: DataFrame, cols: Mapping[str, str], approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """min, q1, median, mean, q3 and max per named column; nulls ignored.

    Exact quantiles interpolate linearly at position ``1 + (n - 1)p`` (:func:`weighted_quantiles`).
    ``approx=True`` uses Spark's one-pass Greenwald-Khanna sketch with relative rank error ``1/accuracy``.
    """
    long = df.select(*[F.col(c).cast("double").alias(n) for n, c in cols.items()]).unpivot(
        ids=[], values=list(cols), variableColumnName="column", valueColumnName="v").where(F.col("v").isNotNull())
    probs = [0.25, 0.5, 0.75]
    if approx:
        q = F.percentile_approx("v", probs, accuracy)
        agg = long.groupBy("column").agg(F.min("v").alias("min"), F.avg("v").alias("mean"),
                                         F.max("v").alias("max"), q.alias("q"))
    else:
        counted = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        means = counted.groupBy("column").agg(F.min("v").alias("min"), F.max("v").alias("max"),
                                              (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"))
        agg = means.join(weighted_quantiles(counted, "column", "v", "n", probs), "column")
    return agg.select("column", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      "mean", F.col("q")[2].alias("q3"), "max")


def weighted_quantiles(counted: DataFrame, key: str, x: str, c: str, probs: Sequence[float]) -> DataFrame:
    """``q``, the exact quantiles ``probs`` per ``key``, from distinct values ``x`` with their counts ``c``.

    The values are sorted across the cluster. Each partition's counts, added up per key, tell how many values
    come before it, so every value knows its ranks and no task holds all values of a key.
    """
    part = F.shiftright(F.monotonically_increasing_id(), 33)
    ordered = counted.select(key, x, c).orderBy(key, x).withColumn("_part", part).checkpoint()
    own = Window.partitionBy(key)
    earlier = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(key, "_part").agg(F.sum(c).alias("_held")).select(
        key, "_part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"), F.sum("_held").over(own).alias("_all"))
    running = F.sum(c).over(Window.partitionBy(key, "_part").orderBy(x).rowsBetween(Window.unboundedPreceding, 0))
    ranked = ordered.withColumn("_end", running).join(F.broadcast(offsets), [key, "_part"])
    end = F.col("_before") + F.col("_end")
    ranks = {i: (F.col("_all") - 1) * F.lit(float(p)) for i, p in enumerate(probs)}
    holds = lambda rank: (rank < end) & (rank >= end - F.col(c))
    found = ranked.groupBy(key).agg(*[F.max(F.when(holds(side(rank)), F.col(x))).alias(f"_{name}{i}")
                                      for i, rank in ranks.items() for name, side in (("low", F.floor), ("high", F.ceil))],
                                    *[F.max(rank - F.floor(rank)).alias(f"_share{i}") for i, rank in ranks.items()])
    between = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_share{i}") for i in ranks]
    return found.select(key, F.array(*between).alias("q"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Right-closed equal-width bins from min to max; min falls in bin 1, max in the last bin.

    ``w = (max - min)/bins`` and a value goes to ``ceil((x - min)/w)`` limited to ``1..bins``.
    Every bin is returned, empty ones with count 0; a constant column gives one bin.
    """
    if not 1 <= bins:
        raise ValueError("bins must be positive")
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    b = scalars(vals, lo=F.min("x"), hi=F.max("x"))
    lo, hi = b["lo"], b["hi"]
    nb = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    w = (hi - lo) / nb
    idx = F.when(hi > lo, F.least(F.greatest(F.ceil((F.col("x") - lo) / w), F.lit(1)), nb)).otherwise(F.lit(1))
    counted = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return _fill_bins(counted, nb, lo, w, hi)


def _fill_bins(counted: DataFrame, nb: Column, e0: Column, w: Column, hi: Column,
               lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Left-join counted bins onto every bin index so empty bins appear with count 0.

    The bin list is generated from the (bounded) bin count and hash-joined on the bin index; no values, no bins.
    """
    spine = counted.sparkSession.range(1).where(hi.isNotNull()).select(F.explode(F.sequence(F.lit(1), nb.cast("int"))).alias("bin"))
    out = spine.join(counted, "bin", "left")
    single = nb == 1
    lower_v = F.when(single, e0).otherwise(e0 + (F.col("bin") - 1) * w)
    upper_v = F.when(single & (w == 0), hi).otherwise(e0 + F.col("bin") * w)
    return out.select(F.col("bin").cast("int"), lower_v.alias(lower), upper_v.alias(upper),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")).orderBy("bin")


def centered_histogram(df: DataFrame, value: Column, bins: int = 30, lower: str = "lower",
                       upper: str = "upper") -> DataFrame:
    """Histogram with width ``(max - min)/(bins - 1)`` and bins centred on multiples of the width.

    The first edge is ``w/2 + floor((min - w/2)/w)*w``; right-closed bins follow (the first also
    includes its lower edge) until one covers max. A constant column gives one bin [min, max].
    """
    vals = df.select(value.cast("double").alias("x")).where(F.col("x").isNotNull())
    b = scalars(vals, lo=F.min("x"), hi=F.max("x"))
    lo, hi = b["lo"], b["hi"]
    w = (hi - lo) / F.lit(bins - 1)
    e0 = F.when(hi > lo, w / 2 + F.floor((lo - w / 2) / w) * w).otherwise(lo)
    nb = F.when(hi > lo, F.greatest(F.ceil((hi - e0) / w), F.lit(1))).otherwise(F.lit(1)).cast("int")
    idx = F.when(hi > lo, F.least(F.greatest(F.ceil((F.col("x") - e0) / w), F.lit(1)), nb)).otherwise(F.lit(1))
    counted = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return _fill_bins(counted, nb, e0, w, hi, lower, upper)


# Kernel reach in bandwidths beyond which a Gaussian term is below 1e-22 of its peak.
KDE_REACH = 10.0
# Width, in bandwidths, of the bins that values are gathered in before they are spread over a curve.
KDE_BIN = 1e-3


def kde_bandwidths(counted: DataFrame, key: str, x: str = "x", c: str = "c") -> DataFrame:
    """Per ``key``: rule-of-thumb bandwidth ``0.9 * min(sd, IQR/1.34) * n^(-1/5)``, n, min and max.

    ``counted`` holds distinct ``(key, x)`` with their count ``c``. Uses sd alone when the IQR is
    0, and 1 when both are 0. Quartiles are exact. Squares are taken of distances from the first
    quartile, so a large mean costs no precision.
    """
    quartiles = weighted_quantiles(counted, key, x, c, [0.25, 0.75])
    off = F.col(x) - F.col("q")[0]
    stats = counted.join(F.broadcast(quartiles), key).groupBy(key).agg(
        F.sum(c).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), F.first("q").alias("q"),
        F.sum(off * F.col(c)).alias("s1"), F.sum(off * off * F.col(c)).alias("s2"))
    variance = (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / (F.col("n") - 1)
    sd = F.when(F.col("lo") == F.col("hi"), 0.0).otherwise(F.sqrt(F.greatest(variance, F.lit(0.0))))
    iqr = F.col("q")[1] - F.col("q")[0]
    base = (F.when((iqr > 0) & (sd > 0), F.least(sd, iqr / 1.34))
            .when(sd > 0, sd).when(iqr > 0, iqr / 1.34).otherwise(F.lit(1.0)))
    h = F.lit(0.9) * base * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return stats.select(key, h.alias("h"), "n", "lo", "hi")


def keyed_density_curves(long: DataFrame, key: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per ``key`` of ``long(key, x)`` at ``points`` equally spaced points
    from that key's min to max.

    ``density(g) = sum(phi((g - x)/h)) / (n h)``. Values within ``KDE_BIN`` bandwidths of each other first
    become one value at their mean, which changes a density by less than a millionth of its peak. Each
    contributes only to the grid points within ``KDE_REACH`` bandwidths, generated with ``sequence``, so
    the work follows the number of bins. The statistics table has one row per key (a handful of curves), so it is
    broadcast to the value side.
    """
    vals = long.where(F.col("x").isNotNull())
    counted = vals.groupBy(key, "x").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    st = kde_bandwidths(counted, key)
    last = F.lit(points - 1)
    st = st.withColumn("step", (F.col("hi") - F.col("lo")) / last)
    h, lo, step = F.col("h"), F.col("lo"), F.col("step")
    k_lo = F.when(step > 0, F.greatest(F.ceil((F.col("x") - KDE_REACH * h - lo) / step), F.lit(0))).otherwise(F.lit(0))
    k_hi = F.when(step > 0, F.least(F.floor((F.col("x") + KDE_REACH * h - lo) / step), last)).otherwise(last)
    fine = F.floor((F.col("x") - lo) / (h * KDE_BIN))
    binned = counted.join(F.broadcast(st), key).groupBy(key, "h", "lo", "step", fine.alias("_bin")).agg(
        (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("x"), F.sum("c").alias("c"))
    spread = binned.where(k_lo <= k_hi).select(
        key, "x", "c", "h", "lo", "step", F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("point"))
    z = (lo + F.col("point") * step - F.col("x")) / h
    term = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    summed = spread.groupBy(key, "point").agg(F.sum(term).alias("s"))
    spine = st.select("*", F.explode(F.sequence(F.lit(0), last)).alias("point"))
    out = spine.join(summed, [key, "point"], "left")
    return out.select(key, F.col("point").cast("int"), (lo + F.col("point") * step).alias("x"),
                      (F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * h)).alias("density"),
                      h.alias("bandwidth"))


def gaussian_density_curve(df: DataFrame, value: Column, points: int = 512) -> DataFrame:
    """The density curve of one column: :func:`keyed_density_curves` with a single key."""
    long = df.select(F.lit(0).alias("_curve"), value.cast("double").alias("x"))
    return keyed_density_curves(long, "_curve", points).drop("_curve")


def gaussian_density_curves(df: DataFrame, scores: Sequence[str], points: int = 512) -> DataFrame:
    """One density curve per score column, labelled ``score``, computed in one pass."""
    pairs = F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("x")) for s in scores])
    return keyed_density_curves(df.select(F.inline(pairs)), "score", points)
