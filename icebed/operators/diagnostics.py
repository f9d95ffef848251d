"""Residual diagnostics: the tables behind the model charts.

Each chart (scatter with identity line, residual histograms,
density overlays, kernel density curves) becomes a grouped aggregation.  Group
statistics (a few numbers per group) are counted and broadcast back onto the
rows (:func:`icebed.operators.joins.join_group_stats`), so the rows are never
shuffled by group and a group holding most of the rows still spreads over
every input task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icebed.operators.joins import join_group_stats

RESIDUAL = "residual"


def residuals(df: DataFrame, label: str = "label", prediction: str = "prediction", out: str = RESIDUAL) -> DataFrame:
    """Add label - prediction."""
    return df.withColumn(out, F.col(label) - F.col(prediction))


def label_range(df: DataFrame, by=("run",), label: str = "label") -> DataFrame:
    """(by..., n, label_min, label_max): the ends of the identity line."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), F.min(label).alias("label_min"), F.max(label).alias("label_max")
    )


def predicted_vs_actual(df: DataFrame, by=("run",), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Scatter points with each group's identity-line ends (line_lo, line_hi)."""
    ends = df.groupBy(*by).agg(F.min(label).alias("line_lo"), F.max(label).alias("line_hi"))
    return join_group_stats(df.select(*by, label, prediction), ends, list(by))


def _ranges(df: DataFrame, by, value: str) -> DataFrame:
    st = df.groupBy(*by).agg(F.count("*").alias("_n"), F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    return st.select(
        *by,
        "_n",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )


def histogram(df: DataFrame, bins: int = 50, by=("run",), value: str = RESIDUAL, density: bool = False) -> DataFrame:
    """Equal-width histogram over each group's [min, max], empty bins included.

    A value falls in bin min(bins, 1 + floor((v - lo) / w)), so the last bin is
    closed; a group whose values are all equal spans [v - 0.5, v + 0.5].
    Columns: by..., bin, bin_lo, bin_hi, count (and density = count / (n * w)).
    """
    by = list(by)
    st = _ranges(df, by, value).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.least(F.lit(bins), F.lit(1) + F.floor((F.col(value) - F.col("_lo")) / F.col("_w"))).cast("int")
    rows = join_group_stats(df.select(*by, value), st, by)
    counts = rows.groupBy(*by, b.alias("bin")).agg(F.count("*").alias("count"))
    grid = st.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, by + ["bin"], "left").select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "_n",
        "_w",
    )
    if density:
        out = out.withColumn("density", F.col("count") / (F.col("_n") * F.col("_w")))
    return out.drop("_n", "_w")


def _kde_stats(df: DataFrame, by, value: str, cut: float) -> DataFrame:
    st = df.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    st = st.withColumn("_h", h).where((F.col("_n") >= 2) & (F.col("_h") > 0))
    return st.withColumn("_a", F.col("_min") - cut * F.col("_h")).withColumn("_b", F.col("_max") + cut * F.col("_h"))


def kde(df: DataFrame, grid: int = 200, cut: float = 3.0, by=("run",), value: str = RESIDUAL) -> DataFrame:
    """Gaussian kernel density on ``grid`` points over [min - cut h, max + cut h].

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation).  Each
    value adds one kernel term per grid point; the partial aggregation folds
    them into (group, point) sums inside each task, so the shuffle carries at
    most ``grid`` rows per group and task.  Groups with n < 2 or h = 0 give no
    rows.  Columns: by..., point, x, density, plus _n and _w helpers dropped.
    """
    by = list(by)
    st = _kde_stats(df, by, value, cut)
    pts = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")
    expanded = join_group_stats(df.select(*by, value), st.select(*by, "_a", "_b", "_h", "_n"), by).select(
        *by, value, "_a", "_b", "_h", "_n", pts
    )
    x = F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / F.lit(grid - 1)
    z = (x - F.col(value)) / F.col("_h")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    summed = expanded.groupBy(*by, "point").agg(
        F.sum(F.exp(-z * z / 2)).alias("_k"),
        F.first("_a").alias("_a"),
        F.first("_b").alias("_b"),
        F.first("_h").alias("_h"),
        F.first("_n").alias("_n"),
    )
    return summed.select(*by, F.col("point").cast("int").alias("point"), x.alias("x"), (F.col("_k") / norm).alias("density"))


def histogram_kde(df: DataFrame, bins: int = 50, grid: int = 200, by=("run",), value: str = RESIDUAL) -> DataFrame:
    """The kernel curve drawn over a count histogram: the grid spans only
    [min, max] and the density is scaled by n * w, the histogram's area."""
    by = list(by)
    curve = kde(df, grid=grid, cut=0.0, by=by, value=value)
    st = _ranges(df, by, value).select(*by, "_n", ((F.col("_hi") - F.col("_lo")) / bins).alias("_w"))
    return curve.join(st, by).select(*by, "point", "x", (F.col("density") * F.col("_n") * F.col("_w")).alias("curve"))


def approx_quantiles(df: DataFrame, probs, by=("run",), value: str = RESIDUAL, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles in one pass with a mergeable sketch (rank error at
    most n / accuracy); memory per group is bounded by the accuracy, not n."""
    by = list(by)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    q = df.groupBy(*by).agg(F.percentile_approx(value, ps, accuracy).alias("_q"))
    z = q.select(*by, F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))).alias("_z"))
    return z.select(*by, F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def spatial_tiles(df: DataFrame, tile: float = 50_000.0, by=("run",), x: str = "surf_x", y: str = "surf_y",
                  value: str = RESIDUAL) -> DataFrame:
    """Residual count, mean and root mean square per square map tile."""
    tx = F.floor(F.col(x) / tile).cast("bigint").alias("tile_x")
    ty = F.floor(F.col(y) / tile).cast("bigint").alias("tile_y")
    v = F.col(value)
    return df.groupBy(*by, tx, ty).agg(
        F.count("*").alias("n"), F.avg(v).alias("mean_residual"), F.sqrt(F.avg(v * v)).alias("rmse")
    )
