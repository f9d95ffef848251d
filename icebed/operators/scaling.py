"""Standardizing scalers: fit per-feature mean and deviation, apply them later.

A fitted scaler is a handful of numbers (two per feature), so it is collected
once and applied as literals inside one projection; no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(df: DataFrame, cols, ddof: int = 0) -> DataFrame:
    """(feature, pos, mean, std) for each column in one aggregation pass.

    ``ddof=0`` gives the population deviation (divide by n), as scikit-learn's
    ``StandardScaler``; ``ddof=1`` the sample deviation (divide by n - 1), as
    Spark ML's ``StandardScaler``; it is null for a single row.
    """
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), std(c).alias(f"s{i}")]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, m{i}, s{i}" for i, c in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {stack}) as (feature, pos, mean, std)").select(
        "feature", F.col("pos").cast("int").alias("pos"), "mean", "std"
    )


def collect_scaler(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring a fitted scaler (one row per feature) to the driver."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each scaled column c by (c - mean) / std under its own name; a
    column whose deviation is 0 or undefined becomes 0."""
    out = []
    for c in df.columns:
        if c in stats:
            mean, std = stats[c]
            if mean is None or std is None or std == 0:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def preprocess_pipeline(cols, output: str = "features", sample_std: bool = True):
    """Spark ML pipeline: assemble ``cols`` into a vector and standardize it
    (mean removed, divided by the sample deviation), fitted once and applied to
    training and test rows alike."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(cols), outputCol=f"{output}_raw"),
        StandardScaler(inputCol=f"{output}_raw", outputCol=output, withMean=True, withStd=sample_std),
    ])
