"""Regression accuracy: MSE, RMSE, MAE and R^2 as one grouped aggregation.

All four metrics are column expressions, so one partial-then-final hash
aggregate computes them for every group at once; a hot group costs no more
than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icebed.functions import format_fixed, is_finite


def evaluable(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose label and prediction are both finite."""
    return df.where(is_finite(label) & is_finite(prediction))


def r2_expr(n: Column, mse: Column, var: Column) -> Column:
    """1 - mse / var; for a constant label 1 on a perfect fit, else 0; null below 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - mse / var)
    )


def regression_metrics(df: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(by..., n, mse, rmse, mae, r2) over the rows given; callers filter first."""
    r = F.col(label) - F.col(prediction)
    grouped = df.groupBy(*by) if by else df
    agg = grouped.agg(
        F.count("*").alias("n"),
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    return agg.select(
        *by,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        r2_expr(F.col("n"), F.col("mse"), F.col("_var")).alias("r2"),
    )


# Report keys of the metrics file (two variants) and of the console report.
FILE_KEYS = ("MSE", "MAE", "R^2 score")
FILE_KEYS_SHORT = ("MSE", "MAE", "R^2")
CONSOLE_KEYS = ("RMSE", "MAE", "R²")


def report_lines(metrics: DataFrame, keys=FILE_KEYS, columns=("mse", "mae", "r2"), digits: int = 4,
                 by=()) -> DataFrame:
    """One row per metric: (by..., line_no, metric, value, line) with
    line = '<key>: <value rounded half away from zero to digits>'."""
    entries = ", ".join(f"{i + 1}, '{k}', CAST({c} AS DOUBLE)" for i, (k, c) in enumerate(zip(keys, columns)))
    long = metrics.selectExpr(*[f"`{b}`" for b in by], f"stack({len(keys)}, {entries}) as (line_no, metric, value)")
    return long.select(
        *by,
        F.col("line_no").cast("int").alias("line_no"),
        "metric",
        "value",
        F.concat(F.col("metric"), F.lit(": "), format_fixed("value", digits)).alias("line"),
    )


def report_text(lines: list[str]) -> str:
    return "".join(f"{x}\n" for x in lines)
