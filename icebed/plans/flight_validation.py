"""Accuracy away from the flown lines: every row is predicted by a model that never saw its flight."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators import boosting as B
from icebed.operators import metrics as M
from icebed.operators.cleaning import distinct_rows, finite_observations
from icebed.sources.tables import surface_points
from icebed.workspace import checkpoint_root, job_folder, write_text_file

FEATURES = list(C.FEATURE_SETS["full"])
FOLDS, SEED = 5, 42


class TooFewFlights(ValueError):
    """There are fewer flights than folds."""


def flight_key() -> Column:
    """The code of a flight, whatever its case and surrounding blanks."""
    return F.upper(F.trim(C.FLIGHT))


def deal_groups(sizes: dict[str | None, int], folds: int = FOLDS, seed: int = SEED) -> dict[str | None, int]:
    """A fold from 1 to ``folds`` for every group: large groups first, each to the fold with the fewest rows."""
    if len(sizes) < folds:
        raise TooFewFlights(f"cannot deal {len(sizes)} flights over {folds} folds")
    drawn = lambda key: hashlib.md5(f"{seed}:{key!r}".encode()).digest()
    held, out = dict.fromkeys(range(1, folds + 1), 0), {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], drawn(k))):
        out[key] = min(held, key=lambda f: (held[f], f))
        held[out[key]] += sizes[key]
    return out


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``fold``; rows of one ``flight`` share it, and null flights are one group.

    Flights are counted in one aggregation; their counts, one row each, are dealt on the driver."""
    sizes = {r[0]: r[1] for r in rows.groupBy(C.FLIGHT).count().collect()}
    dealt = rows.sparkSession.createDataFrame(list(deal_groups(sizes, folds, seed).items()), "key string, fold int")
    return rows.join(F.broadcast(dealt), F.col(C.FLIGHT).eqNullSafe(F.col("key"))).drop("key")


def cross_validate(rows: DataFrame, preset: B.Preset, folds: int = FOLDS) -> DataFrame:
    """(row_id, flight, fold, label, prediction) of ``rows``, each scored by the model fitted on the other folds.

    The fits run side by side, as each leaves most of the cluster idle between tree levels."""
    checkpoint_root(rows.sparkSession)
    dealt = with_folds(rows, folds).checkpoint()
    every = range(1, folds + 1)
    fitted = B.concurrently({k: (lambda k=k: B.fit(dealt.where(F.col("fold") != k), FEATURES, preset)) for k in every}, folds)
    parts = [fitted[k].predict(dealt.where(F.col("fold") == k)).select(C.ROW_ID, C.FLIGHT, "fold", C.LABEL, "prediction") for k in every]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cross_validate_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean observation row with the prediction of a shallow model that never saw its flight.

    The predictions and a report of RMSE, MAE and R² for each fold and for all rows are
    written to the job folder; the report is printed as well."""
    points = surface_points(spark, folder)
    rows = distinct_rows(finite_observations(points, flight_key().alias(C.FLIGHT)))
    out = job_folder(spark, "cross_validate_by_flight", folder)
    cross_validate(rows, B.SHALLOW).write.mode("overwrite").parquet(f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    per_fold = M.regression_metrics(scored.withColumn("rows", F.concat(F.lit("fold "), "fold")), by=["rows"])
    whole = M.regression_metrics(scored).withColumn("rows", F.lit("all rows"))
    lines = M.report_lines(per_fold.unionByName(whole), M.CONSOLE_KEYS, ("rmse", "mae", "r2"), digits=3, by=["rows"])
    report = M.report_text([f"{r['rows']} {r['line']}" for r in lines.orderBy(F.col("rows") == "all rows", "rows", "line_no").collect()])
    print(report, end="")
    write_text_file(spark, f"{out}/report.txt", report)
    return scored
