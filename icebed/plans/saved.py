"""Jobs over saved prediction files: accuracy per run, report lines, residual
diagnostics, and re-export of the files.

A run's *evaluable rows* are all its stored rows, repeats included (part files
are concatenated as found), whose label and prediction are both finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite
from icebed.operators import diagnostics as D
from icebed.operators import metrics as M
from icebed.plans import sqltext as sq
from icebed.sources import predictions as P
from icebed.sources.tables import saved_predictions
from icebed.workspace import job_folder

RUN = ["run"]
PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def evaluable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.evaluable(saved_predictions(spark, folder))


def regression_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 of each run over its evaluable rows."""
    return M.regression_metrics(evaluable_rows(spark, folder), by=RUN)


def metrics_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's metrics file as three lines ('MSE: ', 'MAE: ', 'R^2 score: ',
    4 decimals); the files are written to the job folder, one per run."""
    lines = M.report_lines(regression_metrics_by_run(spark, folder), M.FILE_KEYS, by=RUN).select(
        "run", "line_no", "line")
    P.write_report_files(spark, lines, job_folder(spark, "metrics_report_lines", folder), "metrics.txt")
    return lines


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """run, source_file, label, prediction and label - prediction of every evaluable row."""
    rows = evaluable_rows(spark, folder).select("run", "source_file", C.LABEL, "prediction")
    return D.residuals(rows)


def _residuals(spark: SparkSession, folder: str) -> DataFrame:
    return D.residuals(evaluable_rows(spark, folder).select("run", C.LABEL, "prediction")).select("run", D.RESIDUAL)


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter points of each run with the ends of its identity line."""
    return D.predicted_vs_actual(evaluable_rows(spark, folder), by=RUN)


def label_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count, least and greatest finite label of each run."""
    rows = saved_predictions(spark, folder).where(is_finite(C.LABEL))
    return D.label_range(rows, by=RUN)


def residual_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Residual counts of each run in equal-width bins over its range."""
    return D.histogram(_residuals(spark, folder), bins=bins, by=RUN)


def residual_density_by_run(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Density-scaled residual histograms, one per run with its own edges."""
    return D.histogram(_residuals(spark, folder), bins=bins, by=RUN, density=True)


def residual_kde(spark: SparkSession, folder: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density curve of each run's residuals."""
    return D.kde(_residuals(spark, folder), grid=grid, cut=3.0, by=RUN)


def histogram_kde_curve(spark: SparkSession, folder: str, bins: int = 50, grid: int = 200) -> DataFrame:
    """Kernel curve scaled to each run's 50-bin count histogram."""
    return D.histogram_kde(_residuals(spark, folder), bins=bins, grid=grid, by=RUN)


def residual_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate residual quantiles per run in one bounded-memory pass."""
    return D.approx_quantiles(_residuals(spark, folder), PROBS, by=RUN)


def spatial_residual_tiles(spark: SparkSession, folder: str, tile: float = 50_000.0) -> DataFrame:
    """Residual count, mean and RMS per run and 50 km map tile."""
    rows = evaluable_rows(spark, folder).where(is_finite("surf_x") & is_finite("surf_y"))
    return D.spatial_tiles(D.residuals(rows), tile=tile, by=RUN)


def evaluate_saved_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R² of each run as console lines with 3 decimals, plus the
    predicted-versus-actual table written beside them."""
    rows = evaluable_rows(spark, folder)
    m = M.regression_metrics(rows, by=RUN)
    lines = M.report_lines(m, M.CONSOLE_KEYS, ("rmse", "mae", "r2"), digits=3, by=RUN)
    out = job_folder(spark, "evaluate_saved_predictions", folder)
    D.predicted_vs_actual(rows, by=RUN).write.mode("overwrite").parquet(f"{out}/predicted_vs_actual")
    return lines.select("run", "metric", "value", "line")


def export_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of each run, label and prediction, as one CSV file per
    run with a header; returns the row count read back from each file."""
    out = job_folder(spark, "export_predictions_csv", folder)
    rows = saved_predictions(spark, folder).select("run", C.LABEL, "prediction")
    files = P.export_single_csv(spark, rows, out, by="run", columns=[C.LABEL, "prediction"])
    return P.count_csv_rows(spark, files)


def consolidate_prediction_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse part files collected twice and rewrite each run as one folder of
    CSV parts (label, prediction, eight features); returns per-run counts."""
    stored = saved_predictions(spark, folder)
    distinct = stored.dropDuplicates()
    out = job_folder(spark, "consolidate_prediction_parts", folder)
    P.write_prediction_parts(distinct, out, features=list(C.FEATURE_SETS["full"]), by="run")
    counts = stored.groupBy("run").agg(F.countDistinct("source_file").alias("n_files"), F.count("*").alias("n_stored"))
    kept = distinct.groupBy("run").agg(F.count("*").alias("n_rows"))
    return counts.join(kept, "run").select(
        "run", "n_files", "n_stored", "n_rows", (F.col("n_stored") - F.col("n_rows")).alias("n_repeats"))


def evaluate_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R² lines of every ``part-*.csv`` prediction file found
    under ``folder``, all files together, as a saved run is read back."""
    rows = M.evaluable(P.read_prediction_parts(spark, folder)).withColumn("run", F.lit(folder))
    m = M.regression_metrics(rows, by=RUN)
    return M.report_lines(m, M.CONSOLE_KEYS, ("rmse", "mae", "r2"), digits=3, by=RUN).select(
        "run", "metric", "value", "line")


# Reference SQL (DuckDB) for the deterministic jobs above.

EVALUABLE_SQL = f"SELECT * FROM saved_predictions WHERE {sq.finite('label')} AND {sq.finite('prediction')}"

_METRICS = """
  count(*) AS n,
  avg((label - prediction) * (label - prediction)) AS mse,
  sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
  avg(abs(label - prediction)) AS mae,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(label) = 0 THEN CASE WHEN avg((label - prediction) * (label - prediction)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((label - prediction) * (label - prediction)) / var_pop(label) END AS r2"""

REGRESSION_METRICS_BY_RUN_SQL = f"SELECT run, {_METRICS} FROM ({EVALUABLE_SQL}) e GROUP BY run"


def _fmt(v: str, digits: int) -> str:
    return f"CASE WHEN {v} IS NULL THEN 'nan' ELSE printf('%.{digits}f', round({v}, {digits})) END"


METRICS_REPORT_LINES_SQL = f"""
WITH m AS ({REGRESSION_METRICS_BY_RUN_SQL})
SELECT run, 1 AS line_no, 'MSE: ' || {_fmt('mse', 4)} AS line FROM m
UNION ALL SELECT run, 2, 'MAE: ' || {_fmt('mae', 4)} FROM m
UNION ALL SELECT run, 3, 'R^2 score: ' || {_fmt('r2', 4)} FROM m
"""

EVALUATE_SAVED_PREDICTIONS_SQL = f"""
WITH m AS ({REGRESSION_METRICS_BY_RUN_SQL})
SELECT run, 'RMSE' AS metric, rmse AS value, 'RMSE: ' || {_fmt('rmse', 3)} AS line FROM m
UNION ALL SELECT run, 'MAE', mae, 'MAE: ' || {_fmt('mae', 3)} FROM m
UNION ALL SELECT run, 'R²', r2, 'R²: ' || {_fmt('r2', 3)} FROM m
"""

RESIDUALS_SQL = f"SELECT run, source_file, label, prediction, label - prediction AS residual FROM ({EVALUABLE_SQL}) e"

PREDICTED_VS_ACTUAL_SQL = f"""
SELECT run, label, prediction, min(label) OVER (PARTITION BY run) AS line_lo, max(label) OVER (PARTITION BY run) AS line_hi
FROM ({EVALUABLE_SQL}) e
"""

LABEL_RANGE_SQL = f"""
SELECT run, count(*) AS n, min(label) AS label_min, max(label) AS label_max
FROM saved_predictions WHERE {sq.finite('label')} GROUP BY run
"""


def _histogram_sql(bins: int, density: bool) -> str:
    dens = ", count / (n * w) AS density" if density else ""
    return f"""
WITH r AS (SELECT run, label - prediction AS residual FROM ({EVALUABLE_SQL}) e),
s0 AS (SELECT run, count(*) AS n, min(residual) AS lo0, max(residual) AS hi0 FROM r GROUP BY run),
s AS (SELECT run, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
sw AS (SELECT *, (hi - lo) / {bins} AS w FROM s),
c AS (SELECT r.run, CAST(least({bins}, 1 + floor((residual - lo) / w)) AS INTEGER) AS bin, count(*) AS cnt
      FROM r JOIN sw USING (run) GROUP BY ALL),
g AS (SELECT run, n, lo, w, CAST(b AS INTEGER) AS bin FROM sw, range(1, {bins + 1}) t(b)),
o AS (SELECT g.run, g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi,
             coalesce(cnt, 0) AS count, n, w FROM g LEFT JOIN c USING (run, bin))
SELECT run, bin, bin_lo, bin_hi, count{dens} FROM o
"""


RESIDUAL_HISTOGRAM_SQL = _histogram_sql(50, False)
RESIDUAL_DENSITY_BY_RUN_SQL = _histogram_sql(100, True)


def _kde_sql(cut: float, scaled_bins: int | None) -> str:
    head = f"""
WITH r AS (SELECT run, label - prediction AS residual FROM ({EVALUABLE_SQL}) e),
s AS (SELECT run, count(*) AS n, stddev_samp(residual) * pow(count(*), -0.2) AS h,
             min(residual) AS mn, max(residual) AS mx FROM r GROUP BY run HAVING count(*) >= 2),
s2 AS (SELECT *, mn - {cut} * h AS a, mx + {cut} * h AS b FROM s WHERE h > 0),
g AS (SELECT run, n, h, a, b, mn, mx, CAST(p AS INTEGER) AS point, a + p * (b - a) / 199 AS x FROM s2, range(0, 200) t(p)),
d AS (SELECT g.run, point, x, n, mn, mx,
             sum(exp(-((x - residual) / h) * ((x - residual) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
      FROM g JOIN r USING (run) GROUP BY g.run, point, x, n, h, mn, mx)"""
    if scaled_bins is None:
        return head + " SELECT run, point, x, density FROM d"
    return head + f" SELECT run, point, x, density * n * (mx - mn) / {scaled_bins} AS curve FROM d"


RESIDUAL_KDE_SQL = _kde_sql(3, None)
HISTOGRAM_KDE_CURVE_SQL = _kde_sql(0, 50)

SPATIAL_RESIDUAL_TILES_SQL = f"""
SELECT run, CAST(floor(surf_x / 50000) AS BIGINT) AS tile_x, CAST(floor(surf_y / 50000) AS BIGINT) AS tile_y,
       count(*) AS n, avg(label - prediction) AS mean_residual,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM ({EVALUABLE_SQL}) e WHERE {sq.finite('surf_x')} AND {sq.finite('surf_y')} GROUP BY ALL
"""

EXPORT_PREDICTIONS_CSV_SQL = "SELECT run, count(*) AS n_rows FROM saved_predictions GROUP BY run"

CONSOLIDATE_PREDICTION_PARTS_SQL = """
WITH s AS (SELECT run, count(DISTINCT source_file) AS n_files, count(*) AS n_stored FROM saved_predictions GROUP BY run),
d AS (SELECT run, count(*) AS n_rows FROM (SELECT DISTINCT * FROM saved_predictions) GROUP BY run)
SELECT run, n_files, n_stored, n_rows, n_stored - n_rows AS n_repeats FROM s JOIN d USING (run)
"""
