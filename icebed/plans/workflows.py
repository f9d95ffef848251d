"""End-to-end training workflows, each a chain of the operators: build a
training table, sample and split it, fit a preset, score the held-out rows,
report metrics and write prediction files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, is_missing, speed
from icebed.operators import arrays as A
from icebed.operators import boosting as B
from icebed.operators import cleaning
from icebed.operators import metrics as M
from icebed.operators import sampling as S
from icebed.operators import scaling
from icebed.plans import arrays as array_jobs
from icebed.plans.observations import missing_lines
from icebed.sources import predictions as P
from icebed.sources.tables import array_slabs, surface_points, table_path
from icebed.workspace import fingerprint, job_folder, write_text_file

SEED = 42
NO_DHDT = list(C.FEATURE_SETS["no_dhdt"])
FULL = list(C.FEATURE_SETS["full"])
_cache: dict = {}


class EmptySplit(ValueError):
    """A training or test set is empty, so no model can be fitted or scored."""


def require_rows(n_train: int, n_test: int) -> None:
    if n_train == 0 or n_test == 0:
        raise EmptySplit(f"cannot fit and evaluate: {n_train} training rows and {n_test} test rows")


def _console(m: DataFrame) -> list[str]:
    lines = [r["line"] for r in M.report_lines(m, M.CONSOLE_KEYS, ("rmse", "mae", "r2"), digits=3)
             .orderBy("line_no").collect()]
    for x in lines:
        print(x)
    return lines


def metrics_file(spark: SparkSession, m: DataFrame, path: str, keys=M.FILE_KEYS) -> str:
    lines = [r["line"] for r in M.report_lines(m, keys).orderBy("line_no").collect()]
    write_text_file(spark, path, M.report_text(lines))
    return path


def _memo(spark, folder, recipe, build):
    key = (spark.sparkContext.applicationId, fingerprint(spark, table_path(folder, "array_slabs")), recipe)
    if key not in _cache:
        _cache[key] = build()
    return _cache[key]


def array_in_sample_shallow(spark: SparkSession, folder: str) -> DataFrame:
    """Shallow preset fitted on the array training table (flat rule, label row
    2) and scored on the same rows; prints RMSE, MAE and R² at 3 decimals."""
    slabs = array_slabs(spark, folder)
    rows = array_jobs.training_table(slabs, rule="flat", row=2).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = B.fit(rows, FULL, B.SHALLOW)
    m = M.regression_metrics(fitted.predict(rows)).persist()
    _console(m)
    return m


def _first_dim_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Positions under the first-dimension rule, label track row 1, no_dhdt features."""
    slabs = array_slabs(spark, folder)
    array_jobs.require_arrays(slabs, 1)
    shapes = array_jobs.shapes_of(spark, folder)
    paired = A.align_labels(slabs, shapes, rule="first_dim", row=1).withColumn(C.SPEED, speed())
    return paired.select(C.ROW_ID, *NO_DHDT, C.LABEL), slabs


def array_sample_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """First-dimension positions, label row 1: print missing counts, drop
    non-finite labels, sample a fifth, hold out a fifth of it, fit the deep
    preset, export held-out predictions and a metrics file."""
    rows, _ = _first_dim_rows(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    for r in missing_lines(cleaning.missing_counts(rows, NO_DHDT + [C.LABEL])).collect():
        print(r["line"])
    labelled = rows.where(is_finite(C.LABEL))
    sampled = S.sample_fraction(labelled, 0.2, SEED)
    split = S.split_exact(sampled, 0.2, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    n_test = split.where("split = 'test'").count()
    n_train = split.count() - n_test
    require_rows(n_train, n_test)
    fitted = B.fit(split.where("split = 'train'"), NO_DHDT, B.DEEP, n_rows=n_train, keep_invalid=True)
    scored = fitted.predict(split.where("split = 'test'")).persist()
    out = job_folder(spark, "array_sample_holdout_report", folder)
    P.export_single_csv(spark, scored.withColumn("_all", F.lit("predictions")), out, "_all",
                        [*NO_DHDT, C.LABEL, "prediction"])
    m = M.regression_metrics(scored)
    metrics_file(spark, m, f"{out}/metrics.txt")
    return M.report_lines(m).select("metric", "value")


def array_holdout_native(spark: SparkSession, folder: str) -> DataFrame:
    """First-dimension positions, label row 1: drop rows missing a feature or
    label (infinities stay), split about 80/20 by a draw per row, fit the deep
    preset, write held-out predictions and a metrics file."""
    return array_holdout_native_to(spark, folder, job_folder(spark, "array_holdout_native", folder))


def array_holdout_native_to(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """:func:`array_holdout_native` writing its files to ``out``."""
    rows, _ = _first_dim_rows(spark, folder)
    return holdout_native(spark, rows, out)


def holdout_native(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """The native holdout job on a positional table (row_id, features, label)."""
    keep = F.lit(True)
    for c in NO_DHDT + [C.LABEL]:
        keep = keep & ~is_missing(c)
    clean = rows.where(keep)
    split = S.split_random(clean, (0.8, 0.2), seed=SEED).persist(StorageLevel.MEMORY_AND_DISK)
    counts = split.groupBy().agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()[0]
    n, n_test = counts["n"], counts["t"]
    require_rows(n - n_test, n_test)
    fitted = B.fit(split.where("split = 'train'"), NO_DHDT, B.DEEP, n_rows=n - n_test)
    scored = fitted.predict(split.where("split = 'test'")).persist()
    P.export_single_csv(spark, scored.withColumn("_all", F.lit("predictions")), out, "_all", [C.LABEL, "prediction"])
    m = M.regression_metrics(scored).persist()
    metrics_file(spark, m, f"{out}/metrics.txt", keys=M.FILE_KEYS_SHORT)
    return m.select(F.lit(n).cast("bigint").alias("n"), F.col("n").alias("n_test"), "mse", "mae", "r2")


def table_holdout_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observation table: squared-speed feature, drop incomplete rows,
    scale with sample statistics, keep the leading fifth by row_id, split about
    80/20, fit the deep preset on scaled rows and write prediction parts."""
    pts = cleaning.distinct_rows(surface_points(spark, folder).select(C.ROW_ID, *C.SURFACE, C.TARGET))
    rows = cleaning.model_columns(cleaning.with_speed_squared(pts))
    kept = cleaning.keep_finite(rows, FULL + [C.LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
    stats = scaling.collect_scaler(scaling.fit_scaler(kept, FULL, ddof=1))
    head = S.head_fraction(kept, 0.2)
    split = S.split_random(head, (0.8, 0.2), seed=SEED)
    scaled = scaling.apply_scaler(split, stats).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = scaled.where("split = 'train'").count()
    n_test = scaled.where("split = 'test'").count()
    require_rows(n_train, n_test)
    fitted = B.fit(scaled.where("split = 'train'"), FULL, B.DEEP, n_rows=n_train)
    scored = fitted.predict(scaled.where("split = 'test'")).select(C.ROW_ID, "prediction")
    raw = split.where("split = 'test'").select(C.ROW_ID, C.LABEL, *FULL)
    result = raw.join(scored, C.ROW_ID).select(C.LABEL, "prediction", *FULL)
    out = f"{job_folder(spark, 'table_holdout_parts', folder)}/parts"
    P.write_prediction_parts(result, out, FULL)
    return P.read_prediction_parts(spark, out, [C.LABEL, "prediction", *FULL]).drop("source_file")


def _flat_row1(spark: SparkSession, folder: str) -> DataFrame:
    """Array training rows under the flat rule with label track row 1, persisted."""
    def build():
        slabs = array_slabs(spark, folder)
        return array_jobs.training_table(slabs, rule="flat", row=1).persist(StorageLevel.MEMORY_AND_DISK)
    return _memo(spark, folder, "flat_row1", build)


def subsample_holdout(spark: SparkSession, folder: str, fraction: float):
    """floor(fraction * n) shuffled rows, exactly ceil(0.2 m) held out, deep fit."""
    def build():
        rows = _flat_row1(spark, folder)
        chosen = S.shuffle_subsample(rows, fraction, SEED)
        split = S.split_exact(chosen, 0.2, SEED).persist(StorageLevel.MEMORY_AND_DISK)
        n_test = split.where("split = 'test'").count()
        m_rows = split.count()
        require_rows(m_rows - n_test, n_test)
        fitted = B.fit(split.where("split = 'train'"), FULL, B.DEEP, n_rows=m_rows - n_test)
        scored = fitted.predict(split.where("split = 'test'"))
        metrics = M.regression_metrics(scored).persist()
        metrics.count()
        return m_rows, n_test, metrics, fitted.fit_seconds
    return _memo(spark, folder, f"subsample/{fraction}", build)


def array_subsample_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rule, label row 1: shuffle all rows, hold out a fifth, fit the deep
    preset; prints RMSE, MAE, R² and the fit time."""
    m_rows, n_test, metrics, secs = subsample_holdout(spark, folder, 1.0)
    _console(metrics)
    print(f"fit time: {secs:.3f} s")
    return metrics.select(F.lit(m_rows).cast("bigint").alias("n"), F.col("n").alias("n_test"),
                          "mse", "rmse", "mae", "r2")


FRACTIONS = (0.2, 0.4, 0.6, 0.8, 1.0)


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the deep preset on 20 to 100 percent of the array
    training rows, with one metrics file per fraction."""
    out = job_folder(spark, "learning_curve", folder)
    _flat_row1(spark, folder)
    results = B.concurrently({f: (lambda f=f: subsample_holdout(spark, folder, f)) for f in FRACTIONS},
                             max_workers=len(FRACTIONS))
    parts = []
    for f in FRACTIONS:
        m_rows, n_test, metrics, _ = results[f]
        metrics_file(spark, metrics, f"{out}/output_{int(round(f * 100))}/metrics.txt")
        parts.append(metrics.select(F.lit(f).alias("fraction"), F.lit(m_rows).cast("bigint").alias("n_rows"),
                                    F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
