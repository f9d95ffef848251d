"""Model jobs on the clean observation rows: fit the boosted-tree presets,
score rows, trace error by boosting round, and map predicted bed elevation on
the surface grids.

Fitting the deep preset is by far the most expensive step, and several jobs
share one model (fitted on the 'train' rows of the exact 80/20 split).  Fitted
models are therefore kept for the life of the Spark application, keyed by the
input table's path, size and modification time and by the fitting recipe.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import speed
from icebed.operators import arrays as A
from icebed.operators import boosting as B
from icebed.operators import metrics as M
from icebed.operators import sampling as S
from icebed.operators.cleaning import keep_finite
from icebed.plans.observations import clean_rows
from icebed.sources.tables import array_slabs, table_path
from icebed.workspace import fingerprint, job_folder

log = logging.getLogger(__name__)

FEATURES = list(C.FEATURE_SETS["full"])
SEED = 42
_cache: dict = {}


def _memo(spark: SparkSession, folder: str, recipe: str, build):
    key = (spark.sparkContext.applicationId, fingerprint(spark, table_path(folder, "surface_points")), recipe)
    if key not in _cache:
        _cache[key] = build()
    return _cache[key]


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with 'train' / 'test' (exactly ceil(0.2 n) test rows, seed 42), persisted."""
    def build():
        return S.split_exact(clean_rows(spark, folder), 0.2, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    return _memo(spark, folder, "split_exact/0.2/42", build)


def deep_split_model(spark: SparkSession, folder: str) -> B.FittedModel:
    """The deep preset fitted on the 'train' rows of :func:`split_rows`."""
    def build():
        train = split_rows(spark, folder).where("split = 'train'")
        fitted = B.fit(train, FEATURES, B.DEEP)
        log.warning("deep preset fitted on %d rows in %.1f s", fitted.n_train, fitted.fit_seconds)
        print(f"fit time: {fitted.fit_seconds:.3f} s on {fitted.n_train} training rows")
        return fitted
    return _memo(spark, folder, "deep/split_exact", build)


def stored_split_model(spark: SparkSession, folder: str) -> B.FittedModel:
    """:func:`deep_split_model`, fitted once for each state of the input table and loaded from the job folder afterwards."""
    state = hashlib.sha1(repr(fingerprint(spark, table_path(folder, "surface_points"))).encode()).hexdigest()[:12]
    path = f"{job_folder(spark, 'stored_split_model', folder)}/{state}"
    if not B.is_saved(spark, path):
        deep_split_model(spark, folder).save(path)
    return B.load(spark, path)


def deep_full_model(spark: SparkSession, folder: str) -> B.FittedModel:
    """The deep preset fitted on all clean observation rows."""
    return _memo(spark, folder, "deep/all", lambda: B.fit(clean_rows(spark, folder), FEATURES, B.DEEP))


def shallow_full_model(spark: SparkSession, folder: str) -> B.FittedModel:
    """The shallow preset fitted on all clean observation rows."""
    return _memo(spark, folder, "shallow/all", lambda: B.fit(clean_rows(spark, folder), FEATURES, B.SHALLOW))


def predict_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its split, label and the split model's prediction."""
    fitted = deep_split_model(spark, folder)
    scored = fitted.predict(split_rows(spark, folder))
    return scored.select(C.ROW_ID, "split", C.LABEL, "prediction")


def fit_deep_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the deep preset fitted on the training split."""
    fitted = deep_split_model(spark, folder)
    test = fitted.predict(split_rows(spark, folder).where("split = 'test'"))
    m = M.regression_metrics(test)
    return m.select(F.lit(fitted.n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                    "mse", "rmse", "mae", "r2")


def fit_shallow_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values of the shallow preset on all clean rows (in-sample)."""
    fitted = shallow_full_model(spark, folder)
    return fitted.predict(clean_rows(spark, folder)).select(C.ROW_ID, C.LABEL, "prediction")


def boosting_round_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training and holdout RMSE of the deep split model after each round."""
    fitted = deep_split_model(spark, folder)
    rows = split_rows(spark, folder)
    train = fitted.errors_by_round(rows.where("split = 'train'"))
    test = fitted.errors_by_round(rows.where("split = 'test'"))
    data = [(t + 1, float(a) ** 0.5, float(b) ** 0.5) for t, (a, b) in enumerate(zip(train, test))]
    return spark.createDataFrame(data, "boost_round int, train_rmse double, test_rmse double")


def bed_grid_cells(slabs: DataFrame, shapes: dict[str, A.Shape]) -> DataFrame:
    """Grid cells with all eight features finite: row_id, features."""
    cells = A.zip_grids(slabs, shapes, C.GRIDS).withColumn(C.SPEED, speed())
    return keep_finite(cells, FEATURES)


def predict_bed_grid(spark: SparkSession, folder: str, run_cells: int = 400) -> DataFrame:
    """Predicted bed elevation at every grid cell with finite surface values,
    from the deep preset fitted on all clean observation rows; the prediction
    grid is also written as array 'bed_pred' in the slab layout (NaN where no
    prediction exists)."""
    slabs = array_slabs(spark, folder)
    shapes = A.collect_shapes(A.array_shapes(slabs))
    fitted = deep_full_model(spark, folder)
    pred = fitted.predict(bed_grid_cells(slabs, shapes)).select(C.ROW_ID, "surf_x", "surf_y", "prediction")
    out = job_folder(spark, "predict_bed_grid", folder)
    pred.write.mode("overwrite").parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    grid = A.flatten(slabs, shapes, ["surf_x"]).select(C.ROW_ID)
    A.cells_to_slabs(grid.join(cells.select(C.ROW_ID, F.col("prediction").alias("value")), C.ROW_ID, "left"),
                     "bed_pred", shapes["surf_x"].n_cols, run_cells).write.mode("overwrite").parquet(f"{out}/bed_pred")
    return cells
