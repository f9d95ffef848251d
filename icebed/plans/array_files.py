"""From array files to a model: the whole training workflow given two paths."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators import arrays as A
from icebed.operators import boosting as B
from icebed.operators import metrics as M
from icebed.operators import sampling as S
from icebed.plans.arrays import FEATURES, clean_table
from icebed.plans.workflows import metrics_file, require_rows
from icebed.sources import predictions as P
from icebed.sources.arrays import array_files, array_shape, scan_arrays

SEED, LABEL_ROW = 42, 2


class MissingArray(ValueError):
    """The input lacks an array of the training table."""


def open_arrays(spark: SparkSession, path: str, row: int = LABEL_ROW) -> tuple[DataFrame, dict[str, A.Shape]]:
    """The slab table and the shapes of the arrays in ``path``.

    Only file headers are read here: first the track's, which must supply label ``row``."""
    files = array_files(path)
    missing = [n for n in (C.TRACK, *C.GRIDS) if n not in files]
    if missing:
        raise MissingArray(f"{path} lacks the arrays " + ", ".join(missing))
    shapes = {}
    for name in (C.TRACK, *C.GRIDS):
        found = array_shape(*files[name], name)
        shapes[name] = A.Shape(len(found), *(found if len(found) == 2 else (1, found[0])))
        if name == C.TRACK:
            A.require_track(shapes, row)
    return scan_arrays(spark, {n: files[n] for n in shapes}), shapes


def bed_model_from_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Fit the deep preset on the array files in ``path`` and report its accuracy on held-out rows.

    Grid cells are paired with radar picks by position and kept when all values are finite; a
    fifth of them is held out.  ``out`` receives predictions.csv and metrics.txt."""
    slabs, shapes = open_arrays(spark, path)
    split = S.split_exact(clean_table(slabs, shapes, "flat", LABEL_ROW), 0.2, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r[0]: r[1] for r in split.groupBy("split").count().collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    require_rows(n_train, n_test)
    fitted = B.fit(split.where("split = 'train'"), FEATURES, B.DEEP, n_rows=n_train)
    scored = fitted.predict(split.where("split = 'test'")).checkpoint()
    split.unpersist()
    P.export_single_csv(spark, scored.withColumn("_all", F.lit("predictions")), out, "_all", [C.LABEL, "prediction"])
    m = M.regression_metrics(scored)
    metrics_file(spark, m, f"{out}/metrics.txt", keys=M.FILE_KEYS_SHORT)
    return m.select(F.lit(n_train + n_test).cast("bigint").alias("n"), F.col("n").alias("n_test"), "mse", "mae", "r2")
