"""Surface slope of every grid cell, straight from array files.

A task reads its runs of cells with a border of one cell on every side, so a cell
meets its neighbours without any shuffle, and only the three arrays that the slope
needs are opened.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite
from icebed.plans.array_files import MissingArray
from icebed.sources.arrays import array_files, array_shape, open_array, plan_runs

PLACE, HEIGHT, SLOPE = ("surf_x", "surf_y"), "surf_elv", "surf_slope"


class UnequalArrays(ValueError):
    """The arrays of one grid differ in shape."""


def slopes(x: np.ndarray, y: np.ndarray, height: np.ndarray) -> np.ndarray:
    """Slope of the inner cells of a block of 3 rows; NaN where it is unknown or the cell is unusable.

    A gradient runs between the two neighbours in a direction; the cell itself stands in for one
    that is not finite.  It is unknown when both are at one place."""
    usable = np.isfinite(x) & np.isfinite(y) & np.isfinite(height)
    inner = (1, slice(1, -1))

    def squared_gradient(one, other):
        ends = [[np.where(usable[at], v[at], v[inner]) for v in (x, y, height)] for at in (one, other)]
        dx, dy, rise = (b - a for a, b in zip(*ends, strict=True))
        away = np.sqrt(dx * dx + dy * dy)
        return np.where(away > 0, rise / np.where(away > 0, away, 1), np.nan) ** 2

    with np.errstate(invalid="ignore", over="ignore"):
        along = squared_gradient((1, slice(None, -2)), (1, slice(2, None)))
        across = squared_gradient((0, slice(1, -1)), (2, slice(1, -1)))
        return np.where(usable[inner], np.sqrt(along + across), np.nan)


def _bordered(array, shape: tuple[int, int], i: int, j0: int, n: int) -> np.ndarray:
    """Cells j0 to j0 + n of row i with one cell around them, NaN outside the array."""
    out = np.full((3, n + 2), np.nan)
    rows, cols = (max(0, i - 1), min(shape[0], i + 2)), (max(0, j0 - 1), min(shape[1], j0 + n + 1))
    part = array[rows[0]:rows[1], cols[0]:cols[1]] if len(array.shape) == 2 else array[cols[0]:cols[1]][None]
    out[rows[0] - i + 1:rows[1] - i + 1, cols[0] - j0 + 1:cols[1] - j0 + 1] = part
    return out


def slope_runs(spark: SparkSession, path: str, run_cells: int = 400, runs_per_task: int = 256) -> tuple[DataFrame, int]:
    """(i, j0, surf_x, surf_y, surf_elv, surf_slope) of every run of cells, and the number of columns of the grid."""
    files = array_files(path)
    names = (*PLACE, HEIGHT)
    missing = [n for n in names if n not in files]
    if missing:
        raise MissingArray(f"{path} lacks the arrays " + ", ".join(missing))
    files = {n: files[n] for n in names}
    shapes = {(1, *array_shape(*files[n], n))[-2:] for n in names}
    if len(shapes) > 1:
        raise UnequalArrays(f"the arrays {', '.join(names)} of {path} differ in shape")
    shape = shapes.pop()

    def read(batches):
        arrays = {n: open_array(*files[n], n) for n in names}
        for batch in batches:
            runs = list(zip(*(batch.column(c).to_pylist() for c in ("i", "j0", "n")), strict=True))
            found = [[] for _ in range(4)]
            for i, j0, n in runs:
                blocks = [_bordered(arrays[name], shape, i, j0, n) for name in names]
                for out, values in zip(found, [*(b[1, 1:-1] for b in blocks), slopes(*blocks)], strict=True):
                    out.append(values)
            ends = pa.array(np.cumsum([0, *(n for *_, n in runs)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*v, np.zeros(0)]))) for v in found]
            yield pa.RecordBatch.from_arrays([batch.column("i"), batch.column("j0"), *lists], names=["i", "j0", *names, SLOPE])

    kept = ", ".join(f"{n} array<double>" for n in (*names, SLOPE))
    runs = plan_runs(spark, {"grid": shape}, run_cells, runs_per_task)
    return runs.mapInArrow(read, f"i bigint, j0 bigint, {kept}"), shape[1]


def surface_slope_from_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """(row_id, surf_x, surf_y, slope) of every cell whose place and elevation are finite.

    ``row_id`` is the flat position of the cell.  An unknown slope is null.  The slopes are also
    written to ``out`` as array 'surf_slope' in the slab layout, NaN for cells without one."""
    runs, n_cols = slope_runs(spark, path)
    runs.write.mode("overwrite").parquet(f"{out}/runs")
    stored = spark.read.parquet(f"{out}/runs")
    stored.select(F.lit(SLOPE).alias("name"), "i", "j0", F.col(SLOPE).alias("vals")).write.mode("overwrite").parquet(f"{out}/{SLOPE}")
    cells = stored.select("i", "j0", F.posexplode(F.arrays_zip(*PLACE, HEIGHT, SLOPE)).alias("k", "cell"))
    usable = reduce(and_, (is_finite(f"cell.{c}") for c in (*PLACE, HEIGHT)))
    return cells.where(usable).select(
        (F.col("i") * n_cols + F.col("j0") + F.col("k")).alias(C.ROW_ID), *(f"cell.{c}" for c in PLACE),
        F.nanvl(f"cell.{SLOPE}", F.lit(None).cast("double")).alias("slope"))
