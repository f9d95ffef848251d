"""Parallel ingest of named 2-D arrays from array files into the slab table.

The driver reads only each file's header (shape and type).  The arrays are cut
into runs of at most ``run_cells`` cells within one array row, the run list is
spread over tasks, and every task opens the files itself and reads only its
runs, so no array passes through the driver or a single task.  Files must sit
on storage every executor can read.

Openers: ``npy`` (NumPy ``.npy`` files, memory-mapped) and ``h5`` (datasets of
one HDF5 file, through h5py when it is installed on the executors; that path is
untested here because h5py is not available).
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLAB_SCHEMA = "name string, i bigint, j0 bigint, vals array<double>"


def open_array(kind: str, path: str, name: str):
    if kind == "npy":
        return np.load(path, mmap_mode="r")
    if kind == "h5":
        import h5py

        return h5py.File(path, "r")[name]
    raise ValueError(f"unknown array file kind {kind!r}")


def array_files(path: str) -> dict[str, tuple[str, str]]:
    """``(kind, path)`` of each named array: the ``<name>.npy`` files of a folder, or the datasets of an HDF5 file.

    Readers open files directly, so ``path`` must be on a mount that the driver and all executors share."""
    path = path.removeprefix("file://").removeprefix("file:")
    if os.path.isdir(path):
        return {f[:-4]: ("npy", os.path.join(path, f)) for f in sorted(os.listdir(path)) if f.endswith(".npy")}
    if not os.path.exists(path):
        raise FileNotFoundError(f"no array files at {path}")
    import h5py

    with h5py.File(path, "r") as f:
        return {name: ("h5", path) for name in f}


def array_shape(kind: str, path: str, name: str) -> tuple[int, ...]:
    return tuple(int(x) for x in open_array(kind, path, name).shape)


def grid_shape(kind: str, path: str, name: str) -> tuple[int, int]:
    """(rows, columns) of an array; a 1-D array is a single row."""
    shape = array_shape(kind, path, name)
    if len(shape) not in (1, 2):
        raise ValueError(f"array {name} has {len(shape)} dimensions, expected 2")
    return (1, *shape)[-2:]


def plan_runs(spark: SparkSession, shapes: dict[str, tuple[int, int]], run_cells: int,
              runs_per_task: int) -> DataFrame:
    """(name, i, j0, n) of every run, ``run_cells`` cells of one array row each.

    The run list grows with the arrays, so Spark generates it: one range of row
    numbers per array, split so that a task holds about ``runs_per_task`` runs.
    """
    plans = []
    for name, (rows, cols) in shapes.items():
        per_row = max(1, -(-cols // run_cells))
        rows_per_task = max(1, runs_per_task // per_row)
        ids = spark.range(0, rows, numPartitions=max(1, -(-rows // rows_per_task)))
        j0 = F.explode(F.sequence(F.lit(0), F.lit(max(0, cols - 1)), F.lit(run_cells))).alias("j0")
        runs = ids.select(F.lit(name).alias("name"), F.col("id").alias("i"), j0).where(F.lit(cols > 0))
        plans.append(runs.select("name", "i", F.col("j0").cast("bigint").alias("j0"),
                                 F.least(F.lit(run_cells), F.lit(cols) - F.col("j0")).cast("bigint").alias("n")))
    if not plans:
        return spark.createDataFrame([], "name string, i bigint, j0 bigint, n bigint")
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


def _read_runs(files: dict[str, tuple[str, str]]):
    def read(batches):
        import pyarrow as pa

        handles = {}
        for b in batches:
            vals = []
            cols = (b.column(c).to_pylist() for c in ("name", "i", "j0", "n"))
            for name, i, j0, n in zip(*cols):
                if name not in handles:
                    kind, path = files[name]
                    handles[name] = open_array(kind, path, name)
                arr = handles[name]
                row = arr[i, j0: j0 + n] if len(arr.shape) == 2 else arr[j0: j0 + n]
                vals.append(np.asarray(row, dtype=np.float64))
            # Lists built from NumPy buffers keep NaN cells as NaN, not null.
            offsets = np.zeros(len(vals) + 1, dtype=np.int32)
            np.cumsum([len(v) for v in vals], out=offsets[1:])
            flat = np.concatenate(vals) if vals else np.empty(0, dtype=np.float64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            keys = [b.column("name"), b.column("i").cast(pa.int64()), b.column("j0").cast(pa.int64())]
            yield pa.RecordBatch.from_arrays([*keys, lists],
                                             names=["name", "i", "j0", "vals"])
    return read


def scan_arrays(spark: SparkSession, files: dict[str, tuple[str, str]], run_cells: int = 400,
                runs_per_task: int = 256) -> DataFrame:
    """Slab table ``(name, i, j0, vals)`` of the named 2-D arrays.

    ``files`` maps an array name to ``(kind, path)``.  A 1-D array is read as a
    single row.  The driver reads only the files' headers; the run list is
    generated by Spark (:func:`plan_runs`).
    """
    shapes = {name: grid_shape(kind, path, name) for name, (kind, path) in files.items()}
    # Ship this module's reader with the task, so executors need no install.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return plan_runs(spark, shapes, run_cells, runs_per_task).mapInArrow(_read_runs(files), SLAB_SCHEMA)
