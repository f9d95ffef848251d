"""Array files as a Spark data source.

    register(spark)
    spark.read.format("array_files").option("names", "surf_elv,surf_x").option("end_row", 100).load(folder)

gives the slab table ``(name, i, j0, vals)`` of the ``.npy`` files in a folder, or of
the datasets in an HDF5 file.  The driver reads headers only.  The files must be on
storage that the driver and all executors share.

Options: ``names``, the arrays to open (all); ``first_row`` and ``end_row``, the array
rows to read, end excluded (all); ``run_cells`` (400), the most cells in a run;
``partition_cells`` (4,194,304, 32 MB of doubles), about how many cells one task reads.

What to read is chosen by options, not by pushed filters: Spark 4.1 remembers the
filters pushed to a Python source, so a second query on the same DataFrame, or the
other side of a self-join, would lack rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from icebed.sources import arrays
from icebed.sources.arrays import SLAB_SCHEMA, array_files, grid_shape, open_array

#: Cells handed to Spark at a time.
BATCH_CELLS = 1 << 18


@dataclass
class Block(InputPartition):
    """Rows ``top`` to ``bottom`` and columns ``left`` to ``right`` of an array, ends excluded."""

    name: str
    top: int
    bottom: int
    left: int
    right: int


class ArrayReader(DataSourceReader):
    def __init__(self, options):
        """Options are those of the format; their names have no case and their values are texts."""
        if "path" not in options:
            raise ValueError("name the folder or file to load")
        self.files = array_files(options["path"])
        if "names" in options:
            names = [name.strip() for name in options["names"].split(",")]
            if missing := [name for name in names if name not in self.files]:
                raise ValueError(f"no array named {', '.join(missing)} at {options['path']}")
            self.files = {name: self.files[name] for name in names}
        self.top = int(options.get("first_row", 0))
        self.bottom = int(options["end_row"]) if "end_row" in options else None
        self.run_cells, self.partition_cells = int(options.get("run_cells", 400)), int(options.get("partition_cells", 1 << 22))
        if self.top < 0 or self.run_cells < 1 or self.partition_cells < 1:
            raise ValueError("first_row must not be negative; run_cells and partition_cells must be positive")

    def partitions(self) -> list[Block]:
        blocks = []
        for name, (kind, path) in self.files.items():
            rows, columns = grid_shape(kind, path, name)
            bottom = rows if self.bottom is None else min(rows, self.bottom)
            width = max(1, min(columns, self.partition_cells) // self.run_cells) * self.run_cells
            height = max(1, self.partition_cells // width)
            blocks += [Block(name, top, min(bottom, top + height), left, min(columns, left + width))
                       for top in range(self.top, bottom, height) for left in range(0, columns, width)]
        # Spark asks for a partition even where there is nothing to read.
        return blocks or [Block("", 0, 0, 0, 0)]

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        if partition.top >= partition.bottom:
            return
        kind, path = self.files[partition.name]
        array = open_array(kind, path, partition.name)
        step = max(self.run_cells, BATCH_CELLS // self.run_cells * self.run_cells)
        for i in range(partition.top, partition.bottom):
            for left in range(partition.left, partition.right, step):
                right = min(partition.right, left + step)
                cells = np.asarray(array[i, left:right] if len(array.shape) == 2 else array[left:right], np.float64)
                starts = np.arange(left, right, self.run_cells)
                runs = pa.ListArray.from_arrays(pa.array(np.append(starts, right) - left, pa.int32()), pa.array(cells))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.name] * len(starts)), pa.array(np.full(len(starts), i)), pa.array(starts), runs],
                    names=["name", "i", "j0", "vals"])


class ArrayFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "array_files"

    def schema(self) -> str:
        return SLAB_SCHEMA

    def reader(self, schema) -> ArrayReader:
        return ArrayReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    # Ship the reader with the session's tasks, so executors need no install.
    for module in (sys.modules[__name__], arrays):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(ArrayFiles)
