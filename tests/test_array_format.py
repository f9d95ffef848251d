import numpy as np
import pytest

from icebed.sources.array_format import ArrayReader, register


@pytest.fixture()
def folder(scratch_dir):
    grid = np.arange(9 * 23, dtype=np.float32).reshape(9, 23)
    grid[4, 7] = np.nan
    np.save(f"{scratch_dir}/grid.npy", grid)
    np.save(f"{scratch_dir}/line.npy", np.linspace(-1, 1, 11))
    return scratch_dir, grid


def cells(rows):
    return {(r.name, r.i, r.j0 + k): v for r in rows for k, v in enumerate(r.vals)}


def test_reads_every_cell_once(spark, folder):
    register(spark)
    path, grid = folder
    for options in ({"run_cells": 5, "partition_cells": 12}, {"run_cells": 5, "partition_cells": 3}, {}):
        rows = spark.read.format("array_files").options(**options).load(path).collect()
        got = cells(rows)
        assert len(got) == sum(len(r.vals) for r in rows) == grid.size + 11
        assert np.array_equal([got["grid", i, j] for i in range(9) for j in range(23)], grid.ravel().astype(float), equal_nan=True)
        assert [got["line", 0, j] for j in range(11)] == np.linspace(-1, 1, 11).tolist()


def test_opens_only_the_named_arrays(spark, folder):
    register(spark)
    path, grid = folder
    with open(f"{path}/broken.npy", "w") as f:  # made up for the test: a file that cannot be opened as an array
        f.write("no array")
    source = spark.read.format("array_files")
    table = source.option("names", "grid, line").option("first_row", 3).option("end_row", 6).load(path)
    got = cells(table.collect())
    assert sorted({(name, i) for name, i, _ in got}) == [("grid", 3), ("grid", 4), ("grid", 5)] and got["grid", 3, 2] == grid[3, 2]
    # Filters of one query leave the next one alone, and each side of a self-join.
    low, high = table.where("i = 3"), table.where("i > 3")
    assert [low.count(), high.count(), table.count(), low.join(high, "j0").count()] == [1, 2, 3, 2]
    with pytest.raises(Exception, match="no array named none"):
        source.option("names", "none").load(path).count()


def test_only_blocks_in_range_are_planned(folder):
    reader = ArrayReader({"path": folder[0], "names": "grid", "first_row": "4", "end_row": "7", "run_cells": "5", "partition_cells": "25"})
    assert sorted((b.top, b.bottom, b.left, b.right) for b in reader.partitions()) == [
        (i, i + 1, *columns) for i in (4, 5, 6) for columns in ((0, 20), (20, 23))]
