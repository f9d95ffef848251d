import numpy as np
from pyspark.sql import functions as F

from icebed.sources.arrays import plan_runs, scan_arrays


def _cells(df):
    out = {}
    for r in df.collect():
        for k, v in enumerate(r["vals"]):
            out[(r["name"], r["i"], r["j0"] + k)] = v
    return out


def test_runs_cover_every_cell_once(spark):
    runs = plan_runs(spark, {"a": (3, 1001), "b": (1, 7), "empty": (0, 5)}, run_cells=400, runs_per_task=2)
    got = runs.groupBy("name").agg(F.sum("n").alias("cells"), F.count("*").alias("runs"),
                                   F.max("n").alias("longest")).collect()
    assert {r["name"]: (r["cells"], r["runs"], r["longest"]) for r in got} == {"a": (3003, 9, 400), "b": (7, 1, 7)}
    assert runs.rdd.getNumPartitions() > 2


def test_scan_reads_every_cell(spark, scratch_dir):
    grid = np.arange(5 * 901, dtype=float).reshape(5, 901)
    grid[2, 17] = np.nan
    grid[4, 900] = -np.inf
    track = np.linspace(-1.0, 1.0, 33)
    np.save(f"{scratch_dir}/grid.npy", grid)
    np.save(f"{scratch_dir}/track.npy", track)
    files = {"grid": ("npy", f"{scratch_dir}/grid.npy"), "track": ("npy", f"{scratch_dir}/track.npy")}
    cells = _cells(scan_arrays(spark, files, run_cells=100, runs_per_task=3))
    assert len(cells) == grid.size + track.size
    for (i, j), v in np.ndenumerate(grid):
        got = cells[("grid", i, j)]
        assert (np.isnan(v) and np.isnan(got)) or got == v
    assert [cells[("track", 0, j)] for j in range(track.size)] == list(track)
