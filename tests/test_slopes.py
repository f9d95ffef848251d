import math
import os

import numpy as np
import pytest

from icebed.__main__ import main
from icebed.plans import slopes
from icebed.plans.array_files import MissingArray


def expected(x, y, e):
    """Slope of every usable cell, one by one."""
    rows, cols = e.shape
    usable = lambda i, j: 0 <= i < rows and 0 <= j < cols and all(math.isfinite(v[i, j]) for v in (x, y, e))
    out = {}
    for i in range(rows):
        for j in range(cols):
            if not usable(i, j):
                continue
            squares = []
            for a, b in (((i, j - 1), (i, j + 1)), ((i - 1, j), (i + 1, j))):
                a, b = (p if usable(*p) else (i, j) for p in (a, b))
                away = math.hypot(x[b] - x[a], y[b] - y[a])
                squares.append(((e[b] - e[a]) / away) ** 2 if away else None)
            out[i * cols + j] = None if None in squares else math.sqrt(sum(squares))
    return out


def grid(rows, cols, seed=3):
    rng = np.random.default_rng(seed)
    x = np.arange(cols) * 500.0 + rng.normal(size=(rows, cols))
    y = np.arange(rows)[:, None] * 500.0 + rng.normal(size=(rows, cols))
    e = rng.normal(size=(rows, cols)) * 100
    for values, bad in ((x, np.nan), (y, np.inf), (e, np.nan), (e, -np.inf)):
        values[rng.random((rows, cols)) < 0.08] = bad
    if rows > 3 and cols > 5:
        x[2, 3:6], y[2, 3:6], e[2, 3:6] = 7.0, 8.0, [1.0, 2.0, 3.0]  # cells at one place
    return x, y, e


def save(folder, arrays):
    for name, values in zip(("surf_x", "surf_y", "surf_elv"), arrays, strict=True):
        np.save(f"{folder}/{name}.npy", values)


@pytest.mark.parametrize("shape", [(7, 903), (1, 5), (4, 1), (3, 0)])
def test_slopes_equal_a_walk_over_all_cells(spark, scratch_dir, shape):
    arrays = grid(*shape)
    save(scratch_dir, arrays)
    got = slopes.surface_slope_from_files(spark, scratch_dir, f"{scratch_dir}/out").collect()
    want = expected(*arrays)
    assert len(got) == len(want) and {r.row_id for r in got} == set(want)
    for r in got:
        assert r.slope == (None if want[r.row_id] is None else pytest.approx(want[r.row_id], rel=1e-12))
        assert (r.surf_x, r.surf_y) == (arrays[0].flat[r.row_id], arrays[1].flat[r.row_id])
    stored = {r.i * shape[1] + r.j0 + k: v for r in spark.read.parquet(f"{scratch_dir}/out/surf_slope").collect() for k, v in enumerate(r.vals)}
    assert len(stored) == shape[0] * shape[1]
    assert {k for k, v in stored.items() if not math.isnan(v)} == {k for k, v in want.items() if v is not None}


def test_order_of_grid_rows_does_not_matter():
    x, y, e = grid(3, 40)
    flat = [v[::-1] for v in (x, y, e)]
    assert np.array_equal(slopes.slopes(x, y, e), slopes.slopes(*flat), equal_nan=True)


def test_stops_with_a_message(spark, scratch_dir, capsys):
    save(scratch_dir, grid(2, 3))
    np.save(f"{scratch_dir}/surf_elv.npy", np.zeros((2, 4)))
    with pytest.raises(slopes.UnequalArrays):
        slopes.slope_runs(spark, scratch_dir)
    part = f"{scratch_dir}/part"
    os.mkdir(part)
    np.save(f"{part}/surf_x.npy", np.zeros((2, 3)))
    with pytest.raises(MissingArray, match="surf_y, surf_elv"):
        slopes.slope_runs(spark, part)
    assert main(["surface-slope", "only input"]) == 2 and "surface-slope" in capsys.readouterr().err
