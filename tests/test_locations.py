import math
import random

import pytest
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators.joins import join_split
from icebed.plans import arrays as jobs
from tests.oracle import assert_matches


def brute(points, cells, within):
    out = {}
    for k, x, y in points:
        known = x is not None and y is not None and math.isfinite(x) and math.isfinite(y)
        near = [(math.sqrt((a - x) ** 2 + (b - y) ** 2), c) for c, a, b in cells if known and math.isfinite(a) and math.isfinite(b)]
        best = min((d for d in near if d[0] <= within), default=(None, None))
        out[k] = (best[1], best[0])
    return out


def test_split_join_deals_hot_keys_over_parts(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, F.lit(1)).otherwise(F.col("id") % 7).alias("k"))
    rows = rows.withColumn("k", F.when(F.col("id") != 999, F.col("k")))
    side = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    want = sorted(map(tuple, join_split(rows, side, "k").select("id", "k", "v").collect()))
    split = join_split(rows, side, "k", max_weight=0, key_rows=100)
    assert sorted(map(tuple, split.select("id", "k", "v").collect())) == want
    assert len(want) == 1000 and want[999] == (999, None, None)


@pytest.mark.parametrize("which", ["odd", "sf_small", "sf_mid"])
def test_jobs_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    for job, sql in ((jobs.training_table_by_location, jobs.TRAINING_TABLE_BY_LOCATION_SQL),
                     (jobs.check_points_against_grid, jobs.CHECK_POINTS_AGAINST_GRID_SQL)):
        # Nulls as a number that no column holds: pandas has no common form for null integers.
        got = job(spark, folder)
        got = got.select(C.ROW_ID, *(F.coalesce(F.col(c).cast("double"), F.lit(-1e9)).alias(c) for c in got.columns[1:]))
        want = f"SELECT row_id, {', '.join(f'coalesce({c}::DOUBLE, -1e9) AS {c}' for c in got.columns[1:])} FROM ({sql})"
        assert_matches(got, want, folder, key=["row_id"], rel=1e-12, abs_tol=1e-9)


def slabs_of(spark, arrays):
    rows = [(name, i, 0, [float(v) for v in vals]) for name, grid in arrays.items() for i, vals in enumerate(grid)]
    return spark.createDataFrame(rows, "name string, i bigint, j0 bigint, vals array<double>")


def test_located_table_takes_the_cell_under_the_pick(spark):
    arrays = {g: [[k, k + 1], [k + 2, k + 3]] for k, g in enumerate(C.GRIDS)}
    arrays |= {"surf_x": [[0, 1500], [0, 1500]], "surf_y": [[0, 0], [1500, 1500]], "surf_elv": [[1, 2], [3, math.nan]]}
    arrays["track_bed"] = [[10, 1490, 1490, 9000, 750], [10, 5, 1490, 0, 0], [7, 8, 9, 10, 11]]
    got = {r.row_id: (r.cell, r.label, r.surf_elv) for r in jobs.located_table(slabs_of(spark, arrays)).collect()}
    # Pick 2 lies in a cell without an elevation, pick 3 in none; pick 4 ties and takes the lower position.
    assert got == {0: (0, 7.0, 1.0), 1: (1, 8.0, 2.0), 4: (0, 11.0, 1.0)}
    with pytest.raises(ValueError, match="row 2"):
        jobs.located_table(slabs_of(spark, arrays | {"track_bed": arrays["track_bed"][:2]}))
    with pytest.raises(ValueError, match="missing: surf_dhdt"):
        jobs.located_table(slabs_of(spark, {k: v for k, v in arrays.items() if k != "surf_dhdt"}))
