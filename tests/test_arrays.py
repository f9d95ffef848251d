import pytest

from icebed.plans import arrays as jobs
from tests.oracle import assert_matches

EXACT = [
    ("array_shapes", jobs.array_shapes, jobs.ARRAY_SHAPES_SQL, ["name"]),
    ("validate_track", jobs.validate_track, jobs.VALIDATE_TRACK_SQL, ["row"]),
    ("common_length", jobs.common_length, jobs.COMMON_LENGTH_SQL, ["rule"]),
    ("flatten_grids", jobs.flatten_grids, jobs.FLATTEN_GRIDS_SQL, ["name", "row_id"]),
    ("track_row_values", jobs.track_row_values, jobs.TRACK_ROW_VALUES_SQL, ["row_id"]),
    ("zip_grids", jobs.zip_grids, jobs.ZIP_GRIDS_SQL, ["row_id"]),
    ("align_labels", jobs.align_labels, jobs.ALIGN_LABELS_SQL, ["row_id"]),
    ("align_labels_first_dim", jobs.align_labels_first_dim, jobs.ALIGN_LABELS_FIRST_DIM_SQL, ["row_id"]),
    ("array_missing_profile", jobs.array_missing_profile, jobs.ARRAY_MISSING_PROFILE_SQL, ["name"]),
    ("slab_integrity_check", jobs.slab_integrity_check, jobs.SLAB_INTEGRITY_CHECK_SQL, ["name"]),
    ("training_table_from_arrays", jobs.training_table_from_arrays, jobs.TRAINING_TABLE_FROM_ARRAYS_SQL, ["row_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["odd", "sf_small"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder, key=key, rel=1e-12, abs_tol=0)


def _cells(rows):
    return {(r["row_id"],): tuple(r[g] for g in ("a", "b", "c")) for r in rows}


def test_zip_handles_runs_that_do_not_line_up(spark):
    from icebed.operators import arrays as ops

    # Three 2 x 6 grids: 'a' in runs of 3, 'b' in runs of 2, 'c' in runs of 3
    # except row 1, split 4 + 2; one run of 'a' is delivered twice.
    def runs(name, cuts):
        out = []
        for i in range(2):
            start = 0
            for n in cuts[i]:
                out.append((name, i, start, [float(100 * ord(name[0]) + 10 * i + start + k) for k in range(n)]))
                start += n
        return out

    data = runs("a", [[3, 3], [3, 3]]) + runs("b", [[2, 2, 2], [2, 2, 2]]) + runs("c", [[3, 3], [4, 2]])
    data.append(data[0])
    slabs = spark.createDataFrame(data, "name string, i bigint, j0 bigint, vals array<double>")
    shapes = ops.collect_shapes(ops.array_shapes(slabs))
    got = ops.zip_grids(slabs, shapes, ["a", "b", "c"]).collect()
    assert len(got) == 12
    for r in got:
        i, j = divmod(r["row_id"], 6)
        for g in ("a", "b", "c"):
            assert r[g] == 100 * ord(g) + 10 * i + j
    short = ops.zip_grids(slabs, shapes, ["a", "b", "c"], limit=8).collect()
    assert sorted(r["row_id"] for r in short) == list(range(8))
