import math
import random

import pytest
from icebed.plans import arrays
from icebed.plans import crossovers as jobs
from tests.oracle import assert_matches


def brute(points, within):
    best = {}
    for g, i, x, y in points:
        for h, j, u, v in points:
            if g < h and (d := math.sqrt((x - u) ** 2 + (y - v) ** 2)) <= within:
                best[g, h] = min(best.get((g, h), (math.inf,)), (d, i, j))
    return best


@pytest.mark.parametrize("which", ["odd", "sf_small", "sf_mid"])
def test_crossovers_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(jobs.flight_crossovers(spark, folder), jobs.FLIGHT_CROSSOVERS_SQL, folder, key=["flight_a", "flight_b"], rel=1e-12, abs_tol=1e-9)


def test_only_known_flights_and_finite_picks_meet(spark):
    # Made-up picks: codes differ in case and blanks, and nearer points lack a flight, a place or a pick.
    rows = [(1, " ab ", 0.0, 0.0, 10.0), (1, " ab ", 0.0, 0.0, 10.0), (2, "AB", 5.0, 0.0, 11.0), (3, "cd", 9.0, 0.0, 4.0), (4, "CD", 6.0, 0.0, math.nan),
            (5, None, 5.0, 0.0, 1.0), (6, "  ", 5.0, 0.0, 1.0), (7, "ef", math.inf, 0.0, 1.0), (8, "cd", None, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, flight string, surf_x double, surf_y double, track_bed_target double")
    assert [tuple(r) for r in jobs.crossovers(df).collect()] == [("AB", "CD", 2, 3, 4.0, 7.0)]


@pytest.mark.parametrize("which", ["odd", "sf_small", "sf_mid"])
def test_cells_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(arrays.nearest_pick_by_cell(spark, folder), arrays.NEAREST_PICK_BY_CELL_SQL, folder, key=["row_id"], rel=1e-12, abs_tol=1e-9)
