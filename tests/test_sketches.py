import math
from collections import defaultdict

import pytest

from icebed.plans import observations as obs
from icebed.sources.tables import surface_points


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_label_quantiles_are_labels_of_nearby_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    points = {r[0]: r[1] for r in surface_points(spark, folder).select("row_id", "track_bed_target").collect()}
    labels = sorted(v for v in points.values() if v is not None and math.isfinite(v))
    got = obs.approx_label_quantiles(spark, folder).orderBy("p").collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        ranks = [k for k, v in enumerate(labels, 1) if v == r.value]
        assert min(abs(k - math.ceil(r.p * len(labels))) for k in ranks) <= max(1, 0.001 * len(labels))
    assert [r.value for r in got] == sorted(r.value for r in got)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_distinct_points_by_flight_are_close(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = defaultdict(list)
    for r in surface_points(spark, folder).select("flight", "row_id").collect():
        rows[None if r.flight is None else r.flight.strip(" ").upper()].append(r.row_id)
    got = {r.flight: r for r in obs.approx_distinct_points_by_flight(spark, folder).collect()}
    assert set(got) == set(rows)
    for flight, ids in rows.items():
        assert got[flight].n_stored == len(ids)
        assert abs(got[flight].n_distinct_approx - len(set(ids))) <= 0.05 * len(set(ids))
