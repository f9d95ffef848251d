import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from icebed.plans import observations as obs
from icebed.streaming import observations as so
from tests.oracle import assert_matches


def _split_source(odd: str, parts: int = 3) -> list[str]:
    """Cut the observation table into files in stored order (copies may land
    in different files, as repeated deliveries do)."""
    table = pq.read_table(os.path.join(odd, "surface_points.parquet"))
    out = tempfile.mkdtemp(prefix="icebed-stream-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        p = os.path.join(out, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), p)
        paths.append(p)
    return paths


def _feed(paths, folder):
    for p in paths:
        shutil.copy(p, folder)
        time.sleep(0.01)


@pytest.fixture()
def stream_dirs():
    root = tempfile.mkdtemp(prefix="icebed-stream-")
    src = os.path.join(root, "source")
    os.makedirs(src)
    return src, os.path.join(root, "table"), os.path.join(root, "checkpoint")


def test_ingest_restart_keeps_every_point_once(spark, odd, stream_dirs):
    src, table, ck = stream_dirs
    parts = _split_source(odd)
    _feed(parts[:2], src)
    first = so.ingest_observations(spark, src, table, ck, max_files_per_trigger=1).count()
    _feed(parts[2:], src)
    result = so.ingest_observations(spark, src, table, ck, max_files_per_trigger=1)
    assert result.count() >= first
    assert_matches(result, so.STREAM_INGEST_OBSERVATIONS_SQL, odd, key=["row_id"])
    again = so.ingest_observations(spark, src, table, ck, max_files_per_trigger=1)
    assert again.count() == result.count()


def test_running_tallies_match_batch_results(spark, odd, stream_dirs):
    src, table, ck = stream_dirs
    parts = _split_source(odd)
    _feed(parts[:1], src)
    so.flight_counts(spark, src, table, ck, max_files_per_trigger=1)
    _feed(parts[1:], src)
    flights = so.flight_counts(spark, src, table, ck, max_files_per_trigger=1)
    assert_matches(flights, so.STREAM_FLIGHT_COUNTS_SQL, odd, key=["flight"])

    root = os.path.dirname(src)
    days = so.daily_points(spark, src, os.path.join(root, "days"), os.path.join(root, "days-ck"), 1)
    assert_matches(days, so.STREAM_DAILY_POINTS_SQL, odd, key=["day"], rel=1e-9)
    prof = so.missing_profile(spark, src, os.path.join(root, "prof"), os.path.join(root, "prof-ck"), 1)
    assert_matches(prof, obs.MISSING_VALUE_PROFILE_SQL, odd, key=["feature"])


def test_folder_jobs_read_the_stored_table(spark, sf_small):
    assert_matches(so.stream_ingest_observations(spark, sf_small), so.STREAM_INGEST_OBSERVATIONS_SQL, sf_small,
                   key=["row_id"])
    assert_matches(so.stream_daily_points(spark, sf_small), so.STREAM_DAILY_POINTS_SQL, sf_small, key=["day"])
