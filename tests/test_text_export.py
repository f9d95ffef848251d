import pytest

from icebed.plans import text_export as jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["odd", "sf_small"])
def test_ingest_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(jobs.ingest_observation_csv(spark, folder), jobs.INGEST_OBSERVATION_CSV_SQL, folder,
                   key=["row_id"], rel=0, abs_tol=0)


def test_parse_number_cases(spark):
    from icebed.functions import parse_number
    cells = ["1.5", None, "", " ", "NA", "N/A", "null", "nan", "NaN", "inf", "-inf", "+inf", "Infinity",
             "-INFINITY", " 2.5e3 ", "-.5", "7.", "#VALUE!", "1d", "0x10", "1e", "--1"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    inf = float("inf")
    want = [1.5, None, None, None, None, None, None, "nan", "nan", inf, -inf, inf, inf, -inf, 2500.0, -0.5, 7.0,
            None, None, None, None, None]
    for c, g, w in zip(cells, got, want):
        if w == "nan":
            assert g != g, c
        else:
            assert g == w, (c, g, w)


def test_scan_csv_parses_numbers_and_keeps_text(spark, scratch_dir):
    import os

    from icebed.sources.text import scan_csv

    path = os.path.join(scratch_dir, "obs.csv")
    with open(path, "w") as f:
        f.write(",surf_x,flight,track_bed_target\n")
        f.write("0, 1.5 ,GC11-022,NA\n")
        f.write("1,inf, rq17 ,-2e3\n")
        f.write("2,#VALUE!,,nan\n")
    got = {r["row_id"]: r for r in scan_csv(spark, path, ["surf_x", "track_bed_target"], "_c0").collect()}
    assert got[0]["surf_x"] == 1.5 and got[0]["track_bed_target"] is None and got[0]["flight"] == "GC11-022"
    assert got[1]["surf_x"] == float("inf") and got[1]["track_bed_target"] == -2000.0
    assert got[2]["surf_x"] is None and got[2]["track_bed_target"] != got[2]["track_bed_target"]
    ids = [r["row_id"] for r in scan_csv(spark, path, ["surf_x"]).collect()]
    assert len(set(ids)) == 3


def test_command_line_prints_usage_without_paths(capsys):
    from icebed.__main__ import main

    assert main([]) == 2
    assert main(["holdout-native", "/only/input"]) == 2
    assert "Commands" in capsys.readouterr().err
