import csv
import math
import os

import pytest

from icebed.sources.predictions import count_csv_rows, export_single_csv


def _values(cell: str):
    return None if cell == "" else float(cell)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_single_file_per_group_matches_input(spark, scratch_dir, scheme):
    # Made-up rows: one hot group spread over every input partition, a small
    # group, and a group whose name needs escaping in a folder name; values
    # include NaN, infinities and nulls.
    odd = [float("nan"), float("inf"), float("-inf"), None, -0.0, 1e300]
    rows = [("hot", float(i), odd[i % len(odd)] if i % 7 == 0 else i * 0.5) for i in range(3000)]
    rows += [("small", 1.25, 2.5), ("small", None, float("nan"))]
    rows += [("a:b/c", float(i), -float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "run string, label double, prediction double").repartition(16)
    out = os.path.join(scratch_dir, f"export-{scheme.rstrip(':')}")
    files = export_single_csv(spark, df, scheme + out, by="run", columns=["label", "prediction"])

    assert sorted(files) == ["a:b/c", "hot", "small"]
    assert sorted(n for n in os.listdir(out)) == sorted(os.path.basename(p) for p in files.values())
    for run, path in files.items():
        path = path.removeprefix(scheme)
        assert os.path.isfile(path)
        with open(path, newline="") as f:
            lines = list(csv.reader(f))
        assert lines[0] == ["label", "prediction"]
        got = sorted(((_values(a), _values(b)) for a, b in lines[1:]), key=repr)
        want = sorted(((label, pred) for r, label, pred in rows if r == run), key=repr)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert _same(g[0], w[0]) and _same(g[1], w[1]), (run, g, w)

    counts = {r["run"]: r["n_rows"] for r in count_csv_rows(spark, files).collect()}
    assert counts == {"hot": 3000, "small": 2, "a:b/c": 5}


def test_rerun_replaces_files(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    first = spark.createDataFrame([("r", 1.0, 2.0)] * 4, "run string, label double, prediction double")
    export_single_csv(spark, first, out, by="run", columns=["label", "prediction"])
    second = spark.createDataFrame([("r", 3.0, 4.0)], "run string, label double, prediction double")
    files = export_single_csv(spark, second, out, by="run", columns=["label", "prediction"])
    with open(files["r"]) as f:
        assert f.read() == "label,prediction\n3.0,4.0\n"
