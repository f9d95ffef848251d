import math

import pytest

from icebed.plans import saved
from tests.oracle import assert_matches, duck

EXACT = [
    ("regression_metrics_by_run", saved.regression_metrics_by_run, saved.REGRESSION_METRICS_BY_RUN_SQL, ["run"]),
    ("metrics_report_lines", saved.metrics_report_lines, saved.METRICS_REPORT_LINES_SQL, ["run", "line_no"]),
    ("evaluate_saved_predictions", saved.evaluate_saved_predictions, saved.EVALUATE_SAVED_PREDICTIONS_SQL, ["run", "metric"]),
    ("residuals", saved.residuals, saved.RESIDUALS_SQL, None),
    ("predicted_vs_actual", saved.predicted_vs_actual, saved.PREDICTED_VS_ACTUAL_SQL, None),
    ("label_range", saved.label_range, saved.LABEL_RANGE_SQL, ["run"]),
    ("residual_histogram", saved.residual_histogram, saved.RESIDUAL_HISTOGRAM_SQL, ["run", "bin"]),
    ("residual_density_by_run", saved.residual_density_by_run, saved.RESIDUAL_DENSITY_BY_RUN_SQL, ["run", "bin"]),
    ("residual_kde", saved.residual_kde, saved.RESIDUAL_KDE_SQL, ["run", "point"]),
    ("histogram_kde_curve", saved.histogram_kde_curve, saved.HISTOGRAM_KDE_CURVE_SQL, ["run", "point"]),
    ("spatial_residual_tiles", saved.spatial_residual_tiles, saved.SPATIAL_RESIDUAL_TILES_SQL, ["run", "tile_x", "tile_y"]),
    ("export_predictions_csv", saved.export_predictions_csv, saved.EXPORT_PREDICTIONS_CSV_SQL, ["run"]),
    ("consolidate_prediction_parts", saved.consolidate_prediction_parts, saved.CONSOLIDATE_PREDICTION_PARTS_SQL, ["run"]),
]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["odd", "sf_small"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder, key=key, rel=1e-7, abs_tol=1e-7)


def test_quantiles_within_rank_tolerance(spark, odd):
    got = saved.residual_quantiles_approx(spark, odd).toPandas()
    res = duck(odd).execute(
        f"SELECT run, label - prediction AS r FROM ({saved.EVALUABLE_SQL}) e").fetchdf()
    for run, g in res.groupby("run"):
        vals = sorted(g["r"])
        n = len(vals)
        q = got[got.run == run].sort_values("p")
        assert list(q["value"]) == sorted(q["value"])
        for p, v in zip(q["p"], q["value"]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.001 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (run, p, v)


def test_prediction_parts_round_trip(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from icebed.columns import FEATURE_SETS
    from icebed.sources.predictions import read_prediction_parts, write_prediction_parts

    feats = list(FEATURE_SETS["full"])
    rows = saved.saved_predictions(spark, odd).where(F.col("run") == "array_row1")
    out = f"{scratch_dir}/parts"
    write_prediction_parts(rows, out, feats)
    back = read_prediction_parts(spark, out, ["label", "prediction", *feats]).drop("source_file")
    assert back.count() == rows.count()
    assert back.exceptAll(rows.select("label", "prediction", *feats)).count() == 0
    lines = {r["metric"]: r for r in saved.evaluate_prediction_files(spark, out).collect()}
    want = {r["metric"]: r for r in saved.evaluate_saved_predictions(spark, odd).where(F.col("run") == "array_row1").collect()}
    assert {k: v["line"] for k, v in lines.items()} == {k: v["line"] for k, v in want.items()}
