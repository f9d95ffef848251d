"""Laws of the training workflows, run with small presets so they stay quick;
the full presets only change how long the fits take."""

import math
import os

import pytest
from pyspark.sql import functions as F

from icebed.operators import boosting as B
from icebed.plans import models, saved, text_export, workflows
from icebed.plans.arrays import shapes_of
from icebed.plans.observations import clean_rows
from icebed.workspace import job_folder, read_text_file


@pytest.fixture()
def small_presets(monkeypatch):
    monkeypatch.setattr(B, "DEEP", B.Preset(rounds=4, max_depth=4, learning_rate=0.25, subsample=0.8,
                                            min_child_weight=0.25, seed=42))
    monkeypatch.setattr(B, "SHALLOW", B.Preset(rounds=4, max_depth=4, learning_rate=0.1))
    for mod in (models, text_export, workflows):
        monkeypatch.setattr(mod, "_cache", {})


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_deep_split_jobs_agree(spark, sf_small, small_presets):
    n = clean_rows(spark, sf_small).count()
    fit = _one(models.fit_deep_boosted_trees(spark, sf_small))
    assert fit["n_test"] == math.ceil(0.2 * n) and fit["n_train"] == n - fit["n_test"]
    assert fit["rmse"] ** 2 == pytest.approx(fit["mse"])
    rows = models.predict_rows(spark, sf_small)
    test = rows.where("split = 'test'")
    assert test.count() == fit["n_test"] and rows.count() == n
    r = F.col("label") - F.col("prediction")
    assert _one(test.agg(F.avg(r * r)))[0] == pytest.approx(fit["mse"], rel=1e-9)
    curve = models.boosting_round_curve(spark, sf_small).orderBy("boost_round").collect()
    assert [c["boost_round"] for c in curve] == [1, 2, 3, 4]
    assert curve[-1]["test_rmse"] == pytest.approx(fit["rmse"], rel=1e-9)
    assert curve[-1]["train_rmse"] < curve[0]["train_rmse"]


def test_shallow_fit_scores_every_clean_row(spark, sf_small, small_presets):
    got = models.fit_shallow_boosted_trees(spark, sf_small)
    assert got.count() == clean_rows(spark, sf_small).count()
    assert got.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_bed_grid_prediction_covers_finite_cells(spark, sf_small, small_presets):
    cells = models.predict_bed_grid(spark, sf_small)
    shapes = shapes_of(spark, sf_small)
    grid = spark.read.parquet(f"{job_folder(spark, 'predict_bed_grid', sf_small)}/bed_pred")
    n_cells = grid.select(F.sum(F.size("vals"))).collect()[0][0]
    assert n_cells == shapes["surf_x"].n_cells
    known = grid.select(F.explode("vals").alias("v")).where(~F.isnan("v")).count()
    assert known == cells.count()


def test_csv_study_counts_and_charts(spark, sf_mid, small_presets):
    rows = text_export.study_rows(spark, sf_mid)
    n = rows.count()
    got = {r["feature_set"]: r for r in text_export.csv_feature_set_study(spark, sf_mid).collect()}
    assert set(got) == {"full", "components", "speed"}
    for r in got.values():
        assert r["n_test"] == math.ceil(0.2 * n) and r["n_train"] == n - r["n_test"]
        assert r["rmse"] ** 2 == pytest.approx(r["mse"])
    out = job_folder(spark, "csv_feature_set_study", sf_mid)
    hist = spark.read.parquet(f"{out}/histogram_50")
    assert hist.count() == 150
    if n < 5000:
        with pytest.raises(ValueError, match="larger than the table"):
            text_export.prediction_map(spark, sf_mid)


def test_csv_in_sample_shallow_reports(spark, sf_small, small_presets, capsys):
    m = _one(text_export.csv_in_sample_shallow(spark, sf_small))
    assert m["rmse"] ** 2 == pytest.approx(m["mse"]) and m["mae"] <= m["rmse"] + 1e-9
    lines = capsys.readouterr().out.splitlines()
    assert any(x.startswith("RMSE: ") for x in lines) and any(x.startswith("R²: ") for x in lines)


def test_learning_curve_sizes_and_files(spark, sf_mid, small_presets):
    n = workflows._flat_row1(spark, sf_mid).count()
    got = {r["fraction"]: r for r in workflows.learning_curve(spark, sf_mid).collect()}
    for f, r in got.items():
        m = math.floor(f * n)
        assert r["n_rows"] == m and r["n_test"] == math.ceil(0.2 * m)
        text = read_text_file(spark, f"{job_folder(spark, 'learning_curve', sf_mid)}/output_{int(round(f * 100))}/metrics.txt")
        assert [x.split(": ")[0] for x in text.splitlines()] == ["MSE", "MAE", "R^2 score"]
    whole = _one(workflows.array_subsample_holdout(spark, sf_mid))
    assert whole["n"] == n and whole["n_test"] == got[1.0]["n_test"]


def test_table_holdout_parts_writes_unscaled_features(spark, sf_small, small_presets):
    got = workflows.table_holdout_parts(spark, sf_small)
    assert got.columns[:2] == ["label", "prediction"]
    pts = spark.read.parquet(os.path.join(sf_small, "surface_points.parquet")).dropDuplicates(["row_id"])
    joined = got.join(pts.select("surf_x", "surf_y", F.col("track_bed_target").alias("label")),
                      ["surf_x", "surf_y", "label"])
    assert joined.count() >= got.count()


def test_first_dim_jobs_stop_on_empty_split(spark, sf_mid, small_presets):
    with pytest.raises(workflows.EmptySplit):
        workflows.array_sample_holdout_report(spark, sf_mid)


def test_metrics_files_hold_three_lines(spark, odd):
    lines = saved.metrics_report_lines(spark, odd)
    runs = [r[0] for r in lines.select("run").distinct().collect()]
    out = job_folder(spark, "metrics_report_lines", odd)
    for run in runs:
        text = read_text_file(spark, f"{out}/{run}/metrics.txt").splitlines()
        want = [r["line"] for r in lines.where(F.col("run") == run).orderBy("line_no").collect()]
        assert text == want
