import pytest
from pyspark.sql import functions as F

from icebed.operators import boosting as B
from icebed.operators import metrics as M
from icebed.plans.observations import clean_rows


def test_two_stumps_match_hand_computation(spark):
    # Two rounds of depth 1 at learning rate 0.25 without subsampling: the first
    # tree fits the label, the second adds 0.25 * residual means per side.
    df = spark.createDataFrame([(0, 0.0, 0.0), (1, 1.0, 2.0), (2, 2.0, 10.0), (3, 3.0, 14.0)], "row_id long, x double, label double")
    preset = B.Preset(rounds=2, max_depth=1, learning_rate=0.25)
    fitted = B.fit(df, ["x"], preset)
    got = [r["prediction"] for r in fitted.predict(df).orderBy("row_id").collect()]
    assert got == pytest.approx([0.833333, 0.833333, 11.833333, 12.5], abs=1e-5)


def test_infinite_features_are_ordered_extremes(spark):
    inf = float("inf")
    rows = [(i, float(i), float(i > 3) * 10.0) for i in range(8)] + [(8, inf, 10.0), (9, -inf, 0.0)]
    df = spark.createDataFrame(rows, "row_id long, x double, label double")
    fitted = B.fit(df, ["x"], B.Preset(rounds=1, max_depth=1, learning_rate=0.2))
    pred = {r["row_id"]: r["prediction"] for r in fitted.predict(df).collect()}
    assert pred[8] == pytest.approx(10.0) and pred[9] == pytest.approx(0.0)


def test_missing_features_stop_the_fit_unless_kept(spark):
    df = spark.createDataFrame([(0, float("nan"), 1.0), (1, 1.0, 2.0), (2, 2.0, 3.0)], "row_id long, x double, label double")
    with pytest.raises(Exception):
        B.fit(df, ["x"], B.Preset(rounds=1, max_depth=1, learning_rate=0.2))
    fitted = B.fit(df, ["x"], B.Preset(rounds=1, max_depth=1, learning_rate=0.2), keep_invalid=True)
    assert fitted.predict(df).where(F.isnan("prediction")).count() == 0


def test_same_rows_give_same_model_in_any_order(spark, sf_small):
    rows = clean_rows(spark, sf_small)
    preset = B.Preset(rounds=4, max_depth=4, learning_rate=0.25, subsample=0.8, seed=42)
    feats = list(B.C.FEATURE_SETS["full"])
    a = B.fit(rows, feats, preset)
    b = B.fit(rows.orderBy(F.rand(7)).repartition(5), feats, preset)
    pa = {r[0]: r[1] for r in a.predict(rows).select("row_id", "prediction").collect()}
    pb = {r[0]: r[1] for r in b.predict(rows).select("row_id", "prediction").collect()}
    assert pa == pb


def test_error_by_round_falls_and_ends_at_final_model(spark, sf_small):
    rows = clean_rows(spark, sf_small)
    feats = list(B.C.FEATURE_SETS["full"])
    fitted = B.fit(rows, feats, B.Preset(rounds=6, max_depth=3, learning_rate=0.25))
    errs = fitted.errors_by_round(rows)
    assert len(errs) == 6 and errs[-1] < errs[0]
    mse = M.regression_metrics(fitted.predict(rows)).collect()[0]["mse"]
    assert errs[-1] == pytest.approx(mse, rel=1e-9)


def test_missing_values_take_the_side_that_fits_them(spark):
    # Missing rows belong with the high values of x and with the low values of y.
    rows = [(i, None if i % 4 == 0 else float(i), None if i % 4 == 1 else float(i), 0.0) for i in range(40)]
    high = [(k, x, y, 10.0 if x is None or x > 20 else 0.0) for k, x, y, _ in rows]
    low = [(k, x, y, 10.0 if y is not None and y > 20 else 0.0) for k, x, y, _ in rows]
    for made in (high, low):
        df = spark.createDataFrame(made, "row_id long, x double, y double, label double")
        fitted = B.fit(df, ["x" if made is high else "y"], B.Preset(rounds=1, max_depth=1, learning_rate=0.2), keep_invalid=True)
        assert all(r.prediction == pytest.approx(r.label) for r in fitted.predict(df).collect())


def test_saved_model_scores_alike_in_another_session(spark, scratch_dir):
    df = spark.createDataFrame([(i, float(i % 7), float(i % 5), float(i % 7 > 3) * i) for i in range(200)], "row_id long, x double, y double, label double")
    fitted = B.fit(df, ["x", "y"], B.Preset(rounds=5, max_depth=3, learning_rate=0.25, subsample=0.8), keep_invalid=True)
    fitted.save(f"{scratch_dir}/model")
    other = spark.newSession()
    loaded = B.load(other, f"{scratch_dir}/model")
    assert (loaded.features, loaded.n_train) == (("x", "y"), 200)
    want = {r.row_id: r.prediction for r in fitted.predict(df).collect()}
    assert {r.row_id: r.prediction for r in loaded.predict(df.drop("label")).collect()} == want


def test_gains_of_two_stumps_match_hand_computation(spark, scratch_dir):
    # First tree: x splits 4 labels after the second row, squared error 131 -> 10.  Second tree: its targets are
    # -2, 2, -4 and 4, twice the residuals; a split after the third leaves 40 -> 56/3.
    df = spark.createDataFrame([(0, 0.0, 0.0, 5.0), (1, 1.0, 2.0, 5.0), (2, 2.0, 10.0, 5.0), (3, 3.0, 14.0, 5.0)], "row_id long, x double, label double, same double")
    df = df.withColumn("z", F.when(F.col("x") > 2, 1.0).otherwise(0.0))
    B.fit(df, ["x", "same"], B.Preset(rounds=2, max_depth=1, learning_rate=0.25)).save(f"{scratch_dir}/one")
    assert {r.feature: r.gain for r in B.feature_gains(spark, f"{scratch_dir}/one").collect()} == {"x": pytest.approx(1.0), "same": 0.0}
    # With x in steps of two rows, only z can make the second split.
    steps = df.withColumn("x", F.floor(F.col("x") / 2).cast("double"))
    B.fit(steps, ["x", "same", "z"], B.Preset(rounds=2, max_depth=1, learning_rate=0.25)).save(f"{scratch_dir}/two")
    got = {r.feature: r.gain for r in B.feature_gains(spark, f"{scratch_dir}/two").collect()}
    first, second = 131 - 10, 40 - 56 / 3
    assert got == {"x": pytest.approx(first / (first + second)), "same": 0.0, "z": pytest.approx(second / (first + second))}
    B.fit(df, ["same"], B.Preset(rounds=2, max_depth=1, learning_rate=0.25)).save(f"{scratch_dir}/none")
    assert [tuple(r) for r in B.feature_gains(spark, f"{scratch_dir}/none").collect()] == [("same", 0.0)]


def test_a_fit_takes_few_jobs_and_gives_the_same_trees_over_any_tasks(spark, monkeypatch):
    df = spark.range(4000).selectExpr("id AS row_id", "double(id % 61) AS x", "double(id % 47) AS y", "double((id % 61) * (id % 47) % 101) AS label")
    preset, found = B.Preset(rounds=12, max_depth=4, learning_rate=0.25, subsample=0.8), []
    for rows in (10_000, 2_000):  # one task, two tasks
        monkeypatch.setattr(B, "TASK_ROWS", rows)
        spark.sparkContext.setJobGroup(f"fit {rows}", "")
        fitted = B.fit(df, ["x", "y"], preset)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {rows}")) < 30
        found.append({r.row_id: r.prediction for r in fitted.predict(df).collect()})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found[0] == found[1]


def test_storage_without_a_mount_fits_the_same_stumps(spark, monkeypatch):
    monkeypatch.setattr(B, "mounted_path", lambda *_: None)
    test_two_stumps_match_hand_computation(spark)
