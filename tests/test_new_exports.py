import pytest
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators import boosting as B
from icebed.plans import models, new_exports, text_export
from icebed.sources.tables import surface_csv, surface_points
from icebed.workspace import job_folder
from tests.oracle import assert_matches


@pytest.fixture()
def small_presets(monkeypatch):
    monkeypatch.setattr(B, "DEEP", B.Preset(rounds=8, max_depth=5, learning_rate=0.25, subsample=0.8, seed=42))
    for mod in (models, text_export):
        monkeypatch.setattr(mod, "_cache", {})


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_scaled_export_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(new_exports.scale_new_export(spark, folder), new_exports.SCALE_NEW_EXPORT_SQL, folder, key=["row_id"], rel=1e-9, abs_tol=1e-9)


def test_scaled_values_do_not_depend_on_other_lines(spark, sf_small, scratch_dir):
    new_exports.save_scaler(surface_points(spark, sf_small), f"{scratch_dir}/scaler")
    lines = surface_csv(spark, sf_small)
    whole = {r.row_id: r for r in new_exports.scale_export(f"{scratch_dir}/scaler", lines).collect()}
    some = new_exports.scale_export(f"{scratch_dir}/scaler", lines.where("_c0 % 7 = 0")).collect()
    assert some and all(whole[r.row_id] == r for r in some)
    with pytest.raises(new_exports.NoObservations):
        new_exports.save_scaler(surface_points(spark, sf_small).where("false"), f"{scratch_dir}/none")


def test_constant_features_and_a_single_row_scale_to_zero(spark, sf_small, scratch_dir):
    one = surface_points(spark, sf_small).where(" AND ".join(f"abs({c}) < 1e9" for c in (*C.SURFACE, C.TARGET))).limit(1)
    new_exports.save_scaler(one, f"{scratch_dir}/one")
    row = new_exports.scale_export(f"{scratch_dir}/one", surface_csv(spark, sf_small)).first()
    assert set(row[1:]) == {0.0}


def test_saved_model_scores_the_export(spark, sf_mid, small_presets, scratch_dir):
    got = new_exports.score_new_export(spark, sf_mid)
    usable = new_exports.export_rows(surface_csv(spark, sf_mid))
    assert got.count() == usable.count() == got.select("row_id").distinct().count()
    assert got.where("isnan(prediction) OR prediction IS NULL").isEmpty()
    # Another session, other labels and fewer lines: the same predictions.
    model = f"{job_folder(spark, 'score_new_export', sf_mid)}/model"
    lines = surface_csv(spark.newSession(), sf_mid).where("_c0 % 3 = 0").withColumn(C.TARGET, F.lit("1"))
    again = {r.row_id: r.prediction for r in new_exports.score_export(spark.newSession(), model, lines, f"{scratch_dir}/again").collect()}
    assert again and again == {r.row_id: r.prediction for r in got.collect() if r.row_id in again}
    labelled = got.where("label IS NOT NULL")
    errors = labelled.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)), F.var_pop("label")).first()
    assert 1 - errors[0] / errors[1] > 0.5


def test_importance_has_a_row_for_every_feature(spark, sf_mid, small_presets):
    rows = text_export.feature_importance_by_set(spark, sf_mid).collect()
    for name in text_export.SETS:
        gains = {r.feature: r.gain for r in rows if r.feature_set == name}
        assert set(gains) == set(C.FEATURE_SETS[name])
        assert all(0 <= g <= 1 for g in gains.values()) and sum(gains.values()) == pytest.approx(1, abs=1e-6)
    assert len(rows) == 21
