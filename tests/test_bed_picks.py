import math

import pytest
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators import boosting as B
from icebed.plans import tuning
from icebed.plans.flight_validation import TooFewFlights
from icebed.plans.observations import clean_rows
from icebed.workspace import job_folder

SMALL = B.Preset(rounds=12, max_depth=4, learning_rate=0.5)


def test_best_setting_is_chosen_on_unseen_flights_and_saved(spark, sf_small, monkeypatch):
    monkeypatch.setattr(B, "SHALLOW", B.Preset(rounds=2, max_depth=2, learning_rate=0.1))
    monkeypatch.setattr(B, "DEEP", B.Preset(rounds=9, max_depth=3, learning_rate=0.9))
    got = tuning.tune_boosted_trees(spark, sf_small).collect()
    clean = clean_rows(spark, sf_small)
    assert [(r.max_depth, r.learning_rate) for r in got] == [(2, 0.1), (2, 0.9), (3, 0.1), (3, 0.9)]
    assert {r.n_train + r.n_test for r in got} == {clean.count()} and len({r.n_test for r in got}) == 1
    best = [r for r in got if r.chosen]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in got)
    model = B.load(spark, f"{job_folder(spark, 'tune_boosted_trees', sf_small)}/model")
    assert model.n_train == clean.count() and len(model.trees.trees) == 2
    assert model.trees.getMaxDepth() == best[0].max_depth
    assert model.predict(clean).where(F.col("prediction").isNull()).isEmpty()


def test_tuning_needs_a_flight_for_every_fold(spark, scratch_dir):
    rows = spark.createDataFrame([(i, "AB"[i % 2]) for i in range(10)], f"{C.ROW_ID} long, {C.FLIGHT} string")
    with pytest.raises(TooFewFlights):
        tuning.tune(rows, f"{scratch_dir}/model", tuning.settings())
