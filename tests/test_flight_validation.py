import random

import pytest
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.operators import boosting as B
from icebed.operators.cleaning import distinct_rows, finite_observations
from icebed.plans import flight_validation as V
from icebed.plans.observations import clean_rows
from icebed.sources.tables import surface_points
from icebed.workspace import job_folder, read_text_file

SMALL = B.Preset(rounds=3, max_depth=3, learning_rate=0.1)


def test_groups_are_dealt_evenly():
    rng = random.Random(9)
    sizes = {f"F{k}": rng.randrange(1, 100) for k in range(60)} | {None: 400}
    dealt = V.deal_groups(sizes)
    held = [sum(n for k, n in sizes.items() if dealt[k] == fold) for fold in range(1, 6)]
    assert max(held) - min(held) < 100
    shuffled = dict(rng.sample(sorted(sizes.items(), key=str), len(sizes)))
    assert V.deal_groups(shuffled) == dealt
    assert sorted(V.deal_groups(dict.fromkeys("abcde", 1)).values()) == [1, 2, 3, 4, 5]
    with pytest.raises(V.TooFewFlights):
        V.deal_groups(dict.fromkeys("abcd", 10))


def test_every_row_is_scored_without_its_flight(spark, sf_small, monkeypatch, capsys):
    monkeypatch.setattr(B, "SHALLOW", SMALL)
    got = V.cross_validate_by_flight(spark, sf_small)
    assert got.columns == ["row_id", "flight", "fold", "label", "prediction"]
    assert got.count() == clean_rows(spark, sf_small).count() == got.select("row_id").distinct().count()
    assert got.groupBy("flight").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    assert got.where("flight != upper(trim(flight))").isEmpty()
    assert sorted(r[0] for r in got.select("fold").distinct().collect()) == [1, 2, 3, 4, 5]
    report = read_text_file(spark, f"{job_folder(spark, 'cross_validate_by_flight', sf_small)}/report.txt").splitlines()
    assert len(report) == 18 and report[0].startswith("fold 1 RMSE: ") and report[-1].startswith("all rows R²: ")
    assert report[0] in capsys.readouterr().out


def test_a_changed_label_leaves_its_own_fold_alone(spark, sf_small):
    rows = distinct_rows(finite_observations(surface_points(spark, sf_small), V.flight_key().alias(C.FLIGHT))).persist()
    before = {r.row_id: r for r in V.cross_validate(rows, SMALL).collect()}
    one = min(before)
    changed = rows.withColumn(C.LABEL, F.when(F.col("row_id") == one, 1e6).otherwise(F.col(C.LABEL)))
    after = {r.row_id: r for r in V.cross_validate(changed, SMALL).collect()}
    fold = before[one].fold
    assert all(after[k].prediction == r.prediction for k, r in before.items() if r.fold == fold)
    assert any(after[k].prediction != r.prediction for k, r in before.items() if r.fold != fold)
