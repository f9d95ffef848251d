"""Choosing tree depth and learning rate by the error on flights that a model never saw."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from icebed import columns as C
from icebed.operators import boosting as B
from icebed.operators import metrics as M
from icebed.operators.cleaning import distinct_rows, finite_observations
from icebed.plans.flight_validation import FEATURES, flight_key, with_folds
from icebed.sources.tables import surface_points
from icebed.workspace import checkpoint_root, job_folder


def settings() -> list[B.Preset]:
    """The shallow preset with each depth and learning rate of the two presets, in order."""
    both = (B.SHALLOW, B.DEEP)
    values = product(sorted({p.max_depth for p in both}), sorted({p.learning_rate for p in both}))
    return [replace(B.SHALLOW, max_depth=d, learning_rate=r) for d, r in values]


def tune(rows: DataFrame, model: str, choices: list[B.Preset]) -> DataFrame:
    """One row for each of ``choices`` with its error on the first fold of flights; the others train.

    The choice with the least RMSE (ties: the first) is fitted on all ``rows`` and saved in
    ``model``.  The fits run side by side."""
    checkpoint_root(rows.sparkSession)
    dealt = with_folds(rows).checkpoint()
    train, test = dealt.where("fold != 1"), dealt.where("fold = 1")
    n_train, n_test = train.count(), test.count()
    errors = lambda preset: M.regression_metrics(B.fit(train, FEATURES, preset, n_rows=n_train).predict(test)).first()
    found = B.concurrently({k: (lambda p=p: errors(p)) for k, p in enumerate(choices)})
    best = min(found, key=lambda k: (found[k]["rmse"], k))
    B.fit(dealt, FEATURES, choices[best], n_rows=n_train + n_test).save(model)
    return rows.sparkSession.createDataFrame(
        [(p.max_depth, p.learning_rate, n_train, n_test, found[k]["rmse"], found[k]["mae"], found[k]["r2"], k == best) for k, p in enumerate(choices)],
        "max_depth int, learning_rate double, n_train bigint, n_test bigint, rmse double, mae double, r2 double, chosen boolean")


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of four settings on held-out flights; the best one's model is saved in the job folder."""
    rows = distinct_rows(finite_observations(surface_points(spark, folder), flight_key().alias(C.FLIGHT)))
    return tune(rows, f"{job_folder(spark, 'tune_boosted_trees', folder)}/model", settings())
