"""Jobs that fit something once on the observation table, save it, and apply it
unchanged to later text exports, labelled or not."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, speed
from icebed.operators import boosting as B
from icebed.operators.cleaning import distinct_rows, finite_observations, keep_finite
from icebed.operators.scaling import preprocess_pipeline
from icebed.plans import sqltext as sq
from icebed.plans.models import deep_full_model
from icebed.plans.observations import KEEP_FINITE_ROWS_SQL
from icebed.plans.text_export import INGEST_OBSERVATION_CSV_SQL
from icebed.sources.tables import surface_csv, surface_points
from icebed.sources.text import parse_observations
from icebed.workspace import job_folder

FEATURES = list(C.FEATURE_SETS["full"])
SCALED = "scaled"


class NoObservations(ValueError):
    """There is no clean observation row to fit on."""


def export_rows(lines: DataFrame) -> DataFrame:
    """(row_id, features, label) of every distinct line whose eight features are finite; a label
    that is missing or infinite is null."""
    rows = keep_finite(parse_observations(lines).withColumn(C.SPEED, speed()), FEATURES)
    return rows.select(C.ROW_ID, *FEATURES, F.when(is_finite(C.TARGET), F.col(C.TARGET)).alias(C.LABEL))


def score_export(spark: SparkSession, model: str, lines: DataFrame, out: str) -> DataFrame:
    """Predictions for the usable lines of an export by the model saved in ``model``, written to ``out``."""
    scored = B.load(spark, model).predict(export_rows(lines))
    scored.select(C.ROW_ID, C.LABEL, "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_new_export(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the deep preset on all clean observation rows, save it, and score the text export with
    the model as loaded from storage."""
    out = job_folder(spark, "score_new_export", folder)
    deep_full_model(spark, folder).save(f"{out}/model")
    return score_export(spark, f"{out}/model", surface_csv(spark, folder), f"{out}/predictions")


def save_scaler(points: DataFrame, path: str) -> None:
    """Fit the feature preprocessing on the clean rows of ``points`` and save it, replacing an earlier one."""
    rows = finite_observations(points)
    if rows.isEmpty():
        raise NoObservations("cannot fit the preprocessing: no observation has eight finite features and a finite label")
    preprocess_pipeline(FEATURES, SCALED).fit(distinct_rows(rows)).write().overwrite().save(path)


def scale_export(path: str, lines: DataFrame) -> DataFrame:
    """(row_id, features) of the usable lines of an export, scaled by the preprocessing saved in ``path``."""
    scaled = PipelineModel.load(path).transform(export_rows(lines))
    values = scaled.select(C.ROW_ID, vector_to_array(SCALED).alias(SCALED))
    return values.select(C.ROW_ID, *(F.col(SCALED)[k].alias(c) for k, c in enumerate(FEATURES)))


def scale_new_export(spark: SparkSession, folder: str) -> DataFrame:
    """The text export, standardized with the statistics of the observation table."""
    path = f"{job_folder(spark, 'scale_new_export', folder)}/preprocessing"
    save_scaler(surface_points(spark, folder), path)
    return scale_export(path, surface_csv(spark, folder))


# Reference SQL (DuckDB).

_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FEATURES)
_SCALED = ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END AS {c}" for c in FEATURES)


SCALE_NEW_EXPORT_SQL = f"""
WITH s AS (SELECT {_STATS} FROM ({KEEP_FINITE_ROWS_SQL})),
r AS (SELECT *, sqrt(surf_vx * surf_vx + surf_vy * surf_vy) AS velocity_magnitude FROM ({INGEST_OBSERVATION_CSV_SQL}))
SELECT row_id, {_SCALED} FROM r, s WHERE {" AND ".join(sq.finite(c) for c in FEATURES)}
"""
