"""Jobs over the text export of observations: typed ingest, the in-sample
shallow fit, the three-feature-set study and the prediction map."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, is_missing, speed
from icebed.operators import boosting as B
from icebed.operators import diagnostics as D
from icebed.operators import metrics as M
from icebed.operators import sampling as S
from icebed.operators import scaling
from icebed.sources import text
from icebed.sources.tables import surface_csv, table_path
from icebed.workspace import fingerprint, job_folder

SEED = 42
SETS = ("full", "components", "speed")
_cache: dict = {}


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return text.parse_observations(surface_csv(spark, folder))


def ingest_observation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text export into a typed observation table, written to the job
    folder (replacing earlier output); returns the written table."""
    out = f"{job_folder(spark, 'ingest_observation_csv', folder)}/observations"
    return ingest(spark, table_path(folder, "surface_csv"), out, fmt="parquet")


def ingest(spark: SparkSession, input_path: str, output_path: str, fmt: str = "csv") -> DataFrame:
    """Read a text export (a CSV file, or a Parquet table of text cells), parse
    it, write the typed table to ``output_path`` and return it."""
    raw = text.read_observation_csv(spark, input_path) if fmt == "csv" else spark.read.parquet(input_path)
    text.write_observations(text.parse_observations(raw), output_path)
    return spark.read.parquet(output_path)


def _memo(spark, folder, recipe, build):
    key = (spark.sparkContext.applicationId, fingerprint(spark, table_path(folder, "surface_csv")), recipe)
    if key not in _cache:
        _cache[key] = build()
    return _cache[key]


def report(lines: DataFrame) -> list[str]:
    """Console report lines of a one-row metrics table."""
    out = [r["line"] for r in lines.orderBy("line_no").collect()]
    for x in out:
        print(x)
    return out


def csv_in_sample_shallow(spark: SparkSession, folder: str) -> DataFrame:
    """Shallow preset fitted and scored on the same rows of the text export:
    rows with a null or NaN anywhere, or an infinite label, are dropped."""
    rows = typed(spark, folder).withColumn(C.SPEED, speed())
    keep = F.lit(True)
    for c in rows.columns:
        keep = keep & ~is_missing(c) if c != C.ROW_ID else keep & F.col(c).isNotNull()
    rows = rows.where(keep & is_finite(C.TARGET)).withColumnRenamed(C.TARGET, C.LABEL)
    feats = list(C.FEATURE_SETS["full"])
    fitted = B.fit(rows, feats, B.SHALLOW)
    m = M.regression_metrics(fitted.predict(rows)).persist()
    report(M.report_lines(m, M.CONSOLE_KEYS, ("rmse", "mae", "r2"), digits=3))
    return m


def study_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parsed lines with every value finite, plus speed; persisted."""
    def build():
        rows = typed(spark, folder).withColumn(C.SPEED, speed())
        keep = F.lit(True)
        for c in list(C.FEATURE_SETS["full"]) + [C.TARGET]:
            keep = keep & is_finite(c)
        rows = rows.where(keep & F.col(C.ROW_ID).isNotNull()).withColumnRenamed(C.TARGET, C.LABEL)
        return rows.persist(StorageLevel.MEMORY_AND_DISK)
    return _memo(spark, folder, "study_rows", build)


def study_scaler(spark: SparkSession, folder: str) -> dict:
    feats = list(C.FEATURE_SETS["full"])
    return _memo(spark, folder, "study_scaler",
                 lambda: scaling.collect_scaler(scaling.fit_scaler(study_rows(spark, folder), feats, ddof=0)))


def study_split(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled rows with one exact split shared by all feature sets."""
    def build():
        scaled = scaling.apply_scaler(study_rows(spark, folder), study_scaler(spark, folder))
        return S.split_exact(scaled, 0.2, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    return _memo(spark, folder, "study_split", build)


def study_model(spark: SparkSession, folder: str, feature_set: str) -> B.FittedModel:
    def build():
        train = study_split(spark, folder).where("split = 'train'")
        return B.fit(train, C.FEATURE_SETS[feature_set], B.DEEP)
    return _memo(spark, folder, f"study_model/{feature_set}", build)


def study_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of every feature set with label and prediction, tagged by set;
    the three models are fitted concurrently."""
    test = study_split(spark, folder).where("split = 'test'")
    B.concurrently({s: (lambda s=s: study_model(spark, folder, s)) for s in SETS})
    parts = [study_model(spark, folder, s).predict(test).select(
        F.lit(s).alias("feature_set"), C.ROW_ID, C.LABEL, "prediction") for s in SETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_feature_set_study(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the deep preset on three feature sets sharing one
    scaled split, with the residual chart tables written to the job folder."""
    split = study_split(spark, folder)
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                 F.count_if(F.col("split") == "test").alias("n_test")).collect()[0]
    preds = study_predictions(spark, folder)
    out = job_folder(spark, "csv_feature_set_study", folder)
    res = D.residuals(preds).persist()
    by = ["feature_set"]
    D.histogram(res, bins=50, by=by).write.mode("overwrite").parquet(f"{out}/histogram_50")
    D.histogram_kde(res, bins=50, by=by).write.mode("overwrite").parquet(f"{out}/histogram_50_curve")
    D.histogram(res, bins=100, by=by, density=True).write.mode("overwrite").parquet(f"{out}/density_100")
    D.kde(res, by=by).write.mode("overwrite").parquet(f"{out}/kde")
    mapped = min(5000, study_rows(spark, folder).count())
    prediction_map(spark, folder, mapped).write.mode("overwrite").parquet(f"{out}/prediction_map")
    m = M.regression_metrics(res, by=by)
    return m.select("feature_set", F.lit(counts["n_train"]).cast("bigint").alias("n_train"),
                    F.lit(counts["n_test"]).cast("bigint").alias("n_test"), "mse", "rmse", "mae", "r2")


def prediction_map(spark: SparkSession, folder: str, count: int = 5000) -> DataFrame:
    """Predictions of the 'full' study model at the map positions of ``count``
    rows drawn from all kept rows (training and test alike)."""
    rows = study_rows(spark, folder)
    drawn = S.sample_n(rows, count, SEED)
    scaled = scaling.apply_scaler(drawn, study_scaler(spark, folder))
    scored = study_model(spark, folder, "full").predict(scaled).select(C.ROW_ID, "prediction")
    return drawn.select(C.ROW_ID, "surf_x", "surf_y").join(scored, C.ROW_ID)


def feature_importance_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of the split gains of the study's model for its feature set; the
    models are saved in the job folder, and the gains are read from there."""
    out = job_folder(spark, "feature_importance_by_set", folder)
    study_split(spark, folder)
    fitted = B.concurrently({s: (lambda s=s: study_model(spark, folder, s)) for s in SETS})
    parts = []
    for s in SETS:
        fitted[s].save(f"{out}/{s}")
        parts.append(B.feature_gains(spark, f"{out}/{s}").select(F.lit(s).alias("feature_set"), "feature", "gain"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB) for the typed ingest.

_CELL = """CASE
  WHEN regexp_full_match(lower(trim({c})), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE)
  WHEN lower(trim({c})) IN ('inf', '+inf', 'infinity') THEN 'Infinity'::DOUBLE
  WHEN lower(trim({c})) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
  WHEN lower(trim({c})) = 'nan' THEN 'NaN'::DOUBLE
  ELSE NULL END"""

INGEST_OBSERVATION_CSV_SQL = f"""
SELECT CAST(trim(_c0) AS BIGINT) AS row_id, {", ".join(_CELL.format(c=c) + f" AS {c}" for c in text.TEXT_COLUMNS)}
FROM (SELECT DISTINCT ON (_c0) * FROM surface_csv) t
"""
