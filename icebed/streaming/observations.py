"""Streaming jobs over observation points.

Each job reads the observation table as a file stream, drops points already
seen in any earlier batch (streaming ``dropDuplicates`` on row_id keeps the
seen ids in the state store, spread over the shuffle partitions), and keeps
its progress in a checkpoint under the shared checkpoint folder.  A stopped
job restarts where it stopped: the file sink and the checkpoint together write
every point exactly once.  Late points are never dropped: no watermark is set,
so running tallies count a point in its own day or flight however late it
arrives.

For large streams set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so the seen-id state lives on local disk rather than in the
JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, is_missing, speed
from icebed.operators.boosting import FittedModel
from icebed.sources.tables import table_path
from icebed.workspace import fingerprint, is_file, job_folder

PROFILED = list(C.SURFACE) + [C.SPEED, C.TARGET]


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream in arrival order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for that name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def new_points(stream: DataFrame) -> DataFrame:
    """Points whose row_id was not seen in this or any earlier batch."""
    return stream.dropDuplicates([C.ROW_ID])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(df: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table until the input is drained."""
    _run(df.writeStream.format("parquet").outputMode("append").option("path", table)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def replace_table_each_batch(df: DataFrame, table: str, checkpoint: str, finish=None) -> None:
    """Run a streaming aggregation in complete mode, rewriting the result table
    after every batch (optionally reshaped by ``finish``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(table)

    _run(df.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Table and progress folder of a job.  A source that is a single file is known by its
    content too: when it is replaced, the job starts anew.  Folder sources only grow."""
    path = table_path(source, "surface_points")
    mark = fingerprint(spark, path)[1:] if is_file(spark, path) else ()
    base = job_folder(spark, job, source, *map(str, mark))
    return f"{base}/table", f"{base}/checkpoint"


def ingest_observations(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every new point of the stream at ``source`` to ``table``."""
    append_to_table(new_points(read_stream(spark, source, max_files_per_trigger)), table, checkpoint)
    return spark.read.parquet(table)


def missing_profile(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running null-or-NaN counts of the measurements, speed and label."""
    pts = new_points(read_stream(spark, source, max_files_per_trigger)).withColumn(C.SPEED, speed())
    counts = pts.agg(*[F.count_if(is_missing(c)).alias(c) for c in PROFILED])

    def finish(batch: DataFrame) -> DataFrame:
        stack = ", ".join(f"'{c}', `{c}`" for c in PROFILED)
        long = batch.selectExpr(f"stack({len(PROFILED)}, {stack}) as (feature, n_missing)")
        return long.withColumn("line", F.concat("feature", F.lit(" NaNs: "), F.col("n_missing").cast("string")))

    replace_table_each_batch(counts, table, checkpoint, finish)
    return spark.read.parquet(table)


def flight_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-flight points, labelled points and first and last time."""
    pts = new_points(read_stream(spark, source, max_files_per_trigger))
    agg = pts.groupBy(F.upper(F.trim(C.FLIGHT)).alias(C.FLIGHT)).agg(
        F.count("*").alias("n_points"),
        F.count_if(is_finite(C.TARGET)).alias("n_labelled"),
        F.min(C.MEASURED_AT).alias("first_at"),
        F.max(C.MEASURED_AT).alias("last_at"),
    )
    replace_table_each_batch(agg, table, checkpoint)
    return spark.read.parquet(table)


def utc_day(c: str = C.MEASURED_AT):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros(`{c}`) / 86400000000) AS INT))")


def daily_points(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-day points, labelled points and mean label (UTC days)."""
    pts = new_points(read_stream(spark, source, max_files_per_trigger)).where(F.col(C.MEASURED_AT).isNotNull())
    labelled = is_finite(C.TARGET)
    agg = pts.groupBy(utc_day().alias("day")).agg(
        F.count("*").alias("n_points"),
        F.count_if(labelled).alias("n_labelled"),
        F.avg(F.when(labelled, F.col(C.TARGET))).alias("mean_label"),
    )
    replace_table_each_batch(agg, table, checkpoint)
    return spark.read.parquet(table)


def score_observations(spark: SparkSession, source: str, model: FittedModel, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each new clean point with ``model`` and append (row_id, label, prediction)."""
    pts = new_points(read_stream(spark, source, max_files_per_trigger)).withColumn(C.SPEED, speed())
    cond = F.lit(True)
    for c in list(model.features) + [C.TARGET]:
        cond = cond & is_finite(c)
    clean = pts.where(cond).select(C.ROW_ID, *model.features, F.col(C.TARGET).alias(C.LABEL))
    scored = model.predict(clean).select(C.ROW_ID, C.LABEL, "prediction")
    append_to_table(scored, table, checkpoint)
    return spark.read.parquet(table)


# Jobs over the observation table of a table folder.

def stream_ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, restartable stream ingest of the observation table."""
    return ingest_observations(spark, table_path(folder, "surface_points"),
                               *_folders(spark, "stream_ingest_observations", folder))


def stream_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Running missing-value profile of streamed observations."""
    return missing_profile(spark, table_path(folder, "surface_points"),
                           *_folders(spark, "stream_missing_profile", folder))


def stream_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-flight tally of streamed observations."""
    return flight_counts(spark, table_path(folder, "surface_points"), *_folders(spark, "stream_flight_counts", folder))


def stream_daily_points(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-day count and mean label of streamed observations."""
    return daily_points(spark, table_path(folder, "surface_points"), *_folders(spark, "stream_daily_points", folder))


def stream_score_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed clean observations with the deep model fitted on the
    training split of the stored clean rows.  The model is saved, so a restarted
    stream goes on with the same one."""
    from icebed.plans.models import stored_split_model

    model = stored_split_model(spark, folder)
    return score_observations(spark, table_path(folder, "surface_points"), model,
                              *_folders(spark, "stream_score_observations", folder))


# Reference SQL (DuckDB): the final result of each stream once the whole table
# has been read, whatever the batch boundaries.

_DISTINCT = "(SELECT DISTINCT ON (row_id) * FROM surface_points)"
_FIN = ("(track_bed_target IS NOT NULL AND lower(CAST(track_bed_target AS VARCHAR)) "
        "NOT IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity'))")

STREAM_INGEST_OBSERVATIONS_SQL = f"SELECT * FROM {_DISTINCT} t"

STREAM_FLIGHT_COUNTS_SQL = f"""
SELECT upper(trim(flight)) AS flight, count(*) AS n_points, count(*) FILTER (WHERE {_FIN}) AS n_labelled,
       min(measured_at) AS first_at, max(measured_at) AS last_at
FROM {_DISTINCT} t GROUP BY upper(trim(flight))
"""

STREAM_DAILY_POINTS_SQL = f"""
SELECT CAST(timezone('UTC', measured_at) AS DATE) AS day, count(*) AS n_points,
       count(*) FILTER (WHERE {_FIN}) AS n_labelled, avg(track_bed_target) FILTER (WHERE {_FIN}) AS mean_label
FROM {_DISTINCT} t WHERE measured_at IS NOT NULL GROUP BY 1
"""
