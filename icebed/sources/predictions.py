"""Prediction files: CSV part folders, single-file exports and report files.

Spark's CSV writer prints NaN as ``NaN`` and infinities as ``Infinity`` /
``-Infinity``, and its reader parses them back, so every written value reads
back unchanged; null cells are written empty and read back as null.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from icebed import columns as C
from icebed.workspace import list_files, remove_tree, write_text_file

PART_GLOB = "part-*.csv"


def read_prediction_parts(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Union of the ``part-*.csv`` files under ``folder`` (recursively), every
    column a double; ``source_file`` names the file a row came from."""
    reader = spark.read.option("header", True).option("pathGlobFilter", PART_GLOB).option(
        "recursiveFileLookup", True)
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, DoubleType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(folder)
    if columns is None:
        df = df.select(*[F.col(c).try_cast("double").alias(c) for c in df.columns])
    return df.withColumn("source_file", F.input_file_name())


def write_prediction_parts(df: DataFrame, folder: str, features, by: str | None = None) -> None:
    """CSV part files with header: label, prediction, then the features; one
    sub-folder per value of ``by`` when given.  Replaces earlier output."""
    cols = [C.LABEL, "prediction", *features]
    if by is not None:
        df.select(by, *cols).write.mode("overwrite").partitionBy(by).option("header", True).csv(folder)
    else:
        df.select(*cols).write.mode("overwrite").option("header", True).csv(folder)


def export_single_csv(spark: SparkSession, df: DataFrame, folder: str, by: str, columns) -> dict[str, str]:
    """One CSV file with a header per value of ``by``: ``<folder>/<value>.csv``.

    Every task encodes the rows it already holds into header-less part files,
    one per group, with no shuffle, so a group of any size is encoded by as
    many tasks as hold its rows.  One small task per group then copies the
    group's parts, byte for byte after the header line, into the single file;
    that copy is the only serial step, since a single file has a single writer.
    """
    staging = f"{folder}/_staging"
    df.select(by, *columns).write.mode("overwrite").partitionBy(by).option("header", False).csv(staging)
    groups = [(unquote(sub[len(by) + 1:]), sub, f"{sub[len(by) + 1:]}.csv")
              for sub in list_dirs(spark, staging) if sub.startswith(f"{by}=")]
    if groups:
        header = ",".join(columns) + "\n"
        plan = spark.createDataFrame(groups, "value string, staged string, file string")
        plan.repartition(len(groups)).mapInPandas(
            lambda batches: _join_parts(batches, folder, header), "value string, bytes bigint").collect()
    remove_tree(spark, staging)
    return {value: f"{folder}/{file}" for value, _, file in groups}


def _join_parts(batches, folder: str, header: str):
    """Write each target file: the header, then its part files in order.  Only
    ``folder`` is read as a URI, so escaped group names stay as they are.  An
    attempt writes a file of its own and moves it into place when complete,
    so a retried or speculative attempt never leaves a partial file."""
    import pandas as pd
    from pyarrow import fs as pafs
    from pyspark import TaskContext

    ctx = TaskContext.get()
    tag = f"{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "0-0"
    fs, root = pafs.FileSystem.from_uri(_uri(folder))
    for batch in batches:
        sizes = []
        for staged, file in zip(batch["staged"], batch["file"]):
            found = fs.get_file_info(pafs.FileSelector(f"{root}/_staging/{staged}"))
            parts = sorted(f.path for f in found if f.base_name.startswith("part-") and f.base_name.endswith(".csv"))
            path = f"{root}/{file}"
            tmp = f"{path}.attempt-{tag}"
            written = 0
            with fs.open_output_stream(tmp) as out:
                out.write(header.encode("utf-8"))
                for part in parts:
                    with fs.open_input_stream(part) as src:
                        while chunk := src.read(16 << 20):
                            out.write(chunk)
                            written += len(chunk)
            fs.move(tmp, path)
            sizes.append(written)
        yield pd.DataFrame({"value": batch["value"], "bytes": sizes})


def _uri(path: str) -> str:
    """A path in the form Arrow's file systems accept (``file:/x`` names a local path)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def count_csv_rows(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(run, n_rows): data lines of each exported file, read back by Spark."""
    if not files:
        return spark.createDataFrame([], "run string, n_rows bigint")
    names = spark.createDataFrame([(k, v.rsplit("/", 1)[-1]) for k, v in files.items()], "run string, file string")
    schema = "label double, prediction double"
    # input_file_name() is a URI: decode its percent escapes ('+' stays literal).
    base = F.url_decode(F.replace(F.regexp_extract(F.input_file_name(), "([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    counts = (spark.read.option("header", True).schema(schema).csv(list(files.values()))
              .groupBy(base.alias("file")).agg(F.count("*").alias("n_rows")))
    return names.join(counts, "file").select("run", "n_rows")


def write_report_files(spark: SparkSession, lines: DataFrame, folder: str, name: str, by: str = "run") -> dict[str, str]:
    """Write each group's report lines, in line order, to ``<folder>/<group>/<name>``.

    Reports hold a few lines per group, so they are gathered on the driver and
    written through the Hadoop file system API.
    """
    groups: dict[str, list[tuple[int, str]]] = {}
    for r in lines.select(by, "line_no", "line").collect():
        groups.setdefault(r[0], []).append((r[1], r[2]))
    paths = {}
    for g, rows in groups.items():
        path = f"{folder}/{g}/{name}"
        write_text_file(spark, path, "".join(f"{t}\n" for _, t in sorted(rows)))
        paths[g] = path
    return paths


__all__ = [
    "read_prediction_parts",
    "write_prediction_parts",
    "export_single_csv",
    "count_csv_rows",
    "write_report_files",
    "list_files",
]
