"""Observation tables exported as text: every cell read as a string, then
turned into a number or a missing value by one rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import parse_number

INDEX = "_c0"
TEXT_COLUMNS = C.SURFACE + (C.TARGET,)


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header whose first column is the unnamed row index
    (Spark names it ``_c0``); no type inference, every cell stays text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def parse_observations(text: DataFrame) -> DataFrame:
    """Typed observations from text cells, one row per distinct line.

    Lines equal in the index column are copies and count once.  The index is
    read as a whole number after trimming; each observation cell becomes a
    double by :func:`icebed.functions.parse_number`.
    """
    distinct = text.dropDuplicates([INDEX])
    return distinct.select(
        F.trim(F.col(INDEX)).try_cast("bigint").alias(C.ROW_ID),
        *[parse_number(c).alias(c) for c in TEXT_COLUMNS],
    )


def write_observations(df: DataFrame, path: str) -> None:
    """Write the typed observation table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def scan_csv(spark: SparkSession, path: str, numeric_cols, index_col: str | None = None) -> DataFrame:
    """Any CSV with a header: ``numeric_cols`` become doubles by the cell rule,
    other columns stay text (casting a text column would turn every cell
    missing).  ``index_col`` becomes ``row_id``; without one, ids are assigned
    once and frozen by a reliable checkpoint so later reads see the same ids.
    """
    raw = read_observation_csv(spark, path)
    cols = [parse_number(c).alias(c) if c in set(numeric_cols) else F.col(c) for c in raw.columns if c != index_col]
    if index_col is not None:
        return raw.select(F.trim(F.col(index_col)).try_cast("bigint").alias(C.ROW_ID), *cols)
    from icebed.workspace import checkpoint_root

    checkpoint_root(spark)
    return raw.select(F.monotonically_increasing_id().alias(C.ROW_ID), *cols).checkpoint()
