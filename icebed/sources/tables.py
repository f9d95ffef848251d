"""Typed tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))


def surface_points(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table: one row per radar point, copies possible."""
    return read_table(spark, folder, "surface_points")


def surface_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The text export of observations, every cell a string."""
    return read_table(spark, folder, "surface_csv")


def array_slabs(spark: SparkSession, folder: str) -> DataFrame:
    """Named arrays stored as runs of cells: (name, i, j0, vals)."""
    return read_table(spark, folder, "array_slabs")


def saved_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction files of earlier training runs, one row per scored point."""
    return read_table(spark, folder, "saved_predictions")
