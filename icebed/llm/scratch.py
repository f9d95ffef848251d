"""Intermediate tables in the shared checkpoint folder.

Parquet keeps them a few times smaller than RDD checkpoints and tells the planner
their size.  A job removes its tables as soon as nothing reads them any more."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from icebed.workspace import checkpoint_root, remove_tree


class Scratch:
    """A folder of one job run; its name is new each time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        for name in names:
            remove_tree(self.spark, f"{self.folder}/{name}")
