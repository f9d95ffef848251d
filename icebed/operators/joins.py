"""Joining per-group statistics back onto the rows they were computed from.

Diagnostics and charts first reduce each group (a saved run, a model) to a few
numbers — a range, a bandwidth — and then need those numbers on every row of
the group.  The rows are the large side and the groups are few, but a group may
hold a large share of all rows, so hash-partitioning the rows by group key
would put a whole group in one task.  :func:`join_group_stats` measures the
statistics first and broadcasts them when their row count is within a bound,
so the rows are never shuffled for the join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most statistics rows broadcast to every task: one row per group, a few
# numeric columns, so about 100 MB at the bound.
BROADCAST_ROWS = 1_000_000


def join_group_stats(df: DataFrame, stats: DataFrame, on, how: str = "inner",
                     max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` joined with ``stats`` (at most one row per key of ``on``).

    ``stats`` is materialized once and counted.  Within ``max_rows`` it is
    broadcast, so the join runs inside the tasks that read ``df``.  Beyond the
    bound the join shuffles both sides on ``on``; AQE's skew-join handling then
    splits a key that holds a large share of ``df`` over several tasks.
    """
    on = [on] if isinstance(on, str) else list(on)
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    if stats.count() <= max_rows:
        return df.join(F.broadcast(stats), on, how)
    return df.join(stats, on, how)


# Rows of one key that a task may receive in :func:`join_split`.
KEY_ROWS = 1_000_000


def join_split(df: DataFrame, side: DataFrame, on, weight=None, max_weight: int = BROADCAST_ROWS,
               key_rows: int = KEY_ROWS) -> DataFrame:
    """Every row of ``df`` with its row of ``side`` (at most one per key of ``on``), or nulls.

    ``side`` is read twice, so it should be stored.  It is broadcast when it holds at most
    ``max_weight`` rows, or that sum of ``weight`` for rows of varying width.  Otherwise both
    sides are shuffled, and a key with more than ``key_rows`` rows of ``df`` is split over
    several tasks, each with its own copy of the key's row of ``side``.
    """
    on = [on] if isinstance(on, str) else list(on)
    total = side.agg(F.sum(weight) if weight is not None else F.count("*")).first()[0] or 0
    if total <= max_weight:
        return df.join(F.broadcast(side), on, "left")
    # At most one hot key per ``key_rows`` rows, so this table is always small.
    hot = (df.where(F.col(on[0]).isNotNull()).groupBy(*on).count().where(F.col("count") > key_rows)
           .select(*on, F.ceil(F.col("count") / key_rows).cast("int").alias("_parts")))
    # Dealt by a hash of the row, so that a task that is run again deals alike.
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = df.join(F.broadcast(hot), on, "left").withColumn("_part", part).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return dealt.join(side.join(F.broadcast(hot), on, "left").withColumn("_part", copies).drop("_parts"), [*on, "_part"], "left").drop("_part")
