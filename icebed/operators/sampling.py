"""Exact, repeatable samplers and splits.

Spark's own samplers give sizes that vary with partitioning.  The jobs here
need exact sizes (a fifth of the rows, exactly 5,000 rows, exactly ceil(0.2 n)
test rows) that repeat on any cluster.  Each row gets a seeded 60-bit key
(:func:`icebed.functions.row_key`); a sample of k rows is the k rows with the
smallest ``(key, row_id)``.

Finding the k-th smallest pair needs no global sort: a histogram of the key's
leading bits (at most 4,096 counts reach the driver) names the bucket that holds
the k-th row, the histogram is refined inside that bucket until it holds at most
``COLLECT_LIMIT`` rows, and a bounded top-k inside it gives the exact bound.  The
sample is then a plain filter, with no shuffle, on the bound.  A data set of 10^12
rows needs three small aggregation passes.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from icebed import columns as C
from icebed.functions import KEY_BITS, row_key

KEY = "_key"
SPLIT = "split"
BUCKETS = 4096
COLLECT_LIMIT = 100_000
# Rows per window partition when numbering rows in key order.
RANK_GROUP_ROWS = 1 << 20


class SampleTooLarge(ValueError):
    """The requested sample holds more rows than the table."""


def with_key(df: DataFrame, salt: str, seed: int, name: str = KEY, row_id: str = C.ROW_ID) -> DataFrame:
    return df.withColumn(name, row_key(row_id, salt, seed))


def _le(p: str, t: str, bound) -> Column:
    bp, bt = bound
    return (F.col(p) < F.lit(bp)) | ((F.col(p) == F.lit(bp)) & (F.col(t) <= F.lit(bt)))


def _histogram(df: DataFrame, p: str, lo: int, step: int) -> list[tuple[int, int]]:
    # Integral division: doubles would misplace 60-bit keys near bucket edges.
    b = F.expr(f"(`{p}` - CAST({lo} AS BIGINT)) div CAST({step} AS BIGINT)").alias("b")
    return sorted((r["b"], r["n"]) for r in df.groupBy(b).agg(F.count("*").alias("n")).collect())


def kth_bound(df: DataFrame, k: int, p: str, t: str, lo: int, hi: int, hist=None):
    """Exact k-th smallest ``(p, t)`` among the rows of ``df`` whose ``p`` lies in
    [lo, hi]; ``p`` and ``t`` are bigint columns and ``1 <= k`` <= rows.

    ``hist`` may hold an already computed histogram of [lo, hi] in ``BUCKETS``
    equal steps.
    """
    while True:
        width = hi - lo + 1
        step = max(1, -(-width // BUCKETS))
        if hist is None:
            part = df.where(F.col(p).between(lo, hi))
            hist = _histogram(part, p, lo, step)
        cum = 0
        for b, n in hist:
            if cum + n >= k:
                break
            cum += n
        else:
            raise ValueError(f"only {cum} rows, cannot take the {k}-th")
        k -= cum
        lo, hi = lo + b * step, min(hi, lo + (b + 1) * step - 1)
        hist = None
        if n <= COLLECT_LIMIT:
            part = df.where(F.col(p).between(lo, hi)).select(p, t)
            row = part.orderBy(p, t).offset(k - 1).limit(1).collect()[0]
            return row[0], row[1]
        if lo == hi:
            # Every row left shares p: continue on the tiebreak column alone.
            same = df.where(F.col(p) == lo).select(F.col(t).alias("_t"), F.col(t).alias("_t2"))
            mm = same.agg(F.min("_t"), F.max("_t")).collect()[0]
            return lo, kth_bound(same, k, "_t", "_t2", mm[0], mm[1])[0]


def smallest_k(df: DataFrame, k: int, p: str, t: str, lo: int, hi: int, hist=None) -> DataFrame:
    """The k rows of ``df`` with the smallest ``(p, t)``, selected by a filter."""
    if k <= 0:
        return df.where(F.lit(False))
    return df.where(_le(p, t, kth_bound(df, k, p, t, lo, hi, hist)))


def _keyed(df: DataFrame, salt: str, seed: int) -> tuple[DataFrame, list, int]:
    """Keyed and persisted input, its key histogram and its row count in one pass."""
    keyed = with_key(df, salt, seed).persist(StorageLevel.MEMORY_AND_DISK)
    step = 1 << (KEY_BITS - 12)
    hist = _histogram(keyed, KEY, 0, step)
    return keyed, hist, sum(n for _, n in hist)


def _smallest_keys(keyed: DataFrame, hist, k: int) -> DataFrame:
    return smallest_k(keyed, k, KEY, C.ROW_ID, 0, (1 << KEY_BITS) - 1, hist)


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly round(fraction * n) distinct rows, a half rounding to even, as
    pandas' ``sample(frac=...)`` sizes it; repeatable for the seed."""
    keyed, hist, n = _keyed(df, salt, seed)
    return _smallest_keys(keyed, hist, round(fraction * n)).drop(KEY)


def sample_n(df: DataFrame, count: int, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly ``count`` distinct rows; fails when the table is smaller."""
    keyed, hist, n = _keyed(df, salt, seed)
    if count > n:
        keyed.unpersist()
        raise SampleTooLarge(f"cannot take a sample of {count} rows: larger than the table ({n} rows)")
    return _smallest_keys(keyed, hist, count).drop(KEY)


def split_exact(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, salt: str = "split") -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows are 'test', the rest
    'train', as scikit-learn's ``train_test_split`` sizes them."""
    keyed, hist, n = _keyed(df, salt, seed)
    k = math.ceil(test_fraction * n)
    if k <= 0:
        return keyed.withColumn(SPLIT, F.lit("train")).drop(KEY)
    bound = kth_bound(keyed, k, KEY, C.ROW_ID, 0, (1 << KEY_BITS) - 1, hist)
    test = _le(KEY, C.ROW_ID, bound)
    return keyed.withColumn(SPLIT, F.when(test, "test").otherwise("train")).drop(KEY)


def split_random(df: DataFrame, weights=(0.8, 0.2), names=("train", "test"), seed: int = 42,
                 salt: str = "random_split") -> DataFrame:
    """Add ``split`` by an independent draw per row, like ``randomSplit``: a row
    lands in part i with probability weights[i] / sum(weights).  The draw depends
    only on the row id and the seed, so it needs no shuffle and no count."""
    total = float(sum(weights))
    u = row_key(C.ROW_ID, salt, seed) / F.lit(float(1 << KEY_BITS))
    expr = None
    cum = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        cum += w / total
        expr = (F.when(u < cum, name) if expr is None else expr.when(u < cum, name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(SPLIT, expr)


def head_fraction(df: DataFrame, fraction: float, order: str = C.ROW_ID) -> DataFrame:
    """The floor(fraction * n) rows with the smallest ``order`` value: a leading
    slice by row order, not a random sample."""
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    st = data.agg(F.count("*").alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")).collect()[0]
    k = math.floor(fraction * st["n"])
    if k <= 0:
        return data.where(F.lit(False))
    tmp = "_order_tiebreak"
    bound = kth_bound(data.withColumn(tmp, F.col(order)), k, order, tmp, st["lo"], st["hi"])
    return data.where(F.col(order) <= F.lit(bound[0]))


def key_slice(df: DataFrame, n: int) -> Column:
    """Number of the equal slice, of the range up to the largest key, that a row's key lies in."""
    slices = max(1, min(1 << 20, math.ceil(n / RANK_GROUP_ROWS)))
    if slices == 1:
        return F.lit(0).cast("bigint")
    top = df.agg(F.max(KEY)).first()[0] or 0
    return F.expr(f"{KEY} div {top // slices + 1}")


def rank_by_key(df: DataFrame, n: int, out: str = "pos") -> DataFrame:
    """Number rows 1..n in ``(_key, row_id)`` order without a single-partition sort.

    Equal slices of the range up to the largest key hold about
    ``RANK_GROUP_ROWS`` rows each, also when the rows are a sample of the smallest
    keys; slice counts (at most 2^20 rows, so safe to broadcast) give each slice's offset, and ``row_number`` runs inside slices.
    """
    data = df.withColumn("_bucket", key_slice(df, n))
    counts = data.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(KEY, C.ROW_ID)
    return (
        data.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.row_number().over(w))
        .drop("_bucket", "_offset")
    )


def shuffle_subsample(df: DataFrame, fraction: float, seed: int = 42, salt: str = "subsample",
                      out: str = "pos") -> DataFrame:
    """floor(fraction * n) distinct rows in a random order numbered 1..m by ``out``,
    like ``numpy.random.choice(n, int(fraction * n), replace=False)``; at 1.0 a
    full shuffle.  Repeatable for the seed."""
    keyed, hist, n = _keyed(df, salt, seed)
    m = math.floor(fraction * n)
    chosen = _smallest_keys(keyed, hist, m)
    return rank_by_key(chosen, m, out).drop(KEY)


#: Partitions over which training tables of less than ``SPREAD`` full partitions are spread.  A fit of
#: boosted trees runs thousands of short jobs over them, in which starting a task can cost more than its rows.
SPREAD = 12


def partition_rows(df: DataFrame, n_rows: int | None = None, rows_per_partition: int = 1_000_000,
                   key: str = C.ROW_ID, min_rows_per_partition: int = 10_000) -> DataFrame:
    """Hash-partition by ``key`` and sort each partition by the key: a layout
    that depends only on the rows, so seeded estimators give the same model
    whatever order the rows arrived in.

    Partitions hold at most ``rows_per_partition`` rows; below that, the rows
    are spread over up to ``SPREAD`` partitions of at least
    ``min_rows_per_partition`` rows, so small inputs use several cores without
    paying for many tiny tasks.  The cluster's size plays no part.
    """
    if n_rows is None:
        n_rows = df.count()
    by_size = math.ceil(n_rows / rows_per_partition)
    parts = max(1, by_size, min(SPREAD, n_rows // max(1, min_rows_per_partition)))
    return df.repartition(parts, key).sortWithinPartitions(key)
