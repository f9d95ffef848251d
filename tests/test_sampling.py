import math

import pytest
from pyspark.sql import functions as F

from icebed.operators import sampling as S


def _keyed(spark, n, seed=7):
    return S.with_key(spark.range(n).withColumnRenamed("id", "row_id"), "test", seed)


def _brute(df, p, t):
    return sorted((r[p], r[t]) for r in df.select(p, t).collect())


def test_kth_bound_refines_past_the_collect_limit(spark, monkeypatch):
    monkeypatch.setattr(S, "COLLECT_LIMIT", 40)
    df = _keyed(spark, 5000).persist()
    order = _brute(df, S.KEY, "row_id")
    for k in (1, 39, 40, 41, 2500, 4999, 5000):
        assert S.kth_bound(df, k, S.KEY, "row_id", 0, (1 << S.KEY_BITS) - 1) == order[k - 1]
    chosen = S.smallest_k(df, 1234, S.KEY, "row_id", 0, (1 << S.KEY_BITS) - 1)
    assert sorted(r["row_id"] for r in chosen.collect()) == sorted(t for _, t in order[:1234])


def test_kth_bound_breaks_ties_on_the_second_column(spark, monkeypatch):
    monkeypatch.setattr(S, "COLLECT_LIMIT", 10)
    # Three distinct values of p, each shared by about a third of the rows.
    df = spark.range(3000).select(F.expr("id % 3").alias("p"), F.col("id").alias("t")).persist()
    order = _brute(df, "p", "t")
    for k in (1, 999, 1000, 1001, 2001, 3000):
        assert S.kth_bound(df, k, "p", "t", 0, 2) == order[k - 1]


def test_rank_by_key_numbers_rows_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(S, "RANK_GROUP_ROWS", 256)
    df = _keyed(spark, 4000)
    ranked = S.rank_by_key(df, 4000).select("row_id", "pos").collect()
    expected = {t: k + 1 for k, (_, t) in enumerate(_brute(df, S.KEY, "row_id"))}
    assert {r["row_id"]: r["pos"] for r in ranked} == expected


def test_exact_sizes_with_repeated_and_odd_counts(spark, monkeypatch):
    monkeypatch.setattr(S, "COLLECT_LIMIT", 25)
    for n in (1, 2, 5, 999):
        df = spark.range(n).withColumnRenamed("id", "row_id")
        split = S.split_exact(df, 0.2, 42)
        assert split.where("split = 'test'").count() == math.ceil(0.2 * n)
        assert split.count() == n
        assert S.sample_fraction(df, 0.5, 42).count() == round(0.5 * n)
        assert S.head_fraction(df, 0.2).count() == math.floor(0.2 * n)


@pytest.mark.parametrize("fraction", [0.02, 0.2, 1.0])
def test_ranking_slices_are_even_for_any_fraction(spark, monkeypatch, fraction):
    monkeypatch.setattr(S, "RANK_GROUP_ROWS", 200)
    df = _keyed(spark, 20000)
    m = int(fraction * 20000)
    sample = df.orderBy(S.KEY).limit(m)
    sizes = [r["count"] for r in sample.groupBy(S.key_slice(sample, m).alias("slice")).count().collect()]
    assert sum(sizes) == m and len(sizes) == m // 200 and max(sizes) < 300


def test_training_rows_are_laid_out_in_few_large_partitions(spark):
    rows = spark.range(1000).withColumnRenamed("id", "row_id")
    sizes = {n: S.partition_rows(rows, n).rdd.getNumPartitions() for n in (1, 50_000, 1_000_000, 9_000_000, 30_000_000)}
    assert sizes == {1: 1, 50_000: 5, 1_000_000: 12, 9_000_000: 12, 30_000_000: 30}
    assert S.partition_rows(rows, 1_000_000).count() == 1000
