from pyspark.sql import functions as F

from icebed.operators import diagnostics as D
from icebed.operators.joins import join_group_stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(df):
    return sorted((tuple((x is None, x) for x in r) for r in df.collect()))


def _rows(spark):
    # One hot group holding most rows, a small one, a null key and a group
    # with no statistics row.
    data = [("hot", float(i)) for i in range(300)] + [("small", 1.0), ("small", 3.0), (None, 5.0), ("lone", 7.0)]
    return spark.createDataFrame(data, "run string, v double")


def test_broadcast_and_shuffle_paths_agree(spark):
    rows = _rows(spark)
    stats = rows.where("run <> 'lone'").groupBy("run").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    for how in ("inner", "left"):
        small = join_group_stats(rows, stats, "run", how)
        big = join_group_stats(rows, stats, "run", how, max_rows=0)
        assert "BroadcastHashJoin" in _plan(small)
        assert _sorted(small) == _sorted(big)
    inner = join_group_stats(rows, stats, ["run"]).groupBy("run").count()
    assert {r["run"]: r["count"] for r in inner.collect()} == {"hot": 300, "small": 2}


def test_histogram_counts_every_row_without_shuffling_rows(spark):
    rows = _rows(spark).where("run IS NOT NULL")
    hist = D.histogram(rows, bins=10, value="v")
    got = {r["run"]: r["n"] for r in hist.groupBy("run").agg(F.sum("count").alias("n")).collect()}
    assert got == {"hot": 300, "small": 2, "lone": 1}
    assert "BroadcastHashJoin" in _plan(hist)
