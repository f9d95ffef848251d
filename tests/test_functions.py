from icebed.functions import format_fixed, round_half_away


def test_report_rounding_half_away_and_huge_values(spark):
    rows = [(0.00005,), (-0.00005,), (2.5,), (1.23456789,), (1e25,), (2.5e30,), (-1e27,),
            (float("nan"),), (float("inf"),), (None,)]
    df = spark.createDataFrame(rows, "x double")
    got = df.select(format_fixed("x", 4).alias("f"), round_half_away("x", 4).alias("r")).collect()
    assert [r["f"] for r in got] == [
        "0.0001", "-0.0001", "2.5000", "1.2346", "10000000000000000000000000.0000",
        "2500000000000000000000000000000.0000", "-1000000000000000000000000000.0000", "nan", "nan", "nan",
    ]
    assert [r["r"] for r in got] == [0.0001, -0.0001, 2.5, 1.2346, 1e25, 2.5e30, -1e27, None, None, None]
