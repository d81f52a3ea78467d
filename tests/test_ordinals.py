"""Bucketed running totals against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratecast.operators import ordinals as od


def _frame(spark):
    rows = [(k, s, (s * 7) % 5) for k in (1, 2, 3) for s in range(0, 3000 * k, 7 + k)]
    return spark.createDataFrame(rows, "k long, s long, v long")


def _plain(df):
    w = Window.partitionBy("k").orderBy("s")
    return {(r.k, r.s): (r.n, r.c) for r in df.select(
        "k", "s", F.row_number().over(w).alias("n"), F.sum("v").over(w).alias("c")).collect()}


def test_running_totals_two_levels(spark, monkeypatch):
    monkeypatch.setattr(od, "OFFSET_FANOUT", 3)
    df = _frame(spark)
    staged = df.withColumn(od.BUCKET, od.integer_bucket(F.col("s"), 50))
    for levels in (1, 2, 3):
        got = od.running_totals(staged, ["k"], [F.col("s")], {"n": F.lit(1), "c": F.col("v")}, levels=levels)
        assert {(r.k, r.s): (r.n, r.c) for r in got.collect()} == _plain(df)


def test_range_buckets_split_a_hot_key_in_order(spark):
    rows = [(1, s * 7919 % 5000) for s in range(5000)] + [(2, 1), (2, 3)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        b = od.range_bucket(spark.createDataFrame(rows, "k long, x long"), ["k", "x"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ends = sorted((r.lo, r.hi, r.n) for r in b.where("k = 1").groupBy(od.BUCKET).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).collect())
    assert len(ends) >= 6 and max(n for *_, n in ends) < 1500
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    got = od.running_totals(b, ["k"], [F.col("x")], {"n": F.lit(1)})
    assert {(r.k, r.n - 1) for r in got.where("k = 1").collect()} == {(1, i) for i in range(5000)}


def test_dense_ordinal_ignores_partitioning(spark):
    df = _frame(spark)
    a = {(r.k, r.s): r.o for r in od.dense_ordinal(df, ["k"], "s", "o", width=64).collect()}
    b = {(r.k, r.s): r.o for r in od.dense_ordinal(df.repartition(13), ["k"], "s", "o", width=5).collect()}
    assert a == b == {key: n - 1 for key, (n, _) in _plain(df).items()}
