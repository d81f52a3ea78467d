"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def labelled_sample(labels: DataFrame, label: str, most: int, use: Column | None = None) -> DataFrame:
    """About ``most`` doc_ids of either class, or all where there are fewer: doc_id, label, weight.

    ``weight`` is how many rows of its class a sampled one stands for.

    Rows are chosen by a hash of their id, so reruns agree.  Rows without a label are left
    out; an id that is labelled twice gets the larger label.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    rows = (rows if use is None else rows.where(use)).groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, F.lit(int(SCALE * min(1.0, most / n)))).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(SCALE)) < share)
    return chosen.withColumn("weight", F.lit(float(SCALE)) / share)
