"""Profiles of columns per group: counts, moments, exact and approximate quantiles.

Exact quantiles never collect a group's values: values are first counted per
(group, value), the distinct values are cut into range buckets of bounded size,
and running counts give each distinct value its rank interval.  The order
statistics at ranks ``floor(q (n - 1))`` and the next one are then picked by a
filter, and interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.ordinals import BUCKET, range_bucket, running_totals

QUARTILES = (0.25, 0.5, 0.75)
RATE_COLUMNS = ("USD_RUB", "EUR_RUB", "GBP_RUB")


def long_format(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key and column name: ``column`` and its value ``v``."""
    return df.unpivot(list(keys), list(cols), "column", "v")


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return F.when((frac == 0) | (lo == hi), lo).otherwise(lo + (hi - lo) * frac)


def exact_quantiles(
    long: DataFrame, groups: Sequence[str], probs: Sequence[float] = QUARTILES
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``v`` per group.

    Returns the groups, ``count`` and one column ``p{100 q}`` per probability.
    """
    groups = list(groups)
    values = long.where(F.col("v").isNotNull()).groupBy(*groups, "v").agg(
        F.count(F.lit(1)).alias("c")
    )
    bucketed = range_bucket(values, [*groups, "v"])
    framed = running_totals(
        bucketed, groups, [F.col("v")], {"cum": F.col("c")}, sums={"cum": "count"}
    ).drop(BUCKET)
    first = F.col("cum") - F.col("c")
    last = F.col("cum") - 1
    picks = []
    for q in probs:
        r = F.lit(q) * (F.col("count") - 1)
        lo_rank = F.floor(r)
        hi_rank = F.least(F.ceil(r), F.col("count") - 1)
        tag = _tag(q)
        picks += [
            F.max(F.when((lo_rank >= first) & (lo_rank <= last), F.col("v"))).alias(f"_lo_{tag}"),
            F.max(F.when((hi_rank >= first) & (hi_rank <= last), F.col("v"))).alias(f"_hi_{tag}"),
            F.first(r - lo_rank).alias(f"_fr_{tag}"),
        ]
    agg = framed.groupBy(*groups).agg(F.first("count").alias("count"), *picks)
    out = [*groups, "count"]
    cols = [F.col(c) for c in out]
    for q in probs:
        tag = _tag(q)
        cols.append(
            _interpolate(F.col(f"_lo_{tag}"), F.col(f"_hi_{tag}"), F.col(f"_fr_{tag}")).alias(
                f"p{tag}"
            )
        )
    return agg.select(*cols)


def _tag(q: float) -> str:
    return f"{round(q * 100):d}"


def describe(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per key and column."""
    long = long_format(df, keys, cols)
    groups = [*keys, "column"]
    moments = long.groupBy(*groups).agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_quantiles(long, groups).drop("count")
    joined = moments.join(quart, on=groups, how="left")
    return joined.select(*groups, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_rates(processed: DataFrame) -> DataFrame:
    """The profile of the three rates of every feed."""
    return describe(processed, ["feed_id"], RATE_COLUMNS)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Count and quartiles per key and column from a mergeable sketch.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``count / accuracy``; the aggregate combines map-side, so a hot key costs
    no more than any other.
    """
    long = long_format(df, keys, cols)
    groups = [*keys, "column"]
    agg = long.groupBy(*groups).agg(
        F.count("v").alias("count"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"),
    )
    return agg.select(
        *groups, "count", *[F.col("_q")[i].alias(f"p{_tag(q)}") for i, q in enumerate(QUARTILES)]
    )


def value_counts(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Rows per level, unused levels with 0, ranked by count then level order."""
    spark = df.sparkSession
    lv = spark.createDataFrame([(v, i) for i, v in enumerate(levels)], f"{col} string, _level int")
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    joined = lv.join(counts, on=col, how="left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.orderBy(F.desc("n"), "_level")
    return joined.select(col, F.col("n").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values with their 0-based rank.

    Meant for low-cardinality columns: the ranking window runs over the
    distinct values only.
    """
    d = df.where(F.col(col).isNotNull()).select(col).distinct()
    w = Window.orderBy(col)
    return d.select(col, (F.row_number().over(w) - 1).cast("int").alias("rank"))
