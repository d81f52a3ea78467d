"""Quartiles of the rates over any period, from small daily sketches.

One sketch per feed, day and rate is written once.  Sketches merge, so the quartiles of a
month, or of any other range of days, need neither the quote lines nor a sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.timeutil import utc_date
from ratecast.operators.profiling import QUARTILES, RATE_COLUMNS, long_format
from ratecast.plans.rate_queries import clean_rates
from ratecast.session import fresh_dir

#: Size of a sketch: ranks are off by about 0.7 percent of the count; up to this many values are kept as they are.
SKETCH_SIZE = 400


def write_rate_sketches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sketches of the clean quotes: feed_id, day (UTC, when observed), column, sketch.

    Values that are not numbers are left out.  New days can be appended to the table; a day that was corrected
    has to be sketched anew.
    """
    path = path or fresh_dir(spark, "rate-sketches")
    rates = long_format(clean_rates(spark, data_dir).withColumn("day", utc_date(F.col("obs_ts"))), ["feed_id", "day"], RATE_COLUMNS)
    sketches = rates.where(~F.isnan("v")).groupBy("feed_id", "day", "column").agg(F.kll_sketch_agg_double("v", F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.write.parquet(path)
    return spark.read.schema(sketches.schema).parquet(path)


def merged_quartiles(sketches: DataFrame, keys: list[str | Column]) -> DataFrame:
    """count, p25, p50 and p75 of all sketches with the same ``keys``; each is a value that was quoted."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
    quartiles = {f"p{100 * q:.0f}": F.kll_sketch_get_quantile_double("_sketch", F.lit(q)) for q in QUARTILES}
    return merged.withColumns({"count": F.kll_sketch_get_n_double("_sketch"), **quartiles}).drop("_sketch")


def quartiles_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Quartiles per feed and rate from day ``first`` to day ``last``, both included."""
    return merged_quartiles(sketches.where(F.col("day").between(first, last)), ["feed_id", "column"])


def monthly_rate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each rate per feed and month, from daily sketches."""
    month = F.trunc("day", "month").alias("month")
    return merged_quartiles(write_rate_sketches(spark, data_dir), ["feed_id", month, "column"])
