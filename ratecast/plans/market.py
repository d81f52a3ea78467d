"""Jobs over real time: outcomes of served predictions, and one daily series of the whole market."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.functions.calendar import day_of_week, is_weekend_from_weekday
from ratecast.functions.timeutil import utc_date
from ratecast.operators import features as ft
from ratecast.operators.ordinals import BUCKET, range_bucket
from ratecast.operators.profiling import exact_quantiles, long_format
from ratecast.plans.preprocess import RATES, processed_rows
from ratecast.session import fresh_dir, table

MARKET_SPEC = replace(ft.DEFAULT_SPEC, keys=())


def market_series(quotes: DataFrame) -> DataFrame:
    """Median close of all feeds per UTC date: date, feeds and the three rates.

    A feed's close is its last quote of the date, by obs_ts, then seq.  Quotes with an infinite
    rate don't count.  The medians are found by rank, so no task holds all feeds of a date.
    """
    finite = F.lit(True)
    for rate in RATES:
        finite = finite & (F.abs(rate) < float("inf"))
    closes = (
        quotes.where(finite)
        .groupBy("feed_id", utc_date(F.col("obs_ts")).alias("date"))
        .agg(F.max_by(F.struct(*RATES), F.struct("obs_ts", "seq")).alias("close"))
        .select("date", "close.*")
    )
    medians = exact_quantiles(long_format(closes, ["date"], RATES), ["date", "column"], (0.5,))
    return medians.groupBy("date").agg(
        F.max("count").alias("feeds"),
        *[F.max(F.when(F.col("column") == r, F.round("p50", 6))).alias(r) for r in RATES],
    )


def build_market_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return label and features of the daily market series, its first days left out."""
    # One row per calendar date, so a window over all of them stays small.
    by_date = Window.partitionBy(F.lit(0)).orderBy("date")
    weekday = day_of_week(F.col("date"))
    series = market_series(processed_rows(spark, data_dir)).withColumns(
        {
            "pos": F.row_number().over(by_date).cast("long") - 1,
            "day_of_week": weekday,
            "is_weekend": is_weekend_from_weekday(weekday),
        }
    )
    out_dir = out_dir or fresh_dir(spark, "market-features")
    rows = ft.feature_rows(series, MARKET_SPEC, passthrough=("date", "feeds")).drop("pos")
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def settled(predictions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each prediction with the quote it was made on, the one after it, and whether the rate rose.

    Quotes and predictions of a feed are put in one time order and cut into ranges.  Within a
    range, the last quote before a prediction and the first one after it come from
    windows; beyond its ends, from one row per range.  So a busy feed is spread over many tasks.
    """
    order = ["ts", "kind", "id"]
    quote = F.struct("seq", F.col("USD_RUB").alias("rate"))
    events = quotes.select(
        "feed_id", F.col("obs_ts").alias("ts"), F.lit(0).alias("kind"), F.col("seq").alias("id"),
        quote.alias("quote"), F.lit(None).cast("int").alias("actual_rise"),
    ).unionByName(
        predictions.select(
            "feed_id", F.col("scored_at").alias("ts"), F.lit(1).alias("kind"),
            F.col("prediction_id").alias("id"), "actual_rise",
        ),
        allowMissingColumns=True,
    )
    placed = range_bucket(events, ["feed_id", *order])
    when = F.when(F.col("kind") == 0, F.struct("ts", "id"))
    edges = placed.groupBy("feed_id", BUCKET).agg(
        F.min_by("quote", when).alias("first"), F.max_by("quote", when).alias("last")
    )
    feed, here = Window.partitionBy("feed_id"), Window.partitionBy("feed_id", BUCKET)
    past = (Window.unboundedPreceding, -1)
    edges = edges.select(
        "feed_id",
        BUCKET,
        F.last("last", True).over(feed.orderBy(BUCKET).rowsBetween(*past)).alias("earlier"),
        F.last("first", True).over(feed.orderBy(F.col(BUCKET).desc()).rowsBetween(*past)).alias("later"),
    )
    down = [F.col(c).desc() for c in order]
    near = placed.withColumns(
        {
            "base": F.last("quote", True).over(here.orderBy(*order).rowsBetween(*past)),
            "next": F.last("quote", True).over(here.orderBy(*down).rowsBetween(*past)),
        }
    ).where(F.col("kind") == 1)
    found = near.join(edges, ["feed_id", BUCKET]).select(
        F.col("id").alias("prediction_id"),
        "actual_rise",
        F.coalesce("base", "earlier").alias("base"),
        F.coalesce("next", "later").alias("next"),
    )
    following = F.when(F.col("base").isNotNull(), F.col("next"))
    rise = (following["rate"] > F.col("base.rate")).cast("int")
    return found.select(
        "prediction_id",
        F.col("base.seq").alias("base_seq"),
        following["seq"].alias("next_seq"),
        rise.alias("realised_rise"),
        F.coalesce("actual_rise", rise).alias("settled_rise"),
        (F.col("actual_rise") != rise).alias("disagrees"),
    )


def settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every served prediction, found from the quotes, beside the logged one."""
    return settled(table(spark, data_dir, "prediction_log"), processed_rows(spark, data_dir))
