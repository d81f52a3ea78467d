"""Queries over landed quote lines: versions, cleaning steps, calendar and profiles.

Each function takes a session and the folder holding the tables and returns a
DataFrame; the stage tables of a full preprocessing run come from
``ratecast.plans.preprocess.run_preprocess``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.calendar import DAY_PART_LEVELS, cycle_bucket, day_of_week
from ratecast.functions.timeutil import utc_date
from ratecast.operators.ordinals import BUCKET, range_bucket, running_totals
from ratecast.operators.profiling import (
    approx_quantiles,
    describe_rates,
    distinct_values as distinct_sorted,
    value_counts as level_counts,
)
from ratecast.plans import preprocess as pp
from ratecast.session import fresh_dir, table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rate_rows")


def latest_rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every feed line, with version and copy counts."""
    return pp.current_versions(_rows(spark, data_dir)).drop(BUCKET)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.classify(pp.current_versions(_rows(spark, data_dir)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with every checked column present, raw cells unchanged."""
    c = _classified(spark, data_dir)
    return c.where(F.size("missing_cols") == 0).select(*pp.RAW_COLUMNS)


def incomplete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: current lines dropped as incomplete."""
    c = _classified(spark, data_dir)
    return c.groupBy("feed_id").agg(F.count_if(F.size("missing_cols") > 0).alias("n_dropped"))


def parse_decimal_comma(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The three rates as doubles and the number of present cells that are not numbers.

    With ``strict`` the job fails, naming one offending line, when any cell is bad.
    """
    c = _classified(spark, data_dir)
    out = c.select(
        "feed_id", "seq", *pp.parsed_rates(), F.size("bad_cols").cast("int").alias("bad_cells")
    )
    if strict:
        bad = c.where(F.size("bad_cols") > 0).select("feed_id", "seq", "bad_cols").head(1)
        if bad:
            row = bad[0]
            raise ValueError(
                f"unparsable rate in feed {row.feed_id} seq {row.seq}: {list(row.bad_cols)}"
            )
    return out


def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines whose three rates parsed; infinities stay."""
    c = _classified(spark, data_dir)
    return c.where(F.col("kept")).select("feed_id", "seq", *pp.parsed_rates(), "comment", "obs_ts")


def quarantine_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line that cleaning drops, with the reason and the columns at fault."""
    return pp.quarantine_from_numbered(pp.classify(pp.current_versions(_rows(spark, data_dir))))


def preprocess_rate_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the preprocessing stage and return the processed table as written."""
    out_dir = out_dir or fresh_dir(spark, "preprocess")
    paths = pp.run_preprocess(spark, data_dir, out_dir)
    return spark.read.parquet(paths["processed"])


def synthetic_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invented dates counted from 2020-01-01 by position after drops."""
    return pp.processed_rows(spark, data_dir).select("feed_id", "seq", "pos", "date")


def _dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = latest_rate_versions(spark, data_dir).where(F.col("obs_ts").isNotNull())
    return cur.withColumn("obs_date", utc_date(F.col("obs_ts")))


def day_of_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0) of each current line's UTC observation date."""
    d = _dated_lines(spark, data_dir)
    return d.select("feed_id", "seq", "obs_date", day_of_week(F.col("obs_date")).alias("day_of_week"))


def is_weekend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for lines observed on a Saturday or Sunday (UTC), else 0."""
    d = _dated_lines(spark, data_dir)
    return d.select(
        "feed_id", "seq", (day_of_week(F.col("obs_date")) >= 5).cast("int").alias("is_weekend")
    )


def _ranked_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with ``src_pos``, their rank by seq within the feed."""
    rows = _rows(spark, data_dir)
    cur = pp.current_versions(rows)
    totals = pp.bucket_totals(rows).select("feed_id", BUCKET, "src_pos")
    ranked = running_totals(cur, ["feed_id"], [F.col("seq")], {"src_pos": F.lit(1)}, totals=totals)
    return ranked.withColumn("src_pos", F.col("src_pos") - 1)


def cycle_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-part bucket of each current line from its position before any drop."""
    r = _ranked_current(spark, data_dir)
    return r.select(
        "feed_id", "seq", "src_pos", cycle_bucket(F.col("src_pos")).alias("departure_hour_bucket")
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based rank by seq of the current lines of every feed."""
    r = _ranked_current(spark, data_dir)
    return r.select("feed_id", "seq", F.col("src_pos").alias("ordinal"))


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by observation time (ties by seq) within each feed, against the send order.

    Lines are bucketed by ranges of feed, observation time and seq, so a hot feed, or one
    that repeats a single time, is ranked by many tasks.
    """
    p = pp.processed_rows(spark, data_dir).select("feed_id", "seq", "pos", "obs_ts")
    bucketed = range_bucket(p, ["feed_id", "obs_ts", "seq"])
    ranked = running_totals(
        bucketed, ["feed_id"], [F.col("obs_ts"), F.col("seq")], {"ord": F.lit(1)}
    )
    return ranked.select(
        "feed_id", "seq", (F.col("ord") - 1).alias("ord"),
        ((F.col("ord") - 1) != F.col("pos")).alias("out_of_order"),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday numbers present in the processed series, ascending, with rank."""
    return distinct_sorted(pp.processed_rows(spark, data_dir), "day_of_week")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed lines per day-part bucket, all four listed, largest first."""
    return level_counts(pp.processed_rows(spark, data_dir), "departure_hour_bucket", DAY_PART_LEVELS)


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_id, obs_ts and the three rates of every kept line, which need no line numbers."""
    lines = pp.classify(pp.current_versions(_rows(spark, data_dir)))
    return lines.where("kept").select("feed_id", "obs_ts", *pp.parsed_rates())


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each rate per feed."""
    rates = clean_rates(spark, data_dir).drop("obs_ts")
    path = fresh_dir(spark, "clean-rates")  # read twice, for the moments and for the quartiles
    rates.write.parquet(path)
    return describe_rates(spark.read.schema(rates.schema).parquet(path))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of each rate per feed, rank error within 1% of the count."""
    return approx_quantiles(clean_rates(spark, data_dir), ["feed_id"], pp.RATES, 10_000)


def write_series_query(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the processed series as delimited text and return what reads back."""
    from ratecast.sources.series_io import read_series, write_series

    path = path or fresh_dir(spark, "series")
    write_series(pp.processed_rows(spark, data_dir), path)
    return read_series(spark, path)


def read_series_query(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read back a processed series that was written as delimited text."""
    return write_series_query(spark, data_dir, path)


def drop_counts_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: current lines, lines dropped as incomplete or unparsable, and lines kept."""
    return pp.drop_counts_from_numbered(pp.classify(pp.current_versions(_rows(spark, data_dir))))
