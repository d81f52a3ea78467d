"""Cleaning landed quote lines into one processed rate series per feed.

The stages are the ones of a preprocessing run over a raw rate file, applied to
``rate_rows``: resolve re-sent and corrected lines to their current version,
drop incomplete and unparsable lines (and quarantine them with a reason),
number the lines before and after the drops, and add calendar columns.

Partitioning: the current-version aggregate, the line numbering and the
quarantine all work on rows hash-partitioned by ``(feed_id, seq bucket)``,
where a bucket spans a fixed range of ``seq``.  A hot feed therefore spreads
over many tasks, and the whole stage costs one full shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.calendar import (
    cycle_bucket,
    is_weekend_from_weekday,
    synthetic_date,
    weekday_from_pos,
)
from ratecast.functions.cells import missing_trimmed, parse_rate_text, rate_text, strip_ws
from ratecast.operators.ordinals import (
    BUCKET,
    DEFAULT_BUCKET_WIDTH,
    integer_bucket,
    running_totals,
)
from ratecast.session import table

RAW_RATES = ("usd_rub", "eur_rub", "gbp_rub")
RATES = ("USD_RUB", "EUR_RUB", "GBP_RUB")
# Parsed rates while the raw cells are still present; names compare without
# case, so the parsed columns cannot share the raw names.
PARSED = ("_usd", "_eur", "_gbp")
# Columns checked for completeness, in the order offending ones are reported.
CHECKED = ("obs_ts", "usd_rub", "eur_rub", "gbp_rub", "comment")
RAW_COLUMNS = ("feed_id", "seq", "obs_ts", "usd_rub", "eur_rub", "gbp_rub", "comment", "sent_at")
PROCESSED_COLUMNS = (
    "feed_id", "seq", "src_pos", "pos", "USD_RUB", "EUR_RUB", "GBP_RUB", "comment",
    "obs_ts", "date", "day_of_week", "is_weekend", "departure_hour_bucket",
)


def current_versions(rows: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per (feed_id, seq): the version with the latest ``sent_at``.

    Adds ``n_versions`` (distinct send times) and ``n_copies`` (input rows),
    and keeps the ``seq`` bucket column for the numbering that follows.
    Rows equal in (feed_id, seq, sent_at) are whole copies, so the pick is
    unique.
    """
    staged = rows.withColumn(BUCKET, integer_bucket(F.col("seq"), width)).repartition(
        "feed_id", BUCKET
    )
    latest = staged.groupBy("feed_id", BUCKET, "seq").agg(
        F.max_by(
            F.struct("obs_ts", "usd_rub", "eur_rub", "gbp_rub", "comment", "sent_at"),
            "sent_at",
        ).alias("v"),
        F.count_distinct("sent_at").cast("int").alias("n_versions"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return latest.select(
        "feed_id", "seq", "v.obs_ts", "v.usd_rub", "v.eur_rub", "v.gbp_rub", "v.comment",
        "v.sent_at", "n_versions", "n_copies", BUCKET,
    )


def _listed(flags: dict[str, Column]) -> Column:
    """Names whose flag is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    )


_TEXT_COLS = ("usd_rub", "eur_rub", "gbp_rub", "comment")


def _staged_flags(df: DataFrame) -> DataFrame:
    """Trimmed cells, parsed rates and per-column flags, one projection per stage.

    Each stage is referenced more than once by the next, so the optimizer
    keeps the stages apart and every regular expression runs once per cell.
    """
    trimmed = df.withColumns(
        {
            **{f"_s_{c}": strip_ws(F.col(c)) for c in _TEXT_COLS},
            **{f"_t_{c}": rate_text(F.col(c)) for c in RAW_RATES},
        }
    )
    parsed = trimmed.withColumns(
        {p: parse_rate_text(F.col(f"_t_{c}")) for c, p in zip(RAW_RATES, PARSED)}
    )
    missing = {"obs_ts": F.col("obs_ts").isNull()}
    missing.update({c: missing_trimmed(F.col(c), F.col(f"_s_{c}")) for c in _TEXT_COLS})
    flagged = parsed.withColumns({f"_m_{c}": m for c, m in missing.items()})
    bad = {
        c: ~F.col(f"_m_{c}") & F.col(p).isNull() for c, p in zip(RAW_RATES, PARSED)
    }
    return flagged.withColumns(
        {
            "missing_cols": _listed({c: F.col(f"_m_{c}") for c in CHECKED}),
            "bad_cols": _listed(bad),
        }
    ).drop(*[f"_s_{c}" for c in _TEXT_COLS], *[f"_t_{c}" for c in RAW_RATES],
           *[f"_m_{c}" for c in CHECKED])


def classify(current: DataFrame) -> DataFrame:
    """Parse the rates and flag why a line would be dropped.

    Adds the parsed rates ``PARSED`` (doubles or null), ``missing_cols`` and
    ``bad_cols`` (offending columns, in the reporting order) and ``kept``.
    """
    out = _staged_flags(current)
    return out.withColumn(
        "kept", (F.size("missing_cols") == 0) & (F.size("bad_cols") == 0)
    )


def bucket_totals(rows: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per (feed_id, seq bucket): current lines and kept current lines.

    Reads only the columns the flags need and keeps one boolean per line
    version, so its shuffles are narrow and combine map-side.
    """
    versions = classify(
        rows.select("feed_id", "seq", "sent_at", *CHECKED)
    ).select("feed_id", "seq", "sent_at", integer_bucket(F.col("seq"), width).alias(BUCKET), "kept")
    current = versions.groupBy("feed_id", BUCKET, "seq").agg(
        F.max_by("kept", "sent_at").alias("kept")
    )
    return current.groupBy("feed_id", BUCKET).agg(
        F.count(F.lit(1)).alias("src_pos"), F.count_if("kept").alias("pos")
    )


def kept_rates(rows: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The rates of every kept current line: feed_id, ``seq`` bucket, seq and ``RATES``.

    Lines are graded before they are shuffled, so that their numbers move and not their text.
    """
    graded = classify(rows.select("feed_id", "seq", "sent_at", *CHECKED))
    rates = [F.when(F.col("kept"), F.col(p)).alias(r) for p, r in zip(PARSED, RATES)]
    versions = graded.select("feed_id", integer_bucket(F.col("seq"), width).alias(BUCKET), "seq", "sent_at", *rates)
    # The latest version counts even if it is dropped; its rates are null then.
    current = versions.repartition("feed_id", BUCKET).groupBy("feed_id", BUCKET, "seq").agg(
        *[F.max_by(r, "sent_at").alias(r) for r in RATES]
    )
    return current.where(F.col(RATES[0]).isNotNull())


def number_lines(classified: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """``src_pos`` (rank by seq among current lines) and ``pos`` (among kept lines).

    Both come from one running count per feed over ``seq`` buckets.
    """
    numbered = running_totals(
        classified,
        ["feed_id"],
        [F.col("seq")],
        {"src_pos": F.lit(1), "pos": F.col("kept").cast("long")},
        totals=totals,
    )
    return numbered.withColumns(
        {
            "src_pos": F.col("src_pos") - 1,
            "pos": F.when(F.col("kept"), F.col("pos") - 1).otherwise(F.lit(None).cast("long")),
        }
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Invented date, weekday, weekend flag and day-part bucket from the positions."""
    dow = weekday_from_pos(F.col("pos"))
    return df.withColumns(
        {
            "date": synthetic_date(F.col("pos")),
            "day_of_week": dow,
            "is_weekend": is_weekend_from_weekday(dow),
            "departure_hour_bucket": cycle_bucket(F.col("src_pos")),
        }
    )


def numbered_lines(rows: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every current line, classified and numbered, with calendar columns.

    The full rows are shuffled once, by (feed_id, seq bucket); the bucket
    offsets come from a narrow second scan and are joined back, and the
    numbering window then runs on the rows where they already are.
    """
    current = current_versions(rows, width)
    return with_calendar(number_lines(classify(current), bucket_totals(rows, width)))


def parsed_rates() -> list[Column]:
    """The parsed rates under their output names."""
    return [F.col(p).alias(r) for p, r in zip(PARSED, RATES)]


def processed_from_numbered(numbered: DataFrame) -> DataFrame:
    """The kept lines in the processed-table layout."""
    kept = numbered.where(F.col("kept")).drop(*RAW_RATES).withColumnsRenamed(
        dict(zip(PARSED, RATES))
    )
    return kept.select(*PROCESSED_COLUMNS)


def quarantine_from_numbered(numbered: DataFrame) -> DataFrame:
    """Dropped lines with reason ``incomplete`` or ``unparsable`` and the columns at fault."""
    dropped = numbered.where(~F.col("kept"))
    incomplete = F.size("missing_cols") > 0
    return dropped.select(
        "feed_id",
        "seq",
        F.when(incomplete, F.lit("incomplete")).otherwise(F.lit("unparsable")).alias("reason"),
        F.when(incomplete, F.col("missing_cols")).otherwise(F.col("bad_cols")).alias("columns"),
    )


def drop_counts_from_numbered(numbered: DataFrame) -> DataFrame:
    """Per feed: current lines, lines dropped as incomplete and as unparsable, lines kept."""
    incomplete = F.size("missing_cols") > 0
    return numbered.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.count_if(incomplete).alias("n_incomplete"),
        F.count_if(~incomplete & ~F.col("kept")).alias("n_unparsable"),
        F.count_if(F.col("kept")).alias("n_kept"),
    )


def processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed rate series of every feed, as a lazy plan over ``rate_rows``."""
    return processed_from_numbered(numbered_lines(table(spark, data_dir, "rate_rows")))


def run_preprocess(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the preprocessing stage and write its tables below ``out_dir``.

    Writes ``lines`` (every current line, numbered, the stage table that cuts
    lineage), ``processed`` (replacing any earlier one), ``quarantine``,
    ``drop_counts`` and ``profile`` (the describe profile of the three rates).
    Returns the paths.
    """
    from ratecast.operators.profiling import describe_rates

    paths = {name: os.path.join(out_dir, name) for name in
             ("lines", "processed", "quarantine", "drop_counts", "profile")}
    numbered = numbered_lines(table(spark, data_dir, "rate_rows"))
    numbered.drop(BUCKET).write.mode("overwrite").parquet(paths["lines"])
    lines = spark.read.parquet(paths["lines"])
    processed_from_numbered(lines).write.mode("overwrite").parquet(paths["processed"])
    quarantine_from_numbered(lines).write.mode("overwrite").parquet(paths["quarantine"])
    drop_counts_from_numbered(lines).write.mode("overwrite").parquet(paths["drop_counts"])
    processed = spark.read.parquet(paths["processed"])
    describe_rates(processed).write.mode("overwrite").parquet(paths["profile"])
    return paths
