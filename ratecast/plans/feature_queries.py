"""Feature-table queries: label, lags, trailing means, differences, splits, model inputs.

All windows run over blocked series (see ``ratecast.operators.features``), so a
feed with a third of all lines is processed by many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.calendar import is_weekend_from_weekday, synthetic_date, weekday_from_pos
from ratecast.operators import features as ft
from ratecast.operators.chunks import CHUNK_WIDTH, ranked_chunk_features, write_chunks
from ratecast.operators.splits import (
    RANK,
    SIZE,
    expanding_folds as fold_rows,
    holdout_role,
    in_tail,
)
from ratecast.plans.preprocess import PROCESSED_COLUMNS, RAW_COLUMNS, classify, current_versions, kept_rates, processed_rows
from ratecast.session import fresh_dir, table

SPEC = ft.DEFAULT_SPEC
BUSIEST_FEED = 1000017
FEATURE_COLUMNS = (
    "feed_id", "seq", "pos", "date", "day_of_week", "is_weekend", *SPEC.values, SPEC.label,
    *SPEC.derived_names,
)


def feature_table(spark: SparkSession, data_dir: str, block_rows: int = ft.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Label and features of every feed, trimmed, as a lazy plan."""
    return ft.feature_rows(processed_rows(spark, data_dir), SPEC, block_rows)


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table (replacing an earlier one) and return it as written."""
    out_dir = out_dir or fresh_dir(spark, "features")
    feature_table(spark, data_dir).write.mode("overwrite").parquet(out_dir, compression="zstd")
    return spark.read.parquet(out_dir)


def _windowed(spark: SparkSession, data_dir: str, exprs_for) -> DataFrame:
    return ft.windowed(processed_rows(spark, data_dir), exprs_for, SPEC)


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the feed's next processed line has a strictly higher USD rate, else 0."""
    out = _windowed(spark, data_dir, lambda w: {SPEC.label: ft.label_expr(SPEC, w)})
    return out.select("feed_id", "seq", SPEC.label)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rates 1, 2, 3, 5 and 7 lines earlier in the same feed."""
    out = _windowed(spark, data_dir, lambda w: ft.lag_exprs(SPEC, w))
    return out.select("feed_id", "seq", *SPEC.lag_names)


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of each rate over the previous 3, 5 and 7 lines, the current one excluded."""
    out = _windowed(spark, data_dir, lambda w: ft.mean_exprs(SPEC, w))
    return out.select("feed_id", "seq", *SPEC.mean_names)


def differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD rate minus its value one and three lines earlier."""
    out = _windowed(spark, data_dir, lambda w: ft.change_exprs(SPEC, w))
    return out.select("feed_id", "seq", *SPEC.change_names)


def prepare_features(spark: SparkSession, data_dir: str, feed: int = BUSIEST_FEED) -> DataFrame:
    """The feature rows of one feed, a long series windowed in blocks."""
    rows = table(spark, data_dir, "rate_rows").where(F.col("feed_id") == F.lit(feed))
    from ratecast.plans.preprocess import numbered_lines, processed_from_numbered

    series = processed_from_numbered(numbered_lines(rows))
    return ft.feature_rows(series, SPEC)


def trim_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: processed lines and feature rows left after the warm-up trim."""
    clean = processed_rows(spark, data_dir).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_clean")
    )
    feats = feature_table(spark, data_dir).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_features")
    )
    joined = clean.join(feats, on="feed_id", how="left")
    return joined.select("feed_id", "n_clean", F.coalesce("n_features", F.lit(0)).alias("n_features"))


def ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their rank by pos and the size of their feed.

    They are read several times, so the rates of each feed are written once to the shared folder, in chunks.  Each
    use derives its feature rows from these, without another shuffle.
    """
    path = fresh_dir(spark, "feature-stage")
    lines = kept_rates(table(spark, data_dir, "rate_rows"), CHUNK_WIDTH)
    rows = ranked_chunk_features(write_chunks(lines, os.path.join(path, "chunks"), SPEC), path, SPEC)
    weekday = weekday_from_pos(F.col("pos"))
    calendar = {"date": synthetic_date(F.col("pos")), "day_of_week": weekday, "is_weekend": is_weekend_from_weekday(weekday)}
    return rows.withColumns(calendar).select(*FEATURE_COLUMNS, SIZE, RANK)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80 percent of each feed's feature rows train, the rest test."""
    r = ranked_features(spark, data_dir)
    return r.select("feed_id", "seq", holdout_role(F.col(RANK), F.col(SIZE)).alias("split"))


def tail_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of each feed's feature rows, with their rank."""
    r = ranked_features(spark, data_dir)
    return r.where(in_tail(F.col(RANK), F.col(SIZE))).select(
        "feed_id", "seq", F.col(RANK).alias("rank")
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's feature rows in five expanding-window folds, as train or test."""
    return fold_rows(ranked_features(spark, data_dir)).select("feed_id", "fold", "seq", "role")


def features_array(spec: ft.FeatureSpec = SPEC) -> Column:
    """The model inputs in model order as one array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in spec.feature_names])


def all_finite(arr: Column, d: int) -> Column:
    """Whether the ``d`` doubles of an array are finite: only then their multiples by 0 add up to 0."""
    return sum((arr[i] * 0.0 for i in range(1, d)), arr[0] * 0.0) == 0.0


def assembled(features: DataFrame, spec: ft.FeatureSpec = SPEC) -> DataFrame:
    """Keys, ``features`` (31 doubles), ``label`` and ``finite``, plus any extra columns kept."""
    return features.withColumns(
        {"features": features_array(spec), "label": F.col(spec.label).cast("int")}
    ).withColumn("finite", all_finite(F.col("features"), len(spec.feature_names)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row as the 31 model inputs in model order, its label and finiteness."""
    a = assembled(feature_table(spark, data_dir))
    return a.select("feed_id", "seq", "features", "label", "finite")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rises and non-rises of the label per feed, with their shares."""
    f = feature_table(spark, data_dir)
    agg = f.groupBy("feed_id").agg(
        F.count_if(F.col(SPEC.label) == 0).alias("class_0_count"),
        F.count_if(F.col(SPEC.label) == 1).alias("class_1_count"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "feed_id", "class_0_count", "class_1_count",
        (F.col("class_0_count") / F.col("_n")).alias("class_0_ratio"),
        (F.col("class_1_count") / F.col("_n")).alias("class_1_ratio"),
    )


def _stage_struct(stage: str, n_rows: Column, n_columns: int) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        n_rows.alias("n_rows"),
        F.lit(n_columns).cast("long").alias("n_columns"),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw, cleaned, featured, train and test tables.

    Each current line knows how many raw rows it stands for, so one pass counts both.
    """
    raw = table(spark, data_dir, "rate_rows")
    line_counts = classify(current_versions(raw.select(*RAW_COLUMNS))).agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).alias("raw"), F.count_if("kept").alias("cleaned")
    )
    r = ranked_features(spark, data_dir).withColumn(
        "split", holdout_role(F.col(RANK), F.col(SIZE))
    )
    split_counts = r.groupBy().agg(
        F.count(F.lit(1)).alias("featured"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    n_model = len(SPEC.feature_names) + 1

    def stages(counts: DataFrame, n_columns: dict[str, int]) -> DataFrame:
        rows = F.array(*[_stage_struct(name, F.col(name), n) for name, n in n_columns.items()])
        return counts.select(F.explode(rows).alias("s")).select("s.*")

    return stages(line_counts, {"raw": len(raw.columns), "cleaned": len(PROCESSED_COLUMNS)}).unionByName(
        stages(split_counts, {"featured": len(FEATURE_COLUMNS), "train": n_model, "test": n_model})
    )
