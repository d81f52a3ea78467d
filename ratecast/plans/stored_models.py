"""Jobs that use the stored model bundles of ``scoring_models``.

The model table is a small configuration table (a handful of rows), so its
rows are read on the driver and each model becomes a column expression:
scoring a feature row is a projection inside whole-stage code generation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import metrics as mx
from ratecast.operators.splits import RANK, SIZE, holdout_role, in_tail
from ratecast.plans.feature_queries import (
    FEATURE_COLUMNS,
    SPEC,
    assembled,
    feature_table,
    ranked_features,
)
from ratecast.plans.monitoring import decide_expr, gates
from ratecast.session import fresh_dir, table
from ratecast.sources.bundles import ScoringBundle, from_stored_row
from ratecast.sources.reports import write_json_report

N_FOLDS = 5


def model_rows(spark: SparkSession, data_dir: str) -> list:
    """Every stored model, ordered by id."""
    return sorted(table(spark, data_dir, "scoring_models").collect(), key=lambda r: r.model_id)


def active_row(spark: SparkSession, data_dir: str):
    """The one active stored model; refuses when there is not exactly one."""
    active = [r for r in model_rows(spark, data_dir) if r.status == "active"]
    if len(active) != 1:
        raise RuntimeError(f"expected exactly one active model, found {len(active)}")
    return active[0]


def usable_bundle(row, available: list[str]) -> ScoringBundle:
    """The bundle of a stored row; fails naming any feature the table lacks."""
    missing = [f for f in row.features if f not in available]
    if missing:
        raise ValueError(f"model {row.model_id} needs features the table lacks: {missing}")
    return from_stored_row(row)


def active_bundle(spark: SparkSession, data_dir: str) -> ScoringBundle:
    return usable_bundle(active_row(spark, data_dir), list(FEATURE_COLUMNS))


def reconcile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's features split into present and missing against the feature table."""
    models = table(spark, data_dir, "scoring_models")
    produced = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    present = F.filter("features", lambda f: F.array_contains(produced, f))
    missing = F.filter("features", lambda f: ~F.array_contains(produced, f))
    return models.select(
        "model_id", present.alias("present"), missing.alias("missing"),
        (F.size(missing) == 0).alias("usable"),
    )


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows standardised with the active model's stored centre and scale."""
    b = active_bundle(spark, data_dir)
    f = feature_table(spark, data_dir)
    z = [(F.col(n) - F.lit(c)) / F.lit(s) for n, c, s in zip(b.features, b.stats.center, b.stats.scale)]
    return f.select("feed_id", "seq", F.array(*z).alias("scaled"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise probability and predicted class of every feature row under the active model."""
    b = active_bundle(spark, data_dir)
    return b.score(feature_table(spark, data_dir)).select("feed_id", "seq", "rise_prob", "prediction")


def _tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ranked_features(spark, data_dir)
    return r.where(in_tail(F.col(RANK), F.col(SIZE)))


def evaluate_model_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: size, accuracy and exact AUC of the active model on the feed's tail."""
    b = active_bundle(spark, data_dir)
    scored = b.score(_tail_rows(spark, data_dir)).withColumn("label", F.col(SPEC.label))
    cm = mx.rates(mx.confusion(scored, ["feed_id"]))
    auc = mx.roc_auc(scored, ["feed_id"], "label", "rise_prob").select("feed_id", "roc_auc")
    return cm.join(auc, on="feed_id", how="left").select(
        "feed_id", F.col("n").alias("test_size"), "accuracy", "roc_auc"
    )


def latest_forecast_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-direction forecast of every feed from its last feature row."""
    b = active_bundle(spark, data_dir)
    latest = latest_feature_rows(feature_table(spark, data_dir), b.features)
    return forecast(b, latest)


def latest_feature_rows(features: DataFrame, names) -> DataFrame:
    """The feature row with the highest pos per feed (an aggregate, combined map-side)."""
    cols = ["seq", "pos", *names]
    picked = features.groupBy("feed_id").agg(F.max_by(F.struct(*cols), "pos").alias("r"))
    return picked.select("feed_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def forecast(b: ScoringBundle, rows: DataFrame) -> DataFrame:
    scored = b.probability(rows)
    direction, confidence = decide_expr(F.col("rise_prob"), b.threshold)
    return scored.select(
        "feed_id", "seq", "rise_prob", direction.alias("prediction"), confidence.alias("confidence")
    )


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the active model's bundle, load it back and score the feature rows with both."""
    b = active_bundle(spark, data_dir)
    path = path or fresh_dir(spark, "bundle")
    b.save(spark, path)
    loaded = ScoringBundle.load(spark, path)
    f = feature_table(spark, data_dir)
    saved = b.probability(f).withColumnRenamed("rise_prob", "rise_prob_saved")
    both = loaded.score(saved).select(
        "feed_id", "seq", "rise_prob_saved",
        F.col("rise_prob").alias("rise_prob_loaded"),
        F.col("prediction").alias("prediction_loaded"),
    )
    return both


def _test_fold(rank: Column, n: Column, n_splits: int = N_FOLDS) -> Column:
    """The fold whose test block holds this rank, else null."""
    t = F.floor(n / (n_splits + 1))
    start = n - n_splits * t
    return F.when((n >= n_splits + 1) & (rank >= start), F.floor((rank - start) / t)).cast("int")


def _pooled_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite feature rows with their holdout role and test fold."""
    r = assembled(ranked_features(spark, data_dir))
    return r.where(F.col("finite")).withColumns(
        {
            "split": holdout_role(F.col(RANK), F.col(SIZE)),
            "test_fold": _test_fold(F.col(RANK), F.col(SIZE)),
        }
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model on the same pooled holdout and folds, without refitting."""
    rows = model_rows(spark, data_dir)
    usable = [r for r in rows if all(f in FEATURE_COLUMNS for f in r.features)]
    # The inputs are many times as wide as the scores, so only these are written.
    stage = fresh_dir(spark, "compare")
    scores = [from_stored_row(r).linear().alias(f"lin_{r.model_id}") for r in usable]
    _pooled_finite(spark, data_dir).select("split", "test_fold", F.col(SPEC.label).alias("label"), *scores).write.parquet(
        stage, compression="zstd"
    )
    base = spark.read.parquet(stage)
    sizes = base.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
    )
    info = spark.createDataFrame(
        [(r.model_id, r.model_name, sum(f in FEATURE_COLUMNS for f in r.features)) for r in rows],
        "model_id long, model_name string, n_features long",
    )
    if usable:
        lins = [F.struct(F.lit(r.model_id).alias("model_id"), F.col(f"lin_{r.model_id}").alias("lin")) for r in usable]
        long = base.select("split", "test_fold", "label", F.explode(F.array(*lins)).alias("m")).select(
            "split", "test_fold", "label", "m.model_id",
            (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m.lin")))).alias("score"),
        ).withColumn("prediction", mx.predicted_class(F.col("score")))
        hold = long.where(F.col("split") == "test")
        acc = mx.rates(mx.confusion(hold, ["model_id"])).select("model_id", "accuracy")
        auc = mx.roc_auc(hold, ["model_id"]).select("model_id", "roc_auc")
        fold_auc = mx.roc_auc(long.where(F.col("test_fold").isNotNull()), ["model_id", "test_fold"])
        cv = fold_auc.groupBy("model_id").agg(
            F.when(F.count_if(F.col("roc_auc").isNull()) == 0, F.avg("roc_auc")).alias("cv_roc_auc_mean"),
            F.when(F.count_if(F.col("roc_auc").isNull()) == 0, F.stddev_pop("roc_auc")).alias(
                "cv_roc_auc_std"
            ),
        )
        metrics = acc.join(auc, "model_id", "full").join(cv, "model_id", "full")
    else:
        metrics = spark.createDataFrame(
            [], "model_id long, accuracy double, roc_auc double, cv_roc_auc_mean double, cv_roc_auc_std double"
        )
    size_row = sizes.first()
    joined = info.join(metrics, "model_id", "left")
    return joined.select(
        "model_id", "model_name", "n_features", "accuracy", "roc_auc", "cv_roc_auc_mean",
        "cv_roc_auc_std",
        F.lit(size_row.train_size).cast("long").alias("train_size"),
        F.lit(size_row.test_size).cast("long").alias("test_size"),
    )


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model with the best holdout AUC above 0; the smaller id wins a tie."""
    cmp = compare_models(spark, data_dir).where(F.col("roc_auc") > 0)
    best = cmp.groupBy().agg(
        F.max_by(F.struct("model_id", "model_name", "roc_auc"),
                 F.struct(F.col("roc_auc"), -F.col("model_id"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select("b.model_id", "b.model_name", "b.roc_auc")


REPORT_SCHEMA = (
    "model_name string, evaluation_date string, test_set_size bigint, "
    "metrics struct<accuracy: double, roc_auc: double, precision: double, recall: double, "
    "f1_score: double>, "
    "class_distribution struct<class_0_count: bigint, class_1_count: bigint, "
    "class_0_ratio: double, class_1_ratio: double>, "
    "confusion_matrix struct<true_negative: bigint, false_positive: bigint, "
    "false_negative: bigint, true_positive: bigint>, "
    "classification_report map<string, struct<precision: double, recall: double, "
    "`f1-score`: double, support: bigint>>"
)


def evaluation_report(scored: DataFrame, model_name: str, evaluated_at: str) -> DataFrame:
    """The one-row evaluation report of scored rows (``label``, ``rise_prob``, ``prediction``)."""
    cm = mx.rates(mx.confusion(scored.withColumn("_k", F.lit(1)), ["_k"]))
    auc = mx.roc_auc(scored.withColumn("_k", F.lit(1)), ["_k"], "label", "rise_prob").select(
        "_k", "roc_auc"
    )
    report = mx.classification_report(cm, ["_k"])
    j = cm.join(auc, "_k", "left").join(report, "_k", "left")
    n = F.col("n")
    c0, c1 = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")
    return j.select(
        F.lit(model_name).alias("model_name"),
        F.lit(evaluated_at).alias("evaluation_date"),
        n.alias("test_set_size"),
        F.struct(
            F.col("accuracy"), F.col("roc_auc"), F.col("precision"), F.col("recall"),
            F.col("f1").alias("f1_score"),
        ).alias("metrics"),
        F.struct(
            c0.alias("class_0_count"), c1.alias("class_1_count"),
            mx.ratio(c0, n).alias("class_0_ratio"), mx.ratio(c1, n).alias("class_1_ratio"),
        ).alias("class_distribution"),
        F.struct(
            F.col("tn").alias("true_negative"), F.col("fp").alias("false_positive"),
            F.col("fn").alias("false_negative"), F.col("tp").alias("true_positive"),
        ).alias("confusion_matrix"),
        "classification_report",
    )


DEFAULT_EVALUATED_AT = "2026-01-01T00:00:00"


def _scored_tail(spark: SparkSession, data_dir: str):
    row = active_row(spark, data_dir)
    b = usable_bundle(row, list(FEATURE_COLUMNS))
    scored = b.score(_tail_rows(spark, data_dir)).withColumn("label", F.col(SPEC.label))
    return row, scored


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    evaluated_at: str = DEFAULT_EVALUATED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate the active model on every feed's last fifth and write the report.

    Writes ``report`` (one UTF-8 JSON object), ``roc`` (ROC points) and
    ``gates`` (metric gates) below ``out_dir`` and returns the report row.
    """
    row, scored = _scored_tail(spark, data_dir)
    return write_evaluation(scored, row.model_name, evaluated_at, out_dir or fresh_dir(spark, "evaluation"))


def write_evaluation(scored: DataFrame, model_name: str, evaluated_at: str, out_dir: str) -> DataFrame:
    """Write the report, ROC points and metric gates of scored rows; returns the report row."""
    tail_path = os.path.join(out_dir, "scored_tail")
    scored.select("feed_id", "seq", "label", "rise_prob", "prediction").write.mode(
        "overwrite"
    ).parquet(tail_path)
    scored = scored.sparkSession.read.parquet(tail_path).withColumn("model_name", F.lit(model_name))
    report = evaluation_report(scored, model_name, evaluated_at)
    write_json_report(report, os.path.join(out_dir, "report"))
    roc = mx.roc_points(scored, ["model_name"], "label", "rise_prob")
    roc.write.mode("overwrite").parquet(os.path.join(out_dir, "roc"))
    flat = report.select(
        "model_name", "metrics.accuracy", "metrics.roc_auc",
        "metrics.precision", "metrics.recall", F.col("metrics.f1_score").alias("f1"),
    )
    gates(flat, ["model_name"]).write.mode("overwrite").parquet(os.path.join(out_dir, "gates"))
    return report


def write_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the evaluation report as one JSON object and return it as read back."""
    from ratecast.sources.reports import read_json_report

    row, scored = _scored_tail(spark, data_dir)
    report = evaluation_report(scored, row.model_name, DEFAULT_EVALUATED_AT)
    path = path or fresh_dir(spark, "report")
    write_json_report(report, path)
    return read_json_report(spark, path, REPORT_SCHEMA)
