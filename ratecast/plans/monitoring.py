"""Monitoring of served predictions: decisions, confusion counts, AUC, ROC, gates.

Input is ``prediction_log``; a prediction is resolved when both its score and
its outcome are known, and the predicted class is 1 when the score is above
0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.timeutil import utc_date
from ratecast.operators import metrics as mx
from ratecast.session import table

THRESHOLD = 0.5
# Quality gates: a metric is good when strictly above its floor.
GATE_FLOORS = (
    ("accuracy", "accuracy", 0.6),
    ("roc_auc", "roc_auc", 0.7),
    ("precision", "precision", 0.6),
    ("recall", "recall", 0.6),
    ("f1_score", "f1", 0.6),
)


def decide_expr(p: Column, threshold: float = THRESHOLD) -> tuple[Column, Column]:
    """(direction, confidence): rise when above the threshold, else fall."""
    rise = ~F.isnan(p) & (p > F.lit(threshold))
    direction = F.when(rise, F.lit("rise")).otherwise(F.lit("fall"))
    confidence = F.when(rise, p).otherwise(F.lit(1.0) - p)
    return direction, confidence


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved predictions with ``label``, ``score`` and ``prediction``."""
    log = table(spark, data_dir, "prediction_log")
    r = log.where(F.col("rise_prob").isNotNull() & F.col("actual_rise").isNotNull())
    return r.withColumns(
        {
            "label": F.col("actual_rise").cast("int"),
            "score": F.col("rise_prob"),
            "prediction": mx.predicted_class(F.col("rise_prob"), THRESHOLD),
        }
    )


def decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction and confidence of every scored prediction."""
    log = table(spark, data_dir, "prediction_log").where(F.col("rise_prob").isNotNull())
    direction, confidence = decide_expr(F.col("rise_prob"))
    return log.select("prediction_id", direction.alias("prediction"), confidence.alias("confidence"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model over resolved predictions."""
    return mx.confusion(resolved(spark, data_dir), ["model_id"]).drop("n")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct calls per model."""
    return mx.rates(mx.confusion(resolved(spark, data_dir), ["model_id"])).select(
        "model_id", "n", "accuracy"
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the rise class per model."""
    return mx.rates(mx.confusion(resolved(spark, data_dir), ["model_id"])).select(
        "model_id", "precision", "recall", "f1"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model, ties counting one half."""
    return mx.roc_auc(resolved(spark, data_dir), ["model_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model, collinear inner points removed."""
    return mx.roc_points(resolved(spark, data_dir), ["model_id"])


def metrics_from_resolved(r: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, exact AUC, precision, recall and F1 per model."""
    cm = mx.rates(mx.confusion(r, ["model_id"]))
    auc = mx.roc_auc(r, ["model_id"]).select("model_id", "roc_auc")
    joined = cm.join(auc, on="model_id", how="left")
    return joined.select(
        "model_id", "n", "tn", "fp", "fn", "tp", "accuracy", "roc_auc", "precision", "recall", "f1"
    )


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring metrics of every served model."""
    return metrics_from_resolved(resolved(spark, data_dir))


def gates(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and metric with its value and gate (good or warning)."""
    entries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(col).cast("double").alias("value"),
            F.when(F.col(col) > F.lit(floor), F.lit("good")).otherwise(F.lit("warning")).alias("gate"),
        )
        for name, col, floor in GATE_FLOORS
    ]
    return metrics.select(*keys, F.explode(F.array(*entries)).alias("g")).select(
        *keys, "g.metric", "g.value", "g.gate"
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served model's metrics graded against the fixed floors."""
    return gates(metrics_by_model(spark, data_dir), ["model_id"])


def daily_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and UTC day of serving."""
    r = resolved(spark, data_dir).withColumn("day", utc_date(F.col("scored_at")))
    auc = mx.roc_auc(r, ["model_id", "day"])
    return auc.select(
        "model_id", "day", (F.col("n0") + F.col("n1")).alias("n"), "n1", "roc_auc"
    )


def prediction_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised rises among resolved predictions, with unresolved and unscored counts."""
    log = table(spark, data_dir, "prediction_log")
    both = F.col("rise_prob").isNotNull() & F.col("actual_rise").isNotNull()
    agg = log.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("actual_rise").isNull()).alias("n_unresolved"),
        F.count_if(F.col("rise_prob").isNull()).alias("n_unscored"),
        F.count_if(both & (F.col("actual_rise") == 0)).alias("class_0_count"),
        F.count_if(both & (F.col("actual_rise") == 1)).alias("class_1_count"),
    )
    total = F.col("class_0_count") + F.col("class_1_count")
    return agg.select(
        "*",
        F.try_divide(F.col("class_0_count").cast("double"), total).alias("class_0_ratio"),
        F.try_divide(F.col("class_1_count").cast("double"), total).alias("class_1_ratio"),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model within 0.005 of the exact value, without sorting."""
    return mx.approx_roc_auc(resolved(spark, data_dir), ["model_id"])


def calibration_by_model(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per model and probability bin: predictions, mean predicted probability, observed rise share.

    Bins are equal-width on [0, 1] (probability 1 falls in the last bin); a
    well-calibrated model has a mean prediction close to the observed share.
    """
    r = resolved(spark, data_dir).where(~F.isnan("score"))
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    agg = r.groupBy("model_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_predicted"),
        F.avg(F.col("label").cast("double")).alias("observed_rise_share"),
    )
    return agg.select(
        "model_id", "bin", (F.col("bin") / F.lit(bins)).alias("lower"),
        ((F.col("bin") + 1) / F.lit(bins)).alias("upper"), "n", "mean_predicted", "observed_rise_share",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served model: precision, recall, F1 and support of each class, macro and weighted."""
    return mx.classification_report(mx.confusion(resolved(spark, data_dir), ["model_id"]), ["model_id"])
