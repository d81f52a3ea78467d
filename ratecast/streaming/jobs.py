"""Structured Streaming jobs over landing tables.

* ``score_requests_stream``: stateless scoring into an append-only file sink,
  whose commit log gives exactly-once output across restarts.
* ``prediction_metrics_stream``: Spark keeps the class counts per (model, score)
  as a streaming aggregate without a watermark, so late rows are never dropped;
  each micro-batch appends the monitoring metrics of these counts.
* ``merge_landings_stream``: each micro-batch appends its quote lines to a plain
  table, then numbers the feeds that it touched anew.

Every job runs until the available input is processed (``availableNow``) and
resumes from its checkpoint when started again.  A batch that is repeated after
a crash gives the same result: see the functions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import features as ft
from ratecast.operators import metrics as mx
from ratecast.operators.ordinals import BUCKET
from ratecast.plans import preprocess as pp
from ratecast.plans.scoring import ANSWER_COLUMNS, answer
from ratecast.plans.stored_models import active_row, forecast, latest_feature_rows
from ratecast.session import fresh_dir, single_file_glob
from ratecast.sources.bundles import from_stored_row


def _stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder or glob of Parquet files, schema taken from them."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _table_source(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else single_file_glob(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- scoring requests -------------------------------------------------------


def score_requests_stream(
    spark: SparkSession, source: str, bundle, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Answer requests as they land; returns the answers written so far."""
    answers = os.path.join(out_dir, "answers")
    stream = answer(_stream(spark, source, max_files), bundle).select(*ANSWER_COLUMNS)
    q = (
        stream.writeStream.format("parquet")
        .option("path", answers)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(answers)


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scoring requests answered by a stream with the active model loaded once."""
    bundle = from_stored_row(active_row(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "answer-stream")
    return score_requests_stream(spark, _table_source(data_dir, "rate_requests"), bundle, out_dir)


# --- monitoring metrics -----------------------------------------------------

METRIC_COLUMNS = (
    "model_id", "n", "tn", "fp", "fn", "tp", "accuracy", "roc_auc", "precision", "recall", "f1",
)
METRIC_SCHEMA = ", ".join(f"{c} {'long' if i < 6 else 'double'}" for i, c in enumerate(METRIC_COLUMNS))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    cm = mx.rates(mx.confusion_from_counts(counts, ["model_id"]))
    auc = mx.auc_from_counts(counts, ["model_id"]).select("model_id", "roc_auc")
    return cm.join(auc, "model_id", "left").select(*METRIC_COLUMNS)


def prediction_metrics_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Monitoring metrics over every prediction received so far; returns the latest.

    ``metrics`` below ``out_dir`` holds one row per model and micro-batch, so it also shows
    how the metrics moved.  A repeated batch adds equal rows under the same number.
    """
    metrics = os.path.join(out_dir, "metrics")
    spark.createDataFrame([], f"{METRIC_SCHEMA}, batch long").write.mode("append").parquet(metrics)
    resolved = _stream(spark, source, max_files).where("rise_prob is not null and actual_rise is not null")
    counts = mx.score_counts(resolved, ["model_id"], "actual_rise", "rise_prob")

    def write(total: DataFrame, batch: int) -> None:
        total.persist()  # the streaming aggregate is run once per batch
        metrics_from_counts(total).withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(metrics)
        total.unpersist()

    _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    latest = spark.read.parquet(metrics).groupBy("model_id").agg(F.max_by(F.struct(*METRIC_COLUMNS[1:]), "batch").alias("m"))
    return latest.select("model_id", "m.*")


def stream_prediction_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Served-model metrics kept current as predictions and outcomes stream in."""
    out_dir = out_dir or fresh_dir(spark, "metric-stream")
    return prediction_metrics_stream(spark, _table_source(data_dir, "prediction_log"), out_dir)


# --- merging landed quote lines ---------------------------------------------

#: Landed lines are kept in folders by a hash of their feed, so that a batch reads only some of them.
FEED_PARTS = 256


def _append(rows: DataFrame, path: str, by: str) -> None:
    rows.write.mode("append").partitionBy(by).parquet(path, compression="zstd")


def merge_landings_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None, bundle=None
) -> dict[str, DataFrame]:
    """The tables ``processed``, ``quarantine`` and, given a ``bundle``, ``forecast`` of all lines landed so far.

    A late line shifts the positions of all lines after it, so each micro-batch numbers the
    feeds that it touched anew, from all their landed lines.  Below ``out_dir`` it appends to

    * ``landed``: the lines as they came; those that a repeated batch adds again are copies,
      which cleaning ignores;
    * ``lines`` and ``forecast``: the touched feeds' numbered lines and forecasts, by batch run;
    * ``feeds``: the touched feeds with the name of the run.  It is written last, and
      readers take each feed from its newest run there, never from one that broke off.

    Runs that are no feed's newest are history, and may be deleted while no job runs.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("landed", "lines", "forecast", "feeds")}
    part = F.pmod(F.xxhash64("feed_id"), F.lit(FEED_PARTS)).cast("int")

    def numbered(rows: DataFrame) -> DataFrame:
        return pp.numbered_lines(rows).drop(BUCKET, "n_copies")

    def forecasts(lines: DataFrame) -> DataFrame:
        series = ft.feature_rows(pp.processed_from_numbered(lines), ft.DEFAULT_SPEC)
        return forecast(bundle, latest_feature_rows(series, bundle.features))

    none = spark.read.parquet(source).select(*pp.RAW_COLUMNS).where("false")
    schemas = {"landed": none.withColumn("part", part).schema, "lines": numbered(none).withColumn("run", F.lit("")).schema}
    if bundle is not None:
        schemas["forecast"] = forecasts(numbered(none)).withColumn("run", F.lit("")).schema
    schemas["feeds"] = none.select("feed_id", F.lit("").alias("run")).schema
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(paths[name])

    def read(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(paths[name])

    def merge(batch: DataFrame, number: int) -> None:
        run = f"batch-{number:012d}-{uuid.uuid4().hex[:12]}"
        # Rebalancing keeps the files of a part few, but splits a part that is large.  A run is one folder and needs none.
        _append(batch.select(*pp.RAW_COLUMNS, part.alias("part")).hint("rebalance", F.col("part")), paths["landed"], "part")
        touched = batch.select("feed_id").distinct()
        parts = [r[0] for r in touched.select(part).distinct().collect()]  # at most FEED_PARTS numbers
        landed = read("landed").where(F.col("part").isin(parts)).drop("part").join(touched, "feed_id", "left_semi")
        _append(numbered(landed).withColumn("run", F.lit(run)), paths["lines"], "run")
        if bundle is not None:
            lines = read("lines").where(F.col("run") == run).drop("run")
            _append(forecasts(lines).withColumn("run", F.lit(run)), paths["forecast"], "run")
        touched.withColumn("run", F.lit(run)).write.mode("append").parquet(paths["feeds"])

    _run(
        _stream(spark, source, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    newest = read("feeds").groupBy("feed_id").agg(F.max("run").alias("run"))
    latest = {n: read(n).join(newest, ["feed_id", "run"], "left_semi").drop("run") for n in schemas if n in ("lines", "forecast")}
    lines = latest.pop("lines")
    return {"processed": pp.processed_from_numbered(lines), "quarantine": pp.quarantine_from_numbered(lines), **latest}


def merge_rate_landings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The processed rate table maintained by a stream of landed quote lines."""
    out_dir = out_dir or fresh_dir(spark, "landing-stream")
    return merge_landings_stream(spark, _table_source(data_dir, "rate_rows"), out_dir)["processed"]


def stream_latest_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-direction forecasts per feed, updated as quote lines land."""
    bundle = from_stored_row(active_row(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "forecast-stream")
    return merge_landings_stream(spark, _table_source(data_dir, "rate_rows"), out_dir, bundle=bundle)["forecast"]
