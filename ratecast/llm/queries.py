"""The text operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import exact_copies, minhash, mixing, near_copies, packing, quality, secret_scan, toxicity, url_filter
from ratecast.llm import token_counts as tokens
from ratecast.llm.common import table


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return tokens.count_tokens(table(spark, data_dir, "documents"), tokens.default_vocabulary())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 takes of every document."""
    return mixing.mix_sizes(table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its component of near duplicates."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter of the ids."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, digest and spans."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.mark_copies(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL filter on every page."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), packing.default_ranks())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
