"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: documents of poor quality go, of equal texts one
stays, of each class of near copies one stays, sources are mixed to their target weights,
and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.common import free_name, stage, table
from ratecast.llm.exact_copies import drop_copies
from ratecast.llm.mixing import mix_documents
from ratecast.llm.near_copies import near_copies
from ratecast.llm.packing import default_ranks, pack_documents
from ratecast.llm.quality import judge_quality


def _passing(docs: DataFrame, verdicts: DataFrame, passes: str) -> DataFrame:
    """The documents for which the column ``passes`` of ``verdicts`` holds.

    Rows with one doc_id, or with none, stay together if any of them passes.  The ids that
    go are written first, and their size decides how they are joined.
    """
    name = free_name(docs, "dropped_id")
    dropped = verdicts.groupBy(F.col("doc_id").alias(name)).agg(F.bool_or(passes).alias("stays")).where("not stays")
    return docs.join(stage(dropped.select(name), "dropped-documents"), F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _passing(docs, judge_quality(docs, table(spark, data_dir, "labels")), "kept")


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return _passing(docs, near_copies(docs), "is_first")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
