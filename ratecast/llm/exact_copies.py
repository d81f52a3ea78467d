"""Exact deduplication by sorting documents by content.

Texts are compared after lower-casing A-Z.  Sampled splitters range-partition the
documents by the start of their text and a hash of all of it, each partition is sorted
(spilling to disk if need be), and equal texts then stand next to each other, where the
sorted groups compare them in full.

A text with very many copies would make one range too large.  Such texts are counted
first, from hashes alone, and dealt over several ranges; their groups are merged
afterwards from one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.common import free_name, stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Copies of one text that are sorted together at least, and the most texts that can exceed the limit.
GROUP_ROWS, MAX_SPLIT_TEXTS = 512, 1 << 17


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _sorted_groups(docs: DataFrame, carried: list[Column]) -> DataFrame:
    """``carried`` columns and sha, top (largest id), copies, rank and split of each row's group."""
    limit = max(GROUP_ROWS, docs.count() // MAX_SPLIT_TEXTS)
    # Equal normalised texts are also equal in lower case, which is cheaper to compute.
    key = F.xxhash64(F.lower(F.coalesce(F.col("text"), F.lit(""))))
    split = (
        docs.select(key.alias("text_key"))
        .groupBy("text_key")
        .count()
        .where(F.col("count") > limit)
        .select("text_key", F.ceil(F.col("count") / limit).alias("pieces"))
    )
    keyed = docs.select(*carried, normalised(F.col("text")).alias("norm"), key.alias("text_key"), F.col("doc_id").alias("id"))
    # More than limit rows each, of all rows: at most MAX_SPLIT_TEXTS short rows.
    keyed = keyed.join(F.broadcast(split), "text_key", "left").select(
        "*",
        F.substring("norm", 1, 24).alias("head"),
        F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1))).alias("piece"),
    )
    group = Window.partitionBy("head", "text_key", "piece", "norm")
    return (
        keyed.repartitionByRange("head", "text_key", "piece")
        .withColumn("rank", F.row_number().over(group.orderBy(F.col("id").desc())))
        .withColumn("top", F.max("id").over(group))
        .withColumn("copies", F.count("*").over(group))
        .withColumn("sha", F.sha2("norm", 256))
        .withColumn("split", F.col("pieces").isNotNull())
        .drop("norm", "text_key", "id", "pieces", "head", "piece")
    )


def _merged(groups: DataFrame) -> DataFrame:
    """Totals of the texts that were dealt over several ranges."""
    return (
        groups.where(F.col("split") & (F.col("rank") == 1))
        .groupBy(F.col("sha").alias("all_sha"))
        .agg(F.max("top").alias("all_top"), F.sum("copies").alias("all_copies"))
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts; the largest doc_id of a group stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row.
    Null counts as an empty text, and all empty texts are equal.  If the row that
    stays is repeated, one of its repeats is kept.  A null doc_id counts as the smallest.  An empty table gives an empty result.
    Other columns of ``docs`` are ignored.
    """
    rows = stage(_sorted_groups(docs.select("doc_id", "text"), [F.col("doc_id")]), "exact-copies")
    joined = rows.join(F.broadcast(_merged(rows)), F.col("split") & (F.col("sha") == F.col("all_sha")), "left")
    keep = F.coalesce("all_top", "top")
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        ((F.col("rank") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all columns of ``docs``; rules as in :func:`mark_copies`."""
    whole = free_name(docs, "document")
    packed = F.struct(*[F.col(c) for c in docs.columns]).alias(whole)
    firsts = stage(_sorted_groups(docs, [packed]).where(F.col("rank") == 1), "exact-firsts")
    joined = firsts.join(F.broadcast(_merged(firsts)), F.col("split") & (F.col("sha") == F.col("all_sha")), "left")
    return joined.where(F.col("top").eqNullSafe(F.coalesce("all_top", "top"))).select(f"{whole}.*")
