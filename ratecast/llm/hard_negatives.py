"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Anchors are a fixed share of the rows, so every anchor must be scored against every row.  Anchors
go out in blocks of bounded size; for each block, every task scores the rows that it reads
and returns only the best few for each anchor.  No list of pairs is built and no rows are moved.

Scores are exact.  Components are integers.  Those of several rows are biased to be positive
and packed into separate fields of one wide integer, so that one multiplication per anchor
component serves all of these rows, and the fields of the sum are their scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.common import SLICE, slices, stage
from ratecast.session import fresh_dir

#: Bits of integers that a double holds exactly, and fields of a Python integer, used beyond them.
EXACT_BITS, FIELDS = 53, 16
#: Components of the anchors of one block, scores that a task holds at a time, rows of a task at most.
BLOCK, TILE, TASK_ROWS = 1 << 23, 1 << 18, 1 << 18


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows; both hold whole numbers as doubles.

    Products beyond 64 bits become the nearest 64-bit number.
    """
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    most = int(anchors.max(initial=0) - low_a) * int(rows.max(initial=0) - low_r) * max(1, rows.shape[1])
    bits = max(1, most.bit_length())
    if bits <= EXACT_BITS:
        fields, kind = EXACT_BITS // bits, np.float64
    else:  # Python integers have any width
        fields, kind = FIELDS, object
        whole = np.vectorize(int, otypes=[object])
        anchors, rows, low_a, low_r = whole(anchors), whole(rows), int(low_a), int(low_r)
    places = np.array([1 << bits * i for i in range(fields)], kind)
    biased = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), kind)
    biased[: len(rows)] = rows - low_r
    packed = (biased.reshape(-1, fields, rows.shape[1]) * places[:, None]).sum(axis=1)
    wide = (anchors - low_a) @ packed.T
    if kind is np.float64:
        wide = wide.astype(np.int64)
    scores = np.stack([(wide >> bits * i) & ((1 << bits) - 1) for i in range(fields)], axis=2)
    scores = scores.reshape(len(anchors), -1)[:, : len(rows)]
    bias = low_r * (anchors - low_a).sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :]
    if kind is object:
        return np.clip(scores + bias, -(1 << 63), (1 << 63) - 1).astype(np.int64)
    return scores + bias.astype(np.int64)


class Best:
    """The best few rows of each group seen so far: higher scores first, then smaller ids."""

    def __init__(self, groups: int, most: int):
        self.most, self.rows = most, np.zeros((3, 0), np.int64)  # group, score, id
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take rows into account; those below ``least`` of their group may be left out."""
        rows = np.concatenate([self.rows, np.stack([group, score, ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], ~rows[1], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        last = place == self.most - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, place < self.most]


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of ``lists`` side by side, zeros behind the shorter ones."""
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


def _usable(vectors: DataFrame, scale: float) -> DataFrame:
    """Rows that take part, with whole components, dealt over the cores: vec_id, label, vector."""
    scaled = F.transform(F.col("vector").cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // TASK_ROWS))
    one = rows.repartition(parts, "vec_id").groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.*")


class Wanted(NamedTuple):
    """Rows to find: for each place in the result, an anchor and the least and highest score."""

    anchor: np.ndarray
    least: np.ndarray
    highest: np.ndarray
    same_label: bool
    most: int


def _best_rows(rows: DataFrame, anchors: Broadcast, wanted: Wanted) -> DataFrame:
    """The best rows for each place: place, found_id, score, rank.  Places are ordered by anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, labels, vectors), want = anchors.value, shared.value
        step = TILE // SLICE
        bounds = np.searchsorted(want.anchor, np.arange(0, len(ids) + step, step))
        best = [Best(b - a, want.most) for a, b in pairwise(bounds)]
        for batch in slices(batches):
            row_ids, row_labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            values = np.floor(matrix(batch.column(2), vectors.shape[1]))
            for tile, (low, high) in enumerate(pairwise(bounds)):
                at, kept = want.anchor[low:high], best[tile]
                scores = packed_products(vectors[tile * step : (tile + 1) * step], values)[at - tile * step]
                fits = (scores >= np.maximum(want.least[low:high], kept.least)[:, None]) & (scores <= want.highest[low:high, None])
                fits &= (labels[at, None] == row_labels) == want.same_label
                fits &= ids[at, None] != row_ids
                group, row = np.nonzero(fits)
                if len(group):
                    kept.add(group, scores[group, row], row_ids[row])
        for low, kept in zip(bounds, best):
            place, score, found = kept.rows
            yield pa.RecordBatch.from_arrays([pa.array(place + low), pa.array(found), pa.array(score)], ["place", "found_id", "score"])

    found = rows.mapInArrow(scan, "place long, found_id long, score long")
    order = Window.partitionBy("place").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.most)


def mine_negatives(
    vectors: DataFrame, anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` holds vec_id, label and vector; ``anchor`` says which vec_ids are anchors.
    Each component x counts as floor(scale * x); a score is the inner product with the anchor.
    The positives of an anchor are its ``positives`` best other rows of the same label.  For
    each, the ``negatives`` best rows of other labels are returned whose score lies between ``low``
    and ``high`` percent of the positive's.  Of equal scores, the smaller vec_id comes first.

    Rows without vec_id or label, and vectors that are null or hold a component that is null or
    not finite, take no part.  Of rows with the same vec_id, the one with the
    largest label, then vector, counts.  Shorter vectors are filled up with zeros.  Scores beyond 64 bits count as
    the nearest 64-bit number.  An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stage(_usable(vectors, scale), "whole-vectors")
    anchors, path = rows.where(anchor), fresh_dir(spark, "hard-negatives")
    width, n = rows.agg(F.max(F.size("vector"))).first()[0] or 1, anchors.count()
    blocks = -(-n * width // BLOCK)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
        shared = spark.sparkContext.broadcast((ids, labels, np.floor(matrix(block.column("vector").chunk(0), width))))
        every, any_score = np.arange(len(ids)), np.iinfo(np.int64)
        wanted = Wanted(every, np.full(len(ids), any_score.min), np.full(len(ids), any_score.max), True, positives)
        # At most ``positives`` rows for each anchor of the block.
        best = _best_rows(rows, shared, wanted).orderBy("place", "rank").toArrow()
        at, score = best.column("place").to_numpy(), best.column("score").to_numpy()
        bounds = [[-(-low * s // 100), high * s // 100] for s in score.tolist()]
        least, highest = np.array(bounds, np.int64).reshape(-1, 2).T
        pairs = pa.table({"pair": np.arange(len(at)), "anchor_id": ids[at], "positive_id": best.column("found_id"), "positive_score": score})
        found = _best_rows(rows, shared, Wanted(at, least, highest, False, negatives)).join(spark.createDataFrame(pairs), F.col("place") == F.col("pair"))
        found.select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
        shared.destroy()
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(columns).parquet(path) if n else spark.createDataFrame([], columns)
