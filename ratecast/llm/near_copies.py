"""Similarity join of documents on word shingles by chosen paths.

Every distinct text is a set of hashed five-word shingles.  In each run, texts are split on
a sampled shingle (the smallest under a random hash, which two texts share as often as they
are alike), and groups are split again on further ones.  Similar texts keep choosing the
same path, others soon part.  What is left in a group is compared in full.  One run misses
some similar pairs, so runs are repeated until the target recall.

Groups that don't get smaller consist of similar texts.  They are dealt into blocks, and
each pair of blocks is compared by a task of its own.  No list of pairs is ever built: a
comparison returns, per text, how many similar ones it found and one text that it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import slices, stage

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.999
#: A group is split a third time above CROWD texts.
DEPTH, CROWD = 3, 256
#: A comparison takes two blocks, each of about BLOCK texts and BLOCK_GRAMS shingles at most.
BLOCK, BLOCK_GRAMS = 1024, 1 << 20
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
REMEMBERED = 1_000_000

_random = np.random.default_rng(20_240_131)
FACTORS = _random.integers(1, 1 << 63, (RUNS * DEPTH, 1), dtype=np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, (RUNS * DEPTH, 1), dtype=np.uint64)
POWERS = [pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(SHINGLE)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking permutation of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashed shingles of a text's word hashes; short texts are one shingle."""
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        total += words[i : i + n] * np.uint64(POWERS[i])
    return np.unique(mixed(total))


def chosen_paths(grams: np.ndarray) -> np.ndarray:
    """Paths of a set: for each run, its first two chosen shingles, and all three (int64)."""
    chosen = np.full((RUNS * DEPTH, 1), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 4096):
        part = mixed(grams[start : start + 4096] * FACTORS + SHIFTS)
        chosen = np.minimum(chosen, part.min(axis=1, keepdims=True))
    first, second, third = chosen.reshape(RUNS, DEPTH).T
    run = np.arange(RUNS, dtype=np.uint64)
    two = mixed(mixed(first + run) + second)
    return np.concatenate([two, mixed(two + third)]).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    known: dict[bytes, int] = {}
    for batch in slices(batches):
        keys, grams, paths = [], [], []
        for text in batch.column(1).to_pylist():
            words = (text or "").lower().encode().split()
            if not words:
                keys.append(None), grams.append(None), paths.append(None)
                continue
            for word in words:
                if word not in known:
                    known[word] = xxhash.xxh3_64_intdigest(word)
            found = shingles(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            keys.append(xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63))
            grams.append(np.unique((found >> np.uint64(32)).astype("<u4")).tobytes())
            paths.append(chosen_paths(found))
            if len(known) > REMEMBERED:
                known.clear()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.int64()), pa.array(grams, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
            ["doc_id", "key", "grams", "paths"],
        )


def similar_pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b), a < b, of all pairs of sets whose Jaccard similarity is high enough."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, (1 << 23) // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, int(column[high - 1]) + 1 - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(common >= SIMILARITY * union - 1e-3, 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each task; rows come sorted by task."""

    def result(rows: list[tuple]) -> pa.RecordBatch:
        rows = list({r["key"]: r for r in rows}.values())
        keys = np.array([r["key"] for r in rows])
        a, b = similar_pairs([np.frombuffer(r["grams"], "<u4") for r in rows])
        run, leaves = rows[0]["run"], np.array([r["leaves"] for r in rows])
        new = ~(leaves[a, :run] == leaves[b, :run]).any(axis=1)  # not met in an earlier run
        if rows[0]["low"] != rows[0]["high"]:
            block = np.array([r["block"] for r in rows])
            new &= block[a] != block[b]
        a, b = a[new], b[new]
        links = np.bincount(np.concatenate([a, b]), minlength=len(rows))
        root = keys.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, root[a])
            if (root == before).all():
                break
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(links[some]), pa.array(root[some])], ["key", "links", "root"])

    task, rows = None, []
    for batch in slices(batches):
        for row in batch.to_pylist():
            now = row["leaf"], row["low"], row["high"]
            if now != task and rows:
                yield result(rows)
                rows = []
            task = now
            rows.append(row)
    if rows:
        yield result(rows)


def _meetings(texts: DataFrame) -> DataFrame:
    """Tasks in which each text is compared: key, rep, leaves, tasks (run, leaf, low, high, block).

    ``n_grams`` of ``texts`` is the size of each set; it bounds what a task holds at a time.
    """
    runs = F.arrays_zip(F.slice("paths", 1, RUNS).alias("two"), F.slice("paths", RUNS + 1, RUNS).alias("three"))
    paths = texts.select("key", "rep", "n_grams", F.posexplode(runs).alias("run", "path")).select("key", "rep", "n_grams", "run", "path.*")
    crowded = paths.groupBy(F.col("two").alias("crowd")).count().where(F.col("count") > CROWD).select("crowd")
    placed = paths.join(crowded, F.col("two") == F.col("crowd"), "left").select(
        "key", "rep", "n_grams", F.struct("run", F.when(F.col("crowd").isNull(), F.col("two")).otherwise(F.col("three")).alias("leaf")).alias("place")
    )
    leaves = F.transform(F.array_sort(F.collect_list("place")), lambda p: p["leaf"])
    placed = stage(placed.groupBy("key", "rep", "n_grams").agg(leaves.alias("leaves")), "chosen-paths")
    rows = placed.select("key", "rep", "n_grams", "leaves", F.posexplode("leaves").alias("run", "leaf"))
    # Groups that were together in an earlier run have nothing new to compare.
    bounds = [f(F.col("leaves")[i]).alias(f"{n}{i}") for i in range(RUNS - 1) for n, f in (("lo", F.min), ("hi", F.max))]
    groups = rows.groupBy(F.col("leaf").alias("met")).agg(F.count("*").alias("n"), F.sum("n_grams").alias("size"), F.max("run").alias("at"), *bounds)
    together = F.lit(False)
    for i in range(RUNS - 1):
        together = together | ((F.col("at") > i) & (F.col(f"lo{i}") == F.col(f"hi{i}")))
    blocks = F.least(F.col("n"), F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("size") / BLOCK_GRAMS))).cast("int")
    groups = groups.where((F.col("n") > 1) & ~together).select("met", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            "run", "leaf", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block"
        ),
    )
    met = rows.join(groups, F.col("leaf") == F.col("met")).withColumn("block", block)
    return met.groupBy("key", "rep").agg(F.flatten(F.collect_list(tasks)).alias("tasks"), F.first("leaves").alias("leaves"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: node, root (the smallest node), for every node with an edge (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are attached to the smallest node that it knows.
    """
    edges, before = stage(edges.select("a", "b").distinct(), "component-edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        large = (
            both.join(least, F.col("a") == F.col("node"))
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
            .distinct()
        )
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = stage(small.select("e.*").where(F.col("a") != F.col("b")).distinct(), "component-edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state


def near_copies(docs: DataFrame) -> DataFrame:
    """Classes of documents that are alike: doc_id, class_id, n_links, n_copies, is_first.

    Two texts are linked if they share at least 0.8 of their five-word shingles; case is
    ignored, and texts of fewer words are one shingle.  A class holds all documents that
    are connected by links or have the same words; class_id is its smallest doc_id.  n_links
    counts the different texts that a document is linked to, n_copies the documents with its
    very words, itself included.  is_first marks one document of each class.

    Texts without words, null and empty ones included, are never linked: each is a class of its
    own.  Repeated rows are copies of each other, and all marked if one is.  A null doc_id gives a
    class its class_id only if the class has no other.  An empty table gives an empty
    result; other columns of ``docs`` are ignored.  Very long texts are compared whole, few at a time.
    """
    sets = stage(
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
            _sets, "doc_id long, key long, grams binary, paths array<long>"
        ),
        "shingle-sets",
    )
    texts = stage(
        sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n_copies"), F.first("paths").alias("paths"), F.max(F.length("grams") / 4).cast("long").alias("n_grams")),
        "distinct-texts",
    )
    meetings = _meetings(texts).withColumnRenamed("key", "met_key")
    compared = (
        sets.select("doc_id", "key", "grams")
        .join(meetings, (F.col("key") == F.col("met_key")) & F.col("doc_id").eqNullSafe(F.col("rep")))
        .select("key", "grams", "leaves", F.explode("tasks").alias("task"))
        .select("key", "grams", "leaves", "task.*")
        .repartition("leaf", "low", "high")
        .sortWithinPartitions("leaf", "low", "high")
        .mapInArrow(_compare, "key long, links long, root long")
    )
    found = stage(compared, "similar-texts")
    roots = components(found.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("key").alias("linked")).agg(F.sum("links").alias("n_links"))
    joined = (
        texts.select("key", "rep", "n_copies")
        .join(roots, F.col("key") == F.col("node"), "left")
        .join(links, F.col("key") == F.col("linked"), "left")
        .select("key", "rep", "n_copies", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    first = joined.groupBy(F.col("root").alias("class")).agg(F.min(F.struct(F.col("rep").isNull().alias("unnamed"), "rep", "key")).alias("first"))
    classes = joined.join(first, F.col("root") == F.col("class")).select(
        F.col("key").alias("class_key"), F.col("first.rep").alias("class_id"), "n_links", "n_copies", (F.col("key") == F.col("first.key")).alias("leads")
    )
    return sets.select("doc_id", "key").join(classes, F.col("key") == F.col("class_key"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        (F.col("key").isNull() | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id")))).alias("is_first"),
    )
