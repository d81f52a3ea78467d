"""Near duplicates by MinHash: signatures, bands, confirmed links, and their components.

A text is the set of its four-word shingles.  Its signature holds the minima of many universal
hash functions over the set; two texts agree in as large a part of it as their sets are alike.
Signatures are cut into bands, and texts that agree in a whole band share a bucket.

No bucket is expanded into pairs.  First, each text is compared with one pivot of its bucket,
which links nearly all copies.  Where a bucket still holds several components, the texts outside
its largest one are compared with all others, in tasks of bounded size.  So every two texts of a
bucket are compared or already connected.  A link needs similar signatures and then the true
similarity of the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import slices, stage
from ratecast.llm.near_copies import components

SHINGLE, PERCENT = 4, 80
#: Two texts of similarity 0.8 share no band with a chance of (1 - 0.8^4)^24, about 3 in a million.
BANDS, ROWS = 24, 4
MINIMA = BANDS * ROWS
#: Minima in which linked texts agree: five standard deviations below what is expected at 0.8.
AGREED = math.floor(MINIMA * PERCENT / 100 - 5 * math.sqrt(MINIMA * PERCENT * (100 - PERCENT)) / 100)
#: Shingles in one block of texts that a task compares, and texts compared with one pivot by a task.
BLOCK, SHARE = 1 << 21, 1 << 12

_random = np.random.default_rng(7_011_977)
FACTORS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)
BASE = 0x9E3779B97F4A7C15
CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
POWERS = _random.integers(0, 1 << 63, max(SHINGLE, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def spread(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that leaves no pattern."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct hashed shingles of the hashes of a text's words; a shorter text is one shingle."""
    length = min(SHINGLE, len(words))
    n = len(words) - length + 1
    return distinct(np.sort(spread(sum(words[i : i + n] * POWERS[i] for i in range(length)))))


def distinct(ordered: np.ndarray) -> np.ndarray:
    """The different values of a sorted array."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set of 32-bit shingles."""
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[start : start + 2048] * FACTORS + SHIFTS).min(axis=1))
    return least


def bands_of(minima: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of a signature."""
    rows = minima.astype(np.uint64).reshape(BANDS, ROWS)
    return spread((rows * POWERS[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


SETS = pa.schema(
    [("doc_id", pa.int64()), ("key", pa.binary()), ("n_shingles", pa.int64()), ("shingles", pa.list_(pa.int32()))]
    + [("minima", pa.list_(pa.int16())), ("bands", pa.list_(pa.int64()))]
)


class WordHashes:
    """64-bit hashes of the words of a text, in lower case, without taking the text apart.

    A hash is a polynomial in a fixed number over random codes of the word's bytes.  A running
    sum over the whole text gives that of every word.
    """

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(0, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode().lower(), np.uint8)
        if len(data) >= len(self.powers):
            self.powers, self.inverse = (
                np.multiply.accumulate(np.full(2 * len(data) + 1, n, np.uint64)) for n in (BASE, pow(BASE, -1, 1 << 64))
            )
        inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * self.powers[: len(data)], out=sums[1:])
        return spread((sums[edges[1::2]] - sums[edges[::2]]) * self.inverse[edges[::2]])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches):
        rows = []
        for text in batch.column(1).to_pylist():
            words = hashes(text)
            if not len(words):
                rows.append((None, 0, None, None, None))
                continue
            full = shingle_set(words)
            short = distinct((full >> np.uint64(32)).astype(np.uint32))
            minima = signature(short)
            rows.append((xxhash.xxh3_128_digest(full), len(full), short.view(np.int32), minima.astype(np.uint16).view(np.int16), bands_of(minima)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), SETS.types[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=SETS)


def alike(common: Column, one: Column, other: Column) -> Column:
    """Whether sets of these sizes with ``common`` shared elements are similar enough."""
    return 100 * common >= PERCENT * (one + other - common)


def pivot_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (key, pivot) whose sets are alike, as a and b.

    A pivot may have any number of partners; they are dealt out, with a copy of it for each share.
    """
    shares = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    dealt = pairs.join(shares, "pivot").withColumn("share", F.pmod(F.xxhash64("key"), F.col("shares")).cast("int")).drop("shares")
    named = lambda name: sets.select(*[F.col(c).alias(f"{name}_{c}") for c in ("key", "n_shingles", "shingles", "minima")])
    pivots = shares.join(named("pivot"), F.col("pivot") == F.col("pivot_key")).withColumn(
        "pivot_share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    both = dealt.join(named("text"), F.col("key") == F.col("text_key")).join(
        pivots.drop("pivot", "shares"), (F.col("pivot") == F.col("pivot_key")) & (F.col("share") == F.col("pivot_share"))
    )
    agreed = F.size(F.filter(F.zip_with("text_minima", "pivot_minima", lambda a, b: a == b), lambda same: same))
    common = F.size(F.array_intersect("text_shingles", "pivot_shingles"))
    # The sets are compared only where the signatures agree.
    linked = F.when(agreed >= AGREED, alike(common, F.col("text_n_shingles"), F.col("pivot_n_shingles")))
    return both.where(linked).select(F.col("key").alias("a"), F.col("pivot").alias("b"))


def _link_strays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the strays and the other texts of each task; rows come sorted by task."""

    def rows() -> Iterator[tuple]:
        for batch in slices(batches):
            columns = {name: batch.column(name) for name in batch.schema.names}
            fixed = zip(*[columns[c].to_pylist() for c in ("bucket", "i", "j", "stray", "key", "label", "n_shingles")])
            for at, row in enumerate(fixed):
                yield row[:3], *row[3:], *[columns[c][at].values.to_numpy() for c in ("minima", "shingles")]

    for _, task in groupby(rows(), lambda row: row[0]):
        strays, others = [], []
        for row in task:
            (strays if row[1] else others).append(row[2:])
        if not strays or not others:
            continue
        # One number for each different shingle, and for each component.
        sets = [r[4] for r in strays + others]
        kinds, ids = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(ids, np.cumsum([len(s) for s in sets])[:-1])
        labels = np.unique(np.array([r[1] for r in strays + others], object), return_inverse=True)[1]
        sizes, minima = np.array([o[2] for o in others]), np.stack([o[3] for o in others], axis=1)
        held, found = np.zeros(len(kinds), np.int64), []
        for at, (key, _, size, signs, _) in enumerate(strays):
            agreed = np.add.reduce((minima == signs[:, None]).view(np.uint8), axis=0, dtype=np.uint8)
            similar = np.flatnonzero((agreed >= AGREED) & (labels[len(strays) :] != labels[at]))
            if not len(similar):
                continue
            candidates = [sets[len(strays) + i] for i in similar]
            held[sets[at]] = 1
            common = np.add.reduceat(held[np.concatenate(candidates)], np.cumsum([0] + [len(c) for c in candidates[:-1]]))
            held[sets[at]] = 0
            for i in similar[100 * common >= PERCENT * (size + sizes[similar] - common)].tolist():
                if labels[len(strays) + i] != labels[at]:
                    found.append((key, others[i][0]))
                    labels[labels == labels[len(strays) + i]] = labels[at]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["a", "b"])


def stray_links(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that comparing with pivots left open, as a and b.

    ``members`` holds the texts of each bucket without its pivot, ``roots`` the component of each
    linked text.  Per bucket, texts outside the largest component are compared with all others.
    """
    sizes = sets.select(F.col("key").alias("sized"), "n_shingles")
    placed = members.join(roots, F.col("key") == F.col("node"), "left").join(sizes, F.col("key") == F.col("sized"))
    placed = stage(placed.select("bucket", "key", F.coalesce("root", "key").alias("label"), "n_shingles"), "bucket-members")
    parts = placed.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("n", "label", "size"))
    open_buckets = parts.groupBy(F.col("bucket").alias("open")).agg(largest.alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"))
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    open_buckets = open_buckets.where("parts > 1").select(
        "open", F.col("main.label").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("rows"), blocks(F.col("size")).alias("columns")
    )
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_other = F.transform(every("rows"), lambda i: F.struct(i.alias("i"), own("columns").alias("j"), F.lit(False).alias("stray")))
    as_stray = F.transform(every("columns"), lambda j: F.struct(own("rows").alias("i"), j.alias("j"), F.lit(True).alias("stray")))
    tasks = F.when(F.col("label") == F.col("main"), as_other).otherwise(F.concat(as_other, as_stray))
    met = placed.join(open_buckets, F.col("bucket") == F.col("open")).select("bucket", F.col("key").alias("met"), "label", F.explode(tasks).alias("task"))
    full = met.join(sets, F.col("met") == F.col("key")).select("bucket", "task.*", "key", "label", "n_shingles", "minima", "shingles")
    return full.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(_link_strays, "a binary, b binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of near duplicates: doc_id, n_shingles, component_id, kept.

    Texts are linked if they share at least 0.8 of their distinct four-word shingles, in any ASCII
    case; a text of fewer words is one shingle.  component_id is the smallest doc_id that a
    document reaches over links, itself included; ``kept`` marks that one.  Shingles are compared by 32-bit hashes.

    Null texts and texts without words have no shingles and are linked with nothing.  Repeated
    rows are linked and marked alike.  A document without a doc_id belongs to its component, and
    has a null component_id and is kept if no other has one.  Long texts are compared whole.  An
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    ids = docs["doc_id"].cast("long").alias("doc_id")
    schema = "doc_id long, key binary, n_shingles long, shingles array<int>, minima array<short>, bands array<long>"
    sets = stage(docs.select(ids, "text").mapInArrow(_sketch, schema), "shingle-sets")
    texts = sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    texts = stage(texts, "distinct-texts")
    places = texts.select("key", F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.count("*").alias("n"), F.min("key").alias("pivot"), F.bit_xor(F.xxhash64("key")).alias("mark"))
    # Bands often hold the same texts; one of such buckets is enough.
    buckets = buckets.where("n > 1").groupBy("n", "mark").agg(F.min_by(F.struct(F.col("bucket").alias("shared"), "pivot"), "bucket").alias("one"))
    members = stage(places.join(buckets.select("n", "one.*"), F.col("bucket") == F.col("shared")).where("key != pivot").select("bucket", "n", "key", "pivot"), "shared-buckets")
    pairs = members.select("key", "pivot").distinct()
    wanted = members.select("key").union(members.select("pivot")).distinct().withColumnRenamed("key", "wanted")
    met = sets.join(wanted, F.col("key") == F.col("wanted")).groupBy("key").agg(*[F.first(c).alias(c) for c in ("n_shingles", "shingles", "minima")])
    met = stage(met, "met-sets")
    links = stage(pivot_links(pairs, met), "pivot-links")
    roots = components(links)
    more = stage(stray_links(members.where("n > 2").select("bucket", "key"), roots, met), "stray-links")
    if not more.isEmpty():
        roots = components(links.union(more))
    rooted = texts.select("key", "first_id").join(roots, F.col("key") == F.col("node"), "left").select("key", "first_id", F.coalesce("root", "key").alias("root"))
    first = rooted.groupBy(F.col("root").alias("class")).agg(F.min("first_id").alias("component"))
    found = rooted.join(first, F.col("root") == F.col("class")).select(F.col("key").alias("text"), "component")
    component = F.coalesce("component", "doc_id")
    return sets.select("doc_id", "key", "n_shingles").join(found, F.col("key") == F.col("text"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
