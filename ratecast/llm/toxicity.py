"""Toxicity from two class-conditional Kneser-Ney models of words and word pairs.

One model is fitted on toxic, one on ordinary documents; both count documents, not
occurrences.  The probability of a word depends on the word before it.  What discounting takes
from the pairs of a class goes to the probability of their last word; what it takes from words
goes to a distribution that both models share: how many documents of the whole corpus hold each word.

The discount is a number of standard errors of the count that the lower model expects, and not the
usual constant: rare expressions are so many that their chance differences would outweigh
the few that tell the classes apart.  They fall back on the shared counts and look alike to both models.

Labelled documents are a bounded sample, so the models fit into memory.  Every text is then
scored where it is read: its evidence is the log-likelihood ratio of the two models for each word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import slices, stage
from ratecast.llm.labelled import labelled_sample

#: Standard errors of an expected count that are discounted.
DISCOUNT = 4
#: The score from which a text is called toxic.
CUT = 0.3
#: Scripts without spaces between words; each of their characters is a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
#: What stands between words: ASCII and Latin-1 other than letters, and general, CJK and full-width punctuation.
BETWEEN = r"\x00-\x60\x7b-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\xd7\xf7\u2000-\u206f\u3000-\u303f\uff00-\uff20"
WORD = re.compile(f"[{UNSPACED}]|[^{BETWEEN}{UNSPACED}]+")
#: Stand in a pair's first place: for a single word, and for the start of a text.
ALONE, START = 0, 1
CLASSES = {"toxic": 1, "ordinary": 0}
#: Different words that a task remembers.
HELD = 1 << 19


class WordIds(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        self[word] = found = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The hash of each word of a text."""
        if len(self) > HELD:
            self.clear()
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def before(words: np.ndarray) -> np.ndarray:
    """The word before each word of a text."""
    return np.concatenate([np.array([START], np.uint64), words[:-1]])[: len(words)]


def pair_ids(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number for each pair."""
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ last


class Table(NamedTuple):
    """Values by key; keys are sorted."""

    keys: np.ndarray
    values: np.ndarray

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``keys`` stand, and whether they do."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class Models(NamedTuple):
    """What each word, and each pair beyond its last word, adds to the log ratio of toxic over ordinary."""

    words: Table
    pairs: Table

    def evidence(self, words: np.ndarray) -> float:
        """The log ratio of a text for each word, given the hashes of its words."""
        total = 0.0
        for table, keys in ((self.words, words), (self.pairs, pair_ids(before(words), words))):
            if len(table.keys) and len(keys):
                at, known = table.places(keys)
                total += float(table.values[at[known]].sum())
        return total / max(1, len(words))


def smoothed(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """A count whose difference from the expected one is discounted; never less than half of that."""
    excess = count - expected
    beyond = np.sign(excess) * np.maximum(np.abs(excess) - DISCOUNT * np.sqrt(expected + 0.1), 0)
    return np.maximum(1.5 * expected + beyond, expected / 2)


def expression_counts(docs: DataFrame) -> DataFrame:
    """Documents of each class that hold each word and each pair: first, last, toxic, ordinary.

    ``docs`` holds text and label.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = ids.of(text)
                first, words = np.concatenate([np.full(len(words), ALONE, np.uint64), before(words)]), np.tile(words, 2)
                at = np.unique(pair_ids(first, words), return_index=True)[1]
                columns = first[at].view(np.int64), words[at].view(np.int64), np.full(len(at), label, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "last", "label"])

    found = docs.select("text", "label").mapInArrow(find, "first long, last long, label int")
    return found.groupBy("first", "last").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))


def corpus_counts(docs: DataFrame, words: Broadcast) -> np.ndarray:
    """How many of all documents hold each of the sorted ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = WordIds(), Table(words.value, words.value)
        held = np.zeros(len(wanted.keys), np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                at, known = wanted.places(ids.of(text))
                held[np.unique(at[known])] += 1
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(held[place])], ["place", "held"])

    held = np.zeros(len(words.value), np.int64)
    found = docs.select("text").mapInArrow(count, "place long, held long").groupBy("place").agg(F.sum("held").alias("held")).toArrow()
    held[found.column("place").to_numpy()] = found.column("held").to_numpy()
    return held


def sorted_table(keys: np.ndarray, values: np.ndarray) -> Table:
    order = np.argsort(keys)
    return Table(keys[order], values[order])


def fit_models(learned: DataFrame, docs: DataFrame) -> Models | None:
    """Models from the texts and labels of ``learned``, backed by all ``docs``; None without both classes."""
    sizes = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
    if set(sizes) != {0, 1}:
        return None
    counts = stage(expression_counts(learned), "expression-counts")
    # Both tables are bounded by the sample.  A pair in one document can't exceed the discount.
    words = counts.where(F.col("first") == ALONE).toArrow()
    pairs = counts.where((F.col("first") != ALONE) & (F.col("toxic") + F.col("ordinary") > 1)).toArrow()
    keys, order = np.unique(words.column("last").to_numpy().view(np.uint64), return_index=True)
    share = corpus_counts(docs, docs.sparkSession.sparkContext.broadcast(keys)) / docs.count()
    first, last = (pairs.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
    lead, word = np.minimum(np.searchsorted(keys, first), len(keys) - 1), np.searchsorted(keys, last)
    found = {c: smoothed(words.column(c).to_numpy()[order], share * sizes[n]) / sizes[n] for c, n in CLASSES.items()}
    # The pair is expected in a class as often as its words are there, independently.
    expected = {c: np.where(first == START, 1, found[c][lead]) * found[c][word] * sizes[n] for c, n in CLASSES.items()}
    seen = {c: pairs.column(c).to_numpy() for c in CLASSES}
    scale = sum(seen.values()) / sum(expected.values())
    gain = {c: np.log(smoothed(seen[c], expected[c] * scale) / (expected[c] * scale)) for c in CLASSES}
    added = gain["toxic"] - gain["ordinary"]
    own = added != 0
    return Models(Table(keys, np.log(found["toxic"] / found["ordinary"])), sorted_table(pair_ids(first, last)[own], added[own]))


def best_cut(scored: list[tuple[float, int, float]]) -> tuple[float, float]:
    """The evidence that gives the best F1 on labelled examples, and a scale for scores.

    An example is its evidence, its label and how many documents it stands for, so that F1
    refers to the natural ratio of the classes however they were sampled.
    """
    rows = np.array(sorted(scored, reverse=True)).reshape(-1, 3)
    if not (rows[:, 1] == 1).any():
        return 1.0, 1.0
    hits = np.cumsum(rows[:, 1] * rows[:, 2])
    gain = 2 * hits / (np.cumsum(rows[:, 2]) + hits[-1])
    gain[:-1][rows[:-1, 0] == rows[1:, 0]] = 0  # equal evidence can't be parted
    gain[rows[:, 0] <= 0] = 0  # evidence for an ordinary text never makes it toxic
    best = int(np.argmax(gain))
    cut = (float(rows[best, 0]) + max(0.0, float(rows[min(best + 1, len(rows) - 1), 0]))) / 2
    if cut <= 0:
        return 1.0, 1.0
    return cut, max(1e-6, float(rows[rows[:, 1] == 1, 0].mean()) - cut)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, most_labelled: int = 10_000) -> DataFrame:
    """Toxicity of every whole text: doc_id, score (0 to 1), predicted (1 from 0.3 on).

    The models and the cut are fitted on about ``most_labelled`` documents of either class, or all
    where there are fewer, in ``labels`` (doc_id, toxic) for which ``usable`` holds; a fifth of them sets the cut.
    The counts that both models share cover all documents.

    Null and empty texts hold no evidence and get the score of a neutral text.  Repeated rows are
    scored alike.  Without examples of both classes nothing is called toxic.  An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    tuning = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)) == 0
    sample = stage(labelled_sample(labels, "toxic", most_labelled, usable).withColumn("tuning", tuning), "labelled-sample")
    # The sample is bounded by most_labelled.
    known = stage(texts.join(F.broadcast(sample), "doc_id"), "labelled-texts")
    models = context.broadcast(fit_models(known.where("not tuning"), texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in slices(batches):
            found = [models.value.evidence(ids.of(t)) if models.value else 0.0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "evidence"])

    evidence = lambda rows: rows.select("doc_id", "text").mapInArrow(score, "doc_id long, evidence double")
    examples = evidence(known.where("tuning")).join(F.broadcast(sample), "doc_id").select("evidence", "label", "weight")
    cut, scale = best_cut([tuple(r) for r in examples.collect()])
    odds = (F.col("evidence") - cut) * (4 / scale) + float(np.log(CUT / (1 - CUT)))
    scored = evidence(texts).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
