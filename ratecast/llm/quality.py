"""Quality rules: plain limits first, then a comparison of two word-shape models.

The models are multinomials over hashed character n-grams, one of trusted documents and one of
the whole raw corpus.  A document's score is its log-likelihood ratio between them,
divided by its length.  One threshold, found on labelled documents, then decides every
document in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import slices
from ratecast.llm.labelled import labelled_sample

#: Length of the n-grams in bytes, and slots that they are hashed into.
GRAM, SLOTS = 4, 1 << 16
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30


def gram_slots(text: str) -> np.ndarray:
    """The slot of each n-gram of a text; none for texts shorter than one n-gram."""
    data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    if len(data) < GRAM:
        return np.empty(0, np.uint32)
    packed = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more, the first time included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    size = 1
    while size < WINDOW:  # numbers of windows twice as long, until they hold eight words
        pairs = ids[:-size] * (int(ids.max()) + 1) + ids[size:]
        _, ids = np.unique(pairs, return_inverse=True)
        size *= 2
    found = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    lines, seen, repeated = text.encode().split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated += bool(line.strip())
        seen.add(line)
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated, repeated_words(words)


def gram_counts(docs: DataFrame) -> DataFrame:
    """N-gram counts by slot over every text of ``docs``: slot, raw, trusted.

    ``trusted`` counts the documents whose label is 1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SLOTS), np.int64)
        for batch in slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = np.bincount(gram_slots(text or ""), minlength=SLOTS)
                totals[0] += counts
                if label == 1:
                    totals[1] += counts
        slots = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(totals[0][slots]), pa.array(totals[1][slots])], ["slot", "raw", "trusted"]
        )

    parts = docs.select("text", "label").mapInArrow(count, "slot long, raw long, trusted long")
    return parts.groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of each slot's probability in trusted text over that in raw text (at most SLOTS rows)."""
    totals = np.zeros((2, SLOTS))
    for slot, raw, trusted in counts.collect():
        totals[:, slot] = raw, trusted
    if not totals[1].any():
        return np.zeros(SLOTS, np.float32)
    raw = (totals[0] + 1) / (totals[0].sum() + SLOTS)
    # A tenth of the raw distribution stands in for what the trusted sample happens to lack.
    trusted = 0.9 * totals[1] / totals[1].sum() + 0.1 * raw
    return np.log(trusted / raw).astype(np.float32)


def threshold(scored: list[tuple[float, int]]) -> float:
    """The score that separates the classes best; losing a good document costs ten bad ones.

    Between two neighbouring scores the middle is taken.  Without examples of both classes
    every document passes.
    """
    if len({label for _, label in scored}) < 2:
        return float("-inf")
    rows = np.array(sorted(scored))
    good, bad = rows[:, 1] == 1, rows[:, 1] == 0
    cost = 10 * np.r_[0, np.cumsum(good)] / good.sum() + np.r_[bad.sum(), bad.sum() - np.cumsum(bad)] / bad.sum()
    best = int(np.argmin(cost))
    around = rows[max(0, best - 1) : best + 1, 0]
    return float(around.mean()) if best else float("-inf")


def judge_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Counts, score and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score, one row per input row.  The trusted model and the threshold
    are fitted on about ``most_labelled`` documents of either quality in ``labels``, a quarter
    of them for the threshold; the raw model counts all documents.  Null and empty texts have no words and fail the plain
    limits.  Without labels only these limits decide.  An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    tuning = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0
    sample = labelled_sample(labels, "quality", most_labelled).select("doc_id", "label", tuning.alias("tuning"))
    # The sample is bounded by most_labelled.
    marked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").join(
        F.broadcast(sample), "doc_id", "left"
    )
    learned = marked.select("text", F.when(~F.col("tuning"), F.col("label")).alias("label"))
    context = docs.sparkSession.sparkContext
    ratios = context.broadcast(log_ratios(gram_counts(learned)))

    def score_of(text: str) -> float:
        slots = gram_slots(text)
        return float(ratios.value[slots].mean()) if len(slots) else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [score_of(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), batch.column(1)], ["score", "label"])

    examples = marked.where("tuning").select("text", "label").mapInArrow(score, "score double, label int")
    limit = threshold([tuple(r) for r in examples.collect()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, 5)
            scores = np.array([score_of(t) for t in texts])
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (scores >= limit)), pa.array(scores)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"],
            )

    return marked.select("doc_id", "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double",
    )
