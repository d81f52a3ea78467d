"""Counting greedy longest-match word pieces without building them.

The vocabulary is a trie.  Each node knows how many pieces are finished when the text
stops fitting there, and the node at which matching goes on (its failure link).  So a
word is counted in one pass, without going back and without cutting it up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm.common import slices

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file (JSON), as bytes."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    # Byte-level files write printable Latin-1 bytes as themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


class PieceCounter:
    """The automaton: ``count`` gives the number of pieces of a byte string.

    A string that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, pieces: list[bytes]):
        self.edges: dict[int, int] = {}
        final, parent = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.edges:
                    self.edges[key] = len(parent)
                    parent.append((node, byte))
                node = self.edges[key]
            final[node] = node > 0
        self.fail, self.popped = array("i", [-1]) * len(parent), array("i", [0]) * len(parent)
        below: dict[int, list[int]] = {}
        for node, (up, _) in enumerate(parent[1:], 1):
            below.setdefault(up, []).append(node)
        waiting = deque(below.get(0, ()))
        while waiting:
            node = waiting.popleft()
            waiting.extend(below.get(node, ()))
            if final.get(node):
                self.fail[node], self.popped[node] = 0, 1
                continue
            up, byte = parent[node]
            at, popped = self.fail[up], self.popped[up]
            while at >= 0 and (at << 8 | byte) not in self.edges:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.edges[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (following := edges.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of every whole text: doc_id, n_words, n_tokens.

    ``vocabulary`` is the path of a byte-level vocabulary file, read on the driver.  A word
    is matched with a space before it, so pieces that start with one only open a word.
    Null and empty texts have 0 of both.  Each repeated row is counted; an empty table gives an
    empty result.  Other columns of ``docs`` are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(byte_vocabulary(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, known = counter.value.count, {}
        for batch in slices(batches):
            n_words, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().split()
                for word in words:
                    if word not in known:
                        known[word] = pieces_of(b" " + word)
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
