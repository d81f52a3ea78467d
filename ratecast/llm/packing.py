"""Packing tokenised documents into training sequences.

Each task keeps a fixed number of open sequences.  A piece goes where it leaves the least
room; if none has room for it, the fullest one is closed.  So memory stays the same however
many documents a task reads.  The sequences still open at the end of all tasks are packed
into each other in the same way.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import slices, stage

END = np.array([1], "<u4").tobytes()
#: How byte-level vocabularies of this family cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{100000}")
#: Open sequences of a task, and open sequences that one task merges.
OPEN, MERGED = 64, 4096


class OpenSequences:
    """A bounded set of open sequences.

    ``place`` returns the sequence and offset of a piece; ``closed`` lists the sequences that
    were closed since it was last emptied.
    """

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.used: dict[int, int] = {}
        self.closed: list[int] = []

    def close(self, key: int) -> None:
        del self.used[key]
        self.closed.append(key)

    def place(self, length: int) -> tuple[int, int]:
        room = [(used, key) for key, used in self.used.items() if used + length <= self.size]
        if room:
            used, key = max(room)
        else:
            if len(self.used) >= self.most:
                self.close(max(self.used, key=self.used.get))
            used, key, self.next = 0, self.next, self.next + 1
        self.used[key] = used + length
        if self.used[key] == self.size:
            self.close(key)
        return key, used


class Ranks(NamedTuple):
    """A tokenizer: the contents of its rank file and of its full description."""

    merges: bytes
    described: str


def default_ranks() -> Ranks:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as merges, open(f"{path}.json", encoding="utf-8") as described:
        return Ranks(merges.read(), described.read())


def encoder(ranks: Ranks):
    """A function from a text to its ids; special tokens in a text get their own.

    The fast encoder can't cut very long runs of white space; texts with one go to the plain one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.merges.splitlines())}
    special = {t["content"]: t["id"] for t in json.loads(ranks.described)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=special)
    plain = cache(lambda: Tokenizer.from_str(ranks.described))

    def encode(text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return plain().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def pack_documents(docs: DataFrame, ranks: Ranks, size: int = 2048, open_sequences: int = OPEN) -> DataFrame:
    """Pieces of documents placed into sequences of at most ``size`` tokens.

    ``ranks`` is the tokenizer.  A document is its tokens and the
    end token 1.  It is cut only where it exceeds a sequence.  Returns doc_id, start, length,
    ids (32-bit little-endian, binary), doc_tokens, sequence_id and offset; the pieces of a
    sequence follow each other without gaps.  Null and empty texts give the end token alone.
    Repeated rows are packed once each; an empty table gives an empty result.  Other columns
    of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 36)
        waiting: dict[int, list[tuple]] = {}  # pieces of open sequences

        def batch_of(keys: list[int], left_open: bool) -> pa.RecordBatch:
            rows = [(*row, left_open) for key in keys for row in waiting.pop(key)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE.types, strict=True)], schema=PIECE)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array(encode(text or ""), "<u4").tobytes() + END
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    key, offset = sequences.place(len(piece) // 4)
                    waiting.setdefault(key, []).append((doc_id, start, len(piece) // 4, piece, total, key, offset))
            if sequences.closed:
                yield batch_of(sequences.closed, False)
                sequences.closed.clear()
        if waiting:
            yield batch_of(list(waiting), True)

    ids = docs["doc_id"].cast("long").alias("doc_id")
    packed = stage(docs.select(ids, "text").mapInArrow(pack, PIECE_DDL), "packed-pieces")
    moves = merge_open(packed.where("left_open"), size, open_sequences)
    moved = packed.where("left_open").join(moves, "sequence_id")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
    return packed.where("not left_open").select(*columns, "sequence_id", "offset").union(
        moved.select(*columns, "new", F.col("offset") + F.col("shift"))
    )


PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("left_open", pa.bool_())]
)
PIECE_DDL = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, left_open boolean"
)


def merge_open(packed: DataFrame, size: int, open_sequences: int) -> DataFrame:
    """Where sequences that tasks left open move to: sequence_id, new, shift.

    Only their ids and lengths are handled.  Groups of about MERGED are packed into each
    other, longest first, so that little room is left however many tasks there were.
    """
    left = stage(packed.groupBy("sequence_id").agg(F.sum("length").alias("used")), "open-sequences")
    groups = max(1, left.count() // MERGED)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, names = OpenSequences(size, open_sequences, 0), {}
        for batch in batches:
            rows = []
            for old, used in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                key, shift = sequences.place(used)
                rows.append((old, names.setdefault(key, old), shift))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["sequence_id", "new", "shift"])

    dealt = left.repartition(groups, F.xxhash64("sequence_id")).sortWithinPartitions(F.col("used").desc(), "sequence_id")
    return stage(dealt.mapInArrow(merge, "sequence_id long, new long, shift long"), "merged-sequences")
