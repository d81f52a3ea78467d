"""Periodic runs of words: stretches that repeat their first few words over and over.

Generated or badly extracted text often gets stuck in a loop.  Every maximal run is found, for
any period, from the Lyndon words of the text: a run holds a Lyndon word as long as its
period, and that is the longest one that starts at its place, in the order of the words or in
the opposite one.  So each place gives two candidates.  Each is extended to both sides by the
longest common extension of two places, which two suffix trees answer in constant time: one of
the words for the right side, one of the reversed words for the left.

A word of a run lies in six words that come again one period away.  Words without that property
are no part of a run, so trees are built only for the stretches between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm.common import slices

#: The fewest words of a run, and words that surely come again in one of that length.
SHORTEST = 12
WINDOW = SHORTEST // 2


def suffix_tree(word: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's suffix tree of a word whose last symbol occurs only there.

    Returns the start and end in ``word`` of the edge to each node, and the children: the node
    below ``node`` whose edge starts with ``symbol`` has the key node * len(word) + symbol.
    Symbols are smaller than len(word).
    """
    n = len(word)
    start, end, link, child = [0], [0], [0], {}
    node = edge = along = 0  # where the next suffix is added: ``along`` symbols down an edge of ``node``
    waiting = 0
    for i, symbol in enumerate(word):
        waiting, above = waiting + 1, 0
        while waiting:
            if not along:
                edge = i
            key = node * n + word[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                grown = node
            else:
                size = end[below] - start[below]
                if along >= size:
                    node, edge, along = below, edge + size, along - size
                    continue
                middle = start[below] + along
                if word[middle] == symbol:
                    along += 1
                    if above:
                        link[above] = node
                    break
                grown = child[key] = len(start)
                start.append(start[below]), end.append(middle), link.append(0)
                start[below] = middle
                child[grown * n + word[middle]] = below
                child[grown * n + symbol] = len(start)
            start.append(i), end.append(n), link.append(0)
            if above:
                link[above] = grown
            above, waiting = grown, waiting - 1
            if node:
                node = link[node]
            elif along:
                along, edge = along - 1, i - waiting + 1
    return start, end, child


class Extensions:
    """Longest common extensions of any two places of a word, from its suffix tree.

    The tree is walked once around.  The lowest node between two leaves of that tour is
    where their suffixes part, and its depth is the length they share.  ``order`` lists the
    suffixes as they sort, ``opposite`` as they do if the symbols sort the other way round; the
    end of the word comes first in both.
    """

    def __init__(self, word: list[int]):
        word = [*word, 0]
        n = len(word)
        start, end, child = suffix_tree(word)
        keys = np.sort(np.fromiter(child, np.int64, len(child)))
        below = [child[k] for k in keys.tolist()]
        bounds = np.searchsorted(keys // n, np.arange(len(start) + 1)).tolist()
        del child
        depth, tour, self.order = [0] * len(start), [], []
        place = np.zeros(n, np.int64)
        todo = [0]
        while todo:
            node = todo.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            deep = depth[node]
            if end[node] == n:
                place[n - deep] = len(tour)
                self.order.append(n - deep)
            tour.append(deep)
            for i in range(bounds[node + 1] - 1, bounds[node] - 1, -1):
                under = below[i]
                depth[under] = deep + end[under] - start[under]
                todo += (~node, under)
        self.place, self.opposite, todo = place, [], [0]
        while todo:
            node = todo.pop()
            if end[node] == n:
                self.opposite.append(n - depth[node])
            low, high = bounds[node], bounds[node + 1]
            if low < high:
                ended = word[start[below[low]]] == 0
                todo += below[low + ended : high]
                todo += below[low : low + ended]
        self.lowest = [np.array(tour, np.int32)]
        while 2 ** len(self.lowest) <= len(tour):
            last, half = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from places ``b`` on; a != b."""
        low, high = np.minimum(self.place[a], self.place[b]), np.maximum(self.place[a], self.place[b])
        level = np.frexp(high - low + 1)[1] - 1
        shared = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            table = self.lowest[k]
            shared[at] = np.minimum(table[low[at]], table[high[at] + 1 - 2**k])
        return shared


def lyndon_ends(order: list[int]) -> np.ndarray:
    """End of the longest Lyndon word at each place: where the next smaller suffix starts."""
    n = len(order) - 1
    rank = [0] * (n + 1)
    for i, suffix in enumerate(order):
        rank[suffix] = i
    ends = [n] * n
    for i in range(n - 2, -1, -1):
        end = i + 1
        while rank[end] > rank[i]:
            end = ends[end]
        ends[i] = end
    return np.array(ends, np.int64)


def runs_of(word: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers: rows of start, length and period, in that order."""
    n = len(word)
    symbols = (np.unique(word, return_inverse=True)[1] + 1).tolist()
    right, left = Extensions(symbols), Extensions(symbols[::-1])
    at, found = np.arange(n), []
    for order in (right.order, right.opposite):
        end = lyndon_ends(order)
        period = end - at
        start = at - left(n - at, n - end)
        length = end + right(at, end) - start
        long = length >= np.maximum(SHORTEST, 2 * period)
        found.append(np.stack([start, length, period], 1)[long])
    rows = np.concatenate(found)
    return np.unique(rows[np.lexsort(rows.T[::-1])], axis=0)


def looping_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which no word is part of a run."""
    if len(words) < SHORTEST:
        return []
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):  # a wrong match of two hashes only makes a stretch longer
        windows = (windows ^ words[i : i + len(windows)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    _, number, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[number] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(edges) > 0])
    bounds = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    return [(a, b) for a, b in bounds.tolist() if b - a >= SHORTEST]


def text_runs(words: list[bytes]) -> np.ndarray:
    """All runs of a text's words: rows of start, length and period, in that order."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [runs_of(ids[a:b]) + [a, 0, 0] for a, b in looping_stretches(ids)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that only repeat the first period of a run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]) if len(runs) else b" ".join(words)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: doc_id, runs (start, length, period), collapsed.

    A run is a stretch of 12 words or more, at least twice as long as its period, that no word
    beside it continues.  Words are numbered from 0; runs are ordered by start, then period.
    ``collapsed`` is the text with each run cut to its first period, and one space
    between words.

    Null and empty texts have no runs and collapse to an empty text.  Long texts are handled
    whole, in memory that grows with their longest looping stretch.  Repeated rows and rows
    without a doc_id each get their own result; an empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, texts = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().split()
                found = text_runs(words)
                runs.append([dict(zip(("start", "length", "period"), row)) for row in found.tolist()])
                texts.append(collapsed(words, found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
