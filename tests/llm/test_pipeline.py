"""Every pipeline stage on small made-up tables: odd rows, repeated and missing ids, no rows at all."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ratecast.llm.exact_copies import mark_copies
from ratecast.llm.near_copies import near_copies
from ratecast.llm.secret_scan import find_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, dropped_id long, document string"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def _rows() -> list[tuple]:
    """Made-up documents; two of their columns have names that the stages use themselves."""
    same = _text(1)
    near = same.replace(same.split(" ")[-1], "changed")
    texts = [(1, same), (2, same), (3, near), (4, _text(2)), (4, _text(3)), (None, _text(4)), (None, None), (7, None), (8, ""), (9, "short"), (10, _text(5, 30_000))]
    texts += [(11, _text(6)), (11, _text(6))]
    return [(i, t, None if i == 4 else "en", "web" if i else None, len(t or ""), i, "x") for i, t in texts]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 1, 0), (4, None, 1), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _ids(rows) -> list:
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_each_stage_takes_what_the_one_before_kept(spark, folder):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    want = {
        "quality rules": [1, 2, 3, 4, 4, 10, 11, 11, None, None],  # rows without an id stay together
        "exact dedup": [2, 3, 4, 4, 10, 11, None, None],
        "near dedup": [2, 4, 4, 10, 11, None, None],
    }
    for name, step in corpus_pipeline.STAGES:
        kept = step(spark, docs, folder)
        if name != "packing":
            assert kept.columns == docs.columns
        if name in want:
            assert _ids(kept.collect()) == want[name], name
        docs = corpus_pipeline.stage(kept, "test-stage")
    ends = {}
    for r in docs.collect():
        assert r.offset + r.length <= 2048
        ends.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for pieces in ends.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [0, *[b for _, b in pieces[:-1]]]


def test_stages_without_rows(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for name, step in corpus_pipeline.STAGES:
        assert step(spark, nothing, folder).count() == 0, name


def test_documents_without_an_id(spark):
    # The credential is made up for the test.
    text = _text(8)
    rows = [(None, text), (None, text), (None, text + " more"), (None, "password = abcdefgh12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.group_size, r.kept) for r in mark_copies(docs).collect()) == [(1, True), (1, True), (2, False), (2, True)]
    assert sorted((r.n_links, r.n_copies) for r in near_copies(docs).collect()) == [(0, 1), (1, 1), (1, 2), (1, 2)]
    # Rows with one id can't be told apart in the index, so all are checked, and each has its own result.
    assert sorted(len(r.spans) for r in find_secrets(docs).collect()) == [0, 0, 0, 1]
