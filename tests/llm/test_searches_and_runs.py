"""Near duplicates, hard negatives and periodic runs against plain Python, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import hard_negatives, minhash, packing, periodic_runs, secret_scan, toxicity

SCHEMA = "doc_id long, text string, key long, runs int"


def _components(rows: list[tuple]) -> list[tuple]:
    sets, root = [], list(range(len(rows)))
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    first = defaultdict(list)
    for i, r in enumerate(rows):
        first[root[i]].append(r[0])
    return sorted((r[0], len(sets[i]), min(first[root[i]]), r[0] == min(first[root[i]])) for i, r in enumerate(rows))


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_near_duplicates_reach_the_same_components(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)  # small blocks part one bucket into many tasks
    monkeypatch.setattr(minhash, "SHARE", 3)
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one", "One", "a b c", "A B C", "é É", "É É"]
    base = text(120)
    chain = base
    for _ in range(25):  # each is like the one before, the ends are not alike
        chain = chain[6:] + text(6)
        texts.append(" ".join(chain))
    crowd = text(70)
    texts += [" ".join(crowd + text(40)) for _ in range(40)]  # one long passage, but no links
    for _ in range(40):  # a group of edited copies
        edited = list(base)
        edited[rng.randrange(120)] = "edited"
        texts.append("  ".join(edited))
    texts.append(" ".join(text(20_000)))
    rows = [(i * 7 % 1000, t, i, 0) for i, t in enumerate(texts)]
    rows += [rows[5], rows[0], rows[20]]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == _components(rows)
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    nameless = minhash.near_duplicates(spark.createDataFrame([(None, "x y", 0, 0), (3, "x y", 0, 0), (None, "z", 0, 0)], SCHEMA)).collect()
    assert sorted(map(str, map(tuple, nameless))) == sorted(map(str, [(None, 1, 3, False), (3, 1, 3, True), (None, 1, None, True)]))


@pytest.mark.parametrize("most", [2, 300, 1 << 20, 1 << 30, 1 << 40])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a, b = (rng.integers(-most, most, (n, 6)).astype(float) for n in (5, 37))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    limit = lambda v: max(-(1 << 63), min((1 << 63) - 1, v))
    assert hard_negatives.packed_products(a, b).tolist() == [[limit(v) for v in row] for row in want]


def test_hard_negatives_like_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)  # several blocks of anchors
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), [rng.choice([-0.5, 0.1, 0.25, 0.9]) for _ in range(6)], 0) for i in range(300)]
    odd = [(900, None, [1.0] * 6, 0), (901, 1, None, 0), (902, 1, [1.0, None], 0), (903, 1, [float("nan")] * 6, 0), (None, 1, [1.0] * 6, 0)]
    odd += [(904, 1, [float("inf")] * 6, 0), (905, 2, [0.5], 0), (906, 2, [], 0), rows[5], rows[10]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>, rank int")
    usable = {i: (c, [np.floor(256 * x) for x in v] + [0.0] * (6 - len(v))) for i, c, v, _ in [*rows, odd[6], odd[7]]}
    want = []
    for anchor in range(0, 300, 5):
        label, vector = usable[anchor]
        score = {i: int(np.dot(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            hard = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            want += [(anchor, p, n, i, score[p], score[i]) for n, i in enumerate(hard, 1)]
    is_anchor = (F.col("vec_id") % 5 == 0) & (F.col("vec_id") < 300)
    assert sorted(map(tuple, hard_negatives.mine_negatives(df, is_anchor).collect())) == sorted(want)
    assert hard_negatives.mine_negatives(df.limit(0), is_anchor).count() == 0


def _runs(word: list[int]) -> list[tuple]:
    found = {}
    for q in range(1, len(word) // 2 + 1):
        i = 0
        while i + q < len(word):
            j = i
            while j + q < len(word) and word[j] == word[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_like_trying_every_period():
    rng = random.Random(6)
    for _ in range(600):
        word = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(80))]
        if word and rng.random() < 0.5:
            a, p = rng.randrange(len(word)), rng.randint(1, 14)
            word = [word[i] if i < a else word[a + (i - a) % p] for i in range(len(word))]
        assert [tuple(r) for r in periodic_runs.text_runs([b"%d" % w for w in word]).tolist()] == _runs(word)


def test_runs_of_odd_texts(spark):
    rows = [(1, None, 0, 0), (2, "", 0, 0), (3, "a  b\n" * 10, 0, 0), (3, "a  b\n" * 10, 0, 0), (None, "x " * 12 + "é", 0, 0), (4, "ha ho hi " * 40_000, 0, 0)]
    got = periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got)) == sorted(
        [(1, [], ""), (2, [], ""), (3, [(0, 20, 2)], "a b"), (3, [(0, 20, 2)], "a b"), (0, [(0, 12, 1)], "x é"), (4, [(0, 120_000, 3)], "ha ho hi")]
    )
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_white_space_keeps_its_ids():
    from tokenizers import Tokenizer

    encode = packing.encoder(packing.default_ranks())
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b", "\t" * 2_000_000, "x\n" + "\n" * 2_000_000 + " y", " " * 99_999 + "b"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_many_matches_in_one_text(spark):
    # Made-up checksums for the test, as a long list of files has them.
    lines = [hashlib.sha256(b"%d" % i).hexdigest() for i in range(200_000)]
    began = time.time()
    spans = secret_scan.find_secrets(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first().spans
    assert time.time() - began < 120
    assert [(s.start, s.stop) for s in spans] == [(65 * i, 65 * i + 64) for i in range(200_000)]


def test_toxicity_models_like_plain_python(spark):
    rng = random.Random(9)
    texts = [(" ".join(rng.choice(["tal", "mon", "ser", "vik"] + ["dur"] * (3 * c)) for _ in range(12)), c) for c in (0, 1) for _ in range(60)]
    other = [(" ".join(rng.choice(["tal", "dur", "zel"]) for _ in range(9)), None) for _ in range(50)]
    df = spark.createDataFrame(texts + other, "text string, label int")
    models = toxicity.fit_models(df.where("label is not null"), df.select("text"))

    def smooth(count, expected):
        excess = count - expected
        beyond = max(0.0, abs(excess) - 4 * (expected + 0.1) ** 0.5) * (1 if excess > 0 else -1)
        return max(1.5 * expected + beyond, expected / 2)

    holds = lambda rows, w: sum(w in t.split() for t, _ in rows)
    classes = [[r for r in texts if r[1] == c] for c in (0, 1)]
    p = lambda c, w: smooth(holds(classes[c], w), 60 * holds(texts + other, w) / 170) / 60
    pairs = lambda c, v, w: sum((v, w) in zip(["", *t.split()], t.split()) for t, _ in classes[c])

    def added(v, w):
        expected = [60 * (p(c, v) if v else 1) * p(c, w) for c in (0, 1)]
        seen = [pairs(c, v, w) for c in (0, 1)]
        if sum(seen) < 2:
            return 0.0
        expected = [e * sum(seen) / sum(expected) for e in expected]
        return np.log(smooth(seen[1], expected[1]) / expected[1]) - np.log(smooth(seen[0], expected[0]) / expected[0])

    words = "dur tal dur dur unheard mon".split()
    known = lambda w: w != "unheard"
    want = sum(np.log(p(1, w) / p(0, w)) for w in words if known(w)) + sum(added(v, w) for v, w in zip(["", *words], words) if known(v) and known(w))
    assert models.evidence(toxicity.WordIds().of(" ".join(words))) == pytest.approx(want / 6)
