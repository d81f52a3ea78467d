"""Text operators against plain-Python versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecast.llm import common, exact_copies, mixing, near_copies, packing, preferences, quality, secret_scan, toxicity, url_filter
from ratecast.llm.labelled import labelled_sample
from ratecast.llm.token_counts import PieceCounter, count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, key long, label int"


def _documents() -> list[tuple]:
    """Made-up documents: random words, copies, near copies, a very long one, nulls and repeated rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "Ré", "tun", "sa"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, long = text(120), text(9000)
    edited = lambda t, i: " ".join("changed" if j == i else w for j, w in enumerate(t.split(" ")))
    texts = [None, "", " \n\t ", "one", "One", "a b", base, base.upper(), base, edited(base, 3), edited(base, 60), long, edited(long, 7)]
    texts += [f"{text(8)}\n{text(5)}\n\n{text(5)}" for _ in range(30)] + [("x y z w v u t s " * 4) + text(3)] * 3
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "en", i, 1) for i, t in enumerate(texts)]
    return [*rows, rows[6], rows[0]]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, nothing, monkeypatch):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    want = sorted((r[0], max(g := groups[lower(r[1])]), len(g), hashlib.sha256(lower(r[1]).encode()).hexdigest()) for r in rows)
    for limit in (512, 1):  # with one row a range, all copies are dealt over ranges and merged
        monkeypatch.setattr(exact_copies, "GROUP_ROWS", limit)
        got = exact_copies.mark_copies(docs).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys({w[3] for w in want}, 1)
        kept = exact_copies.drop_copies(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_copies.mark_copies(nothing).count() == exact_copies.drop_copies(nothing).count() == 0


def test_mix_meets_each_budget(docs, rows, nothing):
    got = mixing.mix_sizes(docs)
    by_source = defaultdict(list)
    sources = {r[0]: r[2] for r in rows}
    for r in got.collect():
        assert r.taken <= 3 * r["size"]
        by_source[sources[r.doc_id]].append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    low, high = 0.0, float(3 * sum(sizes.values()))
    for _ in range(200):
        level = (low + high) / 2
        enough = sum(min(3 * sizes[s], level * weights[s]) for s in sizes) >= sum(sizes.values())
        low, high = (low, level) if enough else (level, high)
    for s, rs in by_source.items():
        assert rs[0].source_size == sizes[s]
        assert rs[0].target == pytest.approx(min(3 * sizes[s], high * weights[s]), abs=1e-3)
        assert sum(r.taken for r in rs) == pytest.approx(rs[0].target, abs=2)
    taken = {(r.doc_id, r.taken) for r in got.collect()}
    assert {(r.doc_id, r.taken) for r in mixing.mix_sizes(docs.repartition(5)).collect()} == taken
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in got.collect())
    assert mixing.mix_sizes(nothing).count() == mixing.mix_documents(nothing).count() == 0


def test_slices_hold_few_long_texts(monkeypatch):
    monkeypatch.setattr(common, "SLICE_BYTES", 1000)
    texts = ["x" * n for n in (5, 5000, 0, 10, 400, 700, 700, 3)] + ["y"] * 600
    pieces = list(common.slices([pa.RecordBatch.from_pydict({"text": texts}), pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})]))
    assert [t for p in pieces for t in p.column(0).to_pylist()] == texts
    assert all(p.num_rows == 1 or (p.num_rows <= common.SLICE and p.nbytes <= 1000) for p in pieces)


def test_near_copies_find_every_similar_pair(docs, rows, nothing, monkeypatch):
    sets = {}
    for r in rows:
        if words := WORD.findall((r[1] or "").lower()):
            sets[r[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    root = {r[0]: r[0] for r in rows}
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
                if sets[a] != sets[b]:
                    links[a].add(frozenset(sets[b])), links[b].add(frozenset(sets[a]))
    for block, grams in ((1024, 1 << 20), (2, 1 << 20), (1024, 40)):  # small blocks compare one group in several tasks
        monkeypatch.setattr(near_copies, "BLOCK", block)
        monkeypatch.setattr(near_copies, "BLOCK_GRAMS", grams)
        got = near_copies.near_copies(docs).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.class_id for r in got} == root
        assert {r.doc_id: r.n_links for r in got} == {i: len(links[i]) for i in root}
        assert {r.doc_id for r in got if r.is_first} == set(root.values())
    assert near_copies.near_copies(nothing).count() == 0


def test_quality_counts_and_verdict(spark, nothing):
    # Made-up clean and symbol-ridden texts for the test.
    rng = random.Random(3)
    clean = lambda: " ".join(rng.choice(["river", "stone", "quiet", "morning", "paper", "window"]) + rng.choice("aeiou") for _ in range(60))
    rows = [(i, clean() if i % 4 else re.sub(" ", "$$$ ### ", clean())) for i in range(400)]
    odd = [(900, None), (901, "a b c"), (902, "q w e r t z u i\n" * 6), (902, "q w e r t z u i\n" * 6)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert all(got[i].kept == (i % 4 > 0) for i in range(400))
    assert (got[900].n_words, got[900].base_failed, got[901].n_words, got[901].kept) == (0, True, 3, False)
    r = got[902]
    assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (48, 48, 5, 48, True)
    assert quality.judge_quality(nothing.select("doc_id", "text"), labels).count() == 0
    assert quality.judge_quality(docs, labels.limit(0)).where("not base_failed and not kept").count() == 0


def test_repeated_words_like_counting_windows():
    rng = random.Random(1)
    for n in (0, 7, 8, 9, 40, 300):
        words = [rng.choice([b"a", b"b"]) for _ in range(n)]
        windows = defaultdict(list)
        for i in range(n - 7):
            windows[tuple(words[i : i + 8])].append(i)
        want = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert quality.repeated_words(words) == len(want)


def test_toxicity_on_held_out_documents(spark, nothing):
    # Made-up texts for the test; invented words stand for insults.
    rng = random.Random(4)
    plain = [a + b for a in ("tal", "mon", "ser", "vik", "dur") for b in ("a", "en", "ito", "us", "alo", "im")]
    def text(toxic):
        words = [rng.choice(plain) for _ in range(80)]
        for _ in range(4 * toxic):
            words[rng.randrange(80)] = rng.choice(["grobnik", "pelvart", "snurk"])
        return " ".join(words)
    rows = [(i, text(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") < 800).collect()}
    assert sum(got[i].predicted == (i % 5 == 0) for i in range(800, 1200)) >= 392
    assert got[5000].predicted == got[5001].predicted == 0
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert toxicity.score_toxicity(nothing.select("doc_id", "text"), labels, F.lit(True)).count() == 0


def test_toxicity_tells_whole_words_and_pairs_apart(spark):
    # Made-up texts for the test.
    rng = random.Random(6)
    plain = [a + b for a in ("tal", "mon", "ser", "vik", "dur") for b in ("a", "en", "ito", "us", "alo", "im")]
    # By kind of text: words with one beginning, the same in Cyrillic and in Chinese, and words that only matter side by side.
    marks = [(["worthless"], ["worth"]), (["дурак"], ["дуга"]), (["笨蛋"], ["笨重"]), (["drop dead"], ["drop", "dead"])]
    def text(i):
        words = [rng.choice(plain) for _ in range(40)]
        for mark in marks[i % 4][i % 3 > 0] * 3:
            words.insert(rng.randrange(len(words)), mark)
        return " ".join(words)
    docs = spark.createDataFrame([(i, text(i)) for i in range(2400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(2400)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels, F.col("doc_id") < 1600).where("doc_id >= 1600").collect()
    right = Counter(r.doc_id % 4 for r in got if r.predicted == (r.doc_id % 3 == 0))
    assert all(right[kind] >= 190 for kind in range(4)), right


def test_toxicity_cut_keeps_the_natural_class_ratio(spark):
    rng = random.Random(7)
    toxic, ordinary = ([(rng.gauss(m, 1), c) for _ in range(n)] for m, c, n in ((2, 1, 500), (0, 0, 500)))
    natural = [(e, c, 1.0) for e, c in toxic] + [(e, c, 1.0) for e, c in ordinary for _ in range(8)]
    thinned = [(e, c, 1.0) for e, c in toxic] + [(e, c, 8.0) for e, c in ordinary]
    assert toxicity.best_cut(thinned)[0] == pytest.approx(toxicity.best_cut(natural)[0])
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(9000)], "doc_id long, toxic int")
    total = {r.label: r.total for r in labelled_sample(labels, "toxic", 1000).groupBy("label").agg(F.sum("weight").alias("total")).collect()}
    assert total == {0: pytest.approx(8000, rel=0.1), 1: pytest.approx(1000)}


def test_secret_spans_like_a_full_scan(spark, nothing):
    # Invented credentials for the test; none is real.
    texts = ["token=a.token: abcdefgh12", 'é API_KEY = "0123456789abcdef0123456789abcdefXX"', "AKIA" + "Z" * 12 + " AKIASHORT", None, "",
             "Passwd:short passwd:longenough", "-----BEGIN EC PRIVATE KEY-----", "f" * 40 + "\nsecret:" + "b" * 32, "ftp://me:pw@host"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    got = secret_scan.find_secrets(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = []
        for rank, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES):
            want += [(m.start(), m.end(), rank, rule.kind) for m in re.finditer(rule.pattern, texts[r.doc_id] or "") if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in r.spans] == sorted(want)
    assert secret_scan.find_secrets(nothing).count() == 0


def test_logins_in_urls_are_found_whole(spark):
    # Invented credentials for the test; none is real.
    logins = [f"https://user:{'aB3' * 100}@", "postgresql://me:pw@", "mongodb+srv://me:pw@", f"HTTP://{'u' * 90}:pw@"]
    docs = spark.createDataFrame([(i, f"see <{login}host/x>") for i, login in enumerate(logins)], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.stop) for s in r.spans if s.kind == "url_login"] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {i: [(5, 5 + len(login))] for i, login in enumerate(logins)}


def test_trigram_queries():
    grams = lambda text: frozenset(text[i : i + 3] for i in range(len(text) - 2))
    assert secret_scan.trigram_query("(abcd|xyz)[0-9]+") == [{grams("abcd"), grams("xyz")}]
    assert secret_scan.trigram_query("ab?cd.*WXYZ") == [{grams("abcd"), grams("acd")}, {grams("wxyz")}]
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == secret_scan.trigram_query("(abcd)?x") == secret_scan.trigram_query("x*ab") == []


def test_url_verdicts(spark):
    # Invented addresses for the test.
    want = {
        "http://WWW.a.NET/x?y": ("www.a.net", "/x", "net/", "block"),
        "https://m.example.net/en/1#t": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "http://a.com/free-casino/": ("a.com", "/free-casino/", None, "block"),
        "http://a.com/free/freely": ("a.com", "/free/freely", None, "allow"),
        "http://a.com/xxx": ("a.com", "/xxx", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(want)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(want.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_vocabulary_knows_categories_and_inflected_forms(spark):
    # Invented addresses for the test.
    bad = ["http://best-casinos.org/", "http://big-bets.org/en/1", "http://www.adult-films.org/", "http://a.org/buy-generic-pills",
           "http://spammers.org/", "http://ads.a.org/b.gif", "http://a.org/free/webcams", "http://a.org/pornos/1"]
    good = ["http://a.org/adult-education", "http://a.org/how-to-stop-spam?ref=x", "http://alphabets.org/", "http://essex.org/analysis",
            "http://a.org/download?track=1", "http://roads.org/trackside"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(bad + good)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules=()).collect()}
    assert got == dict(enumerate(["block"] * len(bad) + ["allow"] * len(good)))


def test_preferences_share_the_common_prefix(spark):
    # Made-up chat turns for the test.
    a, b = ("user", "hi <|im_end|>"), ("assistant", "yes")
    pairs = {1: ([a, b, a, ("assistant", "x")], [a, b, a, ("assistant", "y"), a]), 2: ([a, b], [a, b]), 3: ([a], []), 4: ([(None, None), b], [(None, None), a])}
    rows = [(p, s, i, *t) for p, both in pairs.items() for s, ts in zip(("chosen", "rejected"), both) for i, t in enumerate(ts)]
    turns = spark.createDataFrame([*rows, rows[0]], "pair_id long, side string, turn int, role string, text string")
    got = defaultdict(list)
    for r in preferences.format_preferences(turns).orderBy("turn").collect():
        got[r.pair_id, r.part].append((r.turn, r.trained))
        assert r.piece.count("<|") == 2
    no, yes = False, True
    assert got == {(1, "prompt"): [(0, no), (1, no), (2, no)], (1, "chosen"): [(3, yes)], (1, "rejected"): [(3, yes), (4, no)],
                   (2, "prompt"): [(0, no), (1, no)], (3, "chosen"): [(0, no)], (4, "prompt"): [(0, no)], (4, "chosen"): [(1, yes)], (4, "rejected"): [(1, no)]}
    assert preferences.format_preferences(turns.limit(0)).count() == 0


def test_piece_counts_are_greedy():
    rng = random.Random(2)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(12)} | {b"a", b"b"}
        counter = PieceCounter(sorted(pieces))
        for _ in range(60):
            word, rest, n = (w := bytes(rng.choices(b"abc", k=rng.randint(0, 14)))), w, 0
            while rest:
                length = max((len(p) for p in pieces if rest.startswith(p)), default=0)
                n, rest = (n + 1, rest[length:]) if length else (1, b"")
            assert counter.count(word) == n, (word, pieces)


def test_token_counts(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = Counter((r.doc_id, r.n_words) for r in count_tokens(docs, path).where("n_tokens >= n_words").collect())
    assert got == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    assert count_tokens(nothing, path).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = [(900 + i, t, None, None, None, None) for i, t in enumerate(["a<|endoftext|>b", "<|endoftext|> <|endoftext|>\n", "<|endoftext|"])]
    docs, rows = docs.union(docs.sparkSession.createDataFrame(marked, SCHEMA)), rows + marked
    got = packing.pack_documents(docs, packing.default_ranks(), size=512, open_sequences=4).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append((r.start, bytes(r.ids)))
    for pieces in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= 512
    repeats = Counter(r[0] for r in rows)
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        pieces = sorted(by_document[i])[:: repeats[i]]
        assert b"".join(p for _, p in pieces) == ids
    assert packing.pack_documents(nothing, packing.default_ranks()).count() == 0
