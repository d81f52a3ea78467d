"""Finding secrets in documents through a trigram index.

Each rule is a regular expression.  From its literal parts follows a Boolean query over
trigrams that every match must satisfy: an AND of ORs of trigram sets.  An inverted index
lists, for each trigram that some rule asks for, the documents that hold it.  Intersecting
its postings leaves few candidates, which the expressions then verify.  Rules without a
mandatory trigram scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.common import stage

_parser = re._parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    # A run is matched from its start, so a minimum length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # A scheme is matched from its start only, which keeps the scan linear.
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[A-Za-z0-9+.-]+://[^\x20\x09-\x0D/:@]+:[^\x20\x09-\x0D/@]+@"),
)
#: Matches of a text that are located together.
CHUNK = 512
#: Alternatives of a literal part that are followed before it is cut short.
MAX_TEXTS = 64

Query = list[set[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams that any match contains, in lower case: AND over the list, OR over each set."""
    query: Query = []
    texts, _ = _literals(_parser.parse(pattern), query)
    _require(texts, query)
    return query


def _require(texts: set[str], query: Query) -> None:
    options = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
    if frozenset() not in options:
        query.append(options)


def _literals(nodes, query: Query) -> tuple[set[str], bool]:
    """Texts that the last literal run of ``nodes`` spells, and whether that is all they match.

    Trigrams of earlier runs go into ``query``.
    """
    run, whole = {""}, True
    for kind, value in nodes:
        part = _alternatives(str(kind), value)
        if part is None or len(run) * len(part) > MAX_TEXTS:
            _require(run, query)
            run, whole = part or {""}, False
        else:
            run = {a + b for a, b in product(run, part)}
    return run, whole


def _alternatives(kind: str, value) -> set[str] | None:
    """All texts that one node matches, or None if they are many or not literal."""
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "SUBPATTERN":
        branches = [value[-1]]
    elif kind == "BRANCH":
        branches = value[1]
    elif kind == "MAX_REPEAT" and value[1] == 1:
        branches = [value[2]] + [[]] * (value[0] == 0)
    else:
        return None
    found = [_literals(b, []) for b in branches]
    return set().union(*(texts for texts, _ in found)) if all(whole for _, whole in found) else None


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams, ignoring case, as a written table."""
    lowered = docs.select("doc_id", F.lower("text").alias("low"))
    found = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return stage(lowered.select(F.explode(found).alias("trigram"), "doc_id"), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: doc_id, rules (names)."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # a few dozen at most

    def satisfied(query: Query) -> Column:
        has = lambda grams: F.size(F.array_except(F.array(*[F.lit(g) for g in sorted(grams)]), "held")) == 0
        any_of = lambda options: reduce(lambda a, b: a | b, [has(o) for o in sorted(options, key=sorted)])
        return reduce(lambda a, b: a & b, [any_of(options) for options in query])

    names = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(k)) for k, q in queries.items()]))
    return stage(held.select("doc_id", names.alias("rules")).where(F.size("rules") > 0), "secret-candidates")


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, stop, order, kind) of a rule's matches, in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    lengths = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("all"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    kind = "struct<start:int,stop:int,rank:int,kind:string>"

    def grown(items: Column, first: Column, value: Callable[[Column, Column], Column], size: Callable[[Column], Column], item: str) -> Column:
        """``value`` of each item and its place, which is ``first`` plus the sizes of those before it."""
        start = F.struct(first.alias("at"), F.array().cast(f"array<{item}>").alias("out"))
        step = lambda seen, m: F.struct((seen["at"] + size(m)).alias("at"), F.array_append(seen["out"], value(seen["at"], m)).alias("out"))
        return F.aggregate(items, start, step, lambda seen: seen["out"])

    def span(at: Column, m: Column) -> Column:
        begin = at + m["gap"]
        found = F.struct(begin.alias("start"), (begin + m["all"]).alias("stop"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"))
        return F.when(m["part"] >= rule.least, found.cast(kind))

    def located(matches: Column) -> Column:
        # An array is copied for each item that it gets, so no more than CHUNK matches share one.
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / CHUNK)), lambda i: F.slice(matches, (i * CHUNK + 1).cast("int"), CHUNK))
        return F.transform(F.array(chunks), spans_of)[0]

    size = lambda m: m["gap"] + F.coalesce(m["all"], F.lit(0))
    total = lambda chunk: F.aggregate(chunk, F.lit(0), lambda n, m: n + size(m))

    def spans_of(chunks: Column) -> Column:
        starts = grown(chunks, F.lit(0), lambda at, _: at, total, "int")
        return F.flatten(F.zip_with(chunks, starts, lambda chunk, at: F.array_compact(grown(chunk, at, span, size, kind))))

    # One-element arrays name a value, so that it isn't computed again for each use.
    return F.transform(F.array(lengths), located)[0]


def _digest_text(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")),
        ),
        ",",
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in every document: doc_id, spans (array of start, stop, rank, kind).

    Matches are leftmost and don't overlap within a rule; spans are ordered by start, then
    by the order of ``rules``.  Null and empty texts have none.  Repeated rows
    are scanned one by one, so each gets its own result; an empty table gives an empty
    result.  Other columns of ``docs`` are ignored.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for options in q for o in options for g in o})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if queries:
        # The candidate table is written, so its size decides between broadcast and shuffle.
        found = candidates(trigram_index(texts, trigrams), queries)
        found = found.withColumnRenamed("doc_id", "found_id")
        texts = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    else:
        texts = texts.withColumn("rules", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,stop:int,rank:int,kind:string>>")
    columns = []
    for order, rule in enumerate(rules):
        matches = F.col("text").rlike(rule.pattern)
        if rule.kind in queries:
            listed = F.array_contains(F.coalesce("rules", F.array().cast("array<string>")), rule.kind)
            matches = F.when(listed, matches).otherwise(False)
        columns.append(F.when(matches, _spans(F.col("text"), rule, order)).otherwise(none).alias(f"s{order}"))
    spans = F.array_sort(F.concat(*[f"s{i}" for i in range(len(rules))]))
    return texts.select("doc_id", *columns).select("doc_id", spans.alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds per document, a digest of their spans, and all spans as text."""
    base = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(_digest_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _digest_text(F.col("spans")).alias("spans"),
    )
