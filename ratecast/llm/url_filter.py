"""Filtering pages by URL: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass.  A hit counts
only between boundaries, i.e. not inside a longer run of letters or digits.  One strict
term rejects a URL, and so do one site term in its host and several different soft terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.exact_copies import UPPER
from ratecast.llm.url_terms import SITE, SOFT, STRICT, terms

#: (host and path prefix, verdict)
DEFAULT_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: A URL up to the end of its host.
HOST = re.compile(r"(?s).*?://[^/?#]*")
STRICT_TERMS, SITE_TERMS, SOFT_TERMS = map(terms, (STRICT, SITE, SOFT))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    parts = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(
        url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2
    )
    host, path = (F.coalesce(p, F.lit("")) for p in parts)
    return F.translate(host, UPPER, UPPER.lower()), path


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def vocabulary_verdict(strict: tuple[str, ...], site: tuple[str, ...], soft: tuple[str, ...], soft_limit: int):
    """A column function: ``block`` or ``allow`` from the vocabulary terms in a URL."""

    @F.pandas_udf("string")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for term in {*strict, *site, *soft}:
            found.add_word(term, term)
        found.make_automaton()
        fatal, naming = frozenset(strict), frozenset(site)

        def blocked(url: str | None) -> bool:
            low, mild = (url or "").lower(), set()
            host = HOST.match(low)
            host_end = host.end() if host else 0
            for last, term in found.iter(low):
                first = last - len(term) + 1
                if (first and low[first - 1].isalnum()) or low[last + 1 : last + 2].isalnum():
                    continue
                if term in fatal or (term in naming and last < host_end):
                    return True
                mild.add(term)
            return len(mild) >= soft_limit

        for part in urls:
            yield part.map(lambda u: "block" if blocked(u) else "allow")

    return judge


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = DEFAULT_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    site: tuple[str, ...] = SITE_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict.

    The longest fitting rule decides; a rule fits its host, all subdomains and every path
    that starts with its own.  Without one, the vocabulary decides.  Null URLs and URLs
    without ``://`` have an empty host and path, fit no rule, and are still searched for
    terms.  Repeated rows are judged one by one; an empty table gives an empty result.
    Other columns of ``pages`` are ignored.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    name, says = matching_rule(F.col("host"), F.col("path"), rules)
    words = vocabulary_verdict(strict, site, soft, soft_limit)(F.col("url"))
    return split.select("page_id", "host", "path", name.alias("rule"), F.coalesce(says, words).alias("verdict"))
