"""Quartiles from merged daily sketches against the sorted values."""

from __future__ import annotations

from collections import defaultdict
from datetime import timezone

from ratecast.plans import rate_sketches as rs
from ratecast.plans.rate_queries import clean_rates


def _check(rows, values) -> None:
    """Each quartile's rank may be off by 2 percent of the values."""
    assert {(r.feed_id, r.column) for r in rows} == set(values)
    for r in rows:
        v = values[r.feed_id, r.column]
        assert r["count"] == len(v)
        for share, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, up_to = sum(x < got for x in v), sum(x <= got for x in v)
            assert got in v and below - 0.02 * len(v) - 1 <= share * len(v) <= up_to + 0.02 * len(v) + 1


def test_quartiles_of_any_period(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        quotes = [(r.feed_id, r.obs_ts.astimezone(timezone.utc).date(), c, r[c])
                  for r in clean_rates(spark, folder).collect() for c in rs.RATE_COLUMNS if r[c] == r[c]]
        days = sorted({day for _, day, _, _ in quotes})
        sketches = rs.write_rate_sketches(spark, folder)
        for first, last in ((days[0], days[-1]), (days[len(days) // 3], days[len(days) // 2])):
            values = defaultdict(list)
            for feed, day, column, v in quotes:
                if first <= day <= last:
                    values[feed, column].append(v)
            _check(rs.quartiles_between(sketches, first, last).collect(), values)
