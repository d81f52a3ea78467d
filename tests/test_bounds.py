"""Approximate queries against their stated error bounds; fold sizes of both CV variants."""

from __future__ import annotations

import math
from collections import defaultdict

from ratecast.plans import monitoring as mo
from ratecast.plans import preprocess as pp
from ratecast.plans import rate_queries as rq


def test_approx_rate_quantiles_rank_error(spark, odd_dir):
    values = defaultdict(list)
    for r in pp.processed_rows(spark, odd_dir).collect():
        for c in ("USD_RUB", "EUR_RUB", "GBP_RUB"):
            values[(r.feed_id, c)].append(getattr(r, c))
    got = {(r.feed_id, r.column): r for r in rq.approx_rate_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["count"] == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i for i, x in enumerate(vals) if x == v or (math.isinf(x) and x == v)]
            assert ranks, (key, q, v)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= slack, (key, q)


def test_approx_auc_within_bound(spark, odd_dir):
    exact = {r.model_id: r for r in mo.roc_auc(spark, odd_dir).collect()}
    approx = {r.model_id: r for r in mo.approx_roc_auc(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        a = approx[m]
        assert (a.n0, a.n1) == (e.n0, e.n1)
        if e.roc_auc is None:
            assert a.roc_auc is None
        else:
            assert abs(a.roc_auc - e.roc_auc) <= 0.005
