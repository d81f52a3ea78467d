"""Exact AUC and the evaluation of models: results, and what they store on the way."""

from __future__ import annotations

import pytest

from ratecast.operators import metrics as mx
from ratecast.plans import stored_models as sm
from ratecast.plans.feature_queries import FEATURE_COLUMNS


def test_auc_stores_no_scores(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(mx, "range_bucket", lambda df, *_: stored.append(df) or df)
    # More pairs than 64 bits can count.
    counts = [(1, 0.1, 6 * 10**9, 1), (1, 0.2, 5, 7 * 10**9), (1, 0.3, 10**9, 10**9), (2, 0.5, 3, 0)]
    got = {r.k: r for r in mx.auc_from_counts(spark.createDataFrame(counts, "k long, score double, n0 long, n1 long"), ["k"]).collect()}
    n0, n1 = zip(*[c[2:] for c in counts[:3]])
    won = sum(n1[i] * (2 * sum(n0[:i]) + n0[i]) for i in range(3))
    assert got[1].roc_auc == pytest.approx(won / (2 * sum(n0) * sum(n1)), rel=1e-12)
    assert (got[2].n0, got[2].n1, got[2].roc_auc) == (3, 0, None)
    assert not stored


def test_comparison_stores_scores_and_no_inputs(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(sm, "fresh_dir", lambda _, label: f"{scratch_dir}/{label}")
    usable = [r for r in sm.model_rows(spark, small_dir) if set(r.features) <= set(FEATURE_COLUMNS)]
    sm.compare_models(spark, small_dir)
    assert len(spark.read.parquet(f"{scratch_dir}/compare").columns) == 3 + len(usable)
