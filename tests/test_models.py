"""Model fitting, bundles and scoring."""

from __future__ import annotations

import numpy as np
import pytest
from ratecast.plans import stored_models as sm
from ratecast.sources.bundles import MissingPart, ScoringBundle


def _newton_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimiser of 0.5 |w|^2 + C sum log(1 + exp(-s (b + w.x))), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = reg @ beta + c * xa.T @ (p - y)
        hess = reg + c * (xa.T * (p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_bundle_roundtrip_and_missing_part(spark, small_dir, scratch_dir):
    b = sm.active_bundle(spark, small_dir)
    path = f"{scratch_dir}/bundle"
    b.save(spark, path)
    loaded = ScoringBundle.load(spark, path)
    f = sm.feature_table(spark, small_dir)
    def probs(bundle):
        rows = bundle.probability(f).select("feed_id", "seq", "rise_prob").collect()
        return {(r.feed_id, r.seq): repr(r.rise_prob) for r in rows}

    assert probs(b) == probs(loaded)
    for part in ("scaler", "features", "model"):
        broken = f"{scratch_dir}/broken-{part}"
        b.save(spark, broken)
        import shutil

        shutil.rmtree(f"{broken}/{part}")
        with pytest.raises(MissingPart):
            ScoringBundle.load(spark, broken)


def test_unusable_model_names_missing_feature(spark, small_dir):
    rows = sm.model_rows(spark, small_dir)
    candidate = [r for r in rows if "USD_RUB_change_5" in r.features][0]
    with pytest.raises(ValueError, match="USD_RUB_change_5"):
        sm.usable_bundle(candidate, list(sm.feature_table(spark, small_dir).columns))
