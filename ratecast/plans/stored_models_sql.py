"""Reference SQL for the stored-model queries, for DuckDB.

Scores use the active model's arrays directly; the active model must list the
inputs in the standard model order, which the SQL checks.
"""

from __future__ import annotations

from ratecast.operators.features import DEFAULT_SPEC as SPEC
from ratecast.plans.features_sql import FEATURES_CTE, RANKED_CTE

_NAMES = ", ".join(f"'{n}'" for n in SPEC.feature_names)
_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in SPEC.feature_names) + "]"
_PRODUCED = ", ".join(
    f"'{c}'"
    for c in ("feed_id", "seq", "pos", "date", "day_of_week", "is_weekend", *SPEC.values, SPEC.label,
              *SPEC.derived_names)
)

ACTIVE_CTE = f"""
active AS (
  SELECT * FROM scoring_models WHERE status = 'active' AND features = [{_NAMES}]
)"""


def _scored(source: str) -> str:
    return f"""
scored AS (
  SELECT s.*, 1.0 / (1.0 + exp(-(a.intercept + list_sum(list_transform(range(1, 32),
           lambda i: a.weights[i] * (s.x[i] - a.center[i]) / a.scale[i]))))) AS rise_prob,
         a.threshold
  FROM (SELECT *, {_ARRAY} AS x FROM {source}) s, active a
)"""


RECONCILE_FEATURES_SQL = f"""
SELECT model_id,
       list_filter(features, lambda f: list_contains([{_PRODUCED}], f)) AS present,
       list_filter(features, lambda f: NOT list_contains([{_PRODUCED}], f)) AS missing,
       len(list_filter(features, lambda f: NOT list_contains([{_PRODUCED}], f))) = 0 AS usable
FROM scoring_models"""

APPLY_SCALER_SQL = (
    "WITH " + FEATURES_CTE + "," + ACTIVE_CTE + f""",
x AS (SELECT feed_id, seq, {_ARRAY} AS x FROM features)
SELECT x.feed_id, x.seq,
       list_transform(range(1, 32), lambda i: (x.x[i] - a.center[i]) / a.scale[i]) AS scaled
FROM x, active a"""
)

PREDICT_SQL = (
    "WITH " + FEATURES_CTE + "," + ACTIVE_CTE + "," + _scored("features") + """
SELECT feed_id, seq, rise_prob, CASE WHEN NOT isnan(rise_prob) AND rise_prob > threshold THEN 1 ELSE 0 END AS prediction
FROM scored"""
)

MODEL_ROUNDTRIP_SQL = (
    "WITH " + FEATURES_CTE + "," + ACTIVE_CTE + "," + _scored("features") + """
SELECT feed_id, seq, rise_prob AS rise_prob_saved, rise_prob AS rise_prob_loaded,
       CASE WHEN NOT isnan(rise_prob) AND rise_prob > threshold THEN 1 ELSE 0 END AS prediction_loaded
FROM scored"""
)

LATEST_FORECAST_BY_FEED_SQL = (
    "WITH " + FEATURES_CTE + "," + ACTIVE_CTE + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY pos DESC) AS r_
                 FROM features) WHERE r_ = 1
),""" + _scored("latest") + """
SELECT feed_id, seq, rise_prob,
       CASE WHEN rise_prob > threshold THEN 'rise' ELSE 'fall' END AS prediction,
       CASE WHEN rise_prob > threshold THEN rise_prob ELSE 1 - rise_prob END AS confidence
FROM scored"""
)

EVALUATE_MODEL_BY_FEED_SQL = (
    "WITH " + RANKED_CTE + "," + ACTIVE_CTE + """,
tail AS (SELECT * FROM ranked WHERE rk >= n - n // 5),""" + _scored("tail") + f""",
lab AS (
  SELECT feed_id, {SPEC.label} AS label, rise_prob,
         CASE WHEN NOT isnan(rise_prob) AND rise_prob > threshold THEN 1 ELSE 0 END AS pred,
         rank() OVER (PARTITION BY feed_id ORDER BY rise_prob)
           + (count(*) OVER (PARTITION BY feed_id, rise_prob) - 1) / 2.0 AS midrank
  FROM scored
)
SELECT feed_id, CAST(count(*) AS BIGINT) AS test_size,
       count(*) FILTER (WHERE label = pred) / count(*) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
         THEN (sum(midrank) FILTER (WHERE label = 1)
               - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
              / (count(*) FILTER (WHERE label = 0) * count(*) FILTER (WHERE label = 1)) END AS roc_auc
FROM lab GROUP BY feed_id"""
)

FIT_SCALER_SQL = (
    "WITH " + RANKED_CTE + f""",
train AS (
  SELECT {_ARRAY} AS x FROM ranked WHERE rk < (4 * n) // 5
),
finite AS (
  SELECT x FROM train
  WHERE list_bool_and(list_transform(x, lambda v: NOT isnan(v) AND NOT isinf(v)))
),
long AS (SELECT i, x[i] AS v FROM finite, range(1, 32) t(i))
SELECT CAST(i - 1 AS INTEGER) AS idx, [{_NAMES}][i] AS feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM long GROUP BY i"""
)


def _midrank_auc(keys: str, source: str) -> str:
    return f"""
SELECT {keys},
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
         THEN (sum(mr) FILTER (WHERE label = 1)
               - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
              / (count(*) FILTER (WHERE label = 0) * count(*) FILTER (WHERE label = 1)) END AS auc
FROM (SELECT {keys}, label,
             rank() OVER (PARTITION BY {keys} ORDER BY p)
               + (count(*) OVER (PARTITION BY {keys}, p) - 1) / 2.0 AS mr
      FROM {source})
GROUP BY {keys}"""


COMPARE_MODELS_SQL = (
    "WITH " + RANKED_CTE + f""",
fin AS (
  SELECT * FROM (
    SELECT {_ARRAY} AS x, {SPEC.label} AS label,
           CASE WHEN rk < (4 * n) // 5 THEN 'train' ELSE 'test' END AS split,
           CASE WHEN n >= 6 AND rk >= n - 5 * (n // 6) THEN (rk - (n - 5 * (n // 6))) // (n // 6) END
             AS test_fold
    FROM ranked)
  WHERE list_bool_and(list_transform(x, lambda v: NOT isnan(v) AND NOT isinf(v)))
),
usable AS (SELECT * FROM scoring_models WHERE features = [{_NAMES}]),
scored AS (
  SELECT m.model_id, f.split, f.test_fold, f.label,
         1.0 / (1.0 + exp(-(m.intercept + list_sum(list_transform(range(1, 32),
           lambda i: m.weights[i] * (f.x[i] - m.center[i]) / m.scale[i]))))) AS p
  FROM fin f, usable m
),
hold AS (
  SELECT model_id,
         count(*) FILTER (WHERE label = CASE WHEN NOT isnan(p) AND p > 0.5 THEN 1 ELSE 0 END)
           / count(*) AS accuracy
  FROM scored WHERE split = 'test' GROUP BY model_id
),
hold_auc AS ({_midrank_auc("model_id", "scored WHERE split = 'test'")}),
fold_auc AS ({_midrank_auc("model_id, test_fold", "scored WHERE test_fold IS NOT NULL")}),
cv AS (
  SELECT model_id,
         CASE WHEN count(*) FILTER (WHERE auc IS NULL) = 0 THEN avg(auc) END AS cv_mean,
         CASE WHEN count(*) FILTER (WHERE auc IS NULL) = 0 THEN stddev_pop(auc) END AS cv_std
  FROM fold_auc GROUP BY model_id
),
sizes AS (
  SELECT CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_size,
         CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_size
  FROM fin
)
SELECT s.model_id, s.model_name,
       CAST(len(list_filter(s.features, lambda f: list_contains([{_PRODUCED}], f))) AS BIGINT)
         AS n_features,
       h.accuracy, a.auc AS roc_auc, c.cv_mean AS cv_roc_auc_mean, c.cv_std AS cv_roc_auc_std,
       z.train_size, z.test_size
FROM scoring_models s
LEFT JOIN hold h USING (model_id)
LEFT JOIN hold_auc a USING (model_id)
LEFT JOIN cv c USING (model_id)
CROSS JOIN sizes z"""
)

SELECT_BEST_SQL = (
    "WITH cmp AS (" + COMPARE_MODELS_SQL + """)
SELECT model_id, model_name, roc_auc FROM cmp
WHERE roc_auc > 0
ORDER BY roc_auc DESC, model_id
LIMIT 1"""
)
