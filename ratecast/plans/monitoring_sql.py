"""Reference SQL for the monitoring queries over ``prediction_log``, for DuckDB."""

from __future__ import annotations

RESOLVED_CTE = """
resolved AS (
  SELECT *, actual_rise AS label, rise_prob AS score,
         CASE WHEN rise_prob > 0.5 THEN 1 ELSE 0 END AS pred
  FROM prediction_log WHERE rise_prob IS NOT NULL AND actual_rise IS NOT NULL
)"""

CONFUSION_CTE = (
    RESOLVED_CTE
    + """,
cm AS (
  SELECT model_id, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE label = 0 AND pred = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE label = 0 AND pred = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND pred = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 1 AND pred = 1) AS BIGINT) AS tp
  FROM resolved GROUP BY model_id
),
rates AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM cm
)"""
)


def _auc_cte(keys: str) -> str:
    """Mann-Whitney AUC per group from mid-ranks of the positives."""
    return f"""
ranked_scores AS (
  SELECT {keys}, label,
         rank() OVER (PARTITION BY {keys} ORDER BY score)
           + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2.0 AS midrank
  FROM resolved_k
),
auc AS (
  SELECT {keys},
         CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n0,
         CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n1,
         CASE WHEN count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
           THEN (sum(midrank) FILTER (WHERE label = 1)
                 - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                / (count(*) FILTER (WHERE label = 0) * count(*) FILTER (WHERE label = 1))
         END AS roc_auc
  FROM ranked_scores GROUP BY {keys}
)"""


DECIDE_SQL = """
SELECT prediction_id,
       CASE WHEN rise_prob > 0.5 THEN 'rise' ELSE 'fall' END AS prediction,
       CASE WHEN rise_prob > 0.5 THEN rise_prob ELSE 1 - rise_prob END AS confidence
FROM prediction_log WHERE rise_prob IS NOT NULL"""

CONFUSION_MATRIX_SQL = "WITH " + CONFUSION_CTE + "\nSELECT model_id, tn, fp, fn, tp FROM cm"

ACCURACY_SQL = "WITH " + CONFUSION_CTE + "\nSELECT model_id, n, accuracy FROM rates"

PRECISION_RECALL_F1_SQL = (
    "WITH " + CONFUSION_CTE + "\nSELECT model_id, precision, recall, f1 FROM rates"
)

ROC_AUC_SQL = (
    "WITH " + RESOLVED_CTE + ",\nresolved_k AS (SELECT * FROM resolved)," + _auc_cte("model_id")
    + "\nSELECT model_id, n0, n1, roc_auc FROM auc"
)

METRICS_BY_MODEL_SQL = (
    "WITH " + CONFUSION_CTE + ",\nresolved_k AS (SELECT * FROM resolved)," + _auc_cte("model_id")
    + """
SELECT r.model_id, n, tn, fp, fn, tp, accuracy, a.roc_auc, precision, recall, f1
FROM rates r LEFT JOIN auc a USING (model_id)"""
)

QUALITY_GATES_SQL = (
    "WITH " + CONFUSION_CTE + ",\nresolved_k AS (SELECT * FROM resolved)," + _auc_cte("model_id")
    + """,
m AS (SELECT r.model_id, accuracy, a.roc_auc, precision, recall, f1
      FROM rates r LEFT JOIN auc a USING (model_id)),
g AS (
  SELECT model_id, 'accuracy' AS metric, accuracy AS value, 0.6 AS floor FROM m
  UNION ALL SELECT model_id, 'roc_auc', roc_auc, 0.7 FROM m
  UNION ALL SELECT model_id, 'precision', precision, 0.6 FROM m
  UNION ALL SELECT model_id, 'recall', recall, 0.6 FROM m
  UNION ALL SELECT model_id, 'f1_score', f1, 0.6 FROM m
)
SELECT model_id, metric, value,
       CASE WHEN value > floor THEN 'good' ELSE 'warning' END AS gate
FROM g"""
)

DAILY_AUC_BY_MODEL_SQL = (
    "WITH " + RESOLVED_CTE
    + ",\nresolved_k AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM resolved),"
    + _auc_cte("model_id, day")
    + "\nSELECT model_id, day, n0 + n1 AS n, n1, roc_auc FROM auc"
)

PREDICTION_CLASS_BALANCE_SQL = """
SELECT model_id, CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE actual_rise IS NULL) AS BIGINT) AS n_unresolved,
       CAST(count(*) FILTER (WHERE rise_prob IS NULL) AS BIGINT) AS n_unscored,
       CAST(count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise = 0) AS BIGINT)
         AS class_0_count,
       CAST(count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise = 1) AS BIGINT)
         AS class_1_count,
       CASE WHEN count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise IS NOT NULL) > 0
         THEN count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise = 0)
              / count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise IS NOT NULL) END
         AS class_0_ratio,
       CASE WHEN count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise IS NOT NULL) > 0
         THEN count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise = 1)
              / count(*) FILTER (WHERE rise_prob IS NOT NULL AND actual_rise IS NOT NULL) END
         AS class_1_ratio
FROM prediction_log GROUP BY model_id"""

ROC_CURVE_SQL = (
    "WITH " + RESOLVED_CTE
    + """,
per_score AS (
  SELECT model_id, score, count(*) FILTER (WHERE label = 0) AS n0,
         count(*) FILTER (WHERE label = 1) AS n1
  FROM resolved GROUP BY model_id, score
),
cum AS (
  SELECT model_id, score,
         sum(n0) OVER (PARTITION BY model_id ORDER BY score DESC) AS fp,
         sum(n1) OVER (PARTITION BY model_id ORDER BY score DESC) AS tp,
         sum(n0) OVER (PARTITION BY model_id) AS N0,
         sum(n1) OVER (PARTITION BY model_id) AS N1,
         row_number() OVER (PARTITION BY model_id ORDER BY score DESC) - 1 AS i,
         count(*) OVER (PARTITION BY model_id) AS m
  FROM per_score
),
linked AS (
  SELECT *, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next,
         lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next
  FROM cum WHERE N0 > 0 AND N1 > 0
  WINDOW w AS (PARTITION BY model_id ORDER BY i)
),
kept AS (
  SELECT * FROM linked
  WHERE i = 0 OR i = m - 1
     OR fp_next - 2 * fp + fp_prev <> 0 OR tp_next - 2 * tp + tp_prev <> 0
)
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY i) AS INTEGER) AS point,
       score AS threshold, fp / N0 AS fpr, tp / N1 AS tpr
FROM kept
UNION ALL
SELECT DISTINCT model_id, 0, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM linked"""
)

CALIBRATION_BY_MODEL_SQL = (
    "WITH " + RESOLVED_CTE + """
SELECT model_id, bin, bin / 10 AS lower, (bin + 1) / 10 AS upper, CAST(count(*) AS BIGINT) AS n,
       avg(score) AS mean_predicted, avg(CAST(label AS DOUBLE)) AS observed_rise_share
FROM (SELECT *, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin FROM resolved
      WHERE NOT isnan(score))
GROUP BY model_id, bin"""
)

CLASSIFICATION_REPORT_SQL = (
    "WITH " + CONFUSION_CTE + """,
per_class AS (
  SELECT model_id, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM cm
)
SELECT model_id, MAP {
  '0': {'precision': p0, 'recall': r0, 'f1-score': f0, 'support': s0},
  '1': {'precision': p1, 'recall': r1, 'f1-score': f1, 'support': s1},
  'macro avg': {'precision': (p0 + p1) / 2, 'recall': (r0 + r1) / 2, 'f1-score': (f0 + f1) / 2,
                'support': s0 + s1},
  'weighted avg': {'precision': (p0 * s0 + p1 * s1) / (s0 + s1),
                   'recall': (r0 * s0 + r1 * s1) / (s0 + s1),
                   'f1-score': (f0 * s0 + f1 * s1) / (s0 + s1), 'support': s0 + s1}
} AS classification_report
FROM per_class"""
)
