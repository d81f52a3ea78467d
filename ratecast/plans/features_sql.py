"""Reference SQL for the feature-table queries, written for DuckDB.

Built from the processed-series SQL and the default feature settings; the
tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

from ratecast.operators.features import DEFAULT_SPEC as SPEC
from ratecast.plans.rates_sql import PROCESSED_CTE

_W = "PARTITION BY feed_id ORDER BY pos"


def _lags() -> list[str]:
    return [f"lag({v}, {k}) OVER ({_W}) AS {v}_lag_{k}" for k in SPEC.lags for v in SPEC.values]


def _means() -> list[str]:
    return [
        f"avg({v}) OVER ({_W} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS {v}_MA_{k}"
        for k in SPEC.widths
        for v in SPEC.values
    ]


def _changes() -> list[str]:
    t = SPEC.target
    return [f"{t} - lag({t}, {k}) OVER ({_W}) AS {t}_change_{k}" for k in SPEC.periods]


_LABEL = (
    f"CAST(COALESCE(lead({SPEC.target}) OVER ({_W}) > {SPEC.target}, false) AS INTEGER) "
    f"AS {SPEC.label}"
)

WINDOWED_CTE = (
    PROCESSED_CTE
    + """,
windowed AS (
  SELECT feed_id, seq, pos, date, day_of_week, is_weekend, USD_RUB, EUR_RUB, GBP_RUB,
         """ + ",\n         ".join([_LABEL, *_lags(), *_means(), *_changes()]) + """
  FROM processed
)"""
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in SPEC.derived_names)

FEATURES_CTE = WINDOWED_CTE + ",\nfeatures AS (SELECT * FROM windowed WHERE " + _COMPLETE + ")"

RANKED_CTE = (
    FEATURES_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY pos) - 1 AS rk,
         count(*) OVER (PARTITION BY feed_id) AS n
  FROM features
)"""
)

BUILD_FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

DIRECTION_LABEL_SQL = "WITH " + WINDOWED_CTE + f"\nSELECT feed_id, seq, {SPEC.label} FROM windowed"

LAG_FEATURES_SQL = (
    "WITH " + WINDOWED_CTE + "\nSELECT feed_id, seq, " + ", ".join(SPEC.lag_names) + " FROM windowed"
)

TRAILING_MEANS_SQL = (
    "WITH " + WINDOWED_CTE + "\nSELECT feed_id, seq, " + ", ".join(SPEC.mean_names) + " FROM windowed"
)

DIFFERENCES_SQL = (
    "WITH " + WINDOWED_CTE + "\nSELECT feed_id, seq, " + ", ".join(SPEC.change_names)
    + " FROM windowed"
)

PREPARE_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features WHERE feed_id = 1000017"

TRIM_WARMUP_SQL = (
    "WITH " + FEATURES_CTE + """
SELECT c.feed_id, c.n_clean, CAST(COALESCE(f.n_features, 0) AS BIGINT) AS n_features
FROM (SELECT feed_id, CAST(count(*) AS BIGINT) AS n_clean FROM processed GROUP BY feed_id) c
LEFT JOIN (SELECT feed_id, count(*) AS n_features FROM features GROUP BY feed_id) f
USING (feed_id)"""
)

HOLDOUT_SPLIT_SQL = (
    "WITH " + RANKED_CTE + """
SELECT feed_id, seq, CASE WHEN rk < (4 * n) // 5 THEN 'train' ELSE 'test' END AS split
FROM ranked"""
)

TAIL_FRACTION_SQL = (
    "WITH " + RANKED_CTE + """
SELECT feed_id, seq, rk AS rank FROM ranked WHERE rk >= n - n // 5"""
)

EXPANDING_FOLDS_SQL = (
    "WITH " + RANKED_CTE + """,
folds AS (SELECT range AS fold FROM range(5))
SELECT feed_id, CAST(fold AS INTEGER) AS fold, seq,
       CASE WHEN rk < n - (5 - fold) * (n // 6) THEN 'train' ELSE 'test' END AS role
FROM ranked, folds
WHERE n >= 6 AND rk < n - (5 - fold) * (n // 6) + n // 6"""
)

_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in SPEC.feature_names) + "]"

ASSEMBLE_FEATURES_SQL = (
    "WITH " + FEATURES_CTE + """
SELECT feed_id, seq, features, label,
       list_bool_and(list_transform(features, lambda x: NOT isnan(x) AND NOT isinf(x))) AS finite
FROM (SELECT feed_id, seq, """ + _ARRAY + f""" AS features, {SPEC.label} AS label FROM features)"""
)

CLASS_DISTRIBUTION_SQL = (
    "WITH " + FEATURES_CTE + f"""
SELECT feed_id,
       CAST(count(*) FILTER (WHERE {SPEC.label} = 0) AS BIGINT) AS class_0_count,
       CAST(count(*) FILTER (WHERE {SPEC.label} = 1) AS BIGINT) AS class_1_count,
       count(*) FILTER (WHERE {SPEC.label} = 0) / count(*) AS class_0_ratio,
       count(*) FILTER (WHERE {SPEC.label} = 1) / count(*) AS class_1_ratio
FROM features GROUP BY feed_id"""
)

STAGE_COUNTS_SQL = (
    "WITH " + RANKED_CTE + """
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS BIGINT) AS n_columns
FROM rate_rows
UNION ALL SELECT 'cleaned', count(*), 13 FROM processed
UNION ALL SELECT 'featured', count(*), 36 FROM features
UNION ALL SELECT 'train', count(*), 32 FROM ranked WHERE rk < (4 * n) // 5
UNION ALL SELECT 'test', count(*), 32 FROM ranked WHERE rk >= (4 * n) // 5"""
)
