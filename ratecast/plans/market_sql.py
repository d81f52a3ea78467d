"""Reference SQL of the jobs over real time."""

from ratecast.plans.preprocess import RATES
from ratecast.plans.rates_sql import PREPROCESS_RATE_ROWS_SQL

SETTLE_PREDICTIONS_SQL = f"""
WITH quotes AS ({PREPROCESS_RATE_ROWS_SQL}),
steps AS (
  SELECT feed_id, seq, obs_ts, lead(seq) OVER w AS next_seq,
         CASE WHEN lead(seq) OVER w IS NOT NULL THEN (lead(USD_RUB) OVER w > USD_RUB)::INT END AS rise
  FROM quotes WINDOW w AS (PARTITION BY feed_id ORDER BY obs_ts, seq)),
latest AS (
  SELECT p.prediction_id, max_by(s.seq, (s.obs_ts, s.seq)) AS base_seq
  FROM prediction_log p JOIN steps s ON s.feed_id = p.feed_id AND s.obs_ts <= p.scored_at
  GROUP BY p.prediction_id)
SELECT p.prediction_id, l.base_seq, s.next_seq, s.rise AS realised_rise,
       coalesce(p.actual_rise, s.rise) AS settled_rise, p.actual_rise <> s.rise AS disagrees
FROM prediction_log p LEFT JOIN latest l ON l.prediction_id = p.prediction_id
LEFT JOIN steps s ON s.feed_id = p.feed_id AND s.seq = l.base_seq"""

_DERIVED = ", ".join(
    [f"lag({r}, {k}) OVER w AS {r}_lag_{k}" for k in (1, 2, 3, 5, 7) for r in RATES]
    + [
        f"avg({r}) OVER (ORDER BY date ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS {r}_MA_{k}"
        for k in (3, 5, 7)
        for r in RATES
    ]
    + [f"USD_RUB - lag(USD_RUB, {k}) OVER w AS USD_RUB_change_{k}" for k in (1, 3)]
)

BUILD_MARKET_FEATURES_SQL = f"""
WITH quotes AS ({PREPROCESS_RATE_ROWS_SQL}),
closes AS (
  SELECT feed_id, obs_ts::DATE AS date, {", ".join(f"max_by({r}, (obs_ts, seq)) AS {r}" for r in RATES)}
  FROM quotes WHERE {" AND ".join(f"isfinite({r})" for r in RATES)} GROUP BY 1, 2),
market AS (
  SELECT date, count(*) AS feeds, {", ".join(f"round(median({r}), 6) AS {r}" for r in RATES)}
  FROM closes GROUP BY date)
SELECT date, feeds, (isodow(date) - 1)::INT AS day_of_week, (isodow(date) > 5)::INT AS is_weekend,
       {", ".join(RATES)}, coalesce(lead(USD_RUB) OVER w > USD_RUB, false)::INT AS USD_RUB_target, {_DERIVED}
FROM market WINDOW w AS (ORDER BY date)
QUALIFY row_number() OVER w > 7"""
