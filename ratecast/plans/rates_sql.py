"""Reference SQL for the quote-line queries, written for DuckDB.

Each constant states what a query returns as plain single-machine SQL over the
tables registered under their own names.  The tests run them on small tables
and compare with the Spark jobs; they play no part in the jobs themselves.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_MISSING = "({c} IS NULL OR " + _TRIM + " IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None', '#N/A'))"
_TEXT = r"regexp_replace(replace({c}, ',', '.'), '^\s+|\s+$', '', 'g')"
_PARSE = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST({t} AS DOUBLE) "
    "WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
    "THEN CASE WHEN {t} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END"
)


def _m(c: str) -> str:
    return _MISSING.format(c=c)


def _p(c: str) -> str:
    return _PARSE.format(t=_TEXT.format(c=c))


# The current version of every (feed_id, seq), with version and copy counts.
CURRENT_VERSIONS_CTE = """
current_lines AS (
  SELECT feed_id, seq, obs_ts, usd_rub, eur_rub, gbp_rub, comment, sent_at,
         CAST(n_versions AS INTEGER) AS n_versions, CAST(n_copies AS BIGINT) AS n_copies
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY feed_id, seq ORDER BY sent_at DESC) AS rn_,
           count(DISTINCT sent_at) OVER (PARTITION BY feed_id, seq) AS n_versions,
           count(*) OVER (PARTITION BY feed_id, seq) AS n_copies
    FROM rate_rows
  ) WHERE rn_ = 1
)"""

# Current lines with missing flags, parsed rates and bad-cell flags.
CLASSIFIED_CTE = (
    CURRENT_VERSIONS_CTE
    + """,
classified AS (
  SELECT *,
         NOT (m_obs OR m_usd OR m_eur OR m_gbp OR m_com) AS complete,
         (NOT m_usd AND v_usd IS NULL) AS b_usd,
         (NOT m_eur AND v_eur IS NULL) AS b_eur,
         (NOT m_gbp AND v_gbp IS NULL) AS b_gbp
  FROM (
    SELECT *,
           obs_ts IS NULL AS m_obs,
           """ + _m("usd_rub") + """ AS m_usd,
           """ + _m("eur_rub") + """ AS m_eur,
           """ + _m("gbp_rub") + """ AS m_gbp,
           """ + _m("comment") + """ AS m_com,
           """ + _p("usd_rub") + """ AS v_usd,
           """ + _p("eur_rub") + """ AS v_eur,
           """ + _p("gbp_rub") + """ AS v_gbp
    FROM current_lines
  )
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1 AS src_pos,
         complete AND NOT (b_usd OR b_eur OR b_gbp) AS kept
  FROM classified
)"""
)

# The processed series of every feed.
PROCESSED_CTE = (
    CLASSIFIED_CTE
    + """,
kept_lines AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1 AS pos
  FROM numbered WHERE kept
),
processed AS (
  SELECT feed_id, seq, src_pos, pos, v_usd AS USD_RUB, v_eur AS EUR_RUB, v_gbp AS GBP_RUB,
         comment, obs_ts,
         CASE WHEN pos <= 2914635 THEN DATE '2020-01-01' + CAST(pos AS INTEGER) END AS date,
         CAST((pos + 2) % 7 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN (pos + 2) % 7 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CASE WHEN src_pos % 24 <= 6 THEN 'Night' WHEN src_pos % 24 <= 12 THEN 'Morning'
              WHEN src_pos % 24 <= 18 THEN 'Afternoon' ELSE 'Evening' END AS departure_hour_bucket
  FROM kept_lines
)"""
)

LATEST_RATE_VERSIONS_SQL = "WITH " + CURRENT_VERSIONS_CTE + "\nSELECT * FROM current_lines"

PREPROCESS_RATE_ROWS_SQL = "WITH " + PROCESSED_CTE + "\nSELECT * FROM processed"

DROP_INCOMPLETE_SQL = (
    "WITH " + CLASSIFIED_CTE + """
SELECT feed_id, seq, obs_ts, usd_rub, eur_rub, gbp_rub, comment, sent_at
FROM classified WHERE complete"""
)

PARSE_DECIMAL_COMMA_SQL = (
    "WITH " + CLASSIFIED_CTE + """
SELECT feed_id, seq, v_usd AS USD_RUB, v_eur AS EUR_RUB, v_gbp AS GBP_RUB,
       CAST(CAST(b_usd AS INTEGER) + CAST(b_eur AS INTEGER) + CAST(b_gbp AS INTEGER) AS INTEGER)
         AS bad_cells
FROM classified"""
)

DROP_UNPARSED_SQL = (
    "WITH " + CLASSIFIED_CTE + """
SELECT feed_id, seq, v_usd AS USD_RUB, v_eur AS EUR_RUB, v_gbp AS GBP_RUB, comment, obs_ts
FROM numbered WHERE kept"""
)

QUARANTINE_RATE_ROWS_SQL = (
    "WITH " + CLASSIFIED_CTE + """
SELECT feed_id, seq,
       CASE WHEN NOT complete THEN 'incomplete' ELSE 'unparsable' END AS reason,
       CASE WHEN NOT complete THEN
         list_filter(['obs_ts', 'usd_rub', 'eur_rub', 'gbp_rub', 'comment'],
                     lambda x, i: [m_obs, m_usd, m_eur, m_gbp, m_com][i])
       ELSE
         list_filter(['usd_rub', 'eur_rub', 'gbp_rub'], lambda x, i: [b_usd, b_eur, b_gbp][i])
       END AS columns
FROM numbered WHERE NOT kept"""
)

SYNTHETIC_DATES_SQL = "WITH " + PROCESSED_CTE + "\nSELECT feed_id, seq, pos, date FROM processed"

DAY_OF_WEEK_SQL = (
    "WITH " + CURRENT_VERSIONS_CTE + """
SELECT feed_id, seq, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
       CAST(isodow(CAST(timezone('UTC', obs_ts) AS DATE)) - 1 AS INTEGER) AS day_of_week
FROM current_lines WHERE obs_ts IS NOT NULL"""
)

IS_WEEKEND_SQL = (
    "WITH " + CURRENT_VERSIONS_CTE + """
SELECT feed_id, seq,
       CAST(CASE WHEN isodow(CAST(timezone('UTC', obs_ts) AS DATE)) >= 6 THEN 1 ELSE 0 END AS INTEGER)
         AS is_weekend
FROM current_lines WHERE obs_ts IS NOT NULL"""
)

CYCLE_BUCKET_SQL = (
    "WITH " + CURRENT_VERSIONS_CTE + """
SELECT feed_id, seq, src_pos,
       CASE WHEN src_pos % 24 <= 6 THEN 'Night' WHEN src_pos % 24 <= 12 THEN 'Morning'
            WHEN src_pos % 24 <= 18 THEN 'Afternoon' ELSE 'Evening' END AS departure_hour_bucket
FROM (SELECT feed_id, seq, row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1 AS src_pos
      FROM current_lines)"""
)

ROW_ORDINAL_SQL = (
    "WITH " + CURRENT_VERSIONS_CTE + """
SELECT feed_id, seq, row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1 AS ordinal
FROM current_lines"""
)

CHRONOLOGICAL_ORDER_SQL = (
    "WITH " + PROCESSED_CTE + """
SELECT feed_id, seq, ord, ord <> pos AS out_of_order
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY obs_ts, seq) - 1 AS ord
      FROM processed)"""
)

DISTINCT_VALUES_SQL = (
    "WITH " + PROCESSED_CTE + """
SELECT day_of_week, CAST(row_number() OVER (ORDER BY day_of_week) - 1 AS INTEGER) AS rank
FROM (SELECT DISTINCT day_of_week FROM processed WHERE day_of_week IS NOT NULL)"""
)

VALUE_COUNTS_SQL = (
    "WITH " + PROCESSED_CTE + """,
levels AS (
  SELECT * FROM (VALUES ('Night', 0), ('Morning', 1), ('Afternoon', 2), ('Evening', 3))
    AS t(departure_hour_bucket, level)
)
SELECT departure_hour_bucket, n,
       CAST(row_number() OVER (ORDER BY n DESC, level) AS INTEGER) AS rank
FROM (
  SELECT l.departure_hour_bucket, l.level, CAST(count(p.seq) AS BIGINT) AS n
  FROM levels l LEFT JOIN processed p USING (departure_hour_bucket)
  GROUP BY l.departure_hour_bucket, l.level
)"""
)

DESCRIBE_SQL = (
    "WITH " + PROCESSED_CTE + """,
long_rates AS (
  SELECT feed_id, 'USD_RUB' AS "column", USD_RUB AS v FROM processed
  UNION ALL SELECT feed_id, 'EUR_RUB', EUR_RUB FROM processed
  UNION ALL SELECT feed_id, 'GBP_RUB', GBP_RUB FROM processed
)
SELECT feed_id, "column", CAST(count(*) AS BIGINT) AS count, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long_rates GROUP BY feed_id, "column\""""
)

DROP_COUNTS_BY_FEED_SQL = (
    "WITH " + CLASSIFIED_CTE + """
SELECT feed_id, CAST(count(*) AS BIGINT) AS n_current,
       CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS n_incomplete,
       CAST(count(*) FILTER (WHERE complete AND NOT kept) AS BIGINT) AS n_unparsable,
       CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS n_kept
FROM numbered GROUP BY feed_id"""
)
