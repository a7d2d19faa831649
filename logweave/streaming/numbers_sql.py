"""Reference SQL (DuckDB dialect) stating the final contents of the number-message streams."""

from logweave.plans.numbers_sql import GOOD_TOKENS

SUMS_PER_5S = GOOD_TOKENS + """
, per_window AS (
  SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
         sum(number) FILTER (WHERE number IS NOT NULL) AS total,
         count(*) FILTER (WHERE number IS NULL AND token <> '') AS bad_tokens
  FROM good GROUP BY 1
), windows AS (
  SELECT DISTINCT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start FROM msgs
)
SELECT w.window_start, w.window_start + INTERVAL 5 SECOND AS window_end,
       CAST(coalesce(p.total, 0) AS BIGINT) AS total, CAST(coalesce(p.bad_tokens, 0) AS BIGINT) AS bad_tokens
FROM windows w LEFT JOIN per_window p ON w.window_start = p.window_start
"""

TWO_SINKS = GOOD_TOKENS + """
SELECT 'raw' AS sink, msg_id, value FROM msgs
UNION ALL
SELECT 'small' AS sink, msg_id, token AS value FROM good WHERE number < 10
"""
