"""Reference SQL (DuckDB dialect) for the traffic stream when the whole capture is one batch.

With every message in one micro-batch nothing is late, and the emitted minutes are exactly those
ending at or before the final watermark (largest clean event time minus 10 seconds).
"""

from logweave.plans.logs_sql import PARSED_LOG

CLOSED_MINUTES = PARSED_LOG + """
, wm AS (SELECT max(event_ts) - INTERVAL 10 SECOND AS w FROM clean)
SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS window_minute, domain,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM clean, wm
WHERE date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= wm.w
GROUP BY 1, 2
"""

ALL_MINUTES_OF_A_RETIRED_STREAM = PARSED_LOG + """
, wm AS (SELECT max(event_ts) - INTERVAL 10 SECOND AS w FROM clean)
SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS window_minute, domain,
       CAST(sum(traffic) AS BIGINT) AS traffic, date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= max(wm.w) AS closed
FROM clean, wm
GROUP BY date_trunc('minute', event_ts), domain
"""
