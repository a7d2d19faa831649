"""Reference SQL (DuckDB dialect) stating what the access-log jobs return.

Each constant is a complete query over the tables registered as views under their own names
(``access_log``, ``domain_owners``). The tests run them in DuckDB and compare with the Spark jobs
of :mod:`logweave.plans.logs`. ``PARSED_LOG`` is the shared prefix: every message once, cut at
tabs, with strict time and traffic parsing and the error reason.
"""

PARSED_LOG = r"""
WITH msgs AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value
  FROM access_log
),
cut AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, string_split(value, chr(9)) AS f FROM msgs
),
typed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         f[3] AS level,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) END AS event_ts,
         f[6] AS domain,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS traffic,
         f[1] AS source,
         f[2] AS country,
         f[5] AS client,
         len(f) AS n_fields
  FROM cut
),
parsed AS (
  SELECT *,
         CASE WHEN n_fields < 7 THEN 'short'
              WHEN traffic IS NULL THEN 'bad_traffic'
              WHEN event_ts IS NULL OR epoch_us(event_ts) = 0 THEN 'bad_time' END AS error
  FROM typed
),
clean AS (
  SELECT * FROM parsed WHERE error IS NULL AND level = 'E'
)
"""

PARSED_ACCESS_LOG = PARSED_LOG + """
SELECT kafka_partition, kafka_offset, level, event_ts, domain, traffic, error FROM parsed
"""

LOG_HISTORY = PARSED_LOG + """
SELECT kafka_partition, kafka_offset, date_trunc('hour', event_ts) AS hour, event_ts, source, country, level, client,
       domain, traffic
FROM parsed WHERE error IS NULL
"""

CLEAN_ACCESS_LOG = PARSED_LOG + """
SELECT kafka_partition, kafka_offset, event_ts, domain, traffic FROM clean
"""

ERROR_COUNTS_PER_HOUR = PARSED_LOG + """
SELECT error, date_trunc('hour', kafka_ts) AS kafka_hour, count(*) AS messages
FROM parsed WHERE error IS NOT NULL GROUP BY 1, 2
"""

TRAFFIC_PER_MINUTE = PARSED_LOG + """
SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS window_minute, domain,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM clean GROUP BY 1, 2
"""

TRAFFIC_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', event_ts) AS hour, domain, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(*) AS messages
FROM clean GROUP BY 1, 2
"""

COUNTRY_TRAFFIC_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', event_ts) AS hour, country, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(*) AS messages
FROM clean GROUP BY 1, 2
"""

SLIDING_TRAFFIC = PARSED_LOG + """
, starts AS (
  SELECT date_trunc('minute', event_ts) - to_minutes(k) AS window_start, domain, traffic
  FROM clean, range(0, 5) AS r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, domain,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM starts GROUP BY 1, 2, 3
"""

LEVEL_COUNTS_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', event_ts) AS hour, domain, level, count(*) AS messages,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM parsed WHERE error IS NULL GROUP BY 1, 2, 3
"""

ERROR_SHARE_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', event_ts) AS hour, domain, count(*) AS messages,
       count(*) FILTER (WHERE level = 'E') AS error_messages,
       round(count(*) FILTER (WHERE level = 'E') / count(*), 6) AS error_share
FROM parsed WHERE error IS NULL GROUP BY 1, 2
"""

TOP_MINUTES_PER_DOMAIN = PARSED_LOG + """
, per_minute AS (
  SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS window_minute, domain,
         CAST(sum(traffic) AS BIGINT) AS traffic
  FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY traffic DESC, window_minute) AS INTEGER) AS rank
  FROM per_minute
)
SELECT domain, rank, window_minute, traffic FROM ranked WHERE rank <= 3
"""

TOP_DOMAINS_PER_HOUR = PARSED_LOG + """
, hourly AS (
  SELECT date_trunc('hour', event_ts) AS hour, domain, CAST(sum(traffic) AS BIGINT) AS traffic
  FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY traffic DESC, domain COLLATE "C") AS INTEGER) AS rank
  FROM hourly
)
SELECT hour, rank, domain, traffic FROM ranked WHERE rank <= 10
"""

TOP_CLIENTS_PER_DOMAIN_HOUR = PARSED_LOG + """
, per_client AS (
  SELECT date_trunc('hour', event_ts) AS hour, domain, client, CAST(sum(traffic) AS BIGINT) AS traffic
  FROM clean GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour, domain ORDER BY traffic DESC, client COLLATE "C") AS INTEGER) AS rank
  FROM per_client
)
SELECT hour, domain, rank, client, traffic FROM ranked WHERE rank <= 5
"""

HEAVY_DOMAINS_PER_HOUR = PARSED_LOG + """
, counts AS (
  SELECT date_trunc('hour', event_ts) AS hour, domain, count(*) AS messages FROM clean GROUP BY 1, 2
)
SELECT hour, domain, messages FROM counts
QUALIFY messages >= 0.01 * sum(messages) OVER (PARTITION BY hour)
"""

TRAFFIC_PER_MINUTE_WITH_OWNER = PARSED_LOG + """
, per_minute AS (
  SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS window_minute, domain,
         CAST(sum(traffic) AS BIGINT) AS traffic
  FROM clean GROUP BY 1, 2
)
SELECT m.window_minute, m.domain, m.traffic, o.owner, o.plan, o.region
FROM per_minute m LEFT JOIN domain_owners o ON m.domain = o.domain
"""

OWNER_TRAFFIC_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', c.event_ts) AS hour, o.owner, CAST(sum(c.traffic) AS BIGINT) AS traffic,
       count(DISTINCT c.domain) AS domains
FROM clean c LEFT JOIN domain_owners o ON c.domain = o.domain
GROUP BY 1, 2
"""

LATE_LOG_ROWS = PARSED_LOG + """
, seen AS (
  SELECT kafka_partition, kafka_offset, event_ts, domain, traffic, kafka_ts,
         max(event_ts) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM clean
)
SELECT * FROM seen WHERE date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= watermark
"""

TOPIC_MESSAGES = """
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM access_log
"""

UNIQUE_TOPIC_MESSAGES = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value
FROM access_log
"""

LATE_ROWS_PER_HOUR = LATE_LOG_ROWS.replace(
    "SELECT * FROM seen WHERE",
    """SELECT date_trunc('hour', event_ts) AS hour, domain, count(*) AS late_messages,
       CAST(sum(traffic) AS BIGINT) AS late_traffic,
       CAST(max(epoch_us(watermark) - epoch_us(date_trunc('minute', event_ts) + INTERVAL 1 MINUTE)) / 1000000 AS DOUBLE)
         AS max_seconds_behind
FROM seen WHERE""",
) + "GROUP BY 1, 2\n"

DISTINCT_CLIENTS_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', event_ts) AS hour, domain, count(DISTINCT client) AS clients
FROM parsed WHERE error IS NULL GROUP BY 1, 2
"""

PLAN_TRAFFIC_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', c.event_ts) AS hour, o.plan, CAST(sum(c.traffic) AS BIGINT) AS traffic,
       count(DISTINCT c.domain) AS domains, count(*) AS messages
FROM clean c LEFT JOIN domain_owners o ON c.domain = o.domain
GROUP BY 1, 2
"""
