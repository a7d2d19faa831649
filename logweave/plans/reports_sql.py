"""Reference SQL (DuckDB dialect) stating what the reports return."""

from logweave.plans.logs_sql import PARSED_LOG

CLIENT_VISITS = PARSED_LOG + """
, ok AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY client ORDER BY event_ts, kafka_partition, kafka_offset) AS before
  FROM parsed WHERE error IS NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR event_ts - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY client ORDER BY event_ts, kafka_partition, kafka_offset) AS visit
  FROM ok
)
SELECT client, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS messages,
       count(DISTINCT domain) AS domains, CAST(sum(traffic) AS BIGINT) AS traffic
FROM numbered GROUP BY client, visit
"""

RESENT_MESSAGES = PARSED_LOG + """
, placed AS (
  SELECT c.*, row_number() OVER w AS nth, first_value(c.kafka_partition) OVER w AS first_partition,
         first_value(c.kafka_offset) OVER w AS first_offset
  FROM clean c JOIN msgs m USING (kafka_partition, kafka_offset)
  WINDOW w AS (PARTITION BY m.value ORDER BY c.kafka_ts, c.kafka_partition, c.kafka_offset)
)
SELECT kafka_partition, kafka_offset, first_partition, first_offset, event_ts, domain, traffic
FROM placed WHERE nth > 1
"""

OWNER_ERROR_SHARE_PER_HOUR = PARSED_LOG + """
SELECT date_trunc('hour', p.event_ts) AS hour, o.owner, count(*) AS messages,
       count(*) FILTER (WHERE level = 'E') AS error_messages,
       count(*) FILTER (WHERE level = 'E') / count(*) AS error_share
FROM parsed p LEFT JOIN domain_owners o ON p.domain = o.domain
WHERE error IS NULL GROUP BY 1, 2
"""

TRAFFIC_WITH_SUBTOTALS = PARSED_LOG + """
SELECT CAST(3 - bit_count(grouping_id(o.region, o.owner, c.domain)) AS INTEGER) AS depth, o.region, o.owner, c.domain,
       CAST(sum(c.traffic) AS BIGINT) AS traffic, count(*) AS messages, count(DISTINCT c.client) AS clients
FROM clean c LEFT JOIN domain_owners o ON c.domain = o.domain
GROUP BY ROLLUP (o.region, o.owner, c.domain)
HAVING count(*) > 0
"""

OWNER_P95_TRAFFIC = PARSED_LOG + """
, owned AS (
  SELECT coalesce('=' || o.owner, '') AS who, epoch_us(c.event_ts) // 300000000 AS slot, c.traffic
  FROM clean c LEFT JOIN domain_owners o ON c.domain = o.domain
), slots AS (
  SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM owned
), sums AS (
  SELECT w.who, s.slot, coalesce(sum(o.traffic), 0) AS traffic
  FROM (SELECT DISTINCT who FROM owned) w CROSS JOIN slots s LEFT JOIN owned o ON o.who = w.who AND o.slot = s.slot
  GROUP BY 1, 2
)
SELECT CASE WHEN who <> '' THEN who[2:] END AS owner, count(*) AS intervals,
       CAST(sum(traffic) AS BIGINT) AS total_traffic,
       CAST(list_sort(list(traffic))[(95 * count(*) + 99) // 100] AS BIGINT) AS p95_traffic
FROM sums GROUP BY who
"""

TRAFFIC_SPIKES = PARSED_LOG + """
, minutes AS (
  SELECT date_trunc('minute', event_ts) AS m, domain, CAST(sum(traffic) AS BIGINT) AS traffic FROM clean GROUP BY 1, 2
),
watched AS (
  SELECT a.m, a.domain, a.traffic, max(b.traffic) AS peak_before
  FROM minutes a JOIN minutes b ON a.domain = b.domain AND b.m BETWEEN a.m - INTERVAL 60 MINUTE AND a.m - INTERVAL 1 MINUTE
  GROUP BY 1, 2, 3
)
SELECT strftime(m, '%Y-%m-%d %H:%M') AS window_minute, domain, traffic, peak_before
FROM watched WHERE traffic > 0 AND traffic > 10 * CAST(peak_before AS HUGEINT)
"""
