"""Reference SQL (DuckDB dialect) stating what the topic-position reads return."""

_MSGS = """
WITH msgs AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value
  FROM access_log
)
"""

MESSAGES_FROM_A_THIRD = _MSGS + """
, starts AS (SELECT kafka_partition, count(*) // 3 AS s FROM msgs GROUP BY 1)
SELECT m.* FROM msgs m JOIN starts USING (kafka_partition) WHERE m.kafka_offset >= starts.s
"""

MESSAGES_FROM_03_00 = _MSGS + """
, starts AS (
  SELECT kafka_partition, min(kafka_offset) AS s FROM msgs
  WHERE kafka_ts >= TIMESTAMPTZ '2026-03-02 03:00:00+00' GROUP BY 1
)
SELECT m.* FROM msgs m JOIN starts USING (kafka_partition) WHERE m.kafka_offset >= starts.s
"""

UNIQUE_MESSAGES = _MSGS + """
SELECT * FROM msgs
"""

MIRRORED_RECORDS = _MSGS + """
SELECT CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR) AS key, value FROM msgs
"""
