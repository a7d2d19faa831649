"""Reference SQL (DuckDB dialect) stating what the number-message jobs return."""

GOOD_TOKENS = """
WITH msgs AS (SELECT DISTINCT ON (msg_id) msg_id, arrival_ts, value FROM number_lines),
pieces AS (
  SELECT msg_id, arrival_ts, p AS token, CAST(i - 1 AS INTEGER) AS pos
  FROM (SELECT msg_id, arrival_ts, string_split(value, ',') AS ps FROM msgs WHERE value IS NOT NULL),
       LATERAL (SELECT unnest(ps) AS p, generate_subscripts(ps, 1) AS i)
),
good AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS number
  FROM pieces
)
"""

ROUTED_TOKENS = GOOD_TOKENS + """
SELECT msg_id, pos, CASE WHEN number < 10 THEN 'small' ELSE 'big' END AS tag,
       CAST(CASE WHEN number < 10 THEN 0 ELSE 999 END AS INTEGER) AS payload
FROM good WHERE number IS NOT NULL
"""
