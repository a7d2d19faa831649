"""Reference SQL (DuckDB dialect) stating what the member jobs return."""

DISTINCT_SIDES = """
WITH a AS (SELECT DISTINCT member_id, alias, added_ts FROM member_aliases),
     p AS (SELECT DISTINCT member_id, place, seen_ts FROM member_places)
"""

ALIAS_PLACE_PAIRS = DISTINCT_SIDES + """
SELECT a.member_id, a.alias, p.place FROM a JOIN p ON a.member_id = p.member_id
"""

SMALLEST_ALIAS_LARGEST_PLACE = """
WITH a AS (SELECT member_id, min(alias COLLATE "C") AS alias FROM member_aliases GROUP BY 1),
     p AS (SELECT member_id, max(place COLLATE "C") AS place FROM member_places GROUP BY 1)
SELECT a.member_id, a.alias,
       CASE WHEN p.member_id IS NULL THEN '_' ELSE p.place END AS place,
       p.member_id IS NOT NULL AS has_place
FROM a LEFT JOIN p ON a.member_id = p.member_id
"""

ALIAS_EXTREMES = """
WITH a AS (SELECT member_id, min(alias COLLATE "C") AS lo, max(alias COLLATE "C") AS hi
           FROM member_aliases GROUP BY 1)
SELECT member_id, 'min' AS which, lo AS alias FROM a
UNION ALL
SELECT member_id, 'max' AS which, hi AS alias FROM a
"""

ROW_COUNTS_PER_MEMBER = DISTINCT_SIDES + """
, ac AS (SELECT member_id, count(*) AS n FROM a GROUP BY 1),
  pc AS (SELECT member_id, count(*) AS n FROM p GROUP BY 1)
SELECT coalesce(ac.member_id, pc.member_id) AS member_id,
       coalesce(ac.n, 0) AS aliases, coalesce(pc.n, 0) AS places
FROM ac FULL OUTER JOIN pc ON ac.member_id = pc.member_id
"""

FIRST_TWO_ALIASES = DISTINCT_SIDES + """
, ranked AS (
  SELECT member_id, alias, added_ts,
         CAST(row_number() OVER (PARTITION BY member_id ORDER BY alias COLLATE "C", added_ts) AS INTEGER) AS rank
  FROM a WHERE alias IS NOT NULL
)
SELECT member_id, rank, alias, added_ts FROM ranked WHERE rank <= 2
"""

FIRST_THREE_PAIRS = DISTINCT_SIDES + """
, pairs AS (
  SELECT a.member_id, a.alias, p.place,
         CAST(row_number() OVER (PARTITION BY a.member_id
              ORDER BY a.alias COLLATE "C" NULLS LAST, p.place COLLATE "C" NULLS LAST, a.added_ts, p.seen_ts) AS INTEGER) AS rank
  FROM a JOIN p ON a.member_id = p.member_id
)
SELECT member_id, rank, alias, place FROM pairs WHERE rank <= 3
"""

ALIAS_FOLD = DISTINCT_SIDES + """
SELECT member_id, count(*) AS alias_rows, count(DISTINCT alias) AS distinct_aliases,
       min(added_ts) AS first_added, max(added_ts) AS last_added
FROM a GROUP BY 1
"""

MEMBERS_PER_PLACE = DISTINCT_SIDES + """
SELECT place, count(DISTINCT member_id) AS members, count(*) AS visits, max(seen_ts) AS last_seen
FROM p WHERE place IS NOT NULL GROUP BY 1
"""
