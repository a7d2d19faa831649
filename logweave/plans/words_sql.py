"""Reference SQL (DuckDB dialect) stating what the word-count jobs return.

``UNIQUE_LINES`` keeps one row per ``line_id``. Splitting uses DuckDB's ``string_split`` (every
piece kept); the trailing-empty rule is written out with ``regexp_replace``.
"""

UNIQUE_LINES = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, source_file, arrival_ts, line FROM text_lines
)
"""

# Lower-cased, cut at single spaces, empty tokens dropped.
_DROPPED = UNIQUE_LINES + """
, words AS (
  SELECT line_id, source_file, unnest(list_filter(string_split(lower(line), ' '), lambda t: t <> '')) AS word
  FROM lines
)
"""


def _kept(expr: str) -> str:
    """Tokens of ``expr`` cut at single spaces, trailing empty ones removed."""
    stripped = f"regexp_replace({expr}, ' +$', '')"
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, ' ') END"
    )


WORD_COUNT = _DROPPED + """
SELECT word, count(*) AS count FROM words GROUP BY word
"""

WORD_COUNT_KEEP_EMPTY = UNIQUE_LINES + f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_kept("lower(line)")}) AS word FROM lines)
GROUP BY word
"""

WORD_COUNT_CASE_SENSITIVE = UNIQUE_LINES + f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_kept("line")}) AS word FROM lines)
GROUP BY word
"""

TOP_WORDS = _DROPPED + """
, counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word COLLATE "C") AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word COLLATE "C" LIMIT 20
"""

TOP_WORDS_PER_FILE = _DROPPED + """
, counts AS (SELECT source_file, word, count(*) AS count FROM words GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_file ORDER BY count DESC, word COLLATE "C") AS INTEGER) AS rank
  FROM counts
)
SELECT source_file, rank, word, count FROM ranked WHERE rank <= 3
"""

TOKENIZED_LINES = UNIQUE_LINES + """
, toks AS (
  SELECT line_id, list_filter(string_split(lower(line), ' '), lambda t: t <> '') AS ts FROM lines
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, ts[i] AS token
FROM toks, range(1, len(ts) + 1) AS r(i)
"""

LINES_SPLIT_ON_COMMA = UNIQUE_LINES + """
SELECT line_id,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
FROM lines
"""

DISTINCT_WORDS_PER_HOUR = """
SELECT date_trunc('hour', arrival_ts) AS hour, count(DISTINCT word) AS words
FROM (SELECT arrival_ts, unnest(list_filter(string_split(lower(line), ' '), lambda t: t <> '')) AS word
      FROM text_lines)
GROUP BY 1
"""

WORD_INDEX = """
WITH words AS (
  SELECT source_file, line_no, unnest(list_filter(string_split(lower(line), ' '), lambda t: t <> '')) AS word
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
)
SELECT word, source_file, count(*) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM words GROUP BY 1, 2
"""

FILE_KEYWORDS = """
WITH words AS (
  SELECT source_file, unnest(list_filter(string_split(lower(line), ' '), lambda t: t <> '')) AS word
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
),
counts AS (SELECT word, source_file, count(*) AS count FROM words GROUP BY 1, 2),
scored AS (
  SELECT source_file, word, count, count(*) OVER (PARTITION BY word) AS files,
         round(count * ln((SELECT count(DISTINCT source_file) FROM words) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, files, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
