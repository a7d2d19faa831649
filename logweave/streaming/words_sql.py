"""Reference SQL (DuckDB dialect) stating the final contents of the windowed word-count streams.

Windows are epoch-aligned and half-open; ``time_bucket`` gives the start of the five-second window
holding an arrival time.
"""

_LINES = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, arrival_ts, line FROM text_lines)
"""


def _comma(expr: str) -> str:
    stripped = f"regexp_replace({expr}, ',+$', '')"
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, ',') END"
    )


def _tumbling(tokens: str) -> str:
    return _LINES + f"""
, words AS (SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start, unnest({tokens}) AS word FROM lines)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM words GROUP BY 1, 3
"""


COMMA_WORDS_PER_5S = _tumbling(_comma("line"))

LOWER_COMMA_WORDS_PER_5S = _tumbling(_comma("lower(line)"))

WORD_RUNS_PER_5S = _tumbling(
    "list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda t: t <> '')"
)

COMMA_WORDS_SLIDING_10S_EVERY_5S = _LINES + f"""
, words AS (SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS b, unnest({_comma("line")}) AS word FROM lines),
starts AS (SELECT b - to_seconds(5 * k) AS window_start, word FROM words, range(0, 2) AS r(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM starts GROUP BY 1, 3
"""
