"""Line splitting and tokenizing as column expressions.

Two split rules are offered:

* :func:`split_all` cuts at every match and keeps every piece, trailing empty ones included.
* :func:`split_trimmed` follows the JVM ``String.split(regex)`` rule the log and word-count jobs
  were written against: trailing empty pieces are removed, leading and inner ones are kept, an
  empty line gives one empty piece and a line made only of separators gives none.

Both stay JVM-side; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
COMMA = ","
NON_WORD = r"[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(c: str | Column, pattern: str) -> Column:
    """Cut at every match of ``pattern``; every piece is kept."""
    return F.split(_col(c), pattern, -1)


def split_trimmed(c: str | Column, pattern: str) -> Column:
    """Cut at every match of ``pattern`` and drop the trailing empty pieces."""
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(
    c: str | Column,
    pattern: str = SPACE,
    lowercase: bool = True,
    drop_empty: bool = True,
) -> Column:
    """Array of tokens of a line.

    ``drop_empty`` removes every empty token; otherwise the :func:`split_trimmed` rule applies.
    With the defaults this is the batch word count's tokenizer: lower-cased, cut at single spaces,
    empty tokens dropped.
    """
    c = _col(c)
    if lowercase:
        c = F.lower(c)
    if drop_empty:
        return F.filter(F.split(c, pattern, -1), lambda t: t != "")
    return split_trimmed(c, pattern)


def word_runs(c: str | Column, lowercase: bool = True) -> Column:
    """Maximal runs of ASCII letters, digits and underscore (``\\W+`` separates, accents too)."""
    c = _col(c)
    if lowercase:
        c = F.lower(c)
    return F.filter(F.split(c, NON_WORD, -1), lambda t: t != "")
