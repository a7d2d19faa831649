"""Strict parsing of numbers and times as column expressions.

These run inside whole-stage code generation: a regular expression decides the accepted form and a
``try_`` conversion decides range and calendar validity, so a bad value becomes null instead of
failing the job. Spark's own casts are more lenient (they trim spaces and accept decimals in some
forms), which is why the shape check comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only (\z: Java's $ would also accept a trailing line break).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Exactly yyyy-MM-dd HH:mm:ss with two-digit fields and a four-digit year.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column) -> Column:
    """Signed ASCII digits that fit in 64 bits as a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def strict_int(c: str | Column) -> Column:
    """Signed ASCII digits that fit in 32 bits as an int, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def strict_log_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar instant, read as UTC, else null.

    The session must use UTC (see :func:`logweave.config.use_utc`).
    """
    c = _col(c)
    return F.when(c.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)))


def minute_label(ts: str | Column) -> Column:
    """An instant's one-minute window as ``yyyy-MM-dd HH:mm`` (UTC session)."""
    return F.date_format(F.date_trunc("minute", _col(ts)), "yyyy-MM-dd HH:mm")


def hour_of(ts: str | Column) -> Column:
    """An instant truncated to its hour."""
    return F.date_trunc("hour", _col(ts))
