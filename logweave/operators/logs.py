"""Access-log parsing and cleaning.

A log message is a tab-separated line: 0 source, 1 country, 2 level, 3 event time, 4 client
address, 5 domain, 6 traffic, normally followed by a trailing tab. Messages come from a topic and
are identified by ``(kafka_partition, kafka_offset)``; a capture of the topic may hold the same
message more than once, so jobs count each message once.

Parsing never fails the job: a damaged line gets a reason in ``error`` (``short``,
``bad_traffic`` or ``bad_time``) and can be routed to a quarantine instead of being counted.
All functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.parse import strict_log_time, strict_long

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ERROR_LEVEL = "E"
LOG_FIELDS = 7

# Zero-based positions of the named fields in a log line.
FIELD_POSITIONS = {
    "source": 0,
    "country": 1,
    "level": 2,
    "event_time": 3,
    "client": 4,
    "domain": 5,
    "traffic": 6,
}

ERROR_SHORT = "short"
ERROR_BAD_TRAFFIC = "bad_traffic"
ERROR_BAD_TIME = "bad_time"


def log_fields(value: str | Column = "value") -> Column:
    """The line cut at every tab, with no trimming; missing fields read as null via ``get``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, "\t", -1)


def parse_access_log(
    df: DataFrame,
    keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
    extra_fields: tuple[str, ...] = (),
    value_col: str = "value",
) -> DataFrame:
    """Parse raw messages into ``level, event_ts, domain, traffic, error``.

    ``keep`` names input columns carried through (the message key by default); ``extra_fields``
    adds other line fields by name (``country``, ``client``, ``source``) as written.
    ``event_ts`` is null unless field 3 is a strict ``yyyy-MM-dd HH:mm:ss`` UTC time;
    ``traffic`` is null unless field 6 is signed ASCII digits that fit in 64 bits.
    """
    f = F.col("_f")
    ts = F.col("event_ts")
    error = (
        F.when(F.size(f) < LOG_FIELDS, F.lit(ERROR_SHORT))
        .when(F.col("traffic").isNull(), F.lit(ERROR_BAD_TRAFFIC))
        .when(ts.isNull() | (F.unix_micros(ts) == 0), F.lit(ERROR_BAD_TIME))
    )
    extras = [F.get(f, FIELD_POSITIONS[name]).alias(name) for name in extra_fields]
    return (
        df.select(*keep, log_fields(value_col).alias("_f"))
        .select(
            *keep,
            F.get(f, FIELD_POSITIONS["level"]).alias("level"),
            strict_log_time(F.get(f, FIELD_POSITIONS["event_time"])).alias("event_ts"),
            F.get(f, FIELD_POSITIONS["domain"]).alias("domain"),
            strict_long(F.get(f, FIELD_POSITIONS["traffic"])).alias("traffic"),
            *extras,
            "_f",
        )
        .withColumn("error", error)
        .drop("_f")
    )


def is_clean(level: str = ERROR_LEVEL) -> Column:
    """Well-formed messages of exactly the given level."""
    return F.col("error").isNull() & (F.col("level") == F.lit(level))


def clean_rows(parsed: DataFrame, level: str = ERROR_LEVEL) -> DataFrame:
    """Well-formed rows of one level, without the ``level`` and ``error`` columns."""
    return parsed.where(is_clean(level)).drop("level", "error")


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per ``(kafka_partition, kafka_offset)``.

    Repeats of a message in a capture are exact copies, and every column here is derived from the
    message, so removing identical rows keeps exactly one row per message. ``distinct`` groups on
    all columns with no aggregate buffer, which Spark runs as a hash aggregate combining inside
    each task before the shuffle (``dropDuplicates`` on a key subset would keep ``first`` of each
    text column and fall back to a sort-based aggregate). The rows carry the high-cardinality
    message key, so the shuffle has no hot partition even when one domain dominates; it runs after
    parsing, so only the small parsed columns move.
    """
    return df.distinct()


def clean_access_log(
    topic: DataFrame,
    keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
    extra_fields: tuple[str, ...] = (),
    dedupe: bool = True,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Raw messages to clean error-level rows ``(…keep, event_ts, domain, traffic, …extra)``.

    A job that has parsed the messages already, for its malformed ones, hands in the ``parsed`` rows.
    """
    rows = clean_rows(parse_access_log(topic, keep=keep, extra_fields=extra_fields) if parsed is None else parsed)
    return one_per_message(rows) if dedupe else rows


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed log that carry an error reason."""
    return parsed.where(F.col("error").isNotNull())


def fail_on_error(parsed: DataFrame) -> DataFrame:
    """The parsed rows unchanged, but the job fails at the first row with an error reason.

    For pipelines that must stop on damaged input rather than quarantine it. The check sits in a
    filter, which column pruning cannot remove.
    """
    bad = F.col("error").isNotNull()
    return parsed.where(F.when(bad, F.raise_error(F.concat(F.lit("malformed log line: "), F.col("error")))).otherwise(F.lit(True)))
