"""Tables kept up to date as messages arrive late: typed log history and per-minute traffic.

The topic is processed in increments of arrival time, as a schedule would run them. Messages are
stored by event hour (see :class:`~logweave.sinks.history.HistoryTable`), each once, even if its
repeat arrives in a later increment. Traffic is then computed anew for just the hours an increment
touched and replaces their totals, so late messages correct earlier ones, and running an increment
again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import path_exists, use_utc, work_path
from logweave.functions.parse import hour_of
from logweave.operators.logs import MESSAGE_KEY, clean_access_log, parse_access_log
from logweave.operators.traffic import traffic_per_minute
from logweave.sinks.history import HOUR, HistoryTable, hour_key, replace_partitions
from logweave.sources.tables import ACCESS_LOG, read_table
from logweave.sources.topic import TOPIC_COLUMNS

INCREMENT_HOURS = 6
_KEY = "kafka_partition int, kafka_offset bigint"
CLEAN_SCHEMA = f"{_KEY}, event_ts timestamp, domain string, traffic bigint"
HISTORY_SCHEMA = (
    f"{_KEY}, event_ts timestamp, source string, country string, level string, client string, domain string, traffic bigint"
)
RESULT_SCHEMA = "window_minute string, domain string, traffic bigint"


def arrival_increments(topic: DataFrame, hours: int = INCREMENT_HOURS) -> Iterator[tuple[int, DataFrame]]:
    """The messages of each stretch of ``hours`` of arrival time, oldest first, with its number.

    A stretch is a range of ``kafka_ts``, so the scan of a stored topic skips the files and row groups
    of all others.
    """
    length, seconds = 3600 * hours, F.unix_seconds("kafka_ts")
    first, last = topic.agg(F.min(seconds), F.max(seconds)).first()
    for number in range(first // length, last // length + 1) if first is not None else ():
        start, end = (datetime.fromtimestamp(n * length, timezone.utc) for n in (number, number + 1))
        yield number, topic.where((F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(end)))


class TrafficUpsert:
    """Per-minute traffic under ``root``, merged from increments of topic messages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.messages = HistoryTable(spark, os.path.join(root, "messages"), CLEAN_SCHEMA, MESSAGE_KEY)
        self.result = os.path.join(root, "result")

    def merge(self, topic: DataFrame, increment: int) -> None:
        """Merge one increment of topic rows; safe to call again with the same number."""
        use_utc(self.spark)
        hours = self.messages.add(clean_access_log(topic, dedupe=False), "event_ts", increment)
        if hours:
            totals = traffic_per_minute(self.messages.read(hours))
            key = hour_key(F.to_timestamp("window_minute", "yyyy-MM-dd HH:mm"))
            replace_partitions(totals.withColumn(HOUR, key), self.result, HOUR)

    def read(self) -> DataFrame:
        """One row per (window_minute, domain) with its current total."""
        if not path_exists(self.spark, self.result):
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.schema(f"{RESULT_SCHEMA}, {HOUR} string").parquet(self.result).drop(HOUR)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS)


def domain_traffic_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, increment_hours: int = INCREMENT_HOURS
) -> DataFrame:
    """Merge the topic capture, one stretch of arrival time after another, into the traffic table."""
    upsert = TrafficUpsert(spark, root or work_path(spark, "traffic_upsert"))
    for increment, messages in arrival_increments(_topic(spark, data_dir), increment_hours):
        upsert.merge(messages, increment)
    return upsert.read()


class LogHistory:
    """Well-formed messages of every level by event hour, and malformed ones by arrival hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.messages = HistoryTable(spark, os.path.join(root, "messages"), HISTORY_SCHEMA, MESSAGE_KEY)
        self.quarantine = HistoryTable(
            spark, os.path.join(root, "quarantine"), f"{_KEY}, kafka_ts timestamp, value string, error string", MESSAGE_KEY
        )

    def load(self, topic: DataFrame, increment: int) -> None:
        """Store one increment of topic rows; safe to call again with the same number."""
        fields = ("source", "country", "client")
        line = F.when(F.col("error").isNotNull(), F.col("value")).alias("value")
        parsed = parse_access_log(topic, keep=tuple(TOPIC_COLUMNS), extra_fields=fields)
        parsed = parsed.select(*[line if c == "value" else c for c in parsed.columns]).persist()
        try:
            self.messages.add(parsed.where("error IS NULL"), "event_ts", increment)
            self.quarantine.add(parsed.where("error IS NOT NULL"), "kafka_ts", increment)
        finally:
            parsed.unpersist()


def log_history_table(
    spark: SparkSession, data_dir: str, root: str | None = None, increment_hours: int = INCREMENT_HOURS
) -> DataFrame:
    """Load the topic capture into a typed history table, one stretch of arrival time after another."""
    history = LogHistory(spark, root or work_path(spark, "log_history"))
    for increment, messages in arrival_increments(_topic(spark, data_dir), increment_hours):
        history.load(messages, increment)
    fields = ("event_ts", "source", "country", "level", "client", "domain", "traffic")
    return history.messages.read().select(*MESSAGE_KEY, hour_of("event_ts").alias("hour"), *fields)
