"""Kafka delivery of keyed string records.

Spark's Kafka sink is at-least-once: after a failure a micro-batch may be written again. Records
therefore carry a key derived from their source position, so consumers drop repeats by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHECKPOINT_INTERVAL = "5 seconds"


def kafka_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """The ``key`` and ``value`` columns as the strings Kafka expects."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_kafka_stream(
    records: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = CHECKPOINT_INTERVAL,
) -> StreamingQuery:
    """Stream keyed records to a topic, committing progress every ``interval``."""
    writer = (
        kafka_records(records)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write a bounded table of keyed records to a topic once."""
    kafka_records(records).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
