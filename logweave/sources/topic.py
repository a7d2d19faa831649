"""Message-topic sources: a live Kafka topic or a captured copy of one.

Every reader returns the same four columns, so the parsing and aggregation jobs do not care where
messages come from:

``kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string``

A *capture* is a table (Parquet files) of messages taken from a topic. It may hold the same
message more than once; ``(kafka_partition, kafka_offset)`` identifies a message.

Start positions (earliest, per-partition offsets, a broker timestamp) are expressed for Kafka as
reader options and for a capture as a join with a small per-partition table of start offsets, so
neither form collects data to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def _normalize_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str | Mapping[int, int] = "earliest",
    starting_timestamp: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Reader options for one topic. ``starting_offsets`` is ``earliest``, ``latest`` or a
    mapping of partition to offset; ``starting_timestamp`` (epoch ms) starts each partition at the
    first message at or after it. A restarted stream ignores both and resumes from its checkpoint."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, **extra}
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(starting_timestamp)
    elif isinstance(starting_offsets, Mapping):
        opts["startingOffsets"] = starting_offsets_json(topic, starting_offsets)
    else:
        opts["startingOffsets"] = starting_offsets
    return opts


def starting_offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON for per-partition start offsets (-2 means earliest)."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A Kafka topic as a stream of the four topic columns (needs the Kafka connector)."""
    return _normalize_kafka(spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kwargs)).load())


def read_kafka(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A Kafka topic read once as a bounded table of the four topic columns."""
    return _normalize_kafka(spark.read.format("kafka").options(**kafka_options(servers, topic, **kwargs)).load())


def unique_messages(topic: DataFrame) -> DataFrame:
    """One row per message of a capture: repeats are exact copies, so identical rows are dropped
    (a hash aggregate that combines inside each task before its shuffle)."""
    return topic.distinct()


def from_offsets(topic: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset.

    ``starts`` holds ``(kafka_partition, start_offset)``; partitions without a row start at their
    earliest offset. It has one row per partition of the topic, however many messages there are, so
    it is broadcast and the messages stay where they are read.
    """
    joined = topic.join(F.broadcast(starts.select("kafka_partition", "start_offset")), "kafka_partition", "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("kafka_offset") >= F.col("start_offset"))).select(
        *topic.columns
    )


def offsets_table(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    """A caller's per-partition start offsets as a small table."""
    return spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()], "kafka_partition int, start_offset bigint")


def fraction_starts(topic: DataFrame, fraction: float = 1 / 3) -> DataFrame:
    """Per partition, ``floor(count * fraction)``, count being the partition's distinct offsets."""
    counts = topic.groupBy("kafka_partition").agg(F.count_distinct("kafka_offset").alias("_n"))
    return counts.select("kafka_partition", F.floor(F.col("_n") * F.lit(fraction)).cast("bigint").alias("start_offset"))


def timestamp_starts(topic: DataFrame, start_ts) -> DataFrame:
    """Per partition, the smallest offset whose broker time is at or after ``start_ts``."""
    later = topic.where(F.col("kafka_ts") >= F.lit(start_ts).cast("timestamp"))
    return later.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("start_offset"))


def from_timestamp(topic: DataFrame, start_ts) -> DataFrame:
    """Messages from each partition's first message at or after ``start_ts``; partitions with
    no such message contribute nothing."""
    starts = timestamp_starts(topic, start_ts)
    return topic.join(F.broadcast(starts), "kafka_partition").where(F.col("kafka_offset") >= F.col("start_offset")).select(*topic.columns)
