"""The access-log traffic job on a table or a stream, and the topic mirror and reader streams.

:func:`run_domain_traffic` is the one entry point of the traffic job. Given topic-shaped rows
(``kafka_partition, kafka_offset, kafka_ts, value``) from a capture table or a live stream it

1. parses every line and writes malformed ones, with their reason, to a quarantine table;
2. keeps well-formed error-level messages, each message once;
3. sums traffic per event-time minute and domain;
4. writes the result table and delivers every result row to the search index as bulk files.

On a stream, the event-time watermark is the largest clean event time seen minus 10 seconds
(filtered rows do not move it); each minute is emitted once, when the watermark passes its end,
and never revised. Every output is written per micro-batch into a folder named by the batch id and
replaced if the batch runs again, so a restart from the checkpoint neither loses nor repeats rows.

Several topics can be read together. Each has its own watermark, and a minute closes when all of them
have passed its end, so a topic that lags behind loses nothing. After a restart, minutes close again
once every topic has delivered a clean message.

One streaming query feeds all outputs: its micro-batches hold the minutes that closed and the
messages that arrived. So each batch also knows which of its messages came too late for their
minute, and logs their number and the running totals of the stream (:func:`stream_totals`).

A stream that is stopped for good still holds open minutes; :func:`retire_domain_traffic` delivers them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.config import path_exists, use_utc, work_path
from logweave.operators.logs import MESSAGE_KEY, clean_rows, is_clean, one_per_message, parse_access_log
from logweave.operators.traffic import total, traffic_per_minute
from logweave.sinks.search_index import DEFAULT_BULK_SIZE, Index, index_documents, send_documents, write_bulk_files
from logweave.sources.tables import ACCESS_LOG, read_table, spread, stream_table
from logweave.sources.topic import TOPIC_COLUMNS, unique_messages
from logweave.streaming.runner import DEFAULT_TRIGGER, StreamRun, few_state_partitions, run_append, run_each_batch

WATERMARK_DELAY = "10 seconds"
INDEX_NAME = "domain-traffic"
RESULT_SCHEMA = "window_minute string, domain string, traffic bigint"
QUARANTINE_COLUMNS = [*MESSAGE_KEY, "kafka_ts", "value", "error"]
TOTALS_SCHEMA = "messages bigint, malformed bigint, late bigint, newest array<timestamp>, newest_before array<timestamp>"

#: The batch number under which the minutes of a retired stream are stored.
RETIRED = -1


@dataclass
class TrafficOutputs:
    """Where the traffic job writes: result table, quarantine, index bulk files, totals, checkpoints."""

    root: str

    @property
    def result(self) -> str:
        return os.path.join(self.root, "result")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def bulk(self) -> str:
        return os.path.join(self.root, "index_bulk")

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "totals")

    @property
    def checkpoints(self) -> str:
        return os.path.join(self.root, "_checkpoints")


def _parsed_with_line(topic: DataFrame) -> DataFrame:
    return parse_access_log(topic, keep=(*MESSAGE_KEY, "kafka_ts", "value"))


def closed_minutes(*clean: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Stream of ``(window_minute, domain, traffic)``, one row per minute once it has closed on all streams.

    A capture can repeat a message; its copies share the event time and so the minute. The first
    windowed aggregate keeps one row per (minute, domain, message) and the chained second one sums
    them, so copies count once while state holds only the messages of still-open minutes.
    """
    rows = reduce(DataFrame.unionByName, [stream.withWatermark("event_ts", delay) for stream in clean])
    per_message = rows.groupBy(F.window("event_ts", "1 minute").alias("w"), "domain", *MESSAGE_KEY).agg(
        F.max("traffic").alias("traffic")
    )
    per_minute = per_message.groupBy(F.window(F.window_time("w"), "1 minute").alias("w"), "domain").agg(
        total().alias("traffic")
    )
    return per_minute.select(F.date_format(F.col("w.start"), "yyyy-MM-dd HH:mm").alias("window_minute"), "domain", "traffic")


def _minutes_and_messages(topics: Sequence[DataFrame], delay: str) -> DataFrame:
    """One stream of closed minutes (``window_minute`` is set) and of the messages that arrive."""
    parsed = [_parsed_with_line(topic) for topic in topics]
    minutes = closed_minutes(*[clean_rows(rows).drop("value", "kafka_ts") for rows in parsed], delay=delay)
    damaged = F.col("error").isNotNull()
    for number, rows in enumerate(parsed):
        arrived = rows.select(
            *MESSAGE_KEY, F.when(damaged, F.col("kafka_ts")).alias("kafka_ts"), F.when(damaged, F.col("value")).alias("value"),
            "error", F.when(is_clean(), F.col("event_ts")).alias("event_ts"), F.lit(number).alias("topic"),
        )
        minutes = minutes.unionByName(arrived, allowMissingColumns=True)
    return minutes


def _log_totals(arrived: DataFrame, outputs: TrafficOutputs, batch_id: int, delay: str, topics: int) -> None:
    """Add a batch's messages to the totals of the batches before it.

    A message is late if its minute ended by the watermark that was in force when the previous batch
    was cut, which is when Spark drops it. Messages captured twice in a batch are one message.
    """
    spark = arrived.sparkSession
    before = {"messages": 0, "malformed": 0, "late": 0, "newest": [None] * topics, "newest_before": [None] * topics}
    if batch_id > 0:
        before |= spark.read.schema(TOTALS_SCHEMA).parquet(f"{outputs.totals}/batch_id={batch_id - 1}").first().asDict()
    # Without a clean message in each topic, no minute has closed yet.
    oldest = None if None in before["newest_before"] else min(before["newest_before"])
    closed = F.lit(oldest).cast("timestamp") - F.expr(f"INTERVAL {delay}")
    late = F.date_trunc("minute", "event_ts") + F.expr("INTERVAL 1 MINUTE") <= closed
    known = [F.lit(ts).cast("timestamp") for ts in before["newest"]]
    newest = [F.greatest(F.max(F.when(F.col("topic") == i, F.col("event_ts"))), ts) for i, ts in enumerate(known)]
    row = arrived.agg(
        (F.count("*") + before["messages"]).alias("messages"), (F.count("error") + before["malformed"]).alias("malformed"),
        (F.count_distinct(*[F.when(late, F.col(k)) for k in MESSAGE_KEY]) + before["late"]).alias("late"),
        F.array(*newest).alias("newest"), F.array(*known).alias("newest_before"),
    )
    row.coalesce(1).write.mode("overwrite").parquet(f"{outputs.totals}/batch_id={batch_id}")


def stream_totals(spark: SparkSession, outputs: TrafficOutputs) -> dict:
    """Messages that the stream has read, and how many of them were malformed or late, since its first start."""
    if not path_exists(spark, outputs.totals):
        return {"messages": 0, "malformed": 0, "late": 0}
    rows = spark.read.schema(f"{TOTALS_SCHEMA}, batch_id bigint").parquet(outputs.totals)
    return rows.orderBy(F.desc("batch_id")).select("messages", "malformed", "late").first().asDict()


def start_domain_traffic(
    topics: DataFrame | Sequence[DataFrame],
    outputs: TrafficOutputs,
    delay: str = WATERMARK_DELAY,
    bulk_size: int = DEFAULT_BULK_SIZE,
    index: str | Index = INDEX_NAME,
    available_now: bool = False,
    interval: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start the traffic job on a topic stream, or on several together.

    It runs until it is stopped, or with ``available_now`` until it has read what is there. Closed
    minutes are sent to ``index`` in bulk requests as they appear; if that is only a name, the requests
    are written as files.
    """

    streams = [topics] if isinstance(topics, DataFrame) else list(topics)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            minutes = batch.where("window_minute IS NOT NULL").select("window_minute", "domain", "traffic")
            arrived = batch.where("window_minute IS NULL")
            place = f"batch_id={batch_id}"
            arrived.where("error IS NOT NULL").select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(os.path.join(outputs.quarantine, place))
            minutes.write.mode("overwrite").parquet(os.path.join(outputs.result, place))
            documents = index_documents(minutes)
            if isinstance(index, str):
                write_bulk_files(documents, os.path.join(outputs.bulk, place), index, bulk_size)
            else:
                send_documents(documents, index, bulk_size)
            _log_totals(arrived, outputs, batch_id, delay, len(streams))
        finally:
            batch.unpersist()

    run = StreamRun(outputs.result, os.path.join(outputs.checkpoints, "result"))
    with few_state_partitions(streams[0].sparkSession):
        return run_each_batch(_minutes_and_messages(streams, delay), run, deliver, available_now=available_now, interval=interval, wait=False)


def run_domain_traffic(
    spark: SparkSession,
    topic: DataFrame,
    outputs: TrafficOutputs,
    delay: str = WATERMARK_DELAY,
    bulk_size: int = DEFAULT_BULK_SIZE,
    index: str = INDEX_NAME,
) -> DataFrame:
    """Run the traffic job over a capture table, or over what a topic stream holds now, and return
    the result table. :func:`start_domain_traffic` runs it continuously."""
    use_utc(spark)
    if not topic.isStreaming:
        return _run_batch(spark, topic, outputs, bulk_size, index)
    start_domain_traffic(topic, outputs, delay, bulk_size, index, available_now=True).awaitTermination()
    return read_result(spark, outputs)


def _run_batch(spark: SparkSession, topic: DataFrame, outputs: TrafficOutputs, bulk_size: int, index: str) -> DataFrame:
    """Batch form: the raw topic is scanned and parsed once.

    Parsed rows that matter (clean error-level rows, and malformed rows with their line) are
    written once to a staging table split by kind; the quarantine and the result are then built
    from that much smaller table instead of scanning and parsing the raw messages twice.
    """
    staging = os.path.join(outputs.root, "_staging")
    parsed = _parsed_with_line(topic)
    bad = F.col("error").isNotNull()
    kind = F.when(bad, F.lit("bad")).when(is_clean(), F.lit("clean"))
    parsed.select(
        *MESSAGE_KEY, "kafka_ts", "event_ts", "domain", "traffic", "error",
        F.when(bad, F.col("value")).alias("value"), kind.alias("kind"),
    ).where(F.col("kind").isNotNull()).write.mode("overwrite").partitionBy("kind").parquet(staging)

    staged = spark.read.parquet(staging)
    one_per_message(staged.where(F.col("kind") == "bad").select(*QUARANTINE_COLUMNS)).write.mode("overwrite").parquet(
        outputs.quarantine
    )
    clean = one_per_message(staged.where(F.col("kind") == "clean").select(*MESSAGE_KEY, "event_ts", "domain", "traffic"))
    traffic_per_minute(clean).write.mode("overwrite").parquet(outputs.result)
    result = spark.read.parquet(outputs.result)
    write_bulk_files(index_documents(result), outputs.bulk, index, bulk_size)
    return result


def read_result(spark: SparkSession, outputs: TrafficOutputs) -> DataFrame:
    """The traffic result table written by a stream run (all committed batches)."""
    return spark.read.schema(RESULT_SCHEMA + ", batch_id bigint").parquet(outputs.result).select(
        "window_minute", "domain", "traffic"
    )


def retire_domain_traffic(spark: SparkSession, outputs: TrafficOutputs) -> DataFrame:
    """Add the minutes that a stopped stream still holds open to its result table, and return the table.

    They come from the stream's state, so the topic is not read again. ``closed`` tells the minutes
    that the stream has emitted. Running this again replaces what it added.
    """
    use_utc(spark)
    held = []
    for operator in (0, 1):  # the sums per minute and the messages of open minutes
        state = spark.read.format("statestore").option("operatorId", operator).load(os.path.join(outputs.checkpoints, "result"))
        traffic = F.col("value")[state.schema["value"].dataType[0].name].cast("decimal(28,0)")
        held.append(state.select(F.col("key.window.start").alias("start"), "key.domain", traffic.alias("traffic")))
    minutes = held[0].unionByName(held[1]).groupBy("start", "domain").agg(total().alias("traffic"))
    minutes.select(F.date_format("start", "yyyy-MM-dd HH:mm").alias("window_minute"), "domain", "traffic").write.mode("overwrite").parquet(
        os.path.join(outputs.result, f"batch_id={RETIRED}")
    )
    whole = spark.read.schema(RESULT_SCHEMA + ", batch_id bigint").parquet(outputs.result)
    return whole.select("window_minute", "domain", "traffic", (F.col("batch_id") != RETIRED).alias("closed"))


def domain_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic job over the capture table as a batch, with all of its outputs."""
    use_utc(spark)
    # A capture in few large splits is spread over the cores before parsing and staging.
    topic = spread(read_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS))
    return run_domain_traffic(spark, topic, TrafficOutputs(work_path(spark, "domain_traffic")))


def domain_traffic_per_minute_stream(spark: SparkSession, data_dir: str, outputs: TrafficOutputs | None = None) -> DataFrame:
    """The traffic job reading the capture as a stream from its earliest message."""
    use_utc(spark)
    topic = stream_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS)
    return run_domain_traffic(spark, topic, outputs or TrafficOutputs(work_path(spark, "domain_traffic_stream")))


def retire_traffic_stream(spark: SparkSession, data_dir: str, outputs: TrafficOutputs | None = None) -> DataFrame:
    """The traffic stream over the whole capture, shut down for good, with the minutes it held open."""
    outputs = outputs or TrafficOutputs(work_path(spark, "domain_traffic_retired"))
    domain_traffic_per_minute_stream(spark, data_dir, outputs)
    return retire_domain_traffic(spark, outputs)


def run_topic_reader(spark: SparkSession, topic: DataFrame, run: StreamRun) -> DataFrame:
    """Store a topic stream's messages as they arrive; return them once each.

    Every row is kept, whatever order topic partitions progress in; repeated captures are removed
    when the table is read. The checkpoint records the consumed positions, so a restart goes on.
    """
    run_append(topic.select(*TOPIC_COLUMNS), run)
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    return unique_messages(spark.read.schema(schema).parquet(run.output))


def read_log_topic(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Read the topic from its earliest message as text, each message once, into a table."""
    use_utc(spark)
    run = run or StreamRun(work_path(spark, "log_topic"), work_path(spark, "checkpoints"))
    return run_topic_reader(spark, stream_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS), run)


def mirror_records(topic: DataFrame) -> DataFrame:
    """``(key, value)`` records: the value unchanged, the key naming the source message."""
    key = F.concat_ws("-", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    return topic.select(key.alias("key"), F.col("value"))


def mirror_log_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    servers: str | None = None,
    target_topic: str = "access-log-mirror",
    available_now: bool = True,
) -> DataFrame:
    """Copy every message to a target topic with a deduplication key, checkpointing every 5 s.

    With ``servers`` the target is a Kafka topic (at-least-once: a restart may resend records,
    which consumers drop by key). Without, the target is a topic capture table in the run's
    output folder. Returned rows are the target's records once per key.
    """
    use_utc(spark)
    run = run or StreamRun(work_path(spark, "mirror"), work_path(spark, "checkpoints"))
    records = mirror_records(stream_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS))
    if servers:
        from logweave.sinks.kafka import write_kafka_stream

        write_kafka_stream(records, servers, target_topic, run.checkpoint, available_now=available_now)
        return records.sparkSession.read.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "subscribe", target_topic
        ).load().select(F.col("key").cast("string"), F.col("value").cast("string")).dropDuplicates(["key"])
    run_append(records, run, available_now=available_now)
    return spark.read.schema("key string, value string").parquet(run.output).dropDuplicates(["key"])
