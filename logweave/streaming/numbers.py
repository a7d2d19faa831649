"""Streams of comma-separated integer messages: windowed sums and a two-sink fan-out.

Messages carry ``(msg_id, arrival_ts, value)``; ``arrival_ts`` is the processing time. Repeated
captures of a message id count once, however late they come.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import use_utc, work_path
from logweave.operators.numbers import SMALL_TAG, good_tokens, message_sums, route_small_big
from logweave.sources.tables import NUMBER_LINES, stream_table
from logweave.streaming.recount import run_recounted
from logweave.streaming.runner import StreamRun, run_each_batch


def window_sums(msgs: DataFrame, length: str = "5 seconds") -> DataFrame:
    """``(window_start, window_end, total, bad_tokens)`` per processing-time window.

    Each message is reduced to its own sum and bad-token count first (array functions, no
    explode), so the windowed aggregate sees one row per message and combines partially.
    """
    per_msg = message_sums(msgs)
    agg = per_msg.groupBy(F.window("arrival_ts", length).alias("w")).agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("bad_tokens").cast("bigint").alias("bad_tokens")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "bad_tokens")


def _number_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, data_dir, NUMBER_LINES, ["msg_id", "arrival_ts", "value"])


def run_window_sums(spark: SparkSession, msgs: DataFrame, run: StreamRun | None = None) -> DataFrame:
    """Run the windowed sums over a stream of messages and return the result table's contents."""
    run = run or StreamRun(work_path(spark, "number_sums"), work_path(spark, "checkpoints"))
    return run_recounted(spark, msgs, run, window_sums, "msg_id")


def window_number_sum(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Sum of all good integers per five-second window, with the number of bad tokens."""
    return run_window_sums(spark, _number_stream(spark, data_dir), run)


def write_two_sinks(raw_path: str, small_path: str):
    """A ``foreachBatch`` handler writing every message to ``raw`` and small tokens to ``small``.

    The batch is cached so the source is read once for both sinks; each sink's folder for the
    batch id is replaced on a replay, so a retried batch writes the same rows again. The two
    writes are not atomic together: a failure between them leaves ``raw`` ahead until the batch
    is retried.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select("msg_id", "value").write.mode("overwrite").parquet(os.path.join(raw_path, f"batch_id={batch_id}"))
            small = route_small_big(good_tokens(batch)).where(F.col("tag") == SMALL_TAG)
            small.select("msg_id", "pos", F.col("token").alias("value")).write.mode("overwrite").parquet(
                os.path.join(small_path, f"batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    return handle


def run_fan_out(spark: SparkSession, msgs: DataFrame, run: StreamRun | None = None) -> DataFrame:
    """Feed both sinks from a stream of messages; return their rows, repeated captures once.

    Both sinks keep every row that arrives. Repeats are removed when the sinks are read, so no
    state has to decide which message is a first copy.
    """
    run = run or StreamRun(work_path(spark, "fan_out"), work_path(spark, "checkpoints"))
    raw_path, small_path = os.path.join(run.output, "raw"), os.path.join(run.output, "small")
    run_each_batch(msgs, run, write_two_sinks(raw_path, small_path))
    raw = spark.read.schema("msg_id bigint, value string").parquet(raw_path).select("msg_id", "value").distinct()
    small = spark.read.schema("msg_id bigint, pos int, value string").parquet(small_path).select("msg_id", "pos", "value").distinct()
    return raw.select(F.lit("raw").alias("sink"), "msg_id", "value").unionByName(
        small.select(F.lit("small").alias("sink"), "msg_id", "value")
    )


def fan_out_two_sinks(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """One stream of messages feeding a raw sink and a small-value sink; returns both sinks' rows."""
    return run_fan_out(spark, _number_stream(spark, data_dir), run)
