"""Running streaming jobs to a durable sink with a checkpoint.

Every job here keeps its progress in a checkpoint folder under the session's shared folder (see
:func:`logweave.config.shared_dir`). Restarting a job with the same checkpoint resumes after the
last committed batch: file sources remember which files they read, sinks are idempotent per batch,
so a stop and restart neither loses nor double-counts input.

``available_now`` runs a job over everything available and stops, the batch-like use; without
it a job keeps running on a processing-time trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "5 seconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: State partitions of a stream that starts before the cluster's cores have registered.
LEAST_PARTITIONS = 8


@dataclass
class StreamRun:
    """Locations of one streaming job: its result and its checkpoint."""

    output: str
    checkpoint: str


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in one partition a core, or in as many as are set if fewer.

    Every partition of every stateful step commits its state in every micro-batch, however few rows
    arrived, so a stream of many small batches spends its time on partitions beyond one a core. A
    stream keeps the number it first started with.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


@contextmanager
def quick_local_logs(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams started inside write their logs and state without starting a process for each file.

    On a local or mounted disk, Spark's usual way of renaming a file runs shell commands to look at it,
    which takes longer than a small micro-batch. Other file systems, and a session that names its own
    way, keep theirs.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file" or spark.conf.get(LOG_WRITER, None):
        yield
        return
    spark.conf.set(LOG_WRITER, PLAIN_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER)


def run_append(
    stream: DataFrame,
    run: StreamRun,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = DEFAULT_TRIGGER,
    partition_by: Sequence[str] = (),
    wait: bool = True,
) -> StreamingQuery:
    """Append the stream's rows to a file table; the file sink commits each batch exactly once.

    With ``available_now`` and ``wait`` it returns once all available input is processed.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", run.checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with quick_local_logs(stream.sparkSession, run.checkpoint):
        query = _trigger(writer, available_now, interval).start(run.output)
    if available_now and wait:
        query.awaitTermination()
    return query


def run_each_batch(
    stream: DataFrame,
    run: StreamRun,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    interval: str = DEFAULT_TRIGGER,
    wait: bool = True,
) -> StreamingQuery:
    """Run a stream through a ``foreachBatch`` handler that must be idempotent per batch id."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint).foreachBatch(handler)
    with quick_local_logs(stream.sparkSession, run.checkpoint):
        query = _trigger(writer, available_now, interval).start()
    if available_now and wait:
        query.awaitTermination()
    return query
