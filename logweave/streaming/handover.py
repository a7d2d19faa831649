"""Jobs that read one topic in turn: each goes on where the one before it stopped.

A group of jobs shares a table of rows and the topic positions reached. Both are stored by commit: a
micro-batch writes its rows, then the next offset of every topic partition. Only the second write
makes the rows part of the table, and the next commit, by whichever job, replaces rows without
positions. A job can therefore be broken off anywhere and be restarted from its checkpoint, or be
followed by a changed job that has a checkpoint of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.config import path_exists, use_utc
from logweave.sources.topic import from_offsets, offsets_table
from logweave.streaming.runner import StreamRun, run_each_batch

_POSITIONS = "kafka_partition int, next_offset bigint, job string, batch_id bigint"


class Commit(NamedTuple):
    """How far the group has read the topic, and who stored that."""

    number: int = -1
    job: str = ""
    batch_id: int = -1
    offsets: dict[int, int] = {}


class TopicGroup:
    """The rows that a group of jobs has stored under ``root``, and its positions in the topic."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows, self.positions = os.path.join(root, "rows"), os.path.join(root, "positions")

    def last_commit(self) -> Commit:
        """The latest positions: the next offset of each topic partition, none before the first commit."""
        if not path_exists(self.spark, self.positions):
            return Commit()
        stored = self.spark.read.schema(f"{_POSITIONS}, commit bigint").parquet(self.positions)
        last = stored.agg(F.max("commit")).first()[0]
        # One row for each topic partition.
        rows = stored.where(F.col("commit") == F.lit(last)).collect()
        return Commit(last, rows[0].job, rows[0].batch_id, {r.kafka_partition: r.next_offset for r in rows}) if rows else Commit()

    def unread(self, topic: DataFrame) -> DataFrame:
        """The messages at or after the group's positions; without any, all of them.

        A Kafka source starts there by itself if given ``last_commit().offsets`` as starting offsets.
        """
        return from_offsets(topic, offsets_table(self.spark, self.last_commit().offsets).withColumnRenamed("next_offset", "start_offset"))

    def skip_read(self, topic: DataFrame) -> DataFrame:
        """The topic without messages below all of the group's positions.

        These are plain ranges, so a scan of stored messages skips files and row groups that hold no others.
        """
        offsets = self.last_commit().offsets
        if not offsets:
            return topic
        first, last, partition = min(offsets), max(offsets), F.col("kafka_partition")
        unread = (F.col("kafka_offset") >= min(offsets.values())) | (partition < first) | (partition > last) | partition.isNull()
        new = set(range(first, last)) - set(offsets)
        return topic.where(unread | partition.isin(new) if new else unread)

    def store(self, messages: DataFrame, transform: Callable[[DataFrame], DataFrame], job: str, batch_id: int) -> None:
        """Store what ``transform`` makes of a micro-batch, unless the group has read it before."""
        last = self.last_commit()
        if last.job == job and last.batch_id >= batch_id:
            return
        messages = self.unread(messages).persist()
        try:
            reached = {r[0]: r[1] + 1 for r in messages.groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()}
            if not reached:
                return
            place = f"commit={last.number + 1}"
            transform(messages).distinct().write.mode("overwrite").parquet(os.path.join(self.rows, place))
            rows = [(p, o, job, batch_id) for p, o in {**last.offsets, **reached}.items()]
            self.spark.createDataFrame(rows, _POSITIONS).coalesce(1).write.mode("overwrite").parquet(os.path.join(self.positions, place))
        finally:
            messages.unpersist()

    def read(self, schema: str) -> DataFrame:
        """The stored rows. Columns of ``schema`` that a job did not have yet are null in its rows."""
        if not path_exists(self.spark, self.rows):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(f"{schema}, commit bigint").parquet(self.rows)
        return stored.where(F.col("commit") <= self.last_commit().number).drop("commit")


def run_group_job(
    topic: DataFrame, group: TopicGroup, transform: Callable[[DataFrame], DataFrame], job: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a job of the group on a topic stream whose partitions arrive in the order of their offsets.

    ``job`` names this version of the job; a changed one takes another name and another checkpoint.
    """
    use_utc(group.spark)
    run = StreamRun(group.rows, checkpoint)
    return run_each_batch(group.skip_read(topic), run, lambda batch, n: group.store(batch, transform, job, n), available_now=available_now)
