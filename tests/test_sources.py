"""Kafka-shaped frames, start positions and the text sink."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from logweave.sinks.kafka import kafka_records
from logweave.sinks.text import write_lines
from logweave.sources import topic

T0 = dt.datetime(2026, 3, 2, 3, 0, 0)


def test_kafka_options_and_offsets():
    opts = topic.kafka_options("broker:9092", "logs", {0: 5, 2: -2})
    assert opts["subscribe"] == "logs" and json.loads(opts["startingOffsets"]) == {"logs": {"0": 5, "2": -2}}
    assert topic.kafka_options("b", "t")["startingOffsets"] == "earliest"
    assert topic.kafka_options("b", "t", starting_timestamp=1772420400000)["startingTimestamp"] == "1772420400000"


def test_kafka_shaped_rows_normalize(spark):
    # A frame shaped like Kafka's reader output.
    raw = spark.createDataFrame([(3, 7, T0, bytearray(b"edge\tCN\tE"))], "partition int, offset long, timestamp timestamp, value binary")
    row = topic._normalize_kafka(raw).first()
    assert (row.kafka_partition, row.kafka_offset, row.value) == (3, 7, "edge\tCN\tE")
    out = kafka_records(spark.createDataFrame([(1, "v")], "key int, value string")).first()
    assert (out.key, out.value) == ("1", "v")


def test_capture_start_positions(spark):
    rows = [(p, o, T0 + dt.timedelta(minutes=o - 3), f"m{p}-{o}") for p in (0, 1) for o in range(6)]
    rows += [(2, 0, T0 - dt.timedelta(hours=1), "old")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    df = df.unionByName(df.where("kafka_offset = 4"))  # repeated captures
    starts = {(r.kafka_partition, r.kafka_offset) for r in topic.from_timestamp(topic.unique_messages(df), T0).collect()}
    assert starts == {(p, o) for p in (0, 1) for o in range(3, 6)}
    third = topic.from_offsets(topic.unique_messages(df), topic.fraction_starts(topic.unique_messages(df)))
    assert {(r.kafka_partition, r.kafka_offset) for r in third.collect()} == {(p, o) for p in (0, 1) for o in range(2, 6)} | {(2, 0)}
    given = topic.from_offsets(topic.unique_messages(df), topic.offsets_table(spark, {1: 5}))
    assert given.where("kafka_partition = 1").count() == 1 and given.where("kafka_partition = 0").count() == 6


def test_text_sink_counts_and_spreads(spark, scratch):
    df = spark.range(0, 101).select(F.col("id").cast("string").alias("value"))
    n = write_lines(df, os.path.join(scratch, "out"), 5)
    assert n == 101
    assert len([f for f in os.listdir(os.path.join(scratch, "out")) if f.startswith("part-")]) == 5
    assert sorted(int(r.value) for r in spark.read.text(os.path.join(scratch, "out")).collect()) == list(range(101))


def test_start_offsets_do_not_move_the_messages(spark):
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    df = spark.createDataFrame([(0, o, T0, "m") for o in range(6)], schema)
    for found in (topic.from_offsets(df, topic.fraction_starts(df)), topic.from_timestamp(df, T0)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
