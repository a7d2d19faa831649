"""Streams whose input comes in several batches, out of time order and with repeats, lose nothing."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from logweave.streaming import numbers, traffic, words
from logweave.streaming.runner import StreamRun
from test_streaming import BASE, TOPIC_SCHEMA, log_line, topic_stream, write_batches

HOURS = (5, 0, 3, 1)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "batch-*"))


def backwards(make):
    """Batches hours apart, newest first; each also repeats a row of the batch before."""
    rows = [[make(10 * i + j, BASE + dt.timedelta(hours=h, seconds=59 * 60 + 50 + 3 * j)) for j in range(6)] for i, h in enumerate(HOURS)]
    return [batch + (rows[i - 1][:1] if i else []) for i, batch in enumerate(rows)], [r for batch in rows for r in batch]


@pytest.mark.parametrize("length,slide", [("5 seconds", None), ("10 seconds", "5 seconds")])
def test_word_windows_count_lines_that_arrive_out_of_order(spark, scratch, length, slide):
    schema = "line_id bigint, arrival_ts timestamp, line string"
    batches, rows = backwards(lambda i, t: (i, t, f"a,b{i % 3},a"))
    write_batches(spark, scratch, batches[:2], schema)
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    words.run_word_count(spark, stream(spark, scratch, schema), words.comma_tokens(False), length, slide, run)
    for i in (2, 3):  # more files land, then the stopped stream goes on
        spark.createDataFrame(batches[i], schema).coalesce(1).write.parquet(os.path.join(scratch, f"batch-{i:04d}"))
    got = words.run_word_count(spark, stream(spark, scratch, schema), words.comma_tokens(False), length, slide, run)
    expected = words.windowed_word_count(spark.createDataFrame(rows, schema), words.comma_tokens(False), length, slide)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_number_streams_keep_messages_that_arrive_out_of_order(spark, scratch):
    schema = "msg_id bigint, arrival_ts timestamp, value string"
    batches, rows = backwards(lambda i, t: (i, t, f"{i},5,5,x"))
    write_batches(spark, scratch, batches, schema)
    run = lambda name: StreamRun(os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt"))
    sums = numbers.run_window_sums(spark, stream(spark, scratch, schema), run("sums"))
    expected = numbers.window_sums(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, expected.collect()))
    sinks = numbers.run_fan_out(spark, stream(spark, scratch, schema), run("sinks"))
    counts = {r.sink: r["count"] for r in sinks.groupBy("sink").count().collect()}
    assert counts == {"raw": len(rows), "small": 2 * len(rows) + sum(r[0] < 10 for r in rows)}


def test_topic_reader_keeps_partitions_that_lag_behind(spark, scratch):
    batches, rows = backwards(lambda i, t: (i // 10, i, t, f"message {i}"))
    write_batches(spark, scratch, batches, TOPIC_SCHEMA)
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = traffic.run_topic_reader(spark, stream(spark, scratch, TOPIC_SCHEMA), run)
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def test_traffic_job_runs_until_stopped(spark, scratch):
    folder = os.path.join(scratch, "in")
    rows = [[(0, 0, BASE, log_line(5, 10))], [(0, 1, BASE, log_line(200, 1))], [(0, 2, BASE, log_line(300, 1))]]
    write_batches(spark, folder, rows, TOPIC_SCHEMA)
    outputs = traffic.TrafficOutputs(os.path.join(scratch, "out"))
    query = traffic.start_domain_traffic(topic_stream(spark, folder), outputs)
    try:
        deadline, found = time.time() + 90, []
        while not found and time.time() < deadline:
            time.sleep(1)
            if os.path.isdir(outputs.result) and query.isActive:
                found = traffic.read_result(spark, outputs).where(F.col("window_minute") == "2026-03-02 00:00").collect()
        assert [r.traffic for r in found] == [10]
    finally:
        query.stop()
