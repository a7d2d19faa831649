"""Caller-function jobs equal their built-in-expression twins; the hooks run as promised."""

from __future__ import annotations

import itertools
import os
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import functions as F

from logweave.operators.partitions import map_with_resource
from logweave.sources.tables import  read_table
from logweave.streaming import custom_streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resource_opened_and_closed_once_per_partition(spark, scratch):
    marks = os.path.join(scratch, "marks")
    os.makedirs(marks)

    @contextmanager
    def resource():
        token = os.urandom(4).hex()
        open(os.path.join(marks, f"open-{token}"), "w").close()
        try:
            yield token
        finally:
            open(os.path.join(marks, f"close-{token}"), "w").close()

    df = spark.range(0, 1000, numPartitions=4)
    out = map_with_resource(df, resource, lambda tok, b: pd.DataFrame({"id": b["id"]}), "id long")
    assert out.count() == 1000
    names = os.listdir(marks)
    opened = {n[5:] for n in names if n.startswith("open-")}
    closed = {n[6:] for n in names if n.startswith("close-")}
    assert opened == closed and len(opened) == 4


def test_window_function_equals_native(spark, sf001):
    from logweave.plans.logs import read_clean

    got = rows(custom_streams.custom_window_function(spark, sf001))
    clean = read_clean(spark, sf001, extra_fields=("client",))
    wm = clean.agg(F.max("event_ts")).first()[0]
    closed = clean.where(F.date_trunc("minute", "event_ts") + F.expr("INTERVAL 1 MINUTE") <= F.lit(wm) - F.expr("INTERVAL 10 SECONDS"))
    native = closed.groupBy(F.date_format(F.date_trunc("minute", "event_ts"), "yyyy-MM-dd HH:mm").alias("window_minute"), "domain").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("traffic").alias("traffic"), F.max("traffic").alias("peak_traffic"),
        F.count_distinct("client").alias("clients"))
    assert got == rows(native)


def test_sink_writer_and_partitioned_source_keep_every_row(spark, sf001):
    from logweave.plans.students import parse_student_lines
    from logweave.sources.tables import ACCESS_LOG

    assert rows(custom_streams.custom_sink_writer(spark, sf001)) == rows(parse_student_lines(spark, sf001))
    replayed = custom_streams.custom_partitioned_source(spark, sf001)
    assert rows(replayed) == rows(read_table(spark, sf001, ACCESS_LOG, ["kafka_partition", "kafka_offset", "kafka_ts", "value"]))


def test_window_function_in_parts_equals_whole(spark, sf001, scratch):
    from logweave.operators.logs import clean_rows, parse_access_log
    from logweave.sources.tables import ACCESS_LOG, stream_table
    from logweave.streaming.runner import StreamRun, run_append

    def merge_sums(parts):
        return {"messages": int(parts["messages"].sum()), "traffic": int(parts["traffic"].sum())}

    def sums(rows):
        return {"messages": len(rows), "traffic": int(rows["traffic"].sum())}

    results = []
    for n, merge in ((1, None), (4, merge_sums)):
        topic = stream_table(spark, sf001, ACCESS_LOG, ["kafka_partition", "kafka_offset", "kafka_ts", "value"])
        clean = clean_rows(parse_access_log(topic))
        out = custom_streams.apply_window_function(clean, sums, "messages bigint, traffic bigint", ["traffic"], merge=merge, parts=n)
        run = StreamRun(os.path.join(scratch, f"out{n}"), os.path.join(scratch, f"ckpt{n}"))
        run_append(out, run)
        results.append(rows(spark.read.parquet(run.output)))
    assert results[0] == results[1] and results[0]


def test_running_fold_keeps_a_small_state(spark, scratch):
    from logweave.operators.logs import clean_access_log
    from logweave.streaming.runner import StreamRun, run_append
    from test_streaming import BASE, TOPIC_SCHEMA, log_line, topic_stream, write_batches

    # One minute of one domain over several batches, with repeats, then a later message that closes it.
    rows = [[(0, 4000 * b + i, BASE, log_line(i % 60, i)) for i in range(4000)] for b in range(3)]
    rows[1] += rows[0][-5:] + rows[1][:5]
    write_batches(spark, os.path.join(scratch, "in"), [*rows, [(0, 99_999, BASE, log_line(300, 1))]], TOPIC_SCHEMA)

    def add(values, rows):
        return values[0] + len(rows), max(values[1], int(rows["traffic"].max()))

    clean = clean_access_log(topic_stream(spark, os.path.join(scratch, "in")), dedupe=False)
    out = custom_streams.fold_windows(clean, add, (0, 0), "messages bigint, peak bigint", ["traffic"])
    query = run_append(out, StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")))
    assert rows_of(spark, scratch) == [("2026-03-02 00:00", "a.example.com", 12_000, 3999)]
    sizes = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert sizes and max(sizes) <= 2


def rows_of(spark, scratch):
    return rows(spark.read.parquet(os.path.join(scratch, "out")))
