"""Stream behaviour: late rows, restart from a checkpoint, replayed batches, multi-batch parity."""

from __future__ import annotations

import datetime as dt
import os


from pyspark.sql import functions as F

from logweave.sinks import history
from logweave.sinks.history import replace_partitions
from logweave.streaming.runner import LOG_WRITER, PLAIN_LOG_WRITER, StreamRun, quick_local_logs
from logweave.streaming.traffic import TrafficOutputs, run_domain_traffic, stream_totals
from logweave.streaming.upsert import TrafficUpsert
from logweave.streaming.words import comma_tokens, run_word_count

TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def log_line(seconds: int, traffic: int, level: str = "E", domain: str = "a.example.com") -> str:
    ts = (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    return "\t".join(["edge-a", "CN", level, ts, "192.0.2.7", domain, str(traffic)]) + "\t"


def write_batches(spark, folder, batches, schema):
    """Write each batch as its own Parquet file, oldest first, so a file stream reads one per step."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:04d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (1_700_000_000 + i, 1_700_000_000 + i))


def topic_stream(spark, folder):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/batch-*")


def late_batches():
    # (event second, traffic, level) per micro-batch, in arrival order.
    plan = [[(5, 1, "E"), (50, 2, "E")], [(500, 0, "M")], [(51, 0, "E")], [(6, 4, "E")],
            [(70, 8, "E")], [(7, 16, "E")], [(8, 32, "E")], [(75, 64, "E")]]
    out, offset = [], 0
    for i, rows in enumerate(plan):
        batch = []
        for sec, traffic, level in rows:
            batch.append((0, offset, BASE + dt.timedelta(hours=1, seconds=i), log_line(sec, traffic, level)))
            offset += 1
        out.append(batch)
    return out


def test_late_rows_stay_within_bounds_and_open_window_is_not_emitted(spark, scratch):
    write_batches(spark, os.path.join(scratch, "in"), late_batches(), TOPIC_SCHEMA)
    outputs = TrafficOutputs(os.path.join(scratch, "out"))
    result = run_domain_traffic(spark, topic_stream(spark, os.path.join(scratch, "in")), outputs).collect()
    assert [(r.window_minute, r.domain) for r in result] == [("2026-03-02 00:00", "a.example.com")]
    # Rows 7 and 8 arrive after the watermark passed 00:01:00; the others must count.
    assert 1 + 2 + 0 + 4 <= result[0].traffic <= 1 + 2 + 0 + 4 + 16 + 32
    # Whole seconds of traffic are powers of two, so the sum tells which messages are missing.
    missing = bin(127 - result[0].traffic - 8 - 64).count("1")
    assert stream_totals(spark, outputs) == {"messages": 9, "malformed": 0, "late": missing}
    bulk = [r.value for r in spark.read.text(outputs.bulk + "/*").collect()]
    assert len(bulk) == 2 and '"_id":"2026-03-02 00:00|a.example.com"' in bulk[0] and '"traffic":' in bulk[1]


def test_repeated_message_counts_once_in_stream(spark, scratch):
    row = (0, 0, BASE, log_line(5, 10))
    batches = [[row], [row, (0, 1, BASE, log_line(6, 1))], [(0, 2, BASE, log_line(200, 1))]]
    write_batches(spark, os.path.join(scratch, "in"), batches, TOPIC_SCHEMA)
    result = run_domain_traffic(spark, topic_stream(spark, os.path.join(scratch, "in")), TrafficOutputs(os.path.join(scratch, "out")))
    assert [(r.window_minute, r.traffic) for r in result.collect()] == [("2026-03-02 00:00", 11)]


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    batches = [[(0, i * 3 + j, BASE, log_line(i * 30 + j, 1 + j)) for j in range(3)] for i in range(8)]
    whole = TrafficOutputs(os.path.join(scratch, "whole"))
    write_batches(spark, os.path.join(scratch, "all"), batches, TOPIC_SCHEMA)
    expected = sorted(map(tuple, run_domain_traffic(spark, topic_stream(spark, os.path.join(scratch, "all")), whole).collect()))

    parts = TrafficOutputs(os.path.join(scratch, "parts"))
    folder = os.path.join(scratch, "growing")
    write_batches(spark, folder, batches[:4], TOPIC_SCHEMA)
    run_domain_traffic(spark, topic_stream(spark, folder), parts)
    # More files land; the restarted job reads only those and keeps its state.
    for i in range(4, 8):
        path = os.path.join(folder, f"batch-{i:04d}")
        spark.createDataFrame(batches[i], TOPIC_SCHEMA).coalesce(1).write.parquet(path)
    got = sorted(map(tuple, run_domain_traffic(spark, topic_stream(spark, folder), parts).collect()))
    assert got == expected


def test_windowed_word_count_across_batches_equals_batch_count(spark, scratch):
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    schema = "line_id bigint, arrival_ts timestamp, line string"
    rows = [(i, t + dt.timedelta(seconds=i // 2), line) for i, line in enumerate(["a,b,,", ",a", "", "b,b", "A,a", ",,", "x"] * 3)]
    batches = [rows[i : i + 4] for i in range(0, len(rows), 4)]
    batches[2] = batches[2] + [rows[0]]  # a repeated capture of an earlier line
    write_batches(spark, os.path.join(scratch, "in"), batches, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "in", "batch-*"))
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = sorted(map(tuple, run_word_count(spark, stream, comma_tokens(False), "5 seconds", run=run).collect()))
    lines = spark.createDataFrame(rows, schema)
    batch = lines.select("arrival_ts", F.explode(comma_tokens(False)).alias("word")).groupBy(
        F.window("arrival_ts", "5 seconds").alias("w"), "word").count()
    expected = sorted(map(tuple, batch.select("w.start", "w.end", "word", "count").collect()))
    assert got == expected


def test_upsert_increments_correct_totals_and_rerun_is_idempotent(spark, scratch):
    upsert = TrafficUpsert(spark, os.path.join(scratch, "upsert"))
    first = [(0, 0, BASE, log_line(5, 10)), (0, 1, BASE, log_line(70, 1))]
    second = [(0, 0, BASE, log_line(5, 10)), (0, 2, BASE, log_line(6, 5))]  # a repeat and a late message
    upsert.merge(spark.createDataFrame(first, TOPIC_SCHEMA), 0)
    upsert.merge(spark.createDataFrame(second, TOPIC_SCHEMA), 1)
    before = sorted(map(tuple, upsert.read().collect()))
    upsert.merge(spark.createDataFrame(second, TOPIC_SCHEMA), 1)  # the increment runs again
    after = sorted(map(tuple, upsert.read().collect()))
    assert before == after == [("2026-03-02 00:00", "a.example.com", 15), ("2026-03-02 00:01", "a.example.com", 1)]


def test_topic_reader_rerun_from_checkpoint_adds_nothing(spark, sf001, scratch):
    from logweave.streaming.traffic import read_log_topic

    run = StreamRun(os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt"))
    first = read_log_topic(spark, sf001, run).count()
    again = read_log_topic(spark, sf001, run)
    assert again.count() == first == again.select("kafka_partition", "kafka_offset").distinct().count()


def test_log_history_stores_late_and_repeated_messages_once(spark, scratch):
    from logweave.streaming.upsert import LogHistory

    history = LogHistory(spark, os.path.join(scratch, "history"))
    first = [(0, 0, BASE, log_line(5, 10)), (0, 1, BASE, log_line(4000, 1)), (0, 3, BASE, "damaged")]
    second = [(0, 0, BASE, log_line(5, 10)), (0, 2, BASE, log_line(6, 5)), (0, 3, BASE, "damaged")]
    for increment, rows in ((0, first), (1, second), (0, first), (1, second)):
        history.load(spark.createDataFrame(rows, TOPIC_SCHEMA), increment)
    assert sorted((r.kafka_offset, r.hour_key) for r in history.messages.read().collect()) == [
        (0, "2026-03-02-00"), (1, "2026-03-02-01"), (2, "2026-03-02-00"),
    ]
    assert [(r.value, r.error) for r in history.quarantine.read().collect()] == [("damaged", "short")]


def test_increments_are_ranges_of_arrival_time_and_read_once(spark, sf001, scratch):
    from logweave.sources.tables import read_table
    from logweave.streaming.upsert import LogHistory, arrival_increments

    topic = read_table(spark, sf001, "access_log", ["kafka_partition", "kafka_offset", "kafka_ts", "value"])
    increments = dict(arrival_increments(topic, 3))
    assert sum(rows.count() for rows in increments.values()) == topic.count() and len(increments) > 2
    plan = increments[min(increments)]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(kafka_ts" in plan and "LessThan(kafka_ts" in plan

    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value

    rows = [(0, i, BASE, log_line(i, 1) if i % 3 else "damaged") for i in range(50)]
    counted = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("value", F.udf(count).asNondeterministic()("value"))
    for load in (LogHistory(spark, f"{scratch}/history").load, TrafficUpsert(spark, f"{scratch}/upsert").merge):
        before = read.value
        load(counted, 0)
        assert read.value - before == 50


def test_history_looks_for_repeats_among_rows_with_keys_in_range(spark, scratch, monkeypatch):
    plans = []

    def replace(rows, path, *by):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace_partitions(rows, path, *by)

    monkeypatch.setattr(history, "replace_partitions", replace)
    table = history.HistoryTable(spark, f"{scratch}/table", "id bigint, ts timestamp", ["id"])
    # Rows without a key are never taken for repeats.
    for number, ids in enumerate(((1, 2, 3, None), (3, 4, 9, 9), (None, 2), (None,), ())):
        table.add(spark.createDataFrame([(i, BASE) for i in ids], "id bigint, ts timestamp"), "ts", number)
    found = sorted((r.increment, r.id or 0) for r in table.read().collect())
    assert found == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 4), (1, 9), (2, 0), (3, 0)]
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,9)" in plans[1]


def test_streams_on_a_local_disk_write_their_logs_plainly(spark, scratch):
    with quick_local_logs(spark, scratch):
        assert spark.conf.get(LOG_WRITER) == PLAIN_LOG_WRITER
    assert spark.conf.get(LOG_WRITER, None) is None
    spark.conf.set(LOG_WRITER, "the.caller.has.chosen")
    try:
        with quick_local_logs(spark, scratch):
            assert spark.conf.get(LOG_WRITER) == "the.caller.has.chosen"
        assert spark.conf.get(LOG_WRITER) == "the.caller.has.chosen"
    finally:
        spark.conf.unset(LOG_WRITER)
