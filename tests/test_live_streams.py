"""The running traffic job: index delivery, late messages, several topics, retirement and job handover."""

from __future__ import annotations

import json
import os

import pytest

from logweave.operators.logs import clean_access_log
from logweave.sinks import search_index
from logweave.streaming import handover, traffic
from test_streaming import BASE, TOPIC_SCHEMA, log_line, topic_stream, write_batches

DOMAINS = ("a.example.com", "b.example.com", "c.example.com")


def refusing_index(folder):
    """An index kept as files that refuses every request and every third document once."""

    def is_new(name):
        path = os.path.join(folder, "seen", name.replace("|", "_"))
        if os.path.exists(path):
            return False
        open(path, "w").close()
        return True

    def take(documents):
        assert 0 < len(documents) <= 2
        ids = [doc_id for doc_id, _ in documents]
        refused = ids if is_new(f"request {ids}") else [i for i in ids if sum(map(ord, i)) % 3 == 0 and is_new(f"document {i}")]
        for doc_id, document in documents:
            if doc_id not in refused:
                with open(os.path.join(folder, "held", doc_id.replace("|", "_")), "w") as file:
                    file.write(document)
        return refused

    return take


def hours(count, offset=0):
    """Batches of made-up messages, each in an hour of its own; the later ones also hold a message three hours old."""
    batches = []
    for hour in range(count):
        seconds = [3600 * hour + 61 * i for i in range(5)] + ([3600 * (hour - 3) + 9] if hour > 2 else [])
        batches.append([(offset, 10 * hour + i, BASE, log_line(s, 1 << i, domain=DOMAINS[i % 3])) for i, s in enumerate(seconds)])
    return batches


def minutes(rows):
    return {(r.window_minute, r.domain): r.traffic for r in rows}


def test_every_closed_minute_reaches_an_index_that_refuses(spark, scratch, monkeypatch):
    monkeypatch.setattr(search_index, "FIRST_WAIT", 0.0)
    folder, kept = os.path.join(scratch, "in"), os.path.join(scratch, "index")
    for name in ("seen", "held"):
        os.makedirs(os.path.join(kept, name))
    index = refusing_index(kept)
    outputs, batches = traffic.TrafficOutputs(os.path.join(scratch, "out")), hours(4)
    write_batches(spark, folder, batches[:1], TOPIC_SCHEMA)
    for start in (1, 3):  # the job is stopped and started again
        query = traffic.start_domain_traffic(topic_stream(spark, folder), outputs, bulk_size=2, index=index, interval="0 seconds")
        query.processAllAvailable()
        for i in range(start, min(start + 2, 4)):
            spark.createDataFrame(batches[i], TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:04d}"))
            query.processAllAvailable()
        query.stop()
    held = [json.load(open(os.path.join(kept, "held", name))) for name in os.listdir(os.path.join(kept, "held"))]
    result = minutes(traffic.read_result(spark, outputs).collect())
    assert len(held) == len(result) >= 15 and {(d["window_minute"], d["domain"]): d["traffic"] for d in held} == result


@pytest.mark.parametrize("status,answer,refused", [
    (200, {"errors": False}, []),
    (429, {}, ["a", "b"]),
    (200, {"errors": True, "items": [{"index": {"_id": "a", "status": 201}}, {"index": {"_id": "b", "status": 429}}]}, ["b"]),
])
def test_answers_of_a_search_service(monkeypatch, status, answer, refused):
    sent = []
    monkeypatch.setattr(search_index, "_post", lambda url, body, timeout: sent.append((url, body.decode())) or (status, answer))
    assert search_index.HttpIndex("http://index.invalid:9200/", "traffic")([("a", "{}"), ("b", "{}")]) == refused
    assert sent == [("http://index.invalid:9200/_bulk", '{"index": {"_index": "traffic", "_id": "a"}}\n{}\n{"index": {"_index": "traffic", "_id": "b"}}\n{}\n')]


def test_a_document_rejected_for_good_fails_the_job(monkeypatch):
    answer = {"errors": True, "items": [{"index": {"_id": "a", "status": 400, "error": "bad field"}}]}
    monkeypatch.setattr(search_index, "_post", lambda *_: (200, answer))
    with pytest.raises(RuntimeError, match="bad field"):
        search_index.send_bulk([("a", "{}")], search_index.HttpIndex("http://index.invalid", "traffic"))


def test_late_messages_are_those_missing_from_a_retired_stream(spark, scratch):
    batches = hours(6)
    batches[3].append(batches[3][-1])  # a late message captured twice
    batches[4].append((0, 99, BASE, "damaged"))
    write_batches(spark, os.path.join(scratch, "in"), batches, TOPIC_SCHEMA)
    outputs = traffic.TrafficOutputs(os.path.join(scratch, "out"))
    traffic.run_domain_traffic(spark, topic_stream(spark, os.path.join(scratch, "in")), outputs)
    for _ in range(2):
        found = traffic.retire_domain_traffic(spark, outputs).collect()
    everything = traffic.traffic_per_minute(clean_access_log(spark.createDataFrame(sum(batches, []), TOPIC_SCHEMA)))
    expected = minutes(everything.collect())
    late = sum(bin(expected[k] - minutes(found).get(k, 0)).count("1") for k in expected)
    assert traffic.stream_totals(spark, outputs) == {"messages": 35, "malformed": 1, "late": late} and late > 0
    assert len(found) == len(minutes(found)) and {r.window_minute for r in found if not r.closed} == {"2026-03-02 05:03", "2026-03-02 05:04"}


def test_two_huge_values_do_not_stop_the_stream(spark, scratch):
    rows = [(0, i, BASE, log_line(5, 9 * 10**18)) for i in range(2)] + [(0, 2, BASE, log_line(6, 1, domain="b.example.com"))]
    write_batches(spark, os.path.join(scratch, "in"), [rows, [(0, 3, BASE, log_line(500, 1))]], TOPIC_SCHEMA)
    outputs = traffic.TrafficOutputs(os.path.join(scratch, "out"))
    found = traffic.run_domain_traffic(spark, topic_stream(spark, os.path.join(scratch, "in")), outputs)
    assert minutes(found.collect()) == {("2026-03-02 00:00", "a.example.com"): None, ("2026-03-02 00:00", "b.example.com"): 1}


def test_a_topic_that_lags_behind_loses_nothing(spark, scratch):
    in_time = lambda offset: [batch[:5] for batch in hours(5, offset)]
    ahead, behind = os.path.join(scratch, "ahead"), os.path.join(scratch, "behind")
    write_batches(spark, ahead, in_time(0), TOPIC_SCHEMA)
    write_batches(spark, behind, in_time(1)[:1], TOPIC_SCHEMA)
    outputs = traffic.TrafficOutputs(os.path.join(scratch, "out"))
    streams = [topic_stream(spark, ahead), topic_stream(spark, behind)]
    traffic.start_domain_traffic(streams, outputs, available_now=True).awaitTermination()
    assert {m for m, _ in minutes(traffic.read_result(spark, outputs).collect())} == {f"2026-03-02 00:0{i}" for i in range(3)}
    for i, batch in list(enumerate(in_time(1)))[1:]:
        spark.createDataFrame(batch, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(behind, f"batch-{i:04d}"))
    # The other topic has nothing new but a repeat of its last message.
    spark.createDataFrame(in_time(0)[-1][-1:], TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(ahead, "batch-0005"))
    traffic.start_domain_traffic(streams, outputs, available_now=True).awaitTermination()
    found = minutes(traffic.read_result(spark, outputs).collect())
    whole = clean_access_log(spark.createDataFrame(sum(in_time(0) + in_time(1), []), TOPIC_SCHEMA))
    expected = {k: v for k, v in minutes(traffic.traffic_per_minute(whole).collect()).items() if k[0] < "2026-03-02 04:03"}
    assert found == expected and traffic.stream_totals(spark, outputs)["late"] == 0


def test_a_changed_job_goes_on_where_the_last_one_broke_off(spark, scratch):
    folder, group = os.path.join(scratch, "in"), handover.TopicGroup(spark, os.path.join(scratch, "group"))
    rows = [[(p, 10 * i + j, BASE, log_line(j, i)) for p in (0, 1) for j in range(3)] for i in range(4)]
    rows[2].append(rows[1][0])  # captured again
    write_batches(spark, folder, rows[:2], TOPIC_SCHEMA)
    plain = lambda messages: clean_access_log(messages, dedupe=False)

    def breaks(messages):
        if messages.where("kafka_offset >= 10").count():
            # The rows are written, but not the positions.
            plain(messages).write.parquet(os.path.join(group.rows, "commit=1"))
            raise ValueError("broken off")
        return plain(messages)

    run = lambda transform, job: handover.run_group_job(topic_stream(spark, folder), group, transform, job, os.path.join(scratch, job))
    with pytest.raises(Exception, match="broken off"):
        run(breaks, "first")
    assert group.last_commit().offsets == {0: 3, 1: 3}
    kind = "kafka_partition int, kafka_offset bigint, event_ts timestamp, domain string, traffic bigint, client string"
    assert group.read(kind).count() == 6
    for i in (2, 3):
        spark.createDataFrame(rows[i], TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:04d}"))
    for _ in range(2):
        run(lambda messages: clean_access_log(messages, extra_fields=("client",), dedupe=False), "second")
    found = sorted((r.kafka_partition, r.kafka_offset, r.client) for r in group.read(kind).collect())
    assert found == sorted({(r[0], r[1], None if r[1] < 10 else "192.0.2.7") for batch in rows for r in batch})
    assert group.last_commit().offsets == {0: 33, 1: 33}


@pytest.mark.parametrize("known", [(1, 2), (1, 3)])
def test_a_job_does_not_read_files_that_its_group_has_read(spark, scratch, known):
    folder, group = os.path.join(scratch, "in"), handover.TopicGroup(spark, os.path.join(scratch, "group"))
    message = lambda partition, offset: (partition, offset, BASE, log_line(offset, 1))
    old = [message(p, i) for p in known for i in range(20)]
    new = [message(1, 20), *[message(p, 0) for p in range(5) if p not in known]]
    run = lambda job: handover.run_group_job(topic_stream(spark, folder), group, lambda rows: clean_access_log(rows, dedupe=False), job, os.path.join(scratch, job))
    write_batches(spark, folder, [old], TOPIC_SCHEMA)
    run("first")
    spark.createDataFrame(new, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "batch-0001"))
    read = sum(step.numInputRows for step in run("second").recentProgress)
    # With a new partition between two known ones, a file may be read in vain.
    assert read == len(new) or known == (1, 3)
    found = group.read("kafka_partition int, kafka_offset bigint").collect()
    assert sorted(map(tuple, found)) == sorted(row[:2] for row in old + new)


def test_state_is_kept_in_one_partition_a_core(spark, scratch):
    folder, outputs = os.path.join(scratch, "in"), traffic.TrafficOutputs(os.path.join(scratch, "out"))
    write_batches(spark, folder, hours(1), TOPIC_SCHEMA)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        traffic.run_domain_traffic(spark, topic_stream(spark, folder), outputs)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    partitions = [name for name in os.listdir(os.path.join(outputs.checkpoints, "result", "state", "0")) if name.isdigit()]
    assert len(partitions) == min(40, max(8, spark.sparkContext.defaultParallelism))
