"""Access-log parsing, cleaning and the batch traffic jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators.logs import clean_access_log, parse_access_log
from logweave.operators.ordered import max_before
from logweave.operators.traffic import traffic_per_minute

TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def line(level="E", ts="2026-03-02 10:10:59", domain="a.example.com", traffic="100", trailing="\t", country="CN", client="192.0.2.1"):
    return "\t".join(["edge-a", country, level, ts, client, domain, traffic]) + trailing


def topic(spark, values):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_parse_reasons(spark):
    values = [
        line(),
        line(traffic="12k"),
        line(ts="2026-02-30 10:00:00"),
        line(ts="1970-01-01 00:00:00"),
        "edge-a\tCN\tE\t2026-03-02 10:00:00",
        line(traffic="99", trailing=""),
        line(traffic="99", trailing="\t\r"),
        line(traffic="99", trailing="\r"),
        line(traffic="12345678901234567890"),
        line(traffic="1", ts="2026-03-02 24:00:00"),
        line() + "x" * 5000 + "\textra",
    ]
    got = {r.kafka_offset: r.error for r in parse_access_log(topic(spark, values)).collect()}
    assert got == {
        0: None, 1: "bad_traffic", 2: "bad_time", 3: "bad_time", 4: "short", 5: None, 6: None,
        7: "bad_traffic", 8: "bad_traffic", 9: "bad_time", 10: None,
    }


def test_short_line_missing_fields_are_null(spark):
    row = parse_access_log(topic(spark, ["a\tb\tE"])).collect()[0]
    assert (row.level, row.event_ts, row.domain, row.traffic, row.error) == ("E", None, None, None, "short")


def test_clean_keeps_exact_level_and_counts_each_message_once(spark):
    values = [line(), line(level="e"), line(level=" E"), line(level="W"), line(level=""), line(level="M")]
    df = topic(spark, values)
    copies = df.unionByName(df.where(F.col("kafka_offset") == 0))  # a message captured twice
    clean = clean_access_log(copies).collect()
    assert [r.kafka_offset for r in clean] == [0]


def test_resent_message_counts_again(spark):
    # The same line under a new offset is a new message.
    df = topic(spark, [line(traffic="5"), line(traffic="5")])
    out = traffic_per_minute(clean_access_log(df)).collect()
    assert [(r.window_minute, r.domain, r.traffic) for r in out] == [("2026-03-02 10:10", "a.example.com", 10)]


def test_minutes_are_half_open_and_domains_case_sensitive(spark):
    values = [
        line(ts="2026-03-02 10:10:59", traffic="1"),
        line(ts="2026-03-02 10:11:00", traffic="2"),
        line(ts="2026-03-02 10:11:30", traffic="4", domain="A.example.com"),
    ]
    out = sorted((r.window_minute, r.domain, r.traffic) for r in traffic_per_minute(clean_access_log(topic(spark, values))).collect())
    assert out == [
        ("2026-03-02 10:10", "a.example.com", 1),
        ("2026-03-02 10:11", "A.example.com", 4),
        ("2026-03-02 10:11", "a.example.com", 2),
    ]


def test_max_before_matches_running_max(spark):
    # Rows in arrival order with an event value; the result must be the max over strictly earlier rows.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        arrival = T0 + dt.timedelta(milliseconds=rnd.randrange(0, 4 * 3600 * 1000))
        rows.append((rnd.randrange(0, 3), i, arrival, T0 + dt.timedelta(seconds=rnd.randrange(0, 20000))))
    rows.append((0, 1000, rows[0][2], rows[0][3]))  # same arrival time as another row
    df = spark.createDataFrame(rows, "p int, o bigint, t timestamp, v timestamp")
    got = {(r.p, r.o): r.m for r in max_before(df, "t", ["p", "o"], "v", "m").collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    best, expected = None, {}
    for p, o, _, v in ordered:
        expected[(p, o)] = best.replace(tzinfo=None) if best else None
        best = v if best is None or v > best else best
    assert got == expected


def test_fail_on_error_stops_the_job(spark):
    from pyspark.errors import PySparkException

    from logweave.operators.logs import fail_on_error

    good = topic(spark, [line(), line(traffic="7")])
    assert fail_on_error(parse_access_log(good)).count() == 2
    with pytest.raises(PySparkException, match="malformed log line: bad_traffic"):
        fail_on_error(parse_access_log(topic(spark, [line(), line(traffic="x")]))).select("domain").collect()
