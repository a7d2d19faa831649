"""Counters of streams over many batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logweave.streaming.counters import INPUT_ROWS, MISSING, StreamCounters
from logweave.streaming.runner import StreamRun, run_append


def test_totals_are_right_after_many_batches_and_a_restart(spark, scratch):
    counters = StreamCounters(spark, os.path.join(scratch, "counters"))
    spark.streams.addListener(counters)
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    folder = os.path.join(scratch, "in")
    try:
        for start, end in ((0, 80), (80, 150)):
            os.makedirs(folder, exist_ok=True)
            for i in range(start, end):
                with open(os.path.join(folder, f"{i:04d}.txt"), "w") as file:
                    file.write("x\n" * (i % 3 + 1))
            lines = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
            query = run_append(lines.observe("seen", F.count_if(F.length("value") > 0).alias("lines")), run)
            expected = sum(i % 3 + 1 for i in range(end))
            assert counters.totals(query) == {"lines": expected, INPUT_ROWS: expected, MISSING: 0}
    finally:
        spark.streams.removeListener(counters)
    assert len(query.recentProgress) < 150


def test_repeated_and_lost_reports(spark, scratch):
    counters = StreamCounters(spark, scratch)
    for batch in (0, 1, 1, 0, 3):
        counters.add("stream", batch, {"n": 1})
    assert counters._read("stream") == {"batch": 3, "totals": {"n": 3, MISSING: 1}}
