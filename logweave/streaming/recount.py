"""Windowed results that stay right whenever rows arrive.

A stream that catches up on a topic or reads a folder gets its rows far out of time order, and may
get a row twice. State bounded by a watermark would discard rows then. Instead, rows are stored once
each by hour of arrival; the windows of the hours that a batch touches are counted anew from them and
replace the older results. A batch lists and reads no other hours, so its cost does not grow with
history.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logweave.config import path_exists
from logweave.sinks.history import HOUR, HOUR_FORMAT, HistoryTable, hour_key, replace_partitions
from logweave.streaming.runner import StreamRun, run_each_batch


def run_recounted(
    spark: SparkSession,
    rows: DataFrame,
    run: StreamRun,
    count: Callable[[DataFrame], DataFrame],
    row_id: str,
    available_now: bool = True,
) -> DataFrame:
    """Run ``count`` over a stream with an ``arrival_ts`` and return the result table's contents.

    ``count`` turns rows into results with a ``window_start``; a window must be shorter than an hour.
    Rows that repeat a ``row_id`` are copies of one row.
    """
    kept = HistoryTable(spark, os.path.join(run.output, "rows"), rows.schema, [row_id])
    result, schema = os.path.join(run.output, "result"), count(rows).schema

    def update(batch: DataFrame, batch_id: int) -> None:
        hours = [datetime.strptime(h, HOUR_FORMAT) for h in kept.add(batch.where("arrival_ts IS NOT NULL"), "arrival_ts", batch_id)]
        # A row's windows start in its hour or the one before, and end in theirs or the one after.
        around = lambda *steps: sorted({(h + timedelta(hours=s)).strftime(HOUR_FORMAT) for h in hours for s in steps})
        if hours:
            windows = count(kept.read(around(-1, 0, 1)).select(*rows.columns)).withColumn(HOUR, hour_key("window_start"))
            replace_partitions(windows.where(windows[HOUR].isin(around(-1, 0))), result, HOUR)

    run_each_batch(rows, run, update, available_now=available_now)
    if not path_exists(spark, result):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(result).select(*schema.names)
