"""Streams that run caller-supplied code: a sink writer, a partitioned source, a window function.

* :class:`JsonLinesWriter` is a sink with ``open`` / ``process`` / ``close`` hooks, opened once
  per task and micro-batch. It writes each (batch, partition) to its own file under a temporary
  name and renames it on a clean close, so a replayed batch replaces its files instead of adding.
* The partitioned source is :mod:`logweave.sources.replay`, whose readers run on executors.
* :func:`apply_window_function` hands all rows of one key and event-time window to a caller's
  function when the watermark closes the window. :func:`fold_windows` folds them as they arrive
  instead, so a window with very many rows keeps a small state.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.config import table_path, use_utc, work_path
from logweave.operators.logs import MESSAGE_KEY, clean_rows, parse_access_log
from logweave.plans.students import parse_student_line
from logweave.operators.students import is_header
from logweave.sources import replay
from logweave.sources.tables import ACCESS_LOG, STUDENT_LINES, stream_table
from logweave.sources.topic import TOPIC_COLUMNS
from logweave.streaming.runner import StreamRun, run_append


class JsonLinesWriter:
    """A row sink writing JSON lines to ``folder/batch=<id>/part-<partition>.jsonl``.

    Files are written through PyArrow's file systems, so ``folder`` may be a local path, an HDFS
    or an object-store URI that every executor can reach.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        self.fs, root = fs.FileSystem.from_uri(self.folder if "://" in self.folder else "file://" + os.path.abspath(self.folder))
        target_dir = f"{root}/batch={epoch_id}"
        self.fs.create_dir(target_dir, recursive=True)
        self.final = f"{target_dir}/part-{partition_id:05d}.jsonl"
        self.tmp = f"{target_dir}/.part-{partition_id:05d}.jsonl.tmp"
        self.handle = self.fs.open_output_stream(self.tmp, compression=None)
        return True

    def process(self, row) -> None:
        self.handle.write((json.dumps(row.asDict(), ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self.handle.close()
        if error is None:
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)


def custom_sink_writer(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Parsed student lines streamed into a caller-defined sink; returns what the sink holds."""
    run = run or StreamRun(work_path(spark, "student_sink"), work_path(spark, "checkpoints"))
    lines = stream_table(spark, data_dir, STUDENT_LINES, ["line_id", "line_no", "line"])
    students = parse_student_line(lines.where(~is_header()), keep=("line_id",))
    query = (
        students.writeStream.foreach(JsonLinesWriter(run.output))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "line_id bigint, name string, age int, gender string, error string"
    return spark.read.schema(schema).json(os.path.join(run.output, "batch=*")).dropDuplicates(["line_id"])


def custom_partitioned_source(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """The topic capture read through the partitioned replay source into a table."""
    use_utc(spark)
    replay.register(spark)
    run = run or StreamRun(work_path(spark, "replayed_topic"), work_path(spark, "checkpoints"))
    stream = spark.readStream.format("topic_capture").option("path", table_path(data_dir, ACCESS_LOG)).load()
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", run.checkpoint)
        .trigger(processingTime="1 second")
        .start(run.output)
    )
    query.processAllAvailable()
    query.stop()
    return spark.read.schema(replay.SCHEMA).parquet(run.output)


WindowFunction = Callable[[pd.DataFrame], dict]

WINDOW_SUMMARY = "messages bigint, traffic bigint, peak_traffic bigint, clients bigint"


def traffic_summary(rows: pd.DataFrame) -> dict:
    """A caller's window function: messages, traffic, largest message and distinct clients."""
    return {
        "messages": len(rows),
        "traffic": int(rows["traffic"].sum()),
        "peak_traffic": int(rows["traffic"].max()),
        "clients": int(rows["client"].nunique()),
    }


def _apply_rows(fn: WindowFunction, schema: str, cols: list[str]):
    """An Arrow-batched UDF calling ``fn`` on each array of row structs as a pandas frame."""
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]

    @F.pandas_udf(schema)
    def run(groups: pd.Series) -> pd.DataFrame:
        out = [fn(pd.DataFrame(list(g), columns=cols)) for g in groups]
        return pd.DataFrame(out, columns=fields)

    return run, fields


def apply_window_function(
    clean: DataFrame,
    fn: WindowFunction,
    schema: str,
    row_cols: list[str],
    key: str = "domain",
    window: str = "1 minute",
    delay: str = "10 seconds",
    merge: WindowFunction | None = None,
    parts: int = 1,
) -> DataFrame:
    """``fn(rows)`` once per (window, key) after the watermark has passed the window's end.

    The window's rows are gathered in state until it closes (append mode), each message once,
    then handed to ``fn`` as a pandas frame by an Arrow-batched UDF. State holds the rows of open
    windows only. With ``merge`` and ``parts > 1`` the rows of a window and key are spread over
    ``parts`` salted groups (by message), ``fn`` summarizes each part when the window closes, and
    a chained windowed aggregate gathers the part summaries for ``merge``; then no state entry
    holds more than about a ``parts``-th of a key's window.
    """
    rows = clean.withWatermark("event_ts", delay)
    cols = [*MESSAGE_KEY, *row_cols]
    run, fields = _apply_rows(fn, schema, cols)
    if merge is None or parts <= 1:
        gathered = rows.groupBy(F.window("event_ts", window).alias("w"), key).agg(
            F.array_distinct(F.collect_list(F.struct(*cols))).alias("_rows")
        )
        applied = gathered.select("w", key, run("_rows").alias("_out"))
    else:
        salt = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(parts))
        gathered = rows.groupBy(F.window("event_ts", window).alias("w"), key, salt.alias("_part")).agg(
            F.array_distinct(F.collect_list(F.struct(*cols))).alias("_rows")
        )
        partial = gathered.select("w", key, run("_rows").alias("_p"))
        merge_run, _ = _apply_rows(merge, schema, fields)
        regathered = partial.groupBy(F.window(F.window_time("w"), window).alias("w"), key).agg(
            F.collect_list(F.col("_p")).alias("_parts")
        )
        applied = regathered.select("w", key, merge_run("_parts").alias("_out"))
    return applied.select(
        F.date_format("w.start", "yyyy-MM-dd HH:mm").alias("window_minute"), key, *[F.col(f"_out.{f}").alias(f) for f in fields]
    )


def fold_windows(
    clean: DataFrame,
    update: Callable[[tuple, pd.DataFrame], tuple],
    start: tuple,
    schema: str,
    row_cols: list[str],
    key: str = "domain",
    window: str = "1 minute",
    delay: str = "10 seconds",
) -> DataFrame:
    """A caller's running fold of each (window, key), emitted when the watermark passes the window's end.

    ``update(values, rows)`` folds some more rows into the values of ``schema``, beginning with
    ``start``. State holds these values and one offset per topic partition, however many messages a
    window has; a timer ends it. Messages of a topic partition must arrive in the order of their
    offsets, so that repeats are known by them.
    """
    names = [field.strip().split(" ")[0] for field in schema.split(",")]
    timed = clean.withWatermark("event_ts", delay).select(F.window("event_ts", window).alias("w"), key, *MESSAGE_KEY, *row_cols)
    timed = timed.select(F.window_time("w").alias("window_end"), key, *MESSAGE_KEY, *row_cols)

    def fold(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            values = state.get
            state.remove()
            yield pd.DataFrame([(*group, *values[:-1])], columns=["window_end", key, *names])
            return
        *values, reached = state.get if state.exists else (*start, "{}")
        before, seen = json.loads(reached), set()
        after = dict(before)
        for rows in batches:
            messages = list(zip(rows["kafka_partition"].astype(str), rows["kafka_offset"].tolist()))
            fresh = []
            for message in messages:
                fresh.append(message not in seen and message[1] > before.get(message[0], -1))
                seen.add(message)
                after[message[0]] = max(after.get(message[0], -1), message[1])
            if any(fresh):
                values = update(tuple(values), rows[fresh])
        state.update((*values, json.dumps(after)))
        state.setTimeoutTimestamp(int(group[0].timestamp() * 1000) + 1)

    kinds = f"window_end timestamp, {key} {timed.schema[key].dataType.simpleString()}, {schema}"
    folded = timed.groupBy("window_end", key).applyInPandasWithState(fold, kinds, f"{schema}, reached string", "append", GroupStateTimeout.EventTimeTimeout)
    # The event time of a window is the last microsecond in it.
    begin = F.col("window_end") + F.expr("INTERVAL 1 MICROSECOND") - F.expr(f"INTERVAL {window}")
    return folded.select(F.date_format(begin, "yyyy-MM-dd HH:mm").alias("window_minute"), key, *names)


def custom_window_function(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """A caller's summary of every closed (minute, domain) window of the log stream."""
    use_utc(spark)
    run = run or StreamRun(work_path(spark, "window_function"), work_path(spark, "checkpoints"))
    topic = stream_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS)
    clean = clean_rows(parse_access_log(topic, extra_fields=("client",)))
    out = apply_window_function(clean, traffic_summary, WINDOW_SUMMARY, ["traffic", "client"])
    run_append(out, run)
    return spark.read.parquet(run.output)
