"""A partitioned streaming source that replays a topic capture in broker-time order.

A capture of a topic (Parquet files with ``kafka_partition, kafka_offset, kafka_ts, value``) is
served as a stream whose offset is a broker time: a micro-batch covers everything from the last
committed time to the newest time in the capture, and is read as many tasks, one per topic
partition and slice of broker time, on the executors, as a Kafka source reads its partitions in
parallel. A restarted query resumes from its checkpointed time and reads nothing twice.

The driver only reads Parquet footers (row-group statistics) to find the time range; rows are
read on executors with PyArrow, filtered by slice and partition at the row-group level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
DEFAULT_SLICE_SECONDS = 3600


@dataclass
class SlicePartition(InputPartition):
    """One topic partition of one time slice."""

    path: str
    topic_partition: int
    start_us: int
    end_us: int


def _dataset(path: str):
    import pyarrow.dataset as ds

    return ds.dataset(path, format="parquet")


def _time_range_us(path: str) -> tuple[int, int, list[int]]:
    """Smallest and largest broker time and the topic partitions, from Parquet metadata."""
    import pyarrow.parquet as pq

    lo, hi, parts = None, None, set()
    for frag in _dataset(path).get_fragments():
        meta = pq.ParquetFile(frag.path).metadata
        names = meta.schema.names
        ts_i, p_i = names.index("kafka_ts"), names.index("kafka_partition")
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            ts, pt = rg.column(ts_i).statistics, rg.column(p_i).statistics
            if ts is None or not ts.has_min_max or pt is None or not pt.has_min_max:
                raise ValueError("capture files need min/max statistics on kafka_ts and kafka_partition")
            t0, t1 = _to_us(ts.min), _to_us(ts.max)
            lo = t0 if lo is None else min(lo, t0)
            hi = t1 if hi is None else max(hi, t1)
            parts.update(range(pt.min, pt.max + 1))
    return lo or 0, hi or 0, sorted(parts)


def _to_us(value) -> int:
    import pandas as pd

    return int(pd.Timestamp(value).value // 1000)


class CaptureStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, slice_seconds: int):
        self.path = path
        self.slice_us = slice_seconds * 1_000_000
        self.lo, self.hi, self.parts = _time_range_us(path)

    def initialOffset(self) -> dict:
        return {"end_us": self.lo}

    def latestOffset(self) -> dict:
        self.lo, self.hi, self.parts = _time_range_us(self.path)
        return {"end_us": self.hi + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        out = []
        t = start["end_us"]
        while t < end["end_us"]:
            u = min(t + self.slice_us, end["end_us"])
            out.extend(SlicePartition(self.path, p, t, u) for p in self.parts)
            t = u
        return out

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        import pyarrow as pa
        import pyarrow.dataset as ds

        start = pa.scalar(partition.start_us, pa.timestamp("us", tz="UTC"))
        end = pa.scalar(partition.end_us, pa.timestamp("us", tz="UTC"))
        flt = (ds.field("kafka_partition") == partition.topic_partition) & (ds.field("kafka_ts") >= start) & (
            ds.field("kafka_ts") < end
        )
        table = _dataset(partition.path).to_table(
            columns=["kafka_partition", "kafka_offset", "kafka_ts", "value"], filter=flt
        )
        # Whole Arrow batches go back to Spark, not single rows.
        yield from table.to_batches()

    def commit(self, end: dict) -> None:
        pass


class CaptureSource(DataSource):
    """``spark.readStream.format("topic_capture").option("path", ...)``; option
    ``sliceSeconds`` sets the broker-time width read by one task."""

    @classmethod
    def name(cls) -> str:
        return "topic_capture"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return CaptureStreamReader(self.options["path"], int(self.options.get("sliceSeconds", DEFAULT_SLICE_SECONDS)))


def register(spark) -> None:
    """Make the ``topic_capture`` format available in a session."""
    spark.dataSource.register(CaptureSource)
