"""Readers for the Parquet tables the jobs consume.

Each reader selects only the columns its jobs use, so the Parquet scan reads no other column
(``ReadSchema`` in the plan), and any filter written afterwards is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweave.config import table_path

ACCESS_LOG = "access_log"
TEXT_LINES = "text_lines"
NUMBER_LINES = "number_lines"
STUDENT_LINES = "student_lines"
MEMBER_ALIASES = "member_aliases"
MEMBER_PLACES = "member_places"
DOMAIN_OWNERS = "domain_owners"

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the input has fewer splits than cores.

    Large unsplittable inputs (one big row group, a gzip file) would otherwise leave the
    CPU-heavy parsing after the scan to a few tasks. Inputs that already split into at least as
    many tasks as there are cores (the normal case for large tables) are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A named Parquet table of ``data_dir``, optionally restricted to ``columns``.

    The column selection is applied to the scan itself (only those columns are read).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Schema of a named table, for declaring stream readers over it."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A named table read as a file stream (new files in its location become new batches)."""
    reader = spark.readStream.schema(table_schema(spark, data_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob rather than the bare file path: a stream over a single-file path is refused.
    df = reader.parquet(table_path(data_dir, name).rstrip("/") + "*")
    return df.select(*columns) if columns else df
