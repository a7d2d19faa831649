"""Jobs over raw student CSV lines (``student_lines``).

Each line is identified by ``line_id``; repeated rows of one id are copies and count once. Header
lines (the first line of a file spelling ``name,age,gender`` in any case and spacing) are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import work_path
from logweave.operators.partitions import map_with_resource
from logweave.operators.students import is_header, parse_student_line
from logweave.sources.tables import STUDENT_LINES, read_table


def _lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    df = read_table(spark, data_dir, STUDENT_LINES, ["line_id", "line_no", *extra, "line"])
    return df.distinct().where(~is_header())


def parse_student_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every non-header line parsed into name, age and gender, with an error reason when it fails.

    Lines with an error are also written, unchanged, to the ``quarantine`` folder with their reason.
    """
    lines = _lines(spark, data_dir)
    failed = parse_student_line(lines, keep=("line_id", "line")).where(F.col("error").isNotNull())
    failed.select("line_id", "line", "error").write.mode("overwrite").parquet(quarantine or work_path(spark, "failed_students"))
    return parse_student_line(lines)


def parsed_students(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Parsed lines without an error."""
    parsed = parse_student_line(_lines(spark, data_dir, *extra), keep=("line_id", *extra))
    return parsed.where(F.col("error").isNull()).drop("error")


def students_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender value as written: students, age sum, youngest and oldest age."""
    return parsed_students(spark, data_dir).groupBy("gender").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("age").cast("bigint").alias("age_sum"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (name, age, gender) with the number of lines and files it appears on.

    Parsed rows are one per line id already, so lines are a plain count; only the file count is
    a distinct aggregate, which Spark plans as two partial aggregations without row expansion.
    """
    return parsed_students(spark, data_dir, "file_name").groupBy("name", "age", "gender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
    )


@contextmanager
def record_formatter() -> Iterator:
    """A per-task resource turning parsed students into ``name,age,gender`` records.

    It stands for any client a partition needs once (a connection, a side file): it is entered
    when the partition starts and left when it ends, failures included.
    """

    def fmt(batch: pd.DataFrame) -> pd.DataFrame:
        record = batch["name"].astype(str) + "," + batch["age"].astype("Int64").astype(str) + "," + batch["gender"].astype(str)
        return pd.DataFrame({"line_id": batch["line_id"], "record": record})

    yield fmt


def students_per_partition_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed students formatted partition by partition, with one resource per partition."""
    students = parsed_students(spark, data_dir)
    return map_with_resource(students, record_formatter, lambda fmt, batch: fmt(batch), "line_id bigint, record string")
