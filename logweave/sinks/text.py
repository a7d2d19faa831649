"""Text folders: one line per row, spread over a fixed number of files, replacing the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, num_files: int, line: str | Column = "value") -> int:
    """Write one text line per row into ``num_files`` files under ``path`` (replaced) and return
    the number of lines written, counted in the tasks while writing."""
    counted = Observation("lines_written")
    col = F.col(line) if isinstance(line, str) else line
    lines = df.select(col.cast("string").alias("value")).observe(counted, F.count(F.lit(1)).alias("lines"))
    lines.repartition(num_files).write.mode("overwrite").text(path)
    return int(counted.get["lines"])
