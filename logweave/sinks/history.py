"""A table of messages stored by hour, filled in increments that may repeat or run again.

Files lie under ``hour_key=<hour>/increment=<n>``. An increment reads and writes only the hours its
messages belong to, so its cost does not grow with the history. Running it again replaces what it
wrote before, also when it had failed halfway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.config import path_exists

HOUR = "hour_key"
HOUR_FORMAT = "%Y-%m-%d-%H"
INCREMENT = "increment"
_PLACE = f"{HOUR} string, {INCREMENT} bigint"


def hour_key(ts: str | Column) -> Column:
    """The hour of an instant as a folder name; rows without one have a folder of their own."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd-HH"), F.lit("none"))


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write the rows by partition, replacing only partitions that have rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


class HistoryTable:
    """Messages under ``path``, each stored once; ``keys`` name a message."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, hours: list[str] | None = None) -> DataFrame:
        """The stored rows with their place, of all hours or only of those given, whose folders alone are listed."""
        schema = StructType([*self.schema.fields, *StructType.fromDDL(_PLACE).fields])
        paths = [self.path] if hours is None else [f"{self.path}/{HOUR}={hour}" for hour in hours]
        paths = [path for path in paths if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def add(self, rows: DataFrame, ts: str, increment: int) -> list[str]:
        """Store an increment's rows under the hour of ``ts``; return the hours it touches.

        The increment is read once and kept by the executors until it is stored. Only rows whose keys lie
        within the range of the increment's keys can repeat in it, so files with none of them are skipped.
        """
        placed = rows.select(*self.schema.names, hour_key(ts).alias(HOUR)).distinct().persist()
        try:
            ranges = [F.struct(F.min(key), F.max(key)).alias(key) for key in self.keys]
            hours, *ranges = placed.agg(F.collect_set(HOUR), *ranges).first()
            if hours:
                others = self.read(hours).where(F.col(INCREMENT) != increment).select(*self.keys, HOUR)
                for key, (least, most) in zip(self.keys, ranges):
                    others = others.where(F.col(key).between(F.lit(least), F.lit(most)))
                fresh = placed.join(others, [*self.keys, HOUR], "left_anti").withColumn(INCREMENT, F.lit(increment).cast("bigint"))
                replace_partitions(fresh.select(*self.schema.names, HOUR, INCREMENT), self.path, HOUR, INCREMENT)
        finally:
            placed.unpersist()
        return hours
