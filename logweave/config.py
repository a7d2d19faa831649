"""Session-level settings the jobs rely on.

All times in this library are UTC instants. Jobs call :func:`use_utc` so that formatting and
truncation to minutes or hours do not depend on the machine's zone.

Jobs that must cut lineage or keep state (checkpoints, staging tables, stream state) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. :func:`shared_dir` reads that
setting and only sets a fresh private folder when the session has none, as in a local test run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (the library defines every time in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session that has none gets a fresh private one. On a cluster that would leave each
    machine with its own part of the data, so there the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if spark.conf.get("spark.master", "local").split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="logweave-")
        spark.conf.set(CHECKPOINT_CONF, path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), *parts, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def shuffle_partitions_for(shuffled_bytes: int, target_bytes: int = 200 * 1024 * 1024, minimum: int = 8) -> int:
    """A ``spark.sql.shuffle.partitions`` value giving shuffle partitions of about ``target_bytes``."""
    return max(minimum, -(-int(shuffled_bytes) // int(target_bytes)))
