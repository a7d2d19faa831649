"""Word splitting and task helpers shared by the text operators.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Lower-casing touches the letters A-Z only, so it never changes a length.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path, work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = r"[\x20\x09-\x0D]+"

#: Bytes of text that one Arrow batch hands to a Python worker, so that memory does not depend on
#: how long the texts are.
BATCH_BYTES = 16 << 20


def words_of(text: str | None) -> list[str]:
    """The words of a text; none for a null text."""
    return WORD.findall(text) if text else []


def lower_ascii(text: str) -> str:
    """The text with A-Z lower-cased and every other character as it was."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_array(text: Column) -> Column:
    """The words of a text column as an array, empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a data folder, or only the named columns of it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select(*columns) if columns else docs


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of a session in bytes as well as in rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes as well as in rows."""
    bound_batches(df.sparkSession)
    return df.mapInArrow(function, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_store(name: str) -> dict:
    """A dict that lives as long as the Python worker, shared by the tasks that reuse it."""
    holder = sys.modules.setdefault("logweave_worker", types.ModuleType("logweave_worker"))
    return holder.__dict__.setdefault(name, {})


def save(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back, which also cuts the lineage."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    saved.written_by_save = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`save` wrote in this run and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.written_by_save)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
