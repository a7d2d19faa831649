"""Per-partition work with a resource opened once per task.

Some row functions need an expensive resource: a connection, a client, a side file. Opening it per
row is wasteful and opening it on the driver does not work on a cluster. :func:`map_with_resource`
opens the resource at the start of each partition, hands it every Arrow batch of that partition and
closes it when the partition ends, also when the function fails (a ``with`` block).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ResourceFactory = Callable[[], AbstractContextManager]
BatchFunction = Callable[[Any, pd.DataFrame], pd.DataFrame]


def map_with_resource(df: DataFrame, open_resource: ResourceFactory, fn: BatchFunction, schema: StructType | str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every pandas batch, with one resource per partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource() as resource:
            for batch in batches:
                yield fn(resource, batch)

    return df.mapInPandas(run, schema)
