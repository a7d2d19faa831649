"""Batch jobs over comma-separated integer messages (``number_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.numbers import good_tokens, route_small_big
from logweave.sources.tables import NUMBER_LINES, read_table


def side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good token routed to the ``small`` or ``big`` branch with the branch's payload.

    The main output of the routing step is empty by design; callers select a branch with
    ``where(tag == ...)``.
    """
    msgs = read_table(spark, data_dir, NUMBER_LINES, ["msg_id", "value"]).distinct()
    return route_small_big(good_tokens(msgs)).select("msg_id", "pos", "tag", "payload")
