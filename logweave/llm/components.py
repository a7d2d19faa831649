"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until every node points at the smallest node it can reach:
each node hands its smallest neighbour to its larger neighbours, then to its smaller ones. All
state is one table of links per round in the shared folder; nothing is gathered on the driver, and
a node with very many links is only ever a join key and a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.text import discard, save


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per ``u``: itself or its smallest neighbour, joined back to the pairs as ``low``."""
    lows = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return pairs.join(lows, "u")


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _to_smaller(links: DataFrame) -> DataFrame:
    near = _smallest(links)
    moved = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(near.select("u", F.col("low").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node in ``links(a, b)``.

    Links may repeat and go either way; links of a node to itself and null ends are ignored.
    """
    current = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        before, current = current, save(_to_smaller(_to_larger(current)).where("u <> v").distinct(), "links")
        discard(before)
        after = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
