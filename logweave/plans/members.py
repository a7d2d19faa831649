"""Joins, co-groups and per-member folds over member names (``member_aliases``) and sightings
(``member_places``).

Strings compare in binary order (upper case before lower case, a leading space first). Where a
job works on distinct rows, exact repeats are removed with ``dropDuplicates`` before any join, so
a repeat never multiplies join output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import relational as rel
from logweave.sources.tables import MEMBER_ALIASES, MEMBER_PLACES, read_table


def _aliases(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, MEMBER_ALIASES, ["member_id", "alias", "added_ts"])
    return df.dropDuplicates() if distinct else df


def _places(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, MEMBER_PLACES, ["member_id", "place", "seen_ts"])
    return df.dropDuplicates() if distinct else df


def join_aliases_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a distinct alias row and a distinct place row of the same member.

    The result is the full product per member, so a member with a large share of both sides is
    joined in salted parts (:func:`~logweave.operators.relational.salted_join`): its pairs are
    formed by many tasks instead of one.
    """
    a = _aliases(spark, data_dir)
    p = _places(spark, data_dir)
    return rel.salted_join(a, p, "member_id").select("member_id", "alias", "place")


def cogroup_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member of the alias side: smallest alias, largest place (``'_'`` without place rows)."""
    out = rel.cogroup_first_last(
        _aliases(spark, data_dir, distinct=False), _places(spark, data_dir, distinct=False), "member_id", "alias", "place"
    )
    return out.withColumnRenamed("has_right", "has_place")


def cogroup_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: a ``min`` row and a ``max`` row of its aliases, even when they are equal."""
    return rel.cogroup_extremes(_aliases(spark, data_dir, distinct=False), "member_id", "alias")


def cogroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member seen on either side: distinct alias rows and distinct place rows (0 if none)."""
    return rel.cogroup_counts(_aliases(spark, data_dir), _places(spark, data_dir), "member_id", "aliases", "places")


def first_aliases_per_member(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per member, its first ``n`` non-null aliases by alias, then time added."""
    a = _aliases(spark, data_dir).where(F.col("alias").isNotNull())
    top = rel.top_n_per_group(a, ["member_id"], [F.col("alias").asc(), F.col("added_ts").asc()], n)
    return top.select("member_id", "rank", "alias", "added_ts")


def join_top3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Alias-place pairs of each member, keeping the first ``n`` by alias, place, then times.

    Pairs are ordered by (alias, place, added_ts, seen_ts). A pair among the first ``n`` can only
    use one of the member's first ``n`` aliases by (alias, added_ts) and first ``n`` places by
    (place, seen_ts): any other alias or place has ``n`` rows before it that form earlier pairs.
    So each side is cut to ``n`` rows per member before the join, and a member with hundreds of
    names joins at most ``n * n`` pairs instead of all of them.
    """
    alias_order = [F.col("alias").asc_nulls_last(), F.col("added_ts").asc()]
    place_order = [F.col("place").asc_nulls_last(), F.col("seen_ts").asc()]
    a = rel.top_n_per_group(_aliases(spark, data_dir), ["member_id"], alias_order, n, "_ra").drop("_ra")
    p = rel.top_n_per_group(_places(spark, data_dir), ["member_id"], place_order, n, "_rp").drop("_rp")
    pairs = a.join(p, "member_id")
    order = [
        F.col("alias").asc_nulls_last(),
        F.col("place").asc_nulls_last(),
        F.col("added_ts").asc(),
        F.col("seen_ts").asc(),
    ]
    top = rel.top_n_per_group(pairs, ["member_id"], order, n)
    return top.select("member_id", "rank", "alias", "place")


def aliases_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: distinct alias rows, distinct non-null alias values, first and last time added."""
    return _aliases(spark, data_dir).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("alias_rows"),
        F.count_distinct("alias").alias("distinct_aliases"),
        F.min("added_ts").alias("first_added"),
        F.max("added_ts").alias("last_added"),
    )


def members_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: distinct members seen there, sightings, and the last sighting."""
    p = _places(spark, data_dir).where(F.col("place").isNotNull())
    return p.groupBy("place").agg(
        F.count_distinct("member_id").alias("members"),
        F.count(F.lit(1)).alias("visits"),
        F.max("seen_ts").alias("last_seen"),
    )
