"""Comma-separated integer messages: good and bad tokens, per-message sums, routing.

A message ``value`` is cut at every comma. Empty pieces are ignored; a piece is a good token when
it is an optional sign and ASCII digits only and fits in 32 bits, otherwise a bad token. All of
this is expressed with higher-order array functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.parse import strict_int

SMALL_LIMIT = 10
SMALL_TAG, BIG_TAG = "small", "big"
# Constant payloads of the two branches (the routed value is a marker, not the token).
SMALL_PAYLOAD, BIG_PAYLOAD = 0, 999


def pieces(value: str = "value") -> Column:
    """All comma-separated pieces, empty ones included; no pieces for a null value."""
    return F.coalesce(F.split(F.col(value), ",", -1), F.array().cast("array<string>"))


def message_sums(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``total`` (64-bit sum of good tokens) and ``bad_tokens`` (count of bad non-empty pieces)."""
    non_empty = F.filter(pieces(value), lambda p: p != "")
    good = F.filter(non_empty, lambda p: strict_int(p).isNotNull())
    total = F.aggregate(good, F.lit(0).cast("bigint"), lambda acc, p: acc + p.cast("bigint"))
    return df.withColumn("total", total).withColumn("bad_tokens", (F.size(non_empty) - F.size(good)).cast("bigint"))


def good_tokens(df: DataFrame, keep: tuple[str, ...] = ("msg_id",), value: str = "value") -> DataFrame:
    """One row per good token: ``keep`` columns, ``pos`` (among all pieces), ``token`` text and ``number``."""
    exploded = df.select(*keep, F.posexplode(pieces(value)).alias("pos", "token"))
    return exploded.withColumn("number", strict_int("token")).where(F.col("number").isNotNull()).withColumn(
        "pos", F.col("pos").cast("int")
    )


def route_small_big(tokens: DataFrame) -> DataFrame:
    """Tag each good token ``small`` (below the limit, negatives included) or ``big``, with the
    branch's constant payload."""
    small = F.col("number") < SMALL_LIMIT
    return tokens.withColumn("tag", F.when(small, F.lit(SMALL_TAG)).otherwise(F.lit(BIG_TAG))).withColumn(
        "payload", F.when(small, F.lit(SMALL_PAYLOAD)).otherwise(F.lit(BIG_PAYLOAD)).cast("int")
    )
