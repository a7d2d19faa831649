"""Batch jobs over the access-log topic capture (``access_log``) and the domain lookup.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame. Reading the capture
selects only the columns a job needs; parsing happens once per row, before any shuffle, and the
de-duplication of repeated messages shuffles only the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import use_utc
from logweave.functions.parse import hour_of
from logweave.operators.logs import (
    MESSAGE_KEY,
    clean_access_log,
    one_per_message,
    parse_access_log,
)
from logweave.operators.ordered import max_before
from logweave.operators.relational import bounded_broadcast, top_n_per_group
from logweave.operators.traffic import sliding_traffic, total, traffic_per_hour, traffic_per_minute, with_owner
from logweave.sources.tables import ACCESS_LOG, DOMAIN_OWNERS, read_table

WATERMARK_DELAY_SECONDS = 10


def read_topic(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """The raw messages of the capture with their key and ``extra`` columns."""
    use_utc(spark)
    return read_table(spark, data_dir, ACCESS_LOG, [*MESSAGE_KEY, *extra, "value"])


def read_clean(spark: SparkSession, data_dir: str, extra_fields: tuple[str, ...] = (), keep_ts: bool = False) -> DataFrame:
    """Clean error-level messages of the capture, each once."""
    keep = (*MESSAGE_KEY, "kafka_ts") if keep_ts else tuple(MESSAGE_KEY)
    topic = read_topic(spark, data_dir, *(["kafka_ts"] if keep_ts else []))
    return clean_access_log(topic, keep=keep, extra_fields=extra_fields)


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain lookup, broadcast while it is small."""
    return bounded_broadcast(read_table(spark, data_dir, DOMAIN_OWNERS, ["domain", "owner", "plan", "region"]))


def parse_access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, parsed into level, event time, domain and traffic, with an error reason."""
    parsed = parse_access_log(read_topic(spark, data_dir))
    return one_per_message(parsed).select(*MESSAGE_KEY, "level", "event_ts", "domain", "traffic", "error")


def clean_access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed error-level messages as ``(kafka_partition, kafka_offset, event_ts, domain, traffic)``."""
    return read_clean(spark, data_dir)


def log_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages per reason and broker-arrival hour, to watch input quality."""
    parsed = parse_access_log(read_topic(spark, data_dir, "kafka_ts"), keep=(*MESSAGE_KEY, "kafka_ts"))
    bad = one_per_message(parsed.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "kafka_ts", "error"))
    return bad.groupBy("error", hour_of("kafka_ts").alias("kafka_hour")).agg(F.count(F.lit(1)).alias("messages"))


def domain_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: error-level traffic per event-time minute and domain."""
    return traffic_per_minute(read_clean(spark, data_dir))


def domain_traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-level traffic and message count per event hour and domain."""
    return traffic_per_hour(read_clean(spark, data_dir), "domain").select("hour", "domain", "traffic", "messages")


def country_traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-level traffic and message count per reporting country and event hour."""
    clean = read_clean(spark, data_dir, extra_fields=("country",))
    return traffic_per_hour(clean, "country").select("hour", "country", "traffic", "messages")


def domain_traffic_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute error-level traffic per domain, in windows starting every minute."""
    return sliding_traffic(read_clean(spark, data_dir))


def level_counts_per_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed messages of every level per event hour and domain, with their traffic."""
    parsed = parse_access_log(read_topic(spark, data_dir))
    ok = one_per_message(parsed.where(F.col("error").isNull()).drop("error"))
    return ok.groupBy(hour_of("event_ts").alias("hour"), "domain", "level").agg(
        F.count(F.lit(1)).alias("messages"), total().alias("traffic")
    )


def error_share_per_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error-level messages among well-formed messages per event hour and domain."""
    parsed = parse_access_log(read_topic(spark, data_dir))
    ok = one_per_message(parsed.where(F.col("error").isNull()).drop("error"))
    counts = ok.groupBy(hour_of("event_ts").alias("hour"), "domain").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("level") == "E", F.lit(1))).alias("error_messages"),
    )
    return counts.withColumn("error_share", F.round(F.col("error_messages") / F.col("messages"), 6))


def top_minutes_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three minutes of each domain with the most error-level traffic."""
    per_minute = domain_traffic_per_minute(spark, data_dir)
    top = top_n_per_group(per_minute, ["domain"], [F.col("traffic").desc(), F.col("window_minute").asc()], 3)
    return top.select("domain", "rank", "window_minute", "traffic")


def top_domains_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten domains with the most error-level traffic in each event hour."""
    hourly = traffic_per_hour(read_clean(spark, data_dir), "domain")
    top = top_n_per_group(hourly, ["hour"], [F.col("traffic").desc(), F.col("domain").asc()], 10)
    return top.select("hour", "rank", "domain", "traffic")


def top_clients_per_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five clients sending the most error-level traffic to each domain per event hour."""
    clean = read_clean(spark, data_dir, extra_fields=("client",))
    per_client = clean.groupBy(hour_of("event_ts").alias("hour"), "domain", "client").agg(
        total().alias("traffic")
    )
    top = top_n_per_group(per_client, ["hour", "domain"], [F.col("traffic").desc(), F.col("client").asc()], 5)
    return top.select("hour", "domain", "rank", "client", "traffic")


def distinct_clients_per_domain_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses per event hour and domain over well-formed messages.

    The count is exact, which meets any error bound: Spark's HyperLogLog++ sketch has no exact
    mode for small sets, so in a group of a few dozen clients one hash collision already costs
    more than 5%. ``count_distinct`` runs as a two-level aggregation (distinct (hour, domain,
    client) triples, then a count per group), both levels combining inside tasks before their
    shuffle, so no group is gathered in one task. Repeated messages do not change a distinct
    count, so no de-duplication of messages is needed.
    """
    parsed = parse_access_log(read_topic(spark, data_dir), extra_fields=("client",))
    ok = parsed.where(F.col("error").isNull())
    return ok.groupBy(hour_of("event_ts").alias("hour"), "domain").agg(F.count_distinct("client").alias("clients"))


def traffic_quantiles_per_domain_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of error-level traffic per event hour and domain.

    ``percentile_approx`` keeps a mergeable quantile summary per group (accuracy 10,000: rank error
    at most n/10,000) and returns values that occur in the group.
    """
    clean = read_clean(spark, data_dir)
    q = F.percentile_approx("traffic", [0.5, 0.95, 0.99], 10000)
    agg = clean.groupBy(hour_of("event_ts").alias("hour"), "domain").agg(q.alias("q"))
    return agg.select("hour", "domain", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def heavy_domains_per_hour_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of an event hour's clean messages, with their counts.

    Counts per (hour, domain) are exact and combine partially before the shuffle; the hour totals
    are a second small aggregate joined back, so no hour's rows are ever gathered in one task.
    """
    clean = read_clean(spark, data_dir).select(hour_of("event_ts").alias("hour"), "domain")
    counts = clean.groupBy("hour", "domain").agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("hour").agg(F.sum("messages").alias("_n"))
    return (
        counts.join(totals, "hour")
        .where(F.col("messages") >= F.lit(share) * F.col("_n"))
        .select("hour", "domain", "messages")
    )


def domain_traffic_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute domain traffic with owner, plan and region from the domain lookup."""
    per_minute = domain_traffic_per_minute(spark, data_dir)
    return with_owner(per_minute, read_owners(spark, data_dir)).select(
        "window_minute", "domain", "traffic", "owner", "plan", "region"
    )


def owner_traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-level traffic per owning organisation and event hour; unknown owners form one group.

    Traffic is first summed per (hour, domain), so the lookup join sees one row per domain and hour
    rather than one per message.
    """
    hourly = traffic_per_hour(read_clean(spark, data_dir), "domain")
    owned = with_owner(hourly, read_owners(spark, data_dir), ("owner",))
    return owned.groupBy("hour", "owner").agg(
        total().alias("traffic"), F.count_distinct("domain").alias("domains")
    )


def plan_traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-level traffic per service plan and event hour, with the number of domains and
    messages; domains without a lookup row form a null-plan group.

    Traffic is summed per (hour, domain) first, so the lookup join sees one row per domain and
    hour rather than one per message.
    """
    clean = read_clean(spark, data_dir)
    hourly = traffic_per_hour(clean, "domain")
    planned = with_owner(hourly, read_owners(spark, data_dir), ("plan",))
    return planned.groupBy("hour", "plan").agg(
        total().alias("traffic"),
        F.count_distinct("domain").alias("domains"),
        F.sum("messages").cast("bigint").alias("messages"),
    )


def late_log_rows(spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Clean messages that arrive after the event-time watermark passed the end of their minute.

    The watermark of a row is the largest event time of the clean rows before it in arrival order
    (kafka_ts, kafka_partition, kafka_offset), minus the delay. The running maximum is a
    distributed prefix scan (:func:`logweave.operators.ordered.max_before`).
    """
    clean = read_clean(spark, data_dir, keep_ts=True)
    scanned = max_before(clean, "kafka_ts", ["kafka_partition", "kafka_offset"], "event_ts", "_seen")
    watermark = F.col("_seen") - F.make_interval(secs=F.lit(delay_seconds))
    window_end = F.date_trunc("minute", "event_ts") + F.expr("INTERVAL 1 MINUTE")
    return scanned.where(window_end <= watermark).select(
        *MESSAGE_KEY, "event_ts", "domain", "traffic", "kafka_ts", watermark.alias("watermark")
    )


def late_rows_per_domain_hour(spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Late clean messages (see :func:`late_log_rows`) counted per event hour and domain, with
    their traffic and the largest lateness behind the watermark, to size the watermark delay."""
    late = late_log_rows(spark, data_dir, delay_seconds)
    behind = F.unix_micros("watermark") - F.unix_micros(F.date_trunc("minute", "event_ts") + F.expr("INTERVAL 1 MINUTE"))
    return late.groupBy(hour_of("event_ts").alias("hour"), "domain").agg(
        F.count(F.lit(1)).alias("late_messages"),
        total().alias("late_traffic"),
        (F.max(behind) / 1_000_000).cast("double").alias("max_seconds_behind"),
    )


def domain_traffic_index_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index: str = "domain-traffic",
    bulk_size: int = 1000,
) -> DataFrame:
    """Per-minute domain traffic as search-index documents with a stable id per (minute, domain).

    The documents are written once to ``out_dir/documents`` and from there as bulk request files
    of at most ``bulk_size`` documents to ``out_dir/bulk``, ready to be sent (or sent again: the
    ids make a resend replace, not add). Returns the written documents.
    """
    from logweave.config import work_path
    from logweave.sinks.search_index import index_documents, write_bulk_files

    out_dir = out_dir or work_path(spark, "index_documents")
    docs_path = f"{out_dir}/documents"
    index_documents(domain_traffic_per_minute(spark, data_dir)).write.mode("overwrite").parquet(docs_path)
    docs = spark.read.parquet(docs_path)
    write_bulk_files(docs, f"{out_dir}/bulk", index, bulk_size)
    return docs


def partition_log_by_domain(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Clean rows laid out so that all rows of a domain sit in one partition."""
    from logweave.operators.layout import partition_by_key

    return partition_by_key(read_clean(spark, data_dir), ["domain"], partitions)


def range_partition_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Clean rows laid out in partitions of disjoint, ordered event-time ranges (unsorted inside)."""
    from logweave.operators.layout import partition_by_range

    return partition_by_range(read_clean(spark, data_dir), ["event_ts"], partitions)


def rebalance_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw messages spread round-robin over a chosen number of near-equal partitions."""
    from logweave.operators.layout import rebalance

    topic = read_table(spark, data_dir, ACCESS_LOG, ["kafka_partition", "kafka_offset", "kafka_ts", "value"])
    return rebalance(topic, partitions)


def union_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two log streams of one shape (even and odd topic partitions) merged, duplicates kept."""
    topic = read_table(spark, data_dir, ACCESS_LOG, ["kafka_partition", "kafka_offset", "kafka_ts", "value"])
    even = topic.where(F.col("kafka_partition") % 2 == 0)
    odd = topic.where(F.col("kafka_partition") % 2 != 0)
    return even.unionByName(odd)


__all__ = [
    "parse_access_log_table",
    "clean_access_log_table",
    "log_error_counts",
    "domain_traffic_per_minute",
    "domain_traffic_per_hour",
    "country_traffic_per_hour",
    "domain_traffic_sliding",
    "level_counts_per_domain_hour",
    "top_minutes_per_domain",
    "top_domains_per_hour",
    "top_clients_per_domain_hour",
    "distinct_clients_per_domain_hour_approx",
    "traffic_quantiles_per_domain_hour_approx",
    "heavy_domains_per_hour_approx",
    "domain_traffic_enriched",
    "owner_traffic_per_hour",
    "late_log_rows",
    "domain_traffic_index_documents",
    "partition_log_by_domain",
    "range_partition_log",
    "rebalance_log",
    "union_log_streams",
]
