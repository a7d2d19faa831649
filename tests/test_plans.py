"""Physical-plan checks: scans read only needed columns, native jobs run no Python, no job
funnels its rows through one partition, small lookups are broadcast, top-N limits per task."""

from __future__ import annotations

import pytest

from logweave.plans import logs, members, numbers, students, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = [
    logs.parse_access_log_table, logs.domain_traffic_per_minute, logs.domain_traffic_sliding,
    logs.top_clients_per_domain_hour, logs.heavy_domains_per_hour_approx, logs.owner_traffic_per_hour,
    logs.distinct_clients_per_domain_hour_approx, logs.traffic_quantiles_per_domain_hour_approx,
    members.join_top3, members.cogroup_min_max, members.cogroup_counts, numbers.side_output_routing,
    students.parse_student_lines, words.batch_word_count, words.word_count_keep_empty, words.tokenize_lines,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_run_no_python_and_no_single_partition(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SinglePartition" not in text


def test_flagship_scan_reads_only_needed_columns(spark, sf001):
    text = plan(logs.domain_traffic_per_minute(spark, sf001))
    read_schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "value" in read_schema and "kafka_ts" not in read_schema and "topic" not in read_schema


def test_hour_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = logs.clean_access_log_table(spark, sf001).where(F.col("kafka_partition") == 3)
    text = plan(df)
    pushed = text[text.index("PushedFilters: ") :].split("]")[0]
    assert "EqualTo(kafka_partition,3)" in pushed


def test_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(logs.domain_traffic_enriched(spark, sf001))


def test_top_n_limits_inside_tasks(spark, sf001):
    assert "WindowGroupLimit" in plan(members.join_top3(spark, sf001))
    assert "WindowGroupLimit" in plan(logs.top_domains_per_hour(spark, sf001))


def test_message_dedup_is_a_partial_aggregate(spark, sf001):
    text = plan(logs.clean_access_log_table(spark, sf001))
    assert text.count("HashAggregate") >= 2  # map-side partial dedup before the shuffle, final after
