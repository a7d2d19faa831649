"""Approximate queries stay within their error bounds against exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

from logweave.plans import logs, words
from logweave.plans.logs_sql import PARSED_LOG
from oracle import run_sql


def _key(ts, *rest):
    return (ts.replace(tzinfo=None) if hasattr(ts, "replace") else ts, *rest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    exact = run_sql(PARSED_LOG + """
        SELECT date_trunc('hour', event_ts) AS hour, domain, count(DISTINCT client) AS n
        FROM parsed WHERE error IS NULL GROUP BY 1, 2""", folder)
    truth = {_key(r.hour.to_pydatetime(), r.domain): r.n for r in exact.itertuples()}
    got = {_key(r.hour, r.domain): r.clients for r in logs.distinct_clients_per_domain_hour_approx(spark, folder).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[k] - truth[k]) <= 0.05 * truth[k] for k in truth)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    values = run_sql(PARSED_LOG + """
        SELECT date_trunc('hour', event_ts) AS hour, domain, list(traffic ORDER BY traffic) AS v
        FROM clean GROUP BY 1, 2""", folder)
    sorted_values = {_key(r.hour.to_pydatetime(), r.domain): list(r.v) for r in values.itertuples()}
    rows = logs.traffic_quantiles_per_domain_hour_approx(spark, folder).collect()
    assert len(rows) == len(sorted_values)
    for r in rows:
        v = sorted_values[_key(r.hour, r.domain)]
        n = len(v)
        assert r.p50 <= r.p95 <= r.p99
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            first, last = v.index(got) + 1, n - v[::-1].index(got)
            # A value covers the ranks from first - 1 to last (as a step of the sorted values).
            assert first - 1 - 0.01 * n <= q * n <= last + 0.01 * n, (q, got, n)


def test_distinct_words_within_five_percent(spark, sf001):
    exact = run_sql("""
        WITH lines AS (SELECT DISTINCT ON (line_id) line_id, arrival_ts, line FROM text_lines)
        SELECT date_trunc('hour', arrival_ts) AS hour,
               count(DISTINCT w) AS n
        FROM (SELECT arrival_ts, unnest(list_filter(string_split(lower(line), ' '), lambda t: t <> '')) AS w FROM lines)
        GROUP BY 1""", sf001)
    truth = {r.hour.to_pydatetime().replace(tzinfo=None): r.n for r in exact.itertuples()}
    got = {r.hour: r.words for r in words.distinct_words_per_hour_approx(spark, sf001).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[k] - truth[k]) <= 0.05 * truth[k] for k in truth)
