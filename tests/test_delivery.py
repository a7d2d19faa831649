"""Search-index documents and bulk requests."""

from __future__ import annotations

import json

from logweave.sinks import search_index


def test_documents_have_stable_distinct_ids(spark):
    df = spark.createDataFrame(
        [("2026-03-02 10:10", "a.example.com", 5), ("2026-03-02 10:10", "b.example.com", 7), ("2026-03-02 10:11", "a.example.com", 1)],
        "window_minute string, domain string, traffic bigint",
    )
    docs = search_index.index_documents(df).collect()
    assert len({d.doc_id for d in docs}) == 3
    for d in docs:
        assert json.loads(d.document) == {"window_minute": d.window_minute, "domain": d.domain, "traffic": d.traffic}
    again = search_index.index_documents(df).collect()
    assert sorted(d.doc_id for d in docs) == sorted(d.doc_id for d in again)


def test_bulk_files_hold_at_most_bulk_size_documents(spark, scratch):
    df = spark.createDataFrame([(f"2026-03-02 10:{i % 60:02d}", f"d{i}.example.com", i) for i in range(25)],
                               "window_minute string, domain string, traffic bigint").coalesce(1)
    search_index.write_bulk_files(search_index.index_documents(df), scratch, "traffic", bulk_size=10)
    files = spark.read.text(scratch, wholetext=True).collect()
    sizes = sorted(len(f.value.strip("\n").split("\n")) // 2 for f in files)
    assert sizes == [5, 10, 10]


def test_sender_fills_requests():
    sent = []
    search_index.send_bulk([(str(i), "{}") for i in range(7)], lambda documents: sent.append(len(documents)) or [], bulk_size=3)
    assert sent == [3, 3, 1]


def test_index_documents_job_writes_every_row_once(spark, sf001, scratch):
    from logweave.plans import logs

    docs = logs.domain_traffic_index_documents(spark, sf001, out_dir=scratch, bulk_size=500)
    per_minute = logs.domain_traffic_per_minute(spark, sf001)
    assert docs.count() == per_minute.count() == docs.select("doc_id").distinct().count()
    bulk_lines = spark.read.text(f"{scratch}/bulk").count()
    assert bulk_lines == 2 * docs.count()
