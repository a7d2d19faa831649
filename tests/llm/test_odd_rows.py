"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.llm import byte_bpe, chat_format, decontaminate, personal_data, quality_rules
from logweave.llm import simhash_dedup, token_counts, toxicity, url_filter
from logweave.llm.text import tokenizer_file

LONG = "word " * 60_000
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (5, "one two three four five six"), (5, "one two three four five six"), (None, "no id here"), (6, "Übung日本 ❤")]
CLASHING = ("score", "bits", "node", "component", "n", "row", "words", "lines", "token_ids", "match", "spans", "label", "toxic")
BENCHMARK = [(1, "one two three four five six"), (2, None), (3, "too short")]


@pytest.fixture(params=[TEXTS, []], ids=["odd", "empty"])
def docs(spark, request):
    rows = spark.createDataFrame(request.param, "doc_id bigint, text string")
    return rows.withColumns({c: F.lit("clash") for c in CLASHING})


def results(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quality(docs):
    rows = quality_rules.apply_rules(docs).collect()
    assert len(rows) == docs.count() and all(r.kept is False for r in rows if r.n_words < 10)


def test_token_counts(docs):
    rows = token_counts.count_tokens(docs, tokenizer_file(token_counts.VOCABULARY)).collect()
    assert len(rows) == docs.count() and all((r.n_tokens == 0) == (r.n_bytes == 0) for r in rows)


def test_near_duplicates(docs):
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} <= {1}
    kept = simhash_dedup.first_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not ids or sorted(ids, key=str) == [1, 4, 5, 6, None]


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(1, "one two three four"), (1, "quite another text here"), (1, "one two three four"), (None, "no id at all"), (None, "no id at all"), (2, "one two three four")]
    kept = simhash_dedup.first_of_each_group(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "one two three four"), (1, "quite another text here"), (None, "no id at all")]


def test_decontamination(spark, docs):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id int, text string")
    found = decontaminate.contaminated_documents(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == ([(5, 1)] * 2 if docs.count() else [])
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_personal_data(docs):
    redacted = personal_data.redact(docs, personal_data.train_tagger(docs))
    assert results(redacted.select("doc_id", "text")) == results(docs.select("doc_id", "text"))


def test_toxicity(spark, docs):
    labels = spark.createDataFrame([(5, 1), (5, 1), (6, None), (None, 0), (4, 0)], "doc_id bigint, toxic int")
    rows = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0 for r in toxicity.score_documents(docs, {}).collect())


def test_encoding_restores_the_text(spark, docs):
    path = tokenizer_file(byte_bpe.RANKS)
    encoded = byte_bpe.encode_texts(docs, path)
    restored = encoded.select("doc_id", F.decode(byte_bpe.decode_ids(spark, F.col("token_ids"), path), "UTF-8").alias("text"))
    assert results(restored) == results(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))


def test_urls(spark):
    urls = [(1, None), (2, ""), (3, "no scheme"), (4, "http://"), (5, "HTTP://Example.NET/en/x?q#f"), (5, "a://b://c.org/fr/1"), (6, "x://net"), (7, "x://a.org/fr/" + "y" * 100_000)]
    for rows in (urls, []):
        found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string").withColumn("host", F.lit(1))).collect()
        assert len(found) == len(rows) and all(r.verdict in ("allow", "block") for r in found)
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id int, url string")).collect()
    by_id = {(r.page_id, r.host): (r.path, r.rule) for r in found}
    assert by_id[5, "example.net"] == ("/en/x", "example.net/en/") and by_id[5, "b:"] == ("//c.org/fr/1", None)
    assert by_id[6, "net"] == ("", None) and by_id[1, ""] == ("", None)


def test_conversations(spark):
    # Made-up turns: missing roles, texts and ids, and a repeated row.
    turns = [(1, 0, None, "a"), (1, 1, "assistant", None), (1, 1, "assistant", None), (None, 0, "tool", "b"), (2, None, "system", "")]
    kind = "conv_id int, turn int, role string, text string"
    found = chat_format.repair_conversations(spark.createDataFrame(turns, kind).withColumn("raw", F.lit("clash"))).collect()
    assert len(found) == len(turns)
    assert [(r.role, r.action) for r in sorted(found, key=lambda r: r.position) if r.conv_id == 1] == [("user", "relabel"), ("assistant", "keep"), ("assistant", "merge")]
    assert chat_format.repair_conversations(spark.createDataFrame([], kind)).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert tokenizer_file("x", "folder") == os.path.join("folder", "x")
