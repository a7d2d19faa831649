"""From raw documents to token ids: the filters and transforms of a training corpus, in order.

Every stage is a function of ``(spark, docs, data_dir)``. All but the last return the columns of
``docs``; ``data_dir`` holds the tables that a stage compares the documents with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path
from logweave.llm import byte_bpe, decontaminate, personal_data, simhash_dedup, toxicity
from logweave.llm.text import read_documents, save, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not reject."""
    return toxicity.without_toxic(docs, toxicity.train_on_table(docs, spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.first_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by the name of its kind."""
    redacted = personal_data.redact(docs, personal_data.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, and whether decoding them restores it."""
    path = tokenizer_file(byte_bpe.RANKS)
    encoded = byte_bpe.encode_texts(docs, path)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    restored = byte_bpe.decode_ids(spark, F.col("token_ids"), path) == text
    return encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "restored": restored}).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), f"stage_{name}")
    return docs
