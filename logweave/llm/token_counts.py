"""Token counts of documents, as a byte-level BPE vocabulary file of the tokenizers library gives.

A byte-level BPE encodes each pre-token on its own, so a text's count is the sum over its
pre-tokens. Two tiers answer nearly all of them without encoding anything: a broadcast table with
the lengths of the corpus's frequent pre-tokens, then a cache in each Python worker, filled by the
library on a miss. Pre-tokens never travel between tasks; to find the frequent ones, each task
passes on only its own most frequent entries. The table changes the speed, never a count.

Defined results: a null text counts as an empty one (no bytes, no tokens); repeated rows are counted
each; other columns are not read.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text import map_batches, read_documents, tokenizer_file, worker_store

VOCABULARY = "byte_bpe_50k.json"
TABLE_SIZE = 32_768
CACHE_SIZE = 1_000_000
TOKEN_LIMIT = 1024

#: The published split pattern of the byte-level pre-tokenizer.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that every Unicode version since 7.0 puts in the same class. A text with any other one
#: is split by the tokenizer's own pre-tokenizer, whose tables may be of another version.
UNSETTLED = re.compile("[^\x00-՗Ḁ-ỿ‐-‧€ぁ-ゖァ-ヺ一-鿌가-힣]")


class _Lengths(dict):
    """Token counts by pre-token, at first the frequent ones; a missing one is encoded and kept."""

    def __init__(self, tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pre_token: str) -> int:
        if len(self) > CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        self[pre_token] = n = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return n


def frequent_pre_tokens(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The most frequent pre-tokens made of a space and letters, over all texts.

    Each task keeps a bounded count table and hands over its ``size`` largest entries.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(text.split(" "))
            if len(seen) > 16 * size:
                seen = Counter(dict(seen.most_common(4 * size)))
        top = [(w, n) for w, n in seen.most_common(size) if w.isalpha()]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [n for _, n in top]})

    each = map_batches(docs.select("text").where("text IS NOT NULL"), count, "word string, n long")
    top = each.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [" " + row.word for row in top.collect()]


def count_tokens(docs: DataFrame, vocabulary: str, table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer file that the machine running this call can read.
    """
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    frequent = frequent_pre_tokens(docs, table_size)
    lengths = [len(e) for e in tokenizer.encode_batch(frequent, add_special_tokens=False)]
    shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, definition, dict(zip(frequent, lengths))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        key, definition, table = shared.value
        store = worker_store("token_counts")
        if store.get("key") != key:
            store.update(key=key, lengths=_Lengths(Tokenizer.from_str(definition), table))
        lengths = store["lengths"]
        split = regex.compile(PRE_TOKEN).findall
        special = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        own_split = lengths.tokenizer.pre_tokenizer.pre_tokenize_str

        def tokens(text: str) -> int:
            total = -1
            for part in special.split(text):  # each special string between two parts is one token
                total += 1
                if UNSETTLED.search(part):
                    pieces = [part[a:b] for _, (a, b) in own_split(part)]
                else:
                    pieces = split(part)
                total += sum(map(lengths.__getitem__, pieces))
            return total

        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = pa.array([tokens(t) for t in texts.to_pylist()], pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    return map_batches(docs.select("doc_id", "text"), count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def documents_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of every document in bytes and tokens, marking those over the context limit."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return count_tokens(docs, tokenizer_file(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
