"""Byte-level BPE encoding and decoding of texts by a rank file.

A text is split by a pattern, and each piece is encoded on its own: starting from single bytes, the
neighbours whose union has the lowest rank are merged until no union has a rank.

The corpus's most frequent words are distinct words encoded once, by Spark's higher-order functions
folding the merges over arrays of bytes with the ranks as a literal. Their ids are broadcast, a
table of fixed size. The long tail of words is folded by the same rule where it occurs, once per
worker: joining it back to the texts would move more data than the texts hold.

Decoding looks up the bytes of every id and concatenates them, which restores the text exactly.

Defined results: a null text is encoded as an empty one and has no ids; repeated rows are encoded
each; special tokens do not exist, their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import json
import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.text import bound_batches, read_documents, tokenizer_file, worker_store
from logweave.llm.token_counts import PRE_TOKEN, frequent_pre_tokens

RANKS = "byte_bpe_multi_50k.tiktoken"
FREQUENT_WORDS = 16_384
FREQUENT_LENGTH = 24
CACHE_SIZE = 1_000_000
BUCKETS = 1 << 12
LONG_PIECE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: hexadecimal tokens in small maps, spread by checksum.

    Spark searches a map entry by entry, so one large map would be slow to look things up in.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed, and held in the plan, once."""
    return F.transform(F.array(value), use)[0]


def fold_merges(word: Column, ranks: Column) -> Column:
    """The ids of a non-empty word, with built-in functions only; ``ranks`` comes from ``rank_map``."""
    return _bind(ranks, lambda bound: _folded(word, bound))


def _folded(word: Column, ranks: Column) -> Column:
    rank = lambda token: F.try_element_at(F.get(ranks, (F.crc32(token) % BUCKETS).cast("int")), token)
    union = lambda parts, i: F.concat(F.get(parts, i), F.get(parts, i + 1))

    def merge_lowest(parts: Column) -> Column:
        unions = F.transform(F.sequence(F.lit(0), F.size(parts) - 2), lambda i: rank(union(parts, i)))

        def merge(found: Column) -> Column:
            at = F.array_position(found, F.array_min(found)).cast("int")
            merged = F.concat(F.slice(parts, 1, at - 1), F.array(union(parts, at - 1)), F.slice(parts, at + 2, F.size(parts)))
            return F.when(F.array_min(found).isNull(), parts).otherwise(merged)

        return F.when(F.size(parts) < 2, parts).otherwise(_bind(unions, merge))

    single = F.regexp_extract_all(F.hex(F.encode(word, "UTF-8")), F.lit(".."), 0)
    folded = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), single, lambda parts, _: merge_lowest(parts))
    whole = rank(F.hex(F.encode(word, "UTF-8")))
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(folded, rank))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece, by the same rule as ``fold_merges``.

    The rank of each union is kept, so that a merge looks up its two new neighbours only.
    """
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    never = len(ranks) + 256
    parts = [piece[i : i + 1] for i in range(len(piece))]
    unions = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while unions and (low := min(unions)) < never:
        i = unions.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del unions[i]
        if i < len(unions):
            unions[i] = ranks.get(parts[i] + parts[i + 1], never)
        if i:
            unions[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a long piece, with the unions in a heap, so that time grows little faster than length."""
    size = len(piece)
    ends, before, whole = list(range(1, size + 1)), list(range(-1, size - 1)), [True] * size
    unions: list[tuple[int, int, int]] = []

    def offer(start: int, end: int) -> None:
        if (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(unions, (rank, start, end))

    for i in range(size - 1):
        offer(i, i + 2)
    while unions:
        _, start, end = heapq.heappop(unions)
        middle = ends[start]
        if not whole[start] or middle >= size or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[start], whole[middle] = end, False
        if end < size:
            before[end] = start
            offer(start, ends[end])
        if before[start] >= 0:
            offer(before[start], end)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class _Encoded(dict):
    """Ids by piece, as the bytes of 32-bit numbers; at first the frequent words'."""

    def __init__(self, frequent: dict[str, bytes], ranks: dict[bytes, int]) -> None:
        super().__init__(frequent)
        self.frequent, self.ranks = frequent, ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) > CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        self[piece] = ids = np.array(merge_bytes(piece.encode("utf-8"), self.ranks), np.int32).tobytes()
        return ids


def _encoder(shared: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        key, frequent, ranks = shared.value
        store = worker_store("byte_bpe")
        if store.get("key") != key:
            store.update(key=key, ids=_Encoded(frequent, ranks))
        ids, split = store["ids"], regex.compile(PRE_TOKEN).findall
        encoded = [b"".join(map(ids.__getitem__, split(t))) if t else b"" for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return encode


def encode_texts(docs: DataFrame, rank_file: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with a new column ``token_ids``, replacing any column of that name."""
    spark = docs.sparkSession
    ranks = read_ranks(rank_file)
    chosen = [w for w in frequent_pre_tokens(docs, frequent_words) if len(w) <= FREQUENT_LENGTH]
    # Merging can only make tokens that are part of a word, so the literal needs no others.
    parts = {b[i:j] for b in (w.encode("utf-8") for w in chosen) for i in range(len(b)) for j in range(i + 1, len(b) + 1)}
    literal = rank_map({p: ranks[p] for p in parts & ranks.keys()})
    words = spark.createDataFrame([(w,) for w in chosen], "word string")
    folded = words.select("word", fold_merges(F.col("word"), literal).alias("ids")).toArrow().to_pydict()
    frequent = {w: np.array(ids, np.int32).tobytes() for w, ids in zip(folded["word"], folded["ids"])}
    shared = spark.sparkContext.broadcast((uuid.uuid4().hex, frequent, ranks))
    bound_batches(spark)
    return docs.withColumn("token_ids", _encoder(shared)(F.col("text")))


def decode_ids(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that arrays of ids stand for."""
    ranks = read_ranks(rank_file)
    shared = spark.sparkContext.broadcast(sorted(ranks, key=ranks.get))

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        # Taking the pieces of all ids lays their bytes end to end; a text is a stretch of that.
        pieces = pa.array(shared.value, pa.large_binary()).take(arrays.flatten())
        _, offsets, data = pieces.buffers()
        starts = np.frombuffer(offsets, np.int64)[: len(pieces) + 1]
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        ends = starts[np.cumsum([0, *lengths])].astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(ends), data])

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document of the ``documents`` table, with digests of both."""
    path = tokenizer_file(RANKS)
    encoded = encode_texts(read_documents(spark, data_dir, "doc_id", "text"), path).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("token_ids"), path), 256).alias("decoded_sha256"),
    )
