"""Benchmark items found inside documents, whole or slightly changed.

Every benchmark item is compared with windows of its own length in words. A window is worth a look
only where it shares a shingle of five words with an item, so a look-up of shingles places the
windows. Each one gets a 128-bit SimHash; an index over eight blocks of 16 bits returns every item
whose fingerprint lies within the radius (two fingerprints within ``RADIUS`` bits agree up to
``RADIUS // 8`` bits in at least one block). What it returns is verified exactly: the weights of
shared shingles over the weights of all shingles of both, a shingle weighing as often as it occurs.

The benchmark is a query set: it is taken in blocks of bounded size, each in a pass of its own over the
documents, so neither a broadcast nor a worker's memory grows with it. Documents are neither shuffled
nor paired.

Defined results: null or short texts (under five words) match nothing, nor do such items; repeated
rows are judged each; letters A-Z match in either case and white space only separates words.
"""

from __future__ import annotations

import functools
import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path
from logweave.llm.text import bound_batches, lower_ascii, read_documents, save, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 39
BLOCKS = 8
ITEMS_AT_ONCE = 2_000

_PLACE = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"


class Index(NamedTuple):
    """What a task needs to find a block of benchmark items."""

    ids: list[int]
    lengths: np.ndarray
    weights: list[Counter]
    words: dict[str, int]
    shingles: np.ndarray  # sorted, one entry per occurrence in an item
    owner: np.ndarray
    offset: np.ndarray
    prints: np.ndarray
    near: list[tuple[np.ndarray, np.ndarray]]  # per block: the items by its value, and where each value starts


def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word) | 1


def _shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of five word hashes."""
    n = len(words) - SHINGLE_WORDS + 1
    return functools.reduce(np.add, (words[k : k + n] * _PLACE[k] for k in range(SHINGLE_WORDS)))


def _simhash(shingles: np.ndarray) -> np.ndarray:
    """128 bits, each the majority over the shingles' hashes, as two numbers."""
    halves = []
    for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        h = shingles ^ np.uint64(salt)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        h ^= h >> np.uint64(31)
        ones = np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        halves.append(np.packbits(2 * ones > len(h)).view(np.uint64)[0])
    return np.array(halves)


@functools.cache
def _near_values(radius: int) -> np.ndarray:
    """All 16-bit numbers with at most ``radius`` bits set."""
    values = np.arange(1 << 16, dtype=np.uint32)
    return values[np.bitwise_count(values) <= radius]


def build_index(items: list[tuple[int, str]]) -> Index | None:
    """The index of benchmark items given as ``(item_id, text)``; ``None`` if none has a shingle."""
    known = [(i, w) for i, t in items if len(w := words_of(lower_ascii(t or ""))) >= SHINGLE_WORDS]
    if not known:
        return None
    words = {w: _word_hash(w) for _, ws in known for w in ws}
    hashes = [_shingle_hashes(np.array([words[w] for w in ws], np.uint64)) for _, ws in known]
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    prints = np.array([_simhash(h) for h in hashes])
    blocks = prints.view(np.uint16)
    near = []
    for b in range(BLOCKS):
        by_value = np.argsort(blocks[:, b], kind="stable").astype(np.int32)
        near.append((by_value, np.searchsorted(blocks[by_value, b], np.arange((1 << 16) + 1)).astype(np.int32)))
    return Index(
        ids=[i for i, _ in known],
        lengths=np.array([len(ws) for _, ws in known]),
        weights=[Counter(h.tolist()) for h in hashes],
        words=words,
        shingles=every[order],
        owner=np.repeat(np.arange(len(known)), [len(h) for h in hashes])[order],
        offset=np.concatenate([np.arange(len(h)) for h in hashes])[order],
        prints=prints,
        near=near,
    )


def _close_items(index: Index, mark: np.ndarray) -> set[int]:
    """The items within ``RADIUS // BLOCKS`` bits of a fingerprint in at least one block."""
    flips, close = _near_values(RADIUS // BLOCKS), set()
    for (items, starts), value in zip(index.near, mark.view(np.uint16)):
        reached = flips ^ value
        for i in reached[starts[reached + 1] > starts[reached]].tolist():
            close.update(items[starts[i] : starts[i + 1]].tolist())
    return close


def _windows(index: Index, words: list[str]) -> set[tuple[int, int]]:
    """``(first word, length)`` of the item-sized windows that share a shingle with their item."""
    known = np.fromiter(map(index.words.get, words, itertools.repeat(0)), np.uint64, len(words))
    absent = np.concatenate([[0], np.cumsum(known == 0)])
    at = np.flatnonzero(absent[SHINGLE_WORDS:] == absent[:-SHINGLE_WORDS])
    if not len(at):
        return set()
    here = functools.reduce(np.add, (known[at + k] * _PLACE[k] for k in range(SHINGLE_WORDS)))
    low, high = np.searchsorted(index.shingles, here), np.searchsorted(index.shingles, here, "right")
    found = set()
    for p, a, b in zip(at[high > low], low[high > low], high[high > low]):
        starts = np.clip(p - index.offset[a:b], 0, None)
        found.update(zip(starts.tolist(), index.lengths[index.owner[a:b]].tolist()))
    return found


def find_items(index: Index, text: str | None) -> list[dict]:
    """The items of the index that the text holds, each with its most similar window."""
    words = words_of(lower_ascii(text or ""))
    best: dict[int, tuple[float, int, int]] = {}
    for start, length in _windows(index, words) if len(words) >= SHINGLE_WORDS else ():
        window = words[start : start + length]
        if len(window) < SHINGLE_WORDS:
            continue
        shingles = _shingle_hashes(np.array([_word_hash(w) for w in window], np.uint64))
        mark = _simhash(shingles)
        weights = Counter(shingles.tolist())
        for i in _close_items(index, mark):
            if int(np.bitwise_count(index.prints[i] ^ mark).sum()) > RADIUS:
                continue
            shared = (weights & index.weights[i]).total()
            similarity = shared / (weights.total() + index.weights[i].total() - shared)
            if similarity >= SIMILARITY:
                best[i] = max(best.get(i, (0.0, 0, 0)), (similarity, -start, len(window)))
    return [
        {"item_id": index.ids[i], "similarity": s, "first_word": -start, "n_words": n}
        for i, (s, start, n) in sorted(best.items())
    ]


def _finder(shared: Broadcast) -> Callable[[Column], Column]:
    """A column function that finds the items of one broadcast index."""
    struct = pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int32(), "n_words": pa.int32()})

    @F.arrow_udf(_MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        index = Index(*shared.value)
        return pa.array([find_items(index, t) for t in texts.to_pylist()], pa.list_(struct))

    return find


def _finders(benchmark: DataFrame) -> Iterator[Column]:
    """For each block of the benchmark: its items in the ``text`` column, as an array of structs."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = build_index([tuple(r) for r in rows])
        if index:
            # A plain tuple, so that workers can read it without this library.
            yield _finder(benchmark.sparkSession.sparkContext.broadcast(tuple(index)))(F.col("text"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item in it: where, how long and how similar.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    bound_batches(docs.sparkSession)
    none = docs.select("doc_id", F.explode(F.lit(None).cast(_MATCHES)).alias("match"))
    found = (docs.select("doc_id", F.explode(matches).alias("match")) for matches in _finders(benchmark))
    return functools.reduce(DataFrame.union, found, none).select("doc_id", "match.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    bound_batches(docs.sparkSession)
    for number, matches in enumerate(_finders(benchmark)):
        # Written in between, so that each pass has the index of one block alone.
        docs = (save(docs, "documents") if number else docs).where(F.size(matches) == 0)
    return docs


def benchmark_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``benchmark`` table's items in every document of the ``documents`` table."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return contaminated_documents(read_documents(spark, data_dir, "doc_id", "text"), benchmark)
