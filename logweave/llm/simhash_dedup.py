"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two documents are linked when their 64-bit fingerprints differ in at most ``max_bits`` bits;
groups are the connected components of those links.

Documents with equal fingerprints are one node, so a text copied a million times costs one row from
then on. Fingerprints meet when they agree on whole blocks of bits, which any pair within the
distance must do, so no pair is lost. Within such a group, every fingerprint has a table of its
distances to a set of reference fingerprints (pivots): by the triangle inequality, a pair whose
distances to any pivot differ by more than ``max_bits`` is too far apart and is discarded; the rest
is verified bit by bit. A group hands on only enough links to keep its members connected.

A crowded group is not paired there: its members meet again on many more, finer blocks, where the
bits left open bound a group's size for any input.

Defined results: null and empty texts have fingerprint zero and are linked like any other; rows
with a null id have a fingerprint and take part in linking, but never name a component unless all
its ids are null; repeated rows are returned as often as they come.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.text import WORD, lower_ascii, map_batches, read_documents, save

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)

#: Coarse groups agree on all but 3 of 5 blocks, fine ones on all but 3 of 16 blocks of 4 bits: at
#: most 2**12 different fingerprints can share a fine group.
COARSE_BLOCKS = 5
FINE_BLOCKS = 16
CROWDED = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles: a bit is set if it is set in over half of their hashes."""
    words = [w.encode("utf-8") for w in WORD.findall(lower_ascii(text or ""))]
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text) and ``bits``, the fingerprint as a signed number, of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "mark", "bits"])

    marked = docs.select("doc_id", _mark().alias("mark"), "text")
    return map_batches(marked, compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long, bits long")


def _mark() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _group_keys(blocks: int, max_bits: int) -> Column:
    """One key for each choice of ``blocks - max_bits`` blocks, holding those blocks' bits."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    keys = []
    for i, chosen in enumerate(itertools.combinations(masks, blocks - max_bits)):
        mask = int(np.uint64(sum(chosen)).view(np.int64))
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(mask).cast("long")).alias("part")))
    return F.array(*keys)


def pivot_distances(bits: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot, one row per fingerprint."""
    return np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)


def links_in_groups(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` in a group do.

    ``group`` is sorted. Rows are compared with the row one, two, ... places on, for all groups at
    once, so memory stays in proportion to the rows; each row ends linked to one other at most.
    """
    distances = pivot_distances(bits)
    lead = np.arange(len(bits))
    at = np.arange(len(bits))
    for step in range(1, len(bits)):
        at = at[at + step < len(bits)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        near = at[np.abs(distances[at] - distances[at + step]).max(1) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        for a, b in zip(near.tolist(), (near + step).tolist()):
            while lead[a] != a:
                lead[a] = a = lead[lead[a]]
            while lead[b] != b:
                lead[b] = b = lead[lead[b]]
            lead[max(a, b)] = min(a, b)
    linked = np.flatnonzero(lead != np.arange(len(bits)))
    return bits[linked], bits[lead[linked]]


def _linked(members: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` within the groups of ``members(key, bits)``."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                key = np.concatenate([key, batch.column(0).to_numpy()])
                bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            # The last group may go on in the next batch.
            whole = len(key) if batch is None or not len(key) else int(np.searchsorted(key, key[-1]))
            a, b = links_in_groups(key[:whole], bits[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            key, bits = key[whole:], bits[whole:]

    # Two keys with one hash only make a larger group; pairs are verified in any case.
    by_key = members.select(F.xxhash64("key").alias("hash"), "bits")
    return map_batches(by_key.repartition("hash").sortWithinPartitions("hash"), pair, "a long, b long")


def near_links(different: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``different(bits)`` within ``max_bits``."""
    coarse = different.select(F.explode(_group_keys(COARSE_BLOCKS, max_bits)).alias("key"), "bits")
    crowded = save(coarse.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
    # Groups of one and crowded ones drop out; the latter's members meet again in finer groups.
    links = _linked(coarse.join(crowded, "key", "left_anti"), max_bits)
    if crowded.isEmpty():
        return links
    again = coarse.join(crowded, "key", "left_semi").select("bits").distinct()
    fine = again.select(F.explode(_group_keys(FINE_BLOCKS, max_bits)).alias("key"), "bits")
    return links.union(_linked(fine, max_bits))


def _in_components(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and the ``component`` and smallest id of each different one."""
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    different = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(different.select("bits"), max_bits))
    # Only fingerprints with a near one are in ``parts``; the others are components of their own.
    placed = different.join(parts, different["bits"] == parts["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    return prints, save(placed, "components")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that the document reaches over links, its own included.
    """
    prints, placed = _in_components(docs, shingle_words, max_bits)
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays, that of the smallest id.

    A row is known by its id and its text. So different texts under one id are no copies of each
    other, and rows without an id leave one row a group like all others, if the group has no id.
    """
    prints, placed = _in_components(docs, shingle_words, max_bits)
    rows = prints.groupBy("bits", "doc_id", "mark").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark", "n")).alias("first")
    firsts = rows.join(placed.select("bits", "component"), "bits").groupBy("component").agg(first)
    firsts = save(firsts.select(F.col("first.doc_id").alias("_id"), F.col("first.mark").alias("_mark"), (F.col("first.n") > 1).alias("_repeated")), "leaders")
    # They grow with the documents, so they are never broadcast: the rows move once, at any size.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_mark() == F.col("_mark"))
    single = docs.join(firsts.where("NOT _repeated").hint("merge"), same, "left_semi")
    repeated = docs.join(firsts.where("_repeated").hint("merge"), same, "left_semi")
    return single.unionByName(repeated.withColumn("_mark", _mark()).dropDuplicates(["doc_id", "_mark"]).drop("_mark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicates(read_documents(spark, data_dir, "doc_id", "text"))
