"""Best-fit packing of documents into training sequences with several capacities.

A sequence has room for so many tokens, so many documents and so much attention (the sum of squared
lengths). Pieces are placed from the longest to the shortest, each into the sequence that it leaves
with the smallest weighted norm of residual capacities, among those that can take it under every
capacity; if there is none, a new sequence is opened.

Pieces of one length are alike, so the plan is made from their number per length and not piece by
piece: sequences with equal residuals form one group, and a step fills as many of them as there are
pieces. The plan's size depends on the token limit, not on the number of documents. Each piece then
looks up its place by its number among the pieces of its length, which are counted per partition.

Defined results: a null text is empty and packed as its end token alone; repeated rows are packed
each; an empty table gives no rows. Only pieces longer than a whole sequence are cut.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.text import map_batches, read_documents, save, tokenizer_file, worker_store

VOCABULARY = "word_bpe_49k.json"
END = np.uint32(0).tobytes()

#: Characters after which a longer text is cut at white space, where no token can lie.
STRETCH = 1_000_000
_STRETCHES = re.compile(r"[\s\S]{%d}[^ \n]*|[\s\S]+" % STRETCH)

#: Characters that Python takes for white space and the vocabulary's split pattern does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Words without combining characters, whose parts this pattern tells apart as the vocabulary's does.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CACHED_WORDS = 200_000
CACHED_LENGTH = 40


class _Words(dict):
    """The ids of words between white space, as bytes; a missing one is encoded and kept.

    When there are too many, only those stay that occur again before there are as many anew. Words
    that differ in case or punctuation share the ids of their parts, if the vocabulary splits them so.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.earlier = tokenizer, {}
        rules = json.loads(tokenizer.to_str())
        kinds = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", ())]
        splits = [p.get("pattern") for p in (rules["pre_tokenizer"] or {}).get("pretokenizers", ())]
        self.in_parts = kinds == ["NFC", "Replace", "Lowercase"] and splits == [{"Regex": _PATTERN}, None]
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if self.in_parts and _PLAIN.fullmatch(word) and not self.special.search(word):
            parts = _PARTS.findall(word.lower())
            if parts != [word]:
                return b"".join([self[part] for part in parts])
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return self[text]
        return b"".join(b"".join(map(self.__getitem__, part.split())) for part in _STRETCHES.findall(text))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and its end token.

        Each different word of the texts is looked up once. Long texts are encoded on their own, so
        that memory does not depend on the number of their words.
        """
        long = pc.greater(pc.binary_length(texts), STRETCH).fill_null(False)
        split = pc.ascii_split_whitespace(pc.if_else(long, "", texts).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = list(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)))
        at, sizes = words.indices.to_numpy(), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.append(0, np.cumsum(sizes[at]))[split.offsets.to_numpy()]
        known = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), np.frombuffer(b"".join(ids), "<u4"))
        found = known.take(words.indices).flatten().to_numpy()
        end = np.frombuffer(END, "<u4")
        out = [np.append(found[a:b], end) for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
            out[i] = np.frombuffer(self.encode(texts[int(i)].as_py()) + END, "<u4")
        return out


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each residual counts in the choice of a sequence.

    By default only tokens can run out: 2,048 tokens are at most as many documents, and their squares
    add up to at most the square of 2,048.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)

    @property
    def longest(self) -> int:
        """Tokens of the longest piece that a sequence can take."""
        return min(self.tokens, math.isqrt(self.attention))


@dataclass
class Plan:
    """Runs of places for the pieces of each length, by the number of the first piece."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    places: np.ndarray = field(default_factory=lambda: np.empty((0, 3), np.int64))
    sequences: int = 0

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of the pieces with these lengths and numbers."""
        keys = _key(length, number)
        at = np.searchsorted(self.keys, keys, side="right") - 1
        sequence, each, offset = self.places[at].T
        after = keys - self.keys[at]
        return sequence + after // each, offset + after % each * length


def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
    return (np.asarray(length, np.int64) << 42) + number


def plan_sequences(counts: dict[int, int], capacity: Capacity = Capacity()) -> Plan:
    """Vector best fit, longest first, for ``counts`` pieces of each length."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weights = np.array(capacity.weights) / full.astype(float) ** 2
    groups = np.empty((0, 5), np.int64)  # residual tokens, documents and attention; first sequence, how many
    keys, places, opened = [], [], 0
    for length in sorted(counts, reverse=True):
        item, left, number = np.array([length, 1, length * length]), counts[length], 0
        while left:
            fitting = np.flatnonzero((groups[:, :3] >= item).all(1))
            if len(fitting):
                norms = ((groups[fitting, :3] - item) ** 2.0) @ weights
                chosen = int(fitting[norms.argmin()])
            else:
                each = int((full // item).min())
                groups = np.vstack([groups, [*full, opened, -(-left // each)]])
                opened += -(-left // each)
                chosen = len(groups) - 1
            residual, first, alike = groups[chosen, :3], int(groups[chosen, 3]), int(groups[chosen, 4])
            each = int((residual // item).min())
            placed = min(left, each * alike)
            keys.append((length << 42) + number)
            places.append((first, each, capacity.tokens - int(residual[0])))
            filled, rest = divmod(placed, each)
            parts = [[*(residual - each * item), first, filled]]
            if rest:
                parts.append([*(residual - rest * item), first + filled, 1])
            used = filled + (rest > 0)
            parts.append([*residual, first + used, alike - used])
            groups = np.vstack([np.delete(groups, chosen, 0), [p for p in parts if p[4] and p[0] and p[1] and p[2]] or np.empty((0, 5), np.int64)])
            left, number = left - placed, number + placed
    order = np.argsort(keys)
    return Plan(np.array(keys, np.int64)[order], np.array(places, np.int64).reshape(-1, 3)[order], opened)


def tokenized_pieces(docs: DataFrame, vocabulary: str, longest: int, keep_ids: bool = True) -> DataFrame:
    """The pieces of every document and its end token, cut only where ``longest`` is exceeded.

    Without ``keep_ids`` a piece has the length and the checksum of its token ids, but not the ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        store = worker_store("sequence_packing")
        if store.get("definition") != shared.value:
            store.update(definition=shared.value, words=_Words(Tokenizer.from_str(shared.value)))
        words = store["words"]
        for batch in batches:
            ids = words.encode_all(batch.column(1))
            sizes = np.array([len(i) for i in ids], np.int64)
            pieces = -(-sizes // longest)
            at = np.repeat(np.arange(len(ids)), pieces)
            piece = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * longest
            length = np.minimum(sizes[at] - start, longest)
            sums = [zlib.crc32(ids[i][b : b + n]) for i, b, n in zip(at, start, length)]
            columns = {
                "doc_id": batch.column(0).take(pa.array(at)), "piece": piece.astype(np.int32), "start": start, "length": length,
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if keep_ids:
                ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return map_batches(docs.select("doc_id", "text"), cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def _numbered(pieces: DataFrame) -> DataFrame:
    """The pieces with their partition (``_part``) and number among its pieces of their length (``_slot``)."""
    columns = pieces.columns
    lengths = columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for batch in batches:
            length = batch.column(lengths).to_numpy()
            if len(length):
                seen = np.pad(seen, (0, max(0, int(length.max()) + 1 - len(seen))))
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            slot = np.empty(len(length), np.int64)
            slot[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            np.add.at(seen, length, 1)
            parts = pa.array(np.full(len(length), part, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts, pa.array(slot)], [*columns, "_part", "_slot"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(pieces, number, f"{schema}, _part int, _slot long")


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, by its ``length`` in tokens."""
    numbered = save(_numbered(pieces), "pieces")
    counts = numbered.groupBy("_part", "length").agg(F.count("*").alias("n"))
    # One row for each length there is, so at most as many as a sequence has tokens.
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        return pd.DataFrame(dict(zip(("sequence_id", "offset"), shared.value.find(length.to_numpy(), number.to_numpy()))))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    found = numbered.join(counts.select("_part", "length", before.alias("_before")), ["_part", "length"])
    placed = found.withColumn("_place", place("length", F.col("_before") + F.col("_slot")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document of the ``documents`` table in sequences of 2,048 tokens."""
    capacity = Capacity()
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return pack_pieces(tokenized_pieces(docs, tokenizer_file(VOCABULARY), capacity.longest, keep_ids=False), capacity)
