"""Hard-negative mining: for each anchor and positive, the near misses of another label.

A score is the inner product of two vectors of whole numbers. Each vector is stored with the mean and
the deviation of its segments: two vectors' inner product lies within the products of their
deviations around the product of their means, times the segment's length. A task bounds the scores of
its vectors with an anchor by a few long segments, drops those that cannot enter the anchor's lists,
splits the segments of the others, and scores exactly what is left after the shortest.

Anchors are compared with all vectors, a block of them at a time: a block is broadcast, and each task
hands over no more than the list of each anchor. One pass finds the positives, another the negatives.

Defined results: a row without label or vector, or with a null or non-finite component takes no part;
a vector shorter than another is read as if zeros followed; rows with the anchor's id are not its
partners; a repeated row counts again as a partner, but an anchor only once; a negative may share its
score with others, then the smaller id comes first; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import work_path
from logweave.llm.text import map_batches, save

#: Components of the shortest segments, and how many of them each level joins, longest first.
SEGMENT = 2
LEVELS = (8, 2, 1)

#: Anchors in a broadcast block, and vectors that a task compares with an anchor at once.
BLOCK = 16_384
BATCH = 16_384

POSITIVES = 5
NEGATIVES = 5


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down, of rows that take part."""
    component = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return valid.select("vec_id", F.col("label").cast("long").alias("label"), F.transform("embedding", component).alias("vector"))


@dataclass
class Vectors:
    """Vectors with the sums and squared deviations of their shortest segments."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, columns: list[pa.Array], width: int) -> Vectors:
        """From columns as :func:`with_summaries` stores them, padded to ``width`` components."""
        ids, labels = (np.asarray(c.to_numpy(zero_copy_only=False), np.int64) for c in columns[:2])
        segments = -(-width // SEGMENT)
        wide = [_matrix(c, w) for c, w in zip(columns[2:], (segments * SEGMENT, segments, segments))]
        return cls(ids, labels, *wide)

    def take(self, which: np.ndarray) -> Vectors:
        return Vectors(*(getattr(self, f)[which] for f in self.__dataclass_fields__))

    def summaries(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the means and deviations of its segments, scaled so that products are parts of scores."""
        found = []
        for joined in LEVELS:
            pad = -self.sums.shape[1] % joined
            parts = [np.pad(x, ((0, 0), (0, pad))).reshape(len(x), -1, joined) for x in (self.sums, self.squares)]
            length = SEGMENT * joined
            total = parts[0].sum(2)
            spread = parts[1].sum(2) + (parts[0] ** 2).sum(2) / SEGMENT - total**2 / length
            found.append((total / np.sqrt(length), np.sqrt(np.maximum(spread, 0))))
        return found


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix of ``width`` columns, zeros behind shorter lists."""
    values, sizes = pc.list_flatten(lists).to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(float)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def with_summaries(vectors: DataFrame) -> DataFrame:
    """The vectors with the sum and the squared deviation of each of their shortest segments."""
    size = F.size("vector")
    starts = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(SEGMENT))).otherwise(F.array().cast("array<int>"))
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda s, x: s + x)
    cut = vectors.withColumn("parts", F.transform(starts, lambda at: F.slice("vector", at, SEGMENT)))
    return cut.select(
        "vec_id", "label", "vector", F.transform("parts", total).alias("sums"),
        F.transform("parts", lambda p: total(F.transform(p, lambda x: x.cast("double") * x)) - F.pow(total(p), 2) / SEGMENT).alias("squares"),
    )


def _exact(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them as long as they stay below 2**53."""
    if len(vectors) and np.abs(vectors).max() * np.abs(anchor).sum() >= 2.0**53:
        return vectors.astype(np.int64) @ anchor.astype(np.int64)
    return (vectors @ anchor).astype(np.int64)


def scores_between(rows: Vectors, levels: list, anchor: np.ndarray, summary: list, which: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows among ``which`` that score from ``low`` to ``high`` with an anchor, and their scores."""
    for (means, deviations), (mean, deviation) in zip(levels, summary):
        middle, around = means[which] @ mean, deviations[which] @ deviation
        slack = around * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-3
        which = which[(middle + slack >= low) & (middle - slack <= high)]
        if not len(which):
            break
    scores = _exact(rows.vectors[which], anchor)
    inside = (scores >= low) & (scores <= high)
    return which[inside], scores[inside]


class _Best:
    """The first few rows by score, then id."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.size, self.low, self.high = size, low, high
        self.scores = self.ids = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.low = max(self.low, int(self.scores[-1]))


def _lists(rows: DataFrame, anchors: Vectors, wanted: list[list[tuple[int, float, float]]], same: bool, size: int, width: int) -> DataFrame:
    """Each task's candidates for the lists of each anchor: ``(anchor_id, list, score, partner)``.

    ``wanted`` names the lists of each anchor as (name, lowest, highest score); ``same`` tells whether
    partners have the anchor's label.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, anchors.summaries(), wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, summaries, wanted = shared.value
        best = [[_Best(size, low, high) for _, low, high in lists] for lists in wanted]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = Vectors.of([c.slice(start, BATCH) for c in batch.columns], width)
                levels, groups = part.summaries(), {}
                for i, lists in enumerate(best):
                    if not lists:
                        continue
                    label = anchors.labels[i]
                    if label not in groups:
                        groups[label] = np.flatnonzero((part.labels == label) == same)
                    summary = [(means[i], deviations[i]) for means, deviations in summaries]
                    low, high = min(b.low for b in lists), max(b.high for b in lists)
                    which, scores = scores_between(part, levels, anchors.vectors[i], summary, groups[label], low, high)
                    other = part.ids[which] != anchors.ids[i]
                    for found in lists:
                        found.add(scores[other], part.ids[which][other])
        for anchor, lists, found in zip(anchors.ids, wanted, best):
            for (name, _, _), b in zip(lists, found):
                if len(b.ids):
                    n = len(b.ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, anchor)), pa.array(np.full(n, name, np.int64)), pa.array(b.scores), pa.array(b.ids)],
                        ["anchor_id", "list", "score", "partner"],
                    )

    return map_batches(rows, search, "anchor_id long, list long, score long, partner long")


def _first(candidates: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "partner")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _anchor_blocks(anchors: DataFrame, width: int) -> Iterator[Vectors]:
    """The anchors, each once, in blocks of about ``BLOCK``."""
    once = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    kept = save(with_summaries(once), "anchors")
    blocks = -(-kept.count() // BLOCK)
    for block in range(blocks):
        rows = kept.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if rows.num_rows:
            yield Vectors.of([column.combine_chunks() for column in rows.columns], width)


def mine(vectors: DataFrame, anchors: DataFrame, lowest: float = 0.8, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the ``anchors`` among the ``vectors(vec_id, label, vector)``.

    An anchor's positives are its first ``positives`` partners of the same label. For each, the first
    ``negatives`` partners of another label are returned whose score is at most the positive's and at
    least ``lowest`` (in whole hundredths) of it.
    """
    spark, percent = vectors.sparkSession, round(100 * lowest)
    rows = save(with_summaries(vectors), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    target = work_path(spark, "llm", "negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{target}/block=none")
    for number, block in enumerate(_anchor_blocks(anchors, width)):
        near = _first(_lists(rows, block, [[(0, -np.inf, np.inf)]] * len(block.ids), True, positives, width), positives)
        pairs = near.select("anchor_id", F.col("rank").cast("long").alias("list"), F.col("partner").alias("positive_id"), F.col("score").alias("positive_score"))
        found = pairs.collect()  # at most so many positives for each anchor of the block
        wanted: dict[int, list] = {anchor: [] for anchor in block.ids.tolist()}
        for pair in found:
            if pair.positive_score >= 0:  # below zero, no score lies between the positive's and a part of it
                wanted[pair.anchor_id].append((pair.list, -(-percent * pair.positive_score // 100), pair.positive_score))
        missed = _first(_lists(rows, block, list(wanted.values()), False, negatives, width), negatives)
        known = F.broadcast(spark.createDataFrame(found, pairs.schema))
        missed.join(known, ["anchor_id", "list"]).select(
            "anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{target}/block={number}")
    return spark.read.schema(f"{result}, block string").parquet(target).drop("block")
