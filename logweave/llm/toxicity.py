"""Toxicity scores from a classifier that is even-handed towards groups of people.

The classifier is a logistic regression on the presence of words and word beginnings, learnt from
labelled documents. For every labelled text that names a group, a copy naming another group instead
is made, and training penalises the squared difference between the two scores. A neutral mention of
a group then cannot raise a score, even if the labelled data mention it mostly in toxic texts.

Fitting uses at most about ``FIT_ROWS`` labelled documents, chosen by a hash of the id; the labels
of other documents are never read. Scoring covers every text whole, in one pass without a shuffle.

Defined results: null and empty texts get the score of a text without any known feature; documents
without an id are scored but never learnt from; repeated rows are scored each. If no labels are
given for one of the classes, every score is zero.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path
from logweave.llm.text import bound_batches, map_batches, read_documents, save

THRESHOLD = 0.7
FIT_ROWS = 20_000
FEATURES = 4_096
LEAST_DOCUMENTS = 4
LEAST_Z = 2.5
BEGINNINGS = (4, 5)
RIDGE = 1e-5
FAIRNESS = 10.0
STEPS = 400

LETTERS = re.compile(r"[^\W\d_]+")

#: Terms for groups of people, in sets whose members can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_SWAPS = {t: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, t in enumerate(terms)}


def features_of(word: str) -> list[str]:
    """The features of a word: itself and its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def _features(words: Iterable[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def _text_words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def swap_identities(words: set[str]) -> set[str]:
    """The words with each term for a group replaced by another group's."""
    return {_SWAPS.get(w, w) for w in words}


def _select_features(sample: DataFrame) -> list[str]:
    """The features whose presence says most about the label, by the z-score of their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(_features(_text_words(text)))
            keys = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"feature": keys, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = map_batches(sample, count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    z = (F.log(a / (totals[0] + 1)) - F.log(b / (totals[1] + 1))) / F.sqrt(1 / a + 1 / b)
    telling = (F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS) & (F.abs(z) >= LEAST_Z)
    best = counts.where(telling).orderBy(F.desc(F.abs(z)), "feature")
    chosen = [r.feature for r in best.select("feature").limit(FEATURES).collect()]
    return list(dict.fromkeys([*chosen, *_features(_SWAPS)]))


class Entries(NamedTuple):
    """Which features the texts have: one entry for each text and feature of it."""

    text: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> Entries:
        """The entries of a column of feature lists."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(np.repeat(np.arange(len(lists), dtype=np.int32), lengths), pc.list_flatten(lists).to_numpy())


def fit(known: Entries, toxic: np.ndarray, lost: Entries, gained: Entries, n: int) -> np.ndarray:
    """Weights of ``n`` features and, last, the intercept, by gradient steps with momentum scaling.

    ``known`` has each text's features. ``lost`` and ``gained`` have those that only a text or only
    its counterfactual copy has.
    """
    rows = len(toxic)
    pairs = max(1, len(np.union1d(lost.text, gained.text)))
    weights, mean, square = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, STEPS + 1):
        logits = np.bincount(known.text, weights[known.feature], rows) + weights[n]
        error = 1 / (1 + np.exp(-logits)) - toxic
        slope = np.bincount(known.feature, error[known.text], n + 1) / rows
        slope[n] = error.mean()
        slope[:n] += RIDGE * weights[:n]
        change = np.bincount(gained.text, weights[gained.feature], rows) - np.bincount(lost.text, weights[lost.feature], rows)
        unfair = np.bincount(gained.feature, change[gained.text], n + 1) - np.bincount(lost.feature, change[lost.text], n + 1)
        slope += 2 * FAIRNESS * unfair / pairs
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Weights by feature (the intercept under ``""``) from ``docs`` whose ``labels.toxic`` is set.

    A document is used if it has a label; only a bounded number of labels is.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, FIT_ROWS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    sample = save(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    if len(sample.select("toxic").distinct().take(2)) < 2:
        return {}
    names = _select_features(sample)
    number = {f: i for i, f in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {"row": [], "lost": [], "gained": []}
            for text in batch.column(0).to_pylist():
                words = _text_words(text)
                here, there = _features(words), _features(swap_identities(words))
                for name, part in (("row", here), ("lost", here - there), ("gained", there - here)):
                    found[name].append([number[f] for f in part if f in number])
            kinds = {k: pa.array(v, pa.list_(pa.int32())) for k, v in found.items()}
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(1), **kinds})

    rows = map_batches(sample, encode, "toxic int, row array<int>, lost array<int>, gained array<int>").toArrow()
    known, lost, gained = (Entries.of(rows[c]) for c in ("row", "lost", "gained"))
    weights = fit(known, rows["toxic"].to_numpy(), lost, gained, len(names))
    return {f: float(w) for f, w in zip([*names, ""], weights) if f == "" or abs(w) > 1e-4}


def toxicity_score(text: Column, weights: dict[str, float]) -> Column:
    """The probability that a text is toxic, between 0 and 1."""
    if not weights:
        return F.lit(0.0)

    class WordWeights(defaultdict):
        """By word: its features that have a weight. Most words have none."""

        def __missing__(self, word: str) -> tuple[str, ...]:
            if len(self) > 500_000:
                self.clear()
            self[word] = found = tuple(f for f in features_of(word) if f in weights)
            return found

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordWeights()
        for batch in texts:
            sums = [sum(map(weights.get, set().union(*map(known.__getitem__, _text_words(t))))) for t in batch.to_pylist()]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + weights.get("", -np.inf), -700, 700))))

    return score(text)


def score_documents(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``docs``."""
    bound_batches(docs.sparkSession)
    scored = docs.select("doc_id", toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    bound_batches(docs.sparkSession)
    return docs.where(toxicity_score(F.col("text"), weights) < THRESHOLD)


def is_held_out() -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_on_table(docs: DataFrame, spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Weights from the labels of a data folder, without those of held-out documents."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    return train(docs, labels.where(~is_held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the ``documents`` table, learning from the ``labels`` table."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return score_documents(docs, train_on_table(docs, spark, data_dir)).withColumn("held_out", is_held_out())
