"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import hard_negatives

KIND = "vec_id long, label int, embedding array<float>"


def every_pair(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Anchor, positive, rank, negative and their scores, from the scores of all pairs."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in rows), default=0)
    vectors = np.array([[math.floor(256 * float(np.float32(x))) for x in r[2]] + [0] * (width - len(r[2])) for r in rows], np.int64).reshape(len(rows), width)
    found = set()
    for i, (anchor, label, _) in enumerate(rows):
        if anchor not in anchors:
            continue
        scores = vectors @ vectors[i]
        partners = sorted((-int(s), r[0], r[1] == label) for s, r in zip(scores, rows) if r[0] != anchor)
        for score, positive, _ in [p for p in partners if p[2]][:5]:
            near = [p for p in partners if not p[2] and 80 * -score <= 100 * -p[0] <= 100 * -score]
            found |= {(anchor, positive, rank, n[1], -score, -n[0]) for rank, n in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block", [16_384, 7])
def test_lists_equal_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "BATCH", 50)
    rng = np.random.default_rng(block)
    centres = rng.normal(0, 0.3, (4, 21))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(4)] + rng.normal(0, 0.2, 21)).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 4, rows[3][2]) for i in range(60)]  # many copies of one vector
    rows += [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, [float("nan")] * 21), (2003, 1, [None] * 21), (2004, 2, []), (2005, 2, [0.5, 0.25])]
    random.Random(1).shuffle(rows)
    anchors = {r[0] for r in rows if r[0] % 20 == 0}
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, KIND).withColumn("sums", F.lit("clash")))
    found = [tuple(r) for r in hard_negatives.mine(vectors, vectors.where("vec_id % 20 = 0")).collect()]
    assert len(found) == len(set(found)) and set(found) == every_pair(rows, anchors)


def test_bounds_hold_and_leave_out_most(spark):
    rng = np.random.default_rng(2)
    rows = [(i, 0, (rng.normal(0, 0.1, 64) + (i % 10 == 0) * np.sin(np.arange(64) / 5)).tolist()) for i in range(2000)]
    stored = hard_negatives.with_summaries(hard_negatives.whole_vectors(spark.createDataFrame(rows, KIND))).toArrow()
    vectors = hard_negatives.Vectors.of([c.combine_chunks() for c in stored.columns], 64)
    scores = vectors.vectors @ vectors.vectors[0]
    left = []
    for means, deviations in vectors.summaries():
        middle, around = means @ means[0], deviations @ deviations[0]
        assert (np.abs(scores - middle) <= around * (1 + 1e-9) + 1e-3).all()
        left.append(int((middle + around >= np.sort(scores)[-5]).sum()))
    assert left == sorted(left, reverse=True) and left[-1] < 250


def test_empty_tables_and_repeated_rows(spark):
    empty = hard_negatives.whole_vectors(spark.createDataFrame([], KIND))
    assert hard_negatives.mine(empty, empty).count() == 0
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9]), (2, 2, [0.9]), (3, 2, [1e30])]
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, KIND))
    found = hard_negatives.mine(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).collect()
    assert [tuple(r)[:4] for r in sorted(found)] == [(0, 1, 1, 2), (0, 1, 2, 2)]
