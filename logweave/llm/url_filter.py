"""URL filter: host and path rules first, a character language model for what they leave open.

The longest rule that fits a URL decides. The URLs that rules accept and reject are also what two
variable-order Markov models of characters learn from, whole with query and fragment. A URL that no rule fits is judged by the
difference of its log likelihoods under the two, divided by its length; the least difference that
accepts it is calibrated on ruled URLs that the models have not learnt from.

Counts are summed by Spark into hash tables of fixed size, so what is broadcast never grows.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no rule and
is judged by its characters alone; repeated rows are judged each. Without ruled URLs of both kinds, the
models do not tell and the rest is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path
from logweave.llm.text import bound_batches, map_batches

#: Verdicts by ``host/path`` prefix.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

ORDER = 4
SLOTS = 1 << 20
PRIOR = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path of a URL; both empty if it has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def whole_url(url: Column) -> Column:
    """A URL with all its parts, its scheme and host in small letters; empty for a null."""
    url = F.coalesce(url, F.lit(""))
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.concat(F.translate(start, UPPER, LOWER), F.substr(url, F.length(start) + 1))


def longest_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null. A rule fits its host and all hosts below it."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _slots(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash slots of every character with its context and of the context, by order, and the URL's number."""
    encoded = [bytes(ORDER) + u.encode("utf-8", "surrogatepass").replace(b"\0", b" ") + b"\n" for u in urls]
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64)
    at = np.flatnonzero(data)
    owner = np.repeat(np.arange(len(urls)), [len(e) for e in encoded])[at]
    context, both, only = np.zeros(len(at), np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            context = (context ^ (data[at - order] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = context + np.uint64(order)
        for key, out in ((mixed ^ ((data[at] + np.uint64(1)) << np.uint64(20))), both), (mixed, only):
            out.append(((key * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(44)).astype(np.int64))
    return np.stack(both), np.stack(only), owner


def count_characters(urls: DataFrame) -> np.ndarray:
    """For accepted and rejected ``urls(text, accepted)``: characters and contexts by slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, 2, SLOTS), np.int64)
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            both, only, owner = _slots(batch.column(0).to_pylist())
            for kind in (0, 1):
                mine = accepted[owner] == kind
                table[kind, 0] += np.bincount(both[:, mine].ravel(), minlength=SLOTS)
                table[kind, 1] += np.bincount(only[:, mine].ravel(), minlength=SLOTS)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"slot": at, "n": table.ravel()[at]})

    found = map_batches(urls.select("text", "accepted"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(4 * SLOTS, np.float32)
    table[found["slot"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(2, 2, SLOTS)


def likelihood_difference(counts: np.ndarray, urls: list[str]) -> np.ndarray:
    """Mean over a URL's characters of the log likelihood as accepted less that as rejected.

    Each order's estimate is smoothed towards that of the next shorter context.
    """
    both, only, owner = _slots(urls)
    chance = np.full((2, len(owner)), 1 / 256)
    for order in range(ORDER + 1):
        chance = (counts[:, 0, both[order]] + PRIOR * chance) / (counts[:, 1, only[order]] + PRIOR)
    sums = np.bincount(owner, np.log(chance[1] / chance[0]), len(urls))
    return sums / np.bincount(owner, minlength=len(urls))


def _scorer(shared: Broadcast):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(likelihood_difference(shared.value, texts.to_pylist()) if len(texts) else [], pa.float64())

    return score


def calibrate(scores: DataFrame) -> float:
    """The threshold with the best mean share of right verdicts on ``scores(score, accepted)``."""
    step = F.round(F.least(F.greatest("score", F.lit(-8)), F.lit(8)), 2)
    bins = scores.groupBy(step.alias("score")).agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    rows = sorted((r.score, r.yes, r.no) for r in bins.collect())
    yes, no = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not yes or not no:
        return -8.0
    best, threshold, below_yes, below_no = -1.0, 0.0, 0, 0
    for i, (score, here_yes, here_no) in enumerate(rows):
        right = (yes - below_yes) / yes + below_no / no
        if right > best:
            best, threshold = right, (score + rows[i - 1][0]) / 2 if i else score - 0.005
        below_yes, below_no = below_yes + here_yes, below_no + here_no
    return threshold


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``."""
    bound_batches(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), whole_url(F.col("url")).alias("text"))
    ruled = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    allows = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    known = ruled.where("rule IS NOT NULL").select("text", allows.alias("accepted"))
    for_calibration = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    score = _scorer(pages.sparkSession.sparkContext.broadcast(count_characters(known.where(~for_calibration))))
    threshold = calibrate(known.where(for_calibration).select(score("text").alias("score"), "accepted"))
    judged = ruled.withColumn("score", score("text")).drop("text")
    by_model = F.col("score") >= threshold
    return judged.withColumn("verdict", F.when(F.coalesce(allows, by_model), "allow").otherwise("block"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page of the ``pages`` table."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"))
