"""Processing-time windowed word counts over a stream of text lines.

The stream carries ``(line_id, arrival_ts, line)``; ``arrival_ts`` is the time a line was picked
up, i.e. processing time, stored with the row so results are reproducible. Repeated captures of a
line (same ``line_id``, same arrival time) count once. The windows that a batch touches are counted
anew (see :mod:`logweave.streaming.recount`) and replace those of the result table, so it holds the
latest count per window and word in whatever order files or partitions arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import use_utc, work_path
from logweave.functions.text import COMMA, split_trimmed, word_runs
from logweave.sources.tables import TEXT_LINES, stream_table
from logweave.streaming.recount import run_recounted
from logweave.streaming.runner import StreamRun


def windowed_word_count(lines: DataFrame, words: Column, length: str, slide: str | None = None) -> DataFrame:
    """``(window_start, window_end, word, count)`` of ``words`` (an array column) per window."""
    exploded = lines.select("arrival_ts", F.explode(words).alias("word"))
    w = F.window("arrival_ts", length, slide) if slide else F.window("arrival_ts", length)
    counts = exploded.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def comma_tokens(lowercase: bool) -> Column:
    """Pieces of ``line`` cut at commas, trailing empty pieces removed, case optionally folded."""
    line = F.lower(F.col("line")) if lowercase else F.col("line")
    return split_trimmed(line, COMMA)


def run_word_count(
    spark: SparkSession,
    lines: DataFrame,
    words: Column,
    length: str,
    slide: str | None = None,
    run: StreamRun | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Run a windowed word count stream and return the table's contents."""
    use_utc(spark)
    run = run or StreamRun(work_path(spark, "word_counts"), work_path(spark, "checkpoints"))
    count = lambda rows: windowed_word_count(rows, words, length, slide)
    return run_recounted(spark, lines, run, count, "line_id", available_now)


def _text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, data_dir, TEXT_LINES, ["line_id", "arrival_ts", "line"])


def comma_word_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated words, case kept, counted per five-second processing-time window."""
    return run_word_count(spark, _text_stream(spark, data_dir), comma_tokens(False), "5 seconds")


def comma_word_count_windowed_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased comma-separated words counted per five-second processing-time window."""
    return run_word_count(spark, _text_stream(spark, data_dir), comma_tokens(True), "5 seconds")


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased runs of ASCII word characters counted per five-second window."""
    return run_word_count(spark, _text_stream(spark, data_dir), word_runs("line"), "5 seconds")


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated words, case kept, in ten-second windows starting every five seconds."""
    return run_word_count(spark, _text_stream(spark, data_dir), comma_tokens(False), "10 seconds", "5 seconds")

