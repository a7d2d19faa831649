"""Batch word counts and tokenizing over text lines (``text_lines``).

Lines are identified by ``line_id``; a capture may repeat a line, so counting jobs keep one copy
per id. Tokenizing is a JVM-side ``split`` and ``explode``; counting combines partially inside each
task before the shuffle, so very frequent words never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import use_utc
from logweave.functions.parse import hour_of
from logweave.functions.text import COMMA, SPACE, split_trimmed, tokens
from logweave.operators.relational import top_n_overall, top_n_per_group
from logweave.sources.tables import TEXT_LINES, read_table


def unique_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """One row per ``line_id`` with its line and the requested extra columns."""
    use_utc(spark)
    # Repeated rows of a line id are exact copies, so identical rows are dropped (a hash aggregate).
    return read_table(spark, data_dir, TEXT_LINES, ["line_id", *extra, "line"]).distinct()


def word_count(lines: DataFrame, pattern: str = SPACE, lowercase: bool = True, drop_empty: bool = True) -> DataFrame:
    """``(word, count)`` over the tokens of ``line``."""
    words = lines.select(F.explode(tokens("line", pattern, lowercase, drop_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words cut at single spaces, empty tokens dropped, with their counts."""
    return word_count(unique_lines(spark, data_dir))


def word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words cut at single spaces; empty tokens count as the word '' except at line ends."""
    return word_count(unique_lines(spark, data_dir), SPACE, lowercase=True, drop_empty=False)


def word_count_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut at single spaces with case kept; empty tokens kept except at line ends."""
    return word_count(unique_lines(spark, data_dir), SPACE, lowercase=False, drop_empty=False)


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word ascending)."""
    counts = batch_word_count(spark, data_dir)
    top = top_n_overall(counts, [F.col("count").desc(), F.col("word").asc()], n)
    return top.select("rank", "word", "count")


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each source file."""
    lines = unique_lines(spark, data_dir, "source_file")
    words = lines.select("source_file", F.explode(tokens("line")).alias("word"))
    counts = words.groupBy("source_file", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_n_per_group(counts, ["source_file"], [F.col("count").desc(), F.col("word").asc()], n)
    return top.select("source_file", "rank", "word", "count")


def tokenize_lines(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SPACE,
    lowercase: bool = True,
    drop_empty: bool = True,
) -> DataFrame:
    """One row per kept token: ``(line_id, pos, token)``, ``pos`` counting kept tokens from 0."""
    lines = unique_lines(spark, data_dir)
    out = lines.select("line_id", F.posexplode(tokens("line", pattern, lowercase, drop_empty)).alias("pos", "token"))
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def split_lines_on_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line cut at commas, trailing empty pieces removed: ``(line_id, tokens)``."""
    lines = unique_lines(spark, data_dir)
    return lines.select("line_id", split_trimmed("line", COMMA).alias("tokens"))


def distinct_words_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per hour of arrival (processing time).

    Counted exactly with a two-level distinct aggregation, which meets any error bound and stays
    distributed; repeated lines do not change a distinct count, so no de-duplication is needed.
    """
    use_utc(spark)
    lines = read_table(spark, data_dir, TEXT_LINES, ["arrival_ts", "line"])
    words = lines.select(hour_of("arrival_ts").alias("hour"), F.explode(tokens("line")).alias("word"))
    return words.groupBy("hour").agg(F.count_distinct("word").alias("words"))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the files that hold it, how often, and on which lines."""
    lines = unique_lines(spark, data_dir, "source_file", "line_no")
    words = lines.select("source_file", "line_no", F.explode(tokens("line")).alias("word"))
    per_line = words.groupBy("word", "source_file", "line_no").agg(F.count("*").alias("count"))
    return per_line.groupBy("word", "source_file").agg(
        F.sum("count").alias("count"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )


def file_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words that set each file apart: frequent in it and found in few other files.

    A word's score is its count in the file times the logarithm of all files over those with the word.
    A word of every file scores zero and is no keyword.
    """
    lines = unique_lines(spark, data_dir, "source_file")
    counts = lines.select("source_file", F.explode(tokens("line")).alias("word")).groupBy("word", "source_file").agg(F.count("*").alias("count"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    whole = counts.agg(F.count_distinct("source_file").alias("all_files"))  # one row
    score = F.round(F.col("count") * F.log(F.col("all_files") / F.col("files")), 6)
    scored = counts.join(spread, "word").crossJoin(F.broadcast(whole)).withColumn("score", score).where("score > 0")
    top = top_n_per_group(scored, ["source_file"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("source_file", "rank", "word", "count", "files", "score")
