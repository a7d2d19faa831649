"""Column functions: split rules, strict parsing, tokenizers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.functions.parse import minute_label, strict_int, strict_log_time, strict_long
from logweave.functions.text import COMMA, SPACE, split_all, split_trimmed, tokens, word_runs


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a,b,,", ["a", "b"]),
        (",a,,b", ["", "a", "", "b"]),
        (",,", []),
        ("", [""]),
        ("a, b", ["a", " b"]),
        ("a", ["a"]),
        ("a,,b,", ["a", "", "b"]),
    ],
)
def test_split_trimmed_comma(spark, line, expected):
    assert _eval(spark, [line], lambda c: split_trimmed(c, COMMA)) == [expected]


def test_split_trimmed_null_stays_null(spark):
    assert _eval(spark, [None], lambda c: split_trimmed(c, COMMA)) == [None]


def test_split_all_keeps_trailing(spark):
    assert _eval(spark, ["a,b,,"], lambda c: split_all(c, COMMA)) == [["a", "b", "", ""]]


@pytest.mark.parametrize(
    "line, drop, lower, expected",
    [
        ("  a", False, True, ["", "", "a"]),
        ("a ", False, True, ["a"]),
        ("   ", False, True, []),
        ("", False, True, [""]),
        ("Hello  World ", True, True, ["hello", "world"]),
        ("Hello  World ", False, False, ["Hello", "", "World"]),
        ("a\tb,c word.", True, True, ["a\tb,c", "word."]),
    ],
)
def test_space_tokens(spark, line, drop, lower, expected):
    assert _eval(spark, [line], lambda c: tokens(c, SPACE, lower, drop)) == [expected]


def test_word_runs_ascii_only(spark):
    assert _eval(spark, ["Café au-lait, x_1!"], word_runs) == [["caf", "au", "lait", "x_1"]]


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("+7", 7), ("-3", -3), (" 7 ", None), ("7\r", None), ("7\n", None), ("1.5", None), ("0x1f", None), ("-", None), ("", None),
     ("2147483647", 2147483647), ("2147483648", None), ("１２", None), (None, None)],
)
def test_strict_int(spark, text, expected):
    assert _eval(spark, [text], strict_int) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("99999", 99999), ("12k", None), ("1e5", None), ("NaN", None), ("12.5", None),
     ("9223372036854775807", 9223372036854775807), ("12345678901234567890", None), ("-", None)],
)
def test_strict_long(spark, text, expected):
    assert _eval(spark, [text], strict_long) == [expected]


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2026-03-02 10:10:59", True),
        ("2026/03/02 10:10:59", False),
        ("2026-03-02 24:00:00", False),
        ("2026-03-02 10:60:00", False),
        ("2026-02-30 10:00:00", False),
        ("2026-03-02T10:10:59", False),
        ("2026-03-02 10:10:59Z", False),
        ("2026-03-02 10:10:59\n", False),
        ("2026-3-2 10:10:59", False),
        ("", False),
    ],
)
def test_strict_log_time(spark, text, ok):
    got = _eval(spark, [text], strict_log_time)[0]
    assert (got is not None) == ok


def test_minute_label_half_open(spark):
    got = _eval(spark, ["2026-03-02 10:10:59", "2026-03-02 10:11:00"], lambda c: minute_label(strict_log_time(c)))
    assert got == ["2026-03-02 10:10", "2026-03-02 10:11"]
