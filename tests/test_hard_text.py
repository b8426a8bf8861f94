"""Parsers and splitters on texts that are costly or easy to get wrong."""

from __future__ import annotations

import time
from decimal import Decimal

from pyspark.sql import functions as F

from streamtally.functions.parse import parse_price
from streamtally.functions.text import lower_tokens, nonword_tokens
from streamtally.operators.words import report_lines


def test_extreme_exponents(spark):
    texts = ["0e40", "0.0e39", "1e-50000000", "1e50000000", "1e0000000000000000000002", "12e-1", "0.00000000000000000001e20", "1e99999999999999999999", "5"]
    start = time.time()
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_price("t")).collect()
    zero = Decimal("0.000000")
    assert [r[0] for r in rows] == [zero, zero, zero, None, Decimal(100), Decimal("1.2"), Decimal(1), None, Decimal(5)]
    assert time.time() - start < 20


def test_long_separator_runs(spark):
    df = spark.createDataFrame([("a" + " " * 1_000_000,), ("漢" * 200_000 + "b",), ("a" + " " * 1_000_000 + "b",)], "t string")
    start = time.time()
    rows = df.select(F.size(lower_tokens("t")), F.size(nonword_tokens("t"))).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (1, 2), (1_000_001, 2)]
    assert time.time() - start < 20


def test_report_keeps_one_line_per_word(spark):
    df = spark.createDataFrame([("a\nb\r\\", 2)], "word string, count long")
    assert report_lines(df).first()[0] == "a\\nb\\r\\\\: 2"
