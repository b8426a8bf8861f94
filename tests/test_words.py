"""Word counts and report lines (word file, sentences, topic messages)."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators import words as W
from streamtally.sources.files import read_lines

WORDS = "test are great is an Storm simple application but very powerful really Storm is great".split()


def test_word_file_counts(spark):
    df = spark.createDataFrame([(w,) for w in WORDS], "line string")
    got = {r["word"]: r["count"] for r in W.text_word_count(df, "line", "normalized").collect()}
    assert len(got) == 12
    assert got["great"] == got["is"] == got["storm"] == 2
    assert sum(got.values()) == len(WORDS)


def test_report_lines(spark, scratch):
    counts = spark.createDataFrame([("great", 2), ("", 1)], "word string, count long")
    W.write_report(counts, f"{scratch}/report", ": ")
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/report").collect())
    assert lines == [": 1", "great: 2"]


def test_sentence_counts(spark):
    sentences = ["the cow jumped over the moon", "the man went to the store and bought some candy",
                 "four score and seven years ago", "how many apples can you eat"]
    df = spark.createDataFrame([(s,) for s in sentences], "text string")
    got = {r["word"]: r["count"] for r in W.text_word_count(df, "text", "plain").collect()}
    assert len(got) == 24 and sum(got.values()) == 28
    assert got["the"] == 4 and got["and"] == 2


def test_empty_token_is_a_word(spark):
    df = spark.createDataFrame([(" a",), ("",), ("b  c",)], "line string")
    got = {r["word"]: r["count"] for r in W.text_word_count(df, "line", "lower").collect()}
    assert got == {"": 3, "a": 1, "b": 1, "c": 1}


def test_tokenizer_word_counts_sum_to_token_totals(spark):
    rows = [("a b",), ("A\tb ",), ("",), (None,), ("x\r\ny",)]
    df = spark.createDataFrame(rows, "line string")
    both = W.tokenizer_word_counts(df, "line", ["plain", "nonword"])
    totals = {r["tokenizer"]: r["n"] for r in both.groupBy("tokenizer").agg(F.sum("count").alias("n")).collect()}
    assert totals == {"plain": 4, "nonword": 7}


def test_read_lines_keeps_blank_lines_and_strips_one_cr(spark, scratch):
    path = f"{scratch}/a+b 100%.txt"
    with open(path, "w", newline="") as fh:
        fh.write("a b\r\n\n  \n\tx\r\r\nlast")
    got = [tuple(r) for r in read_lines(spark, [scratch]).collect()]
    assert [line for _, line in got] == ["a b", "", "  ", "\tx\r", "last"]
    assert {p.removeprefix("file:").replace("///", "/") for p, _ in got} == {path}


def test_read_lines_missing_path_fails(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        read_lines(spark, [f"{scratch}/missing"]).count()
