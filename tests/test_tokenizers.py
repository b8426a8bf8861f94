"""The five tokenizers on edge cases, and Java-split semantics against the JDK."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.functions import text as T

CASES = [
    # text, plain, normalized, lower, strip_newlines, nonword
    ("The  cow ", ["The", "cow"], ["the", "cow"], ["the", "", "cow"], ["The", "", "cow"], ["the", "cow"]),
    (" a", ["a"], ["a"], ["", "a"], ["", "a"], ["", "a"]),
    ("", [], [], [""], [""], [""]),
    ("  ", [], [], [], [], []),
    ("a\r\nb c", ["a\r\nb", "c"], ["a\r\nb", "c"], ["a\r\nb", "c"], ["ab", "c"], ["a", "b", "c"]),
    ("a\t b", ["a\t", "b"], ["a", "b"], ["a\t", "b"], ["a\t", "b"], ["a", "b"]),
    ("Don't stop_me.", ["Don't", "stop_me."], ["don't", "stop_me."], ["don't", "stop_me."],
     ["Don't", "stop_me."], ["don", "t", "stop_me"]),
    ("café olé", ["café", "olé"], ["café", "olé"], ["café", "olé"], ["café", "olé"], ["caf", "ol"]),
    (None, [], [], [], [], []),
    ("ÉCOLE\tX ", ["ÉCOLE\tX"], ["école\tx"], ["école\tx"], ["ÉCOLE\tX"], ["", "cole", "x"]),
]
NAMES = ["plain", "normalized", "lower", "strip_newlines", "nonword"]


@pytest.mark.parametrize("i", range(len(NAMES)))
def test_tokenizer_cases(spark, i):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    got = [r[0] for r in df.select(T.TOKENIZERS[NAMES[i]]("text")).collect()]
    assert got == [c[i + 1] for c in CASES]


def test_decode_replaces_invalid_bytes(spark):
    # Made-up byte strings, including invalid UTF-8, for the test.
    raw = [b"ok", b"caf\xc3\xa9", b"bad\xff\xfebytes", b"\xe8\x8d", None, b"\xc0\x80", b"\xed\xa0\x80",
           b"\xe2\x82x", b"\xf0\x9f\x98", b"\xf8\x88\x80\x80\x80", b"\xe0\x80\x80", b"\xf4\x90\x80\x80",
           b"\xf0\x9f\x98\x80", b"\xef\xbf\xbd"]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r[0] for r in df.select(T.decode_utf8("b")).collect()]
    assert got == [None if r is None else r.decode("utf-8", "replace") for r in raw]


def test_java_trim_strips_controls(spark):
    df = spark.createDataFrame([("\t a \r",), ("\x01x\x1f",), ("",)], "s string")
    assert [r[0] for r in df.select(T.java_trim("s")).collect()] == ["a", "x", ""]


ALPHABET = st.text(alphabet=["a", "b", " ", "+", "\n", "é", "_", "!"], max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(ALPHABET, min_size=1, max_size=25))
def test_split_matches_jdk(spark, texts):
    jvm = spark.sparkContext._jvm
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for regex in [" ", r"\+", "[^A-Za-z0-9_]+"]:
        got = [list(r[0]) for r in df.select(T.split_keep_leading("t", regex)).collect()]
        want = [list(jvm.java.util.regex.Pattern.compile(regex).split(t)) for t in texts]
        assert got == want, regex
