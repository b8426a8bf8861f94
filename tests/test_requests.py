"""Stateless answers and lookups against stored counts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from streamtally.operators import requests as R


def _reqs(spark, args):
    return spark.createDataFrame([(i, a) for i, a in enumerate(args)], "request_id long, args string")


def test_add(spark):
    args = ["1+-1", "1+1+5+10", "1+2+", "2147483647+1", "7", "1+", "+1", "1++2", "1+ 2", "1+2.5",
            "2147483648+1", None, "", "-2147483648+-1", "007+1"]
    got = {r["request_id"]: (r["result"], r["error"]) for r in R.add(_reqs(spark, args)).collect()}
    want = [(0, None), (17, None), (3, None), (2147483648, None), (None, "fewer than two terms"),
            (None, "fewer than two terms"), (None, "bad term"), (None, "bad term"), (None, "bad term"),
            (None, "bad term"), (None, "bad term"), (None, "fewer than two terms"), (None, "fewer than two terms"),
            (-2147483649, None), (8, None)]
    assert [got[i] for i in range(len(args))] == want


def test_exclaim(spark):
    got = {r[0]: r[1] for r in R.exclaim(_reqs(spark, ["luo", " lky ", None])).collect()}
    assert got == {0: "luo!!!", 1: " lky !!!", 2: None}


def _counts(spark):
    sentences = {"the": 4, "cow": 1, "man": 1, "and": 2}
    return spark.createDataFrame(list(sentences.items()), "word string, count long")


def test_request_sum(spark):
    args = ["the cow", "cat dog the man", "the", "the the", "cat", "The", "", None, "  the  "]
    got = {r[0]: r[1] for r in R.request_sum(_reqs(spark, args), _counts(spark)).collect()}
    assert [got[i] for i in range(len(args))] == [5, 5, 4, 8, 0, 0, 0, 0, 4]


def test_lookup_null_and_default(spark):
    probes = R.probe_words(_reqs(spark, ["cat the the"]))
    plain = sorted((r["pos"], r["count"]) for r in R.lookup(probes, _counts(spark), "word", "count").collect())
    assert plain == [(0, None), (1, 4), (2, 4)]
    dflt = sorted((r["pos"], r["count"]) for r in R.lookup(probes, _counts(spark), "word", "count", 0).collect())
    assert dflt == [(0, 0), (1, 4), (2, 4)]


def test_request_first(spark):
    state = spark.createDataFrame([("1_1", 18.0, 4), ("2_2", 1.0, 1)], "key string, total double, count long")
    got = {r["request_id"]: (r["key"], r["total"], r["count"])
           for r in R.request_first(_reqs(spark, ["1_1", "9_9 2_2 1_1", "9_9", None]), state).collect()}
    assert got == {0: ("1_1", 18.0, 4), 1: ("2_2", 1.0, 1), 2: (None, None, None), 3: (None, None, None)}


def test_resolve_ids(spark):
    locs = spark.createDataFrame([(1, "Rome"), (2, "Lima")], "userid long, location string")
    got = sorted(tuple(r) for r in R.resolve_ids(_reqs(spark, ["1 2 3 x -1", None, " "]), locs).collect())
    assert got == [(0, 0, 1, "Rome"), (0, 1, 2, "Lima"), (0, 2, 3, None), (0, 3, None, None), (0, 4, -1, None)]


def test_requests_for_drops_resent_copies(spark):
    calls = spark.createDataFrame([(1, "add", "1+1"), (1, "add", "1+1"), (2, "words", "a")],
                                  "request_id long, fn string, args string")
    assert R.requests_for(calls, "add").count() == 1


@pytest.mark.parametrize("span_bytes", [40, 1 << 20])
def test_counts_as_of_any_cut_in_time(spark, monkeypatch, span_bytes):
    monkeypatch.setattr(R, "SPAN_BYTES", span_bytes)
    pick = random.Random(3)
    # Half of the rows share one instant; some have no time, which comes before all others.
    instant = lambda: pick.choice([None, 30, 30, 30, 30, *pick.sample(range(60), 4)])
    text = lambda n: pick.choice([None, "", *[" ".join(pick.choices("abcde", k=n)) for _ in range(8)]])
    texts = [(text(6), instant()) for _ in range(200)]
    asked = [(i, text(3), instant()) for i in range(80)]
    at = lambda t: None if t is None else datetime(2026, 5, 4) + timedelta(microseconds=t)
    found = R.counts_as_of(
        spark.createDataFrame([(x, at(t)) for x, t in texts], "text string, t timestamp"),
        spark.createDataFrame([(i, x, at(t)) for i, x, t in asked], "request_id long, text string, t timestamp"))
    order = lambda t: -1 if t is None else t
    want = {i: sum((x or "").split().count(w) for x, u in texts if order(u) <= order(t) for w in words.split()) for i, words, t in asked if words}
    assert {r.request_id: r["sum"] for r in found.collect()} == want
