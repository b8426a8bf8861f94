"""Running counts over a total order, split into buckets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from streamtally.operators.ordering import in_buckets, ordered_rank, running, running_counts


def test_two_streams(spark):
    rows = [(0, 1, "nathan"), (2, 1, "mike"), (4, 1, "nathan"), (1, 2, "nathan"), (3, 2, "golda")]
    df = spark.createDataFrame(rows, "seq long, stream_id int, word string")
    per_word = ordered_rank(df, ["seq"], ["word"], "count")
    both = ordered_rank(per_word, ["seq"], rank_col="global_count")
    got = [(r["count"], r["global_count"]) for r in both.orderBy("seq").collect()]
    assert got == [(1, 1), (2, 2), (1, 3), (1, 4), (3, 5)]


def test_many_buckets_match_plain_windows(spark):
    rnd = random.Random(5)
    # A skewed key: one word holds most rows.
    rows = [(i * 3 + rnd.randrange(3), rnd.choice(["hot"] * 6 + ["a", "b"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, word string")
    ranked = ordered_rank(df, ["seq"], ["word"], "count", buckets=15)
    ranked = ordered_rank(ranked, ["seq"], rank_col="g", buckets=20)
    got = {r["seq"]: (r["count"], r["g"]) for r in ranked.collect()}
    seen, want = {}, {}
    for g, (seq, w) in enumerate(sorted(rows), 1):
        seen[w] = seen.get(w, 0) + 1
        want[seq] = (seen[w], g)
    assert got == want


def test_running_max_exclusive_with_string_order(spark):
    rows = [(f"k{i:04d}", (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = running(df, ["k"], F.col("v"), "max", "m", inclusive=False, buckets=12)
    got = {r["k"]: r["m"] for r in out.collect()}
    best, want = None, {}
    for k, v in rows:
        want[k] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_running_counts_in_one_pass(spark):
    rnd = random.Random(9)
    rows = [(i * 2 + rnd.randrange(2), rnd.choice(["hot"] * 5 + ["x", "y"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, word string")
    got = {r["seq"]: (r["c"], r["g"]) for r in running_counts(df, "seq", ["word"], "c", "g", buckets=7).collect()}
    seen, want = {}, {}
    for g, (seq, w) in enumerate(sorted(rows), 1):
        seen[w] = seen.get(w, 0) + 1
        want[seq] = (seen[w], g)
    assert got == want


def test_composite_order_with_many_buckets(spark):
    rnd = random.Random(11)
    # Paths of very different sizes, one of them large.
    rows = [(f"/data/f{rnd.choice([0, 0, 0, 1, 2, 3, 4])}.txt", n) for n in range(1200)]
    rows = list({(p, n) for p, n in rows}) + [(None, 5), (None, 2)]
    df = spark.createDataFrame(rows, "path string, line_no long")
    got = {(r["path"], r["line_no"]): r["rank"] for r in ordered_rank(df, ["path", "line_no"], buckets=12).collect()}
    # Spark orders nulls first in ascending order.
    want = {k: i for i, k in enumerate(sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])), 1)}
    assert got == want


def _largest_bucket(df, order_cols, buckets):
    return max(r["count"] for r in in_buckets(df, order_cols, buckets).groupBy("_bucket").count().collect())


def test_buckets_hold_similar_numbers_of_rows(spark):
    # One large file among 1,000 small ones, and one value far from all others.
    lines = [("/f0500", n) for n in range(4000)] + [(f"/f{f:04d}", n) for f in range(1000) for n in range(4)]
    files = spark.createDataFrame(lines, "path string, line_no long")
    assert _largest_bucket(files, ["path", "line_no"], 16) <= 2 * len(lines) / 16
    seqs = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long"))
    assert _largest_bucket(seqs, ["id"], 16) <= 2 * 10_001 / 16


def test_null_keys_and_null_order_values_are_kept(spark):
    rows = [(None if i < 3 else i, None if i % 4 == 0 else f"w{i % 3}") for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, word string")
    counted = running_counts(df, "seq", ["word"], "c", "g", buckets=9).collect()
    ranked = ordered_rank(df, ["seq"], ["word"], "r", buckets=9).collect()
    assert sorted(r["g"] for r in counted) == list(range(1, 401))
    sizes = {w: sum(1 for _, x in rows if x == w) for _, w in rows}
    for w, n in sizes.items():
        assert sorted(r["c"] for r in counted if r["word"] == w) == list(range(1, n + 1))
        assert sorted(r["r"] for r in ranked if r["word"] == w) == list(range(1, n + 1))


def test_running_counts_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "seq long, word string")
    assert running_counts(df, "seq", ["word"], "c", "g").collect() == []
    assert ordered_rank(df, ["seq"]).collect() == []
