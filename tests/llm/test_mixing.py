"""Mixing sources to target weights: shares, repeats and order."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from streamtally.llm import mixing

SIZES = "doc_id long, source string, size long"


def _targets(sizes: dict, weights: dict, passes: int) -> dict:
    """Targets found by resharing what is over, again and again."""
    total, target, free = sum(sizes.values()), {}, set(sizes)
    while free:
        left = total - sum(target.values())
        over = [s for s in free if left * weights[s] / sum(weights[f] for f in free) > passes * sizes[s]]
        if not over:
            return target | {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        target |= {s: passes * sizes[s] for s in over}
        free -= set(over)
    return target


@pytest.fixture(scope="module")
def sizes():
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 300)) for i in range(500)]
    return rows + [(900, "tiny", 3), (901, "tiny", 4), (902, "empty", 0), (903, "long", 40_000), (None, "b", 7), (5, "a", 9), (5, "a", 9)]


def test_sources_reach_their_targets(spark, sizes):
    weights = {"a": 1.0, "b": 4.0, "c": 2.0, None: 1.0, "tiny": 9.0, "empty": 1.0, "long": 0.5}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    frame = spark.createDataFrame(sizes, SIZES)
    found = mixing.mix_sources(frame, table).collect()
    own, taken = defaultdict(int), defaultdict(int)
    for _, source, size in sizes:
        own[source] += size
    want = _targets(own, weights, 3)
    for r in found:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == own[r.source] and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert len(found) == len(sizes)
    assert all(abs(taken[s] - want[s]) <= 1 for s in weights)
    assert want["tiny"] == 21 and want["b"] > own["b"]  # the one is capped, the other repeats documents
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(frame.repartition(7), table).collect()))


def test_every_stretch_of_the_mix_keeps_the_shares(spark):
    rows = [(i, "ab"[i % 2], 10) for i in range(2000)]
    table = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    order = [r.source for r in mixing.mix_sources(spark.createDataFrame(rows, SIZES), table).where("taken > 0 and finish <= 0.6").collect()]
    for lo in range(0, len(order) - 100, 100):
        assert 73 <= order[lo : lo + 100].count("a") <= 77


def test_no_words(spark):
    table = spark.createDataFrame([("a", 3.0)], "source string, weight double")
    assert mixing.mix_sources(spark.createDataFrame([], SIZES), table).isEmpty()
    assert [tuple(r)[3:6] for r in mixing.mix_sources(spark.createDataFrame([(1, "a", 0)], SIZES), table).collect()] == [(0, 0.0, 0)]


def test_words(spark):
    texts = [("a b\tc\n", 3), ("", 0), (None, 0), ("  x\x1cy", 2), (" ", 0)]
    found = spark.createDataFrame(texts, "text string, want long").select(mixing.n_words(mixing.F.col("text")).alias("n"), "want").collect()
    assert all(r.n == r.want for r in found)
