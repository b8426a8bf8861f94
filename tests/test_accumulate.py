"""Merging delivered batches: transactional, opaque and with removals."""

from __future__ import annotations

import random
from collections import defaultdict

from streamtally.operators import accumulate as A

SCHEMA = "delivery long, batch_id long, key string, delta long, op string"


def _deltas(spark, deliveries):
    rows = []
    for d, (b, items) in enumerate(deliveries, 1):
        for k, v in items:
            rows.append((d, b, k, v, "add" if v is not None else "remove"))
    return spark.createDataFrame(rows, SCHEMA)


def test_batch_retries(spark):
    steps = [(1, [("a", 2), ("b", 1)]), (2, [("a", 3), ("b", 4)]), (2, [("a", 3), ("b", 4)])]
    once, stale = A.accumulate_once(_deltas(spark, steps))
    assert {r["key"]: (r["value"], r["batch_id"]) for r in once.collect()} == {"a": (5, 2), "b": (5, 2)}
    assert stale.count() == 0
    steps.append((2, [("a", 1)]))
    steps.append((1, [("a", 2)]))
    restated, stale = A.accumulate_restate(_deltas(spark, steps))
    got = {r["key"]: (r["value"], r["prev"], r["batch_id"]) for r in restated.collect()}
    assert got == {"a": (3, 2, 2), "b": (1, 1, 2)}
    assert [tuple(r) for r in stale.collect()] == [(5, 1)]


def _sequential(deliveries):
    once, opaque, removed = {}, {}, {}
    hi = None
    for b, items in deliveries:
        sums = defaultdict(int)
        for k, v in items:
            if v is not None:
                sums[k] += v
        live = hi is None or b >= hi
        hi = b if hi is None else max(hi, b)
        if live:
            for k, d in sums.items():
                v, sb = once.get(k, (0, None))
                if sb != b:
                    once[k] = (v + d, b)
            for k, d in sums.items():
                v, p, sb = opaque.get(k, (None, None, None))
                base = p if sb == b else v
                opaque[k] = ((base or 0) + d, base, b)
            for k in list(opaque):
                v, p, sb = opaque[k]
                if sb == b and k not in sums:
                    if p is None:
                        del opaque[k]
                    else:
                        opaque[k] = (p, p, sb)
        for k in list(removed):
            if removed[k][0] is None and removed[k][1] != b:
                del removed[k]
        for k, v in items:
            if v is not None:
                removed[k] = ((removed.get(k, (None,))[0] or 0) + v, None)
        for k, v in items:
            if v is None:
                removed[k] = (None, b)
    return once, opaque, {k: v for k, (v, _) in removed.items()}


def test_merges_match_sequential_application(spark):
    rnd = random.Random(3)
    # Every delivery has at least one row: a delivery without rows cannot be stored.
    deliveries, b = [], 0
    for _ in range(60):
        r = rnd.random()
        if r < 0.6 or not deliveries:
            b += 1
            deliveries.append((b, [(rnd.choice("abcdefg"), rnd.choice([1, 2, 5, None])) for _ in range(rnd.randrange(1, 5))]))
        elif r < 0.75:
            deliveries.append(deliveries[-1])
        elif r < 0.9:
            deliveries.append((b, [(rnd.choice("abcdefg"), rnd.randrange(1, 9)) for _ in range(rnd.randrange(1, 4))]))
        else:
            deliveries.append((max(1, b - rnd.randrange(1, 3)), [(rnd.choice("abc"), 7)]))
    df = _deltas(spark, deliveries)
    once, opaque, removed = _sequential(deliveries)
    got_once = {r["key"]: (r["value"], r["batch_id"]) for r in A.accumulate_once(df)[0].collect()}
    got_opaque = {r["key"]: (r["value"], r["prev"], r["batch_id"]) for r in A.accumulate_restate(df)[0].collect()}
    got_removed = {r["key"]: r["value"] for r in A.remove_keys(df).collect()}
    assert got_once == once
    assert got_opaque == opaque
    assert got_removed == removed


def test_merging_one_delivery_at_a_time_matches_the_whole_log(spark):
    # Retries with equal and with other rows, a stale id, and a key removed, kept and added again.
    deliveries = [
        (1, [("a", 2), ("b", 1), (None, 4)]),
        (2, [("a", 3), ("c", 4), ("b", None)]),
        (2, [("a", 5)]),
        (1, [("a", 7)]),
        (3, [("b", 6), ("a", None)]),
        (3, [("b", 6), ("d", 1)]),
    ]
    once = spark.createDataFrame([], "key string, value long, batch_id long")
    restated = spark.createDataFrame([], "key string, value long, prev long, batch_id long")
    removed, latest = once, None
    for batch, items in deliveries:
        deltas = _deltas(spark, [(batch, items)])
        # The state is stored between deliveries, as a job would do.
        once, restated, removed = (
            spark.createDataFrame(state.collect(), state.schema)
            for state in (
                A.merge_once(once, deltas, batch, latest),
                A.merge_restate(restated, deltas, batch, latest),
                A.merge_removals(removed, deltas, batch),
            )
        )
        latest = batch if latest is None else max(latest, batch)
    want_once, want_restated, want_removed = _sequential(deliveries)
    assert {r["key"]: (r["value"], r["batch_id"]) for r in once.collect()} == want_once
    assert {r["key"]: (r["value"], r["prev"], r["batch_id"]) for r in restated.collect()} == want_restated
    assert {r["key"]: r["value"] for r in removed.collect()} == want_removed
    log = _deltas(spark, deliveries)
    assert sorted(once.collect(), key=str) == sorted(A.accumulate_once(log)[0].collect(), key=str)
    assert sorted(restated.collect(), key=str) == sorted(A.accumulate_restate(log)[0].collect(), key=str)
