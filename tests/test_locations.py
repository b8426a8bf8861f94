"""Headcounts per hour against looking every user up at every hour."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from streamtally.operators.locations import hourly_headcount

UPDATES = "seq long, userid long, location string, event_ts timestamp"


def test_headcount_matches_plain_lookup(spark):
    rng = random.Random(6)
    start = datetime(2026, 5, 4, 22)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["home", "Home", "", None, "work"]), start + timedelta(minutes=15 * rng.randrange(60)))
            for i in range(120)]
    found = {tuple(r) for r in hourly_headcount(spark.createDataFrame(rows + rows[:9], UPDATES).repartition(4)).collect()}
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    want, at = set(), start.replace(minute=0) + timedelta(hours=1)
    assert ordered[0][3] < at
    while at <= ordered[-1][3] + timedelta(hours=1):
        place = {user: where for _, user, where, t in ordered if t < at}
        want |= {(at, where, n) for where, n in Counter(place.values()).items() if where is not None}
        at += timedelta(hours=1)
    assert found == want
    assert hourly_headcount(spark.createDataFrame([], UPDATES)).isEmpty()
