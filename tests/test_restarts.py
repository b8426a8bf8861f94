"""Stream plans that are stopped and started again on the same run folder."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime

from streamtally.plans import topics

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
AT = datetime(2024, 5, 1)


def _add_file(spark, base_dir, first, texts, age_days=0):
    """Append records to the archived sentences topic, in files that look ``age_days`` old."""
    folder = f"{base_dir}/topic_records.parquet"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = [(None, text.encode(), "sentences", 0, first + n, AT, 0) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(folder)
    then = time.time() - age_days * 86_400
    for name in set(os.listdir(folder)) - before:
        os.utime(f"{folder}/{name}", (then, then))


def _no_positions(spark, base_dir):
    spark.createDataFrame([], "group_id string, topic string, partition int, next_offset long").write.parquet(
        f"{base_dir}/consumer_offsets.parquet")


def test_counts_continue_with_files_of_old_times(spark, scratch):
    _add_file(spark, scratch, 0, ["a b", "a"])
    first = topics.persistent_count(spark, scratch, f"{scratch}/run").collect()
    assert {tuple(r) for r in first} == {("a", 2), ("b", 1)}
    _add_file(spark, scratch, 2, ["a"], age_days=10)
    second = topics.persistent_count(spark, scratch, f"{scratch}/run").collect()
    assert {tuple(r) for r in second} == {("a", 3), ("b", 1)}


def test_landing_continues_with_files_of_old_times(spark, scratch):
    _no_positions(spark, scratch)
    _add_file(spark, scratch, 0, ["a", "b"])
    topics.topic_landing_once(spark, scratch, f"{scratch}/run")
    _add_file(spark, scratch, 2, ["c"], age_days=10)
    landed = topics.topic_landing_once(spark, scratch, f"{scratch}/run")
    assert Counter(r["offset"] for r in landed.collect()) == {0: 1, 1: 1, 2: 1}


def test_landing_starts_after_the_positions_of_an_earlier_run(spark, scratch):
    _no_positions(spark, scratch)
    _add_file(spark, scratch, 0, ["a", "b"])
    topics.topic_landing_once(spark, scratch, f"{scratch}/one")
    _add_file(spark, scratch, 2, ["c", "d"])
    landed = topics.topic_landing_once(spark, scratch, f"{scratch}/two", after=f"{scratch}/one")
    assert Counter(r["offset"] for r in landed.collect()) == {2: 1, 3: 1}
