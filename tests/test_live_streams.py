"""Streams that arrive in parts: restarts, batch cuts and late records don't change final results."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.sources.topics import TOPIC_SCHEMA, count_changelog
from streamtally.streaming import answers, jobs, running, sessions, trends

START = datetime(2026, 5, 4, 10, 0, tzinfo=timezone.utc)
TICKS = "seq long, word string"
REQUESTS = "request_id long, args string, received_at timestamp"

# Made-up messages as (minutes after START, text), in order of arrival; some arrive late.
MESSAGES = [
    [(0, "the cat"), (5, "the the dog"), (70, "a cat"), (61, None)],
    [(20, "the late cat"), (130, "The dog the")],
    [(300, "the end"), (61, "dog dog dog"), (0, "the first")],
]


def _records(spark, messages, first=0):
    rows = [(b"k", None if text is None else text.encode(), "t", 0, first + i, START + timedelta(minutes=m), 0) for i, (m, text) in enumerate(messages)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).parquet(path)


def _feed(spark, scratch, parts, run):
    """Let a record stream arrive in parts, with one run of the job after each."""
    source, offset = f"{scratch}/records", 0
    for part in parts:
        _records(spark, part, offset).write.mode("append").parquet(source)
        offset += len(part)
        out = run(_stream(spark, source, TOPIC_SCHEMA))
    return out


CUTS = [MESSAGES, [sum(MESSAGES, [])], [MESSAGES[2], MESSAGES[0] + MESSAGES[1]]]


def test_counts_go_on_after_a_restart(spark, scratch):
    rows = [(3 * i, "hot" if i % 3 else "abc"[i % 7 % 3]) for i in range(90)] + [(1000, None), (1001, None), (1002, " hot")]
    for lo, hi in [(0, 10), (10, 60), (60, 93)]:
        spark.createDataFrame(rows[lo:hi][::-1], TICKS).coalesce(1).write.mode("append").parquet(f"{scratch}/ticks")
        running.count_stream(_stream(spark, f"{scratch}/ticks", TICKS), "seq", "word", f"{scratch}/rows", f"{scratch}/checkpoint")
    seen, want = Counter(), set()
    for seq, word in rows:
        seen[word] += 1
        want.add((seq, word, seen[word]))
    found = spark.read.parquet(f"{scratch}/rows")
    assert {tuple(r) for r in found.collect()} == want
    table = spark.createDataFrame(rows, TICKS)
    running.require_same_counts(found, table, "seq", "word")
    for wrong in (found.where("seq > 0"), found.union(found.limit(1)), found.withColumn("count", found["count"] + 1)):
        with pytest.raises(ValueError, match="differ"):
            running.require_same_counts(wrong, table, "seq", "word")


@pytest.mark.parametrize("parts", CUTS)
def test_live_answers_count_late_records(spark, scratch, parts):
    asked = [(1, "the cat the", 5), (2, "dog", 61), (3, "unknown", 500), (4, None, 500), (5, "The the", 500), (1, "the cat the", 5)]
    rows = [(i, a, START + timedelta(minutes=m)) for i, a, m in asked]
    source, state, offset = f"{scratch}/records", None, 0
    for i, part in enumerate(parts):
        _records(spark, part, offset).write.mode("append").parquet(source)
        offset += len(part)
        spark.createDataFrame(rows[i :: len(parts)], REQUESTS).write.mode("append").parquet(f"{scratch}/requests")
        state = answers.answer_stream(_stream(spark, source, TOPIC_SCHEMA), _stream(spark, f"{scratch}/requests", REQUESTS), f"{scratch}/run", f"{scratch}/run/checkpoint")
    want = set()
    for i, args, minute in asked:
        words = (args or "").split()
        counts = Counter(w for m, text in sum(MESSAGES, []) if m <= minute for w in (text or "").split())
        want.add((i, sum(counts[w] for w in words), len(words)))
    assert {tuple(r) for r in answers.answered(state, spark, answers.ANSWERS).collect()} == want


def _bytes_below(path):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names)


def test_live_answers_write_little_more_than_the_records(spark, scratch):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("aeioulnrst", k=6)) for _ in range(2000)]
    messages = [(i / 50, " ".join(pick.choices(vocabulary, k=15))) for i in range(20000)]  # made-up texts
    _records(spark, messages).coalesce(1).write.parquet(f"{scratch}/records")
    asked = [(i, " ".join(pick.choices(vocabulary, k=3)), START + timedelta(minutes=4 * i)) for i in range(100)]
    spark.createDataFrame(asked, REQUESTS).coalesce(1).write.parquet(f"{scratch}/requests")
    shared = spark.conf.get("spark.checkpoint.dir")
    before = _bytes_below(shared)
    answers.answer_stream(_stream(spark, f"{scratch}/records", TOPIC_SCHEMA), _stream(spark, f"{scratch}/requests", REQUESTS), f"{scratch}/run", f"{scratch}/run/checkpoint")
    assert _bytes_below(shared) - before < 1.25 * _bytes_below(f"{scratch}/records")


@pytest.mark.parametrize("parts", CUTS)
def test_hourly_answers_are_corrected(spark, scratch, parts):
    state = _feed(spark, scratch, parts, lambda s: answers.hourly_answer_stream(s, "the", "strip_newlines", f"{scratch}/run", f"{scratch}/run/checkpoint"))
    found = {r.asked_at: r["sum"] for r in answers.answered(state, spark, answers.HOURLY_ANSWERS).collect()}
    want = {}
    for hour in range(1, 7):
        hits = [text.split().count("the") for m, text in sum(MESSAGES, []) if text and m < 60 * hour]
        want[(START + timedelta(hours=hour)).replace(tzinfo=None)] = sum(hits)
    assert found == want


@pytest.mark.parametrize("parts", CUTS)
def test_trends_are_revised(spark, scratch, parts):
    lists = _feed(spark, scratch, parts, lambda s: trends.trend_stream(s, "nonword", f"{scratch}/run", f"{scratch}/run/checkpoint", 2))
    found = {(r.hour.hour, r["rank"], r.word, r["count"], r.previous) for r in trends.published_lists(lists, spark).collect()}
    # "a" comes before "dog" of the same gain only in a tie; "the" falls at 11 and rises again at 12.
    assert found == {
        (10, 1, "the", 5, 0), (10, 2, "cat", 2, 0), (10, 3, "dog", 1, 0), (10, 4, "first", 1, 0), (10, 5, "late", 1, 0),
        (11, 1, "dog", 3, 1), (11, 2, "a", 1, 0),
        (12, 1, "the", 2, 0),
        (15, 1, "end", 1, 0), (15, 2, "the", 1, 0),
    }


def test_a_lost_or_repeated_record_is_reported(spark):
    records = _records(spark, sum(MESSAGES, []))
    jobs.require_landed_once(records, records)
    for wrong in (records.where("offset <> 4"), records.union(records.where("offset = 4")), records.withColumn("offset", records["offset"] + 1)):
        with pytest.raises(ValueError, match="exactly once"):
            jobs.require_landed_once(records, wrong)


@pytest.mark.parametrize("cuts", [[0, 8], [0, 3, 6, 8], [0, 1, 2, 3, 4, 5, 6, 7, 8]])
def test_late_records_join_sessions(spark, scratch, cuts):
    minutes = [0, 30, 100, 61, 160, 130, 60, 500]  # in order of arrival; 60 joins what 61 extends
    records = [(b"f", None, "t", 0, i, START + timedelta(minutes=m), 0) for i, m in enumerate(minutes)]
    other = [(None, b"x", "t", 0, 90, START, 0), (b"\xff", b"x", "t", 0, 91, START, 0)]
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        spark.createDataFrame(records[lo:hi] + (other if lo == 0 else []), TOPIC_SCHEMA).write.mode("append").parquet(f"{scratch}/records")
        found = sessions.session_stream(_stream(spark, f"{scratch}/records", TOPIC_SCHEMA), decode_utf8("key"), f"{scratch}/run", f"{scratch}/cp", 1800)
    minute = lambda t: None if t is None else round((t.replace(tzinfo=timezone.utc) - START).total_seconds() / 60)
    rows = {(r.feed, minute(r.started_at), minute(r.ended_at), r.records, minute(r.resumed_at)) for r in sessions.session_report(found, spark).collect()}
    assert rows == {("f", 0, 61, 4, 100), ("f", 100, 160, 3, 500), ("f", 500, 500, 1, None), ("\ufffd", 0, 0, 1, None)}


def test_counts_are_restored_from_messages_delivered_twice(spark):
    counts = spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("a", 300, 1), ("", 1, 1)], "word string, count long, batch_id long")
    messages = counts.select("batch_id", "word", "count")
    published = count_changelog(messages).withColumn("batch_id", F.lit(0)).limit(0)
    for batch in (0, 1, 0, 1):
        published = published.union(count_changelog(messages.where(F.col("batch_id") == batch)).withColumn("batch_id", F.lit(batch)))
    assert {tuple(r) for r in jobs.restored_counts(published).collect()} == {("a", 300), ("b", 2), ("", 1)}
