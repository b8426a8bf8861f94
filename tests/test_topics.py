"""Topic records: resume positions, lag, publishing and changelog values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamtally.sources import topics as T

# Made-up messages with tabs, line feeds and accents.
MESSAGES = ["rain on the coast", "caf\u00e9\topens  late", "rain\nand more rain", "", "the ferry is late", "ferry caf\u00e9"]


def _records(spark):
    ts = dt.datetime(2026, 5, 4)
    rows = [(str(i).encode(), m.encode(), "words", 0, i, ts, 0) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, T.TOPIC_SCHEMA)


def _offsets(spark, rows):
    return spark.createDataFrame(rows, T.OFFSETS_SCHEMA)


def test_decode_and_count(spark):
    from streamtally.streaming.jobs import word_counts_of_values

    decoded = T.decode_records(_records(spark))
    assert decoded.first()["value"] == MESSAGES[0]
    counts = {r["word"]: r["count"] for r in word_counts_of_values(_records(spark)).collect()}
    assert counts == {"rain": 2, "on": 1, "the": 2, "coast": 1, "caf\u00e9\topens": 1, "late": 2, "rain\nand": 1, "more": 1, "ferry": 2,
                      "is": 1, "caf\u00e9": 1}


def test_resume_positions(spark):
    ts = dt.datetime(2026, 5, 5)
    stored = _offsets(spark, [("g", "words", 0, 4, ts)])
    got = sorted(r["offset"] for r in T.resume(_records(spark), stored, "g", T.LATEST).collect())
    assert got == [4, 5]
    empty = _offsets(spark, [("other", "words", 0, 4, ts)])
    assert T.resume(_records(spark), empty, "g", T.EARLIEST).count() == 6
    assert T.resume(_records(spark), empty, "g", T.LATEST).count() == 0


def test_consumer_lag(spark):
    ts = dt.datetime(2026, 5, 5)
    stored = _offsets(spark, [("g", "words", 0, 4, ts), ("g", "words", 1, 3, ts), ("h", "words", 0, 9, ts)])
    got = {(r["group_id"], r["partition"]): (r["end_offset"], r["lag"]) for r in T.consumer_lag(_records(spark), stored).collect()}
    assert got == {("g", 0): (6, 2), ("g", 1): (0, 0), ("h", 0): (6, 0)}


def test_changelog_value_is_big_endian(spark):
    counts = spark.createDataFrame([("test", 5), ("x", 2**40 + 1)], "word string, count long")
    got = {bytes(r["key"]): bytes(r["value"]) for r in T.count_changelog(counts).collect()}
    assert got == {b"test": (5).to_bytes(8, "big"), b"x": (2**40 + 1).to_bytes(8, "big")}


def test_messages_round_trip(spark):
    rows = spark.createDataFrame([(-3, "a_b_1"), (10, None)], "seq long, record string")
    msgs = T.to_messages(rows, "impressions", "seq", "record")
    back = sorted((bytes(r["key"]).decode(), None if r["value"] is None else bytes(r["value"]).decode())
                  for r in msgs.collect())
    assert back == [("-3", "a_b_1"), ("10", None)]
    assert msgs.select(F.countDistinct("topic")).first()[0] == 1


def test_starting_offsets_for_a_broker(spark):
    import json

    ts = dt.datetime(2026, 5, 5)
    stored = _offsets(spark, [("g", "words", 0, 4, ts), ("g", "words", 2, 7, ts), ("h", "words", 1, 9, ts)])
    got = json.loads(T.starting_offsets(stored, "g", {"words": 3}, T.EARLIEST))
    assert got == {"words": {"0": 4, "1": -2, "2": 7}}
    assert json.loads(T.starting_offsets(stored, "g", {"words": 2}, T.LATEST)) == {"words": {"0": 4, "1": -1}}


def test_drop_producer_retries(spark):
    ts, later = dt.datetime(2026, 5, 4), dt.datetime(2026, 5, 4, 1)
    rows = [
        (b"feed-1", b"a b", "words", 0, 0, ts, 0),
        (b"feed-1", b"a b", "words", 0, 2, ts, 0),     # retry: same key, value and time
        (None, b"c", "words", 0, 3, ts, 0),
        (None, b"c", "words", 0, 4, ts, 0),            # retry with a null key
        (b"feed-1", b"a b", "words", 0, 5, later, 0),  # same text sent again later: kept
        (b"feed-1", b"a b", "words", 1, 0, ts, 0),     # other partition: kept
    ]
    kept = T.drop_producer_retries(spark.createDataFrame(rows, T.TOPIC_SCHEMA))
    assert sorted((r["partition"], r["offset"]) for r in kept.collect()) == [(0, 0), (0, 3), (0, 5), (1, 0)]


def test_rewind_and_audit(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 0, minute)
    # Made-up records: a gap at offset 3, a late one at 4, a tombstone and bytes that are not UTF-8.
    rows = [(0, 0, b"a", 1), (0, 1, None, 5), (0, 2, b"\xff", 9), (0, 4, b"", 5), (0, 5, b"b", 9), (1, 7, b"c", 2)]
    records = spark.createDataFrame([(None, v, "t", p, o, at(m), 0) for p, o, v, m in rows], T.TOPIC_SCHEMA)
    assert {tuple(r) for r in T.audit(records).collect()} == {("t", 0, 5, 0, 5, 1, 1, 1, 1), ("t", 1, 1, 7, 7, 0, 0, 0, 0)}

    offsets = spark.createDataFrame([("g", "t", 0, 4, at(0)), ("other", "t", 0, 9, at(0))], T.OFFSETS_SCHEMA)
    again = T.rewind(records, offsets, "g", at(6))
    assert {(r["partition"], r["offset"], r["again"]) for r in again.collect()} == {(0, 2, True), (0, 4, False), (0, 5, False)}
    assert {tuple(r)[:4] for r in T.positions_after(again, "g").collect()} == {("g", "t", 0, 6)}
    assert {r["offset"] for r in T.read_before(records, offsets, "g").collect()} == {0, 1, 2}
