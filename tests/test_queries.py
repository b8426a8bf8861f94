"""Whole queries on the test tables, compared with their SQL statement in DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from streamtally.plans import deltas, impressions, profiles, requests, topics, words

CASES = [
    ("word_count", words.word_count, words.WORD_COUNT_SQL),
    ("tokens_plain", words.tokens_plain, words.TOKENS_PLAIN_SQL),
    ("consumer_lag", topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    ("topic_resume", topics.topic_resume, topics.TOPIC_RESUME_SQL),
    ("count_per_batch", impressions.count_per_batch, impressions.COUNT_PER_BATCH_SQL),
    ("exclaim_requests", requests.exclaim_requests, requests.EXCLAIM_REQUESTS_SQL),
    ("drop_missing", requests.drop_missing, requests.DROP_MISSING_SQL),
    ("location_upsert", requests.location_upsert, requests.LOCATION_UPSERT_SQL),
    ("table_find", profiles.table_find, profiles.TABLE_FIND_SQL),
    ("table_count", profiles.table_count, profiles.TABLE_COUNT_SQL),
    ("table_page", profiles.table_page, profiles.TABLE_PAGE_SQL),
    ("table_find_by_id", profiles.table_find_by_id, profiles.TABLE_FIND_BY_ID_SQL),
    ("table_delete", profiles.table_delete, profiles.TABLE_DELETE_SQL),
    ("table_insert", profiles.table_insert, profiles.TABLE_INSERT_SQL),
    ("table_upsert", profiles.table_upsert, profiles.TABLE_UPSERT_SQL),
    ("two_stream_running_tally", words.two_stream_running_tally, words.TWO_STREAM_RUNNING_TALLY_SQL),
    ("replay_batches", impressions.replay_batches, impressions.REPLAY_BATCHES_SQL),
    ("impressions_parse", impressions.impressions_parse, impressions.IMPRESSIONS_PARSE_SQL),
    ("spend_by_key", impressions.spend_by_key, impressions.SPEND_BY_KEY_SQL),
    ("impression_dedup_spend", impressions.impression_dedup_spend, impressions.IMPRESSION_DEDUP_SPEND_SQL),
    ("impression_rejects", impressions.impression_rejects, impressions.IMPRESSION_REJECTS_SQL),
    ("add_requests", requests.add_requests, requests.ADD_REQUESTS_SQL),
    ("location_lookup", requests.location_lookup, requests.LOCATION_LOOKUP_SQL),
    ("tokens_normalized", words.tokens_normalized, words.TOKENS_NORMALIZED_SQL),
    ("tokens_lower", words.tokens_lower, words.TOKENS_LOWER_SQL),
    ("tokens_strip_newlines", words.tokens_strip_newlines, words.TOKENS_STRIP_NEWLINES_SQL),
    ("tokens_nonword", words.tokens_nonword, words.TOKENS_NONWORD_SQL),
    ("tokenizer_word_counts", words.tokenizer_word_counts, words.TOKENIZER_WORD_COUNTS_SQL),
    ("accumulate_once", deltas.accumulate_once, deltas.ACCUMULATE_ONCE_SQL),
    ("accumulate_restate", deltas.accumulate_restate, deltas.ACCUMULATE_RESTATE_SQL),
    ("state_remove", deltas.state_remove, deltas.STATE_REMOVE_SQL),
    ("table_to_topic", topics.table_to_topic, topics.TABLE_TO_TOPIC_SQL),
    ("impression_spend_lookup", impressions.impression_spend_lookup, impressions.IMPRESSION_SPEND_LOOKUP_SQL),
    ("opaque_state_lookup", requests.opaque_state_lookup, requests.OPAQUE_STATE_LOOKUP_SQL),
    ("running_count_stream", words.running_count_stream, words.RUNNING_COUNT_STREAM_SQL),
    ("topic_rewind", topics.topic_rewind, topics.TOPIC_REWIND_SQL),
    ("spend_report", impressions.spend_report, impressions.SPEND_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(v.values())
    if hasattr(v, "asDict"):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, sf, name, query, sql):
    base = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["file_lines", "topic_records", "consumer_offsets", "impression_log", "call_requests",
              "location_updates", "profiles", "profile_changes", "word_ticks", "batch_deltas"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    df = query(spark, base)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == want


def test_request_dispatch_routes_every_request(spark, data_dir):
    from pyspark.sql import functions as F

    base = os.path.join(data_dir, "sf0.01")
    replies = requests.request_dispatch(spark, base)
    calls = spark.read.parquet(f"{base}/call_requests.parquet")
    assert replies.count() == calls.select("request_id").distinct().count()
    assert replies.groupBy("request_id").count().where("count > 1").count() == 0
    exclaim = replies.where(F.col("fn") == "exclaim").collect()
    assert all(r["reply"] == (None if r["args"] is None else r["args"] + "!!!") for r in exclaim)
    sums = {r["request_id"]: str(r["sum"]) for r in requests.word_count_lookup(spark, base).collect()}
    assert {r["request_id"]: r["reply"] for r in replies.where(F.col("fn") == "words").collect()} == sums
