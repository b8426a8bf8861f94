"""Queries over topic records: decoding, resuming, lag, publishing, changelogs and
restart-safe landing.

Streams keep their checkpoint, state and output in a run folder.  By default each call opens a
new one and reads the topic from its start; a job that passes the same ``run_dir`` again
continues after the last batch that it committed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.plans.common import NOTICES, SENTENCES, STATE_COMPACT_EVERY, table, topic
from streamtally.session import land, new_work_dir
from streamtally.sources import topics as T
from streamtally.streaming import jobs
from streamtally.streaming.sessions import session_report, session_stream
from streamtally.streaming.state import ChangelogTable

RESUME_GROUP = "tally-words"
LANDING_GROUP = "landing-raw"
# Landing batches hold at least this many records when read from a broker; a smaller
# tail is flushed after the delay.  An archived topic is delivered in whole files.
LANDING_MIN_RECORDS = 200
LANDING_MAX_DELAY = "30s"
PUBLISH_TOPIC = "impressions"
CHANGELOG_TOPIC = "sentence-word-counts"
RESTORE_GROUP = "tally-changes"
SILENCE_SECONDS = 1_800
REWIND_TO = datetime(2026, 5, 8, tzinfo=timezone.utc)

# Unread records per stored position, in DuckDB SQL.
CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT o.group_id, o.topic, o."partition", o.next_offset,
       coalesce(e.end_offset, 0)::BIGINT AS end_offset,
       greatest(coalesce(e.end_offset, 0) - o.next_offset, 0)::BIGINT AS lag
FROM consumer_offsets o LEFT JOIN ends e USING (topic, "partition")
"""

# Every impression record as a message keyed by its decimal sequence number, in
# DuckDB SQL.
TABLE_TO_TOPIC_SQL = """
SELECT 'impressions' AS topic, encode(seq::VARCHAR) AS key, encode(record) AS value FROM impression_log
"""

# Records from 8 May 2026 on, and whether the group tally-words had read them, in DuckDB SQL.
TOPIC_REWIND_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS start FROM topic_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-05-08 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.key, r.value, coalesce(r."offset" < o.next_offset, false) AS again
FROM topic_records r JOIN s ON s.topic = r.topic AND s."partition" = r."partition" AND r."offset" >= s.start
LEFT JOIN consumer_offsets o ON o.group_id = 'tally-words' AND o.topic = r.topic AND o."partition" = r."partition"
"""

# Records the group tally-words reads with start "latest", in DuckDB SQL.
TOPIC_RESUME_SQL = """
SELECT r.topic, r."partition", r."offset", r.key, r.value
FROM topic_records r JOIN consumer_offsets o
  ON o.group_id = 'tally-words' AND o.topic = r.topic AND o."partition" = r."partition"
WHERE r.topic IN ('sentences', 'notices') AND r."offset" >= o.next_offset
"""


def topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of both topics with key and value decoded as UTF-8 text."""
    return T.decode_records(topic(spark, base_dir, [SENTENCES, NOTICES]))


def topic_resume(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records group tally-words reads from its stored positions, starting at the
    latest offset where it has none.

    The records are read as a stream whose checkpoint keeps the positions reached, so
    a restart continues after the last committed batch.
    """
    root = run_dir or new_work_dir(spark, "topic-resume")
    records = topic(spark, base_dir, [SENTENCES, NOTICES], stream=True)
    chosen = T.resume(records, table(spark, base_dir, "consumer_offsets"), RESUME_GROUP, start=T.LATEST)
    raw = chosen.select("topic", "partition", "offset", "key", "value")
    jobs.land_each_batch(raw, lambda batch, _id: batch, f"{root}/read", f"{root}/checkpoint")
    return jobs.landed_batches(spark, f"{root}/read").select("topic", "partition", "offset", "key", "value")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored consumer position: end offset and the number of unread records."""
    return T.consumer_lag(table(spark, base_dir, "topic_records"), table(spark, base_dir, "consumer_offsets"))


def table_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every impression record published on topic impressions, keyed by its sequence
    number; returns the messages as the topic received them."""
    messages = T.to_messages(table(spark, base_dir, "impression_log"), PUBLISH_TOPIC, "seq", "record")
    out = new_work_dir(spark, "table-to-topic") + "/topic"
    T.publish(messages, fmt="parquet", path=out)
    return spark.read.parquet(out)


def topic_landing_once(spark: SparkSession, base_dir: str, run_dir: str | None = None, after: str | None = None) -> DataFrame:
    """The sentences topic landed in a table from group landing-raw's stored
    positions (all offsets where it has none), in restart-safe micro-batches.

    ``after`` names the run folder of an earlier landing: a new run then starts where that one
    committed its positions, which also works when its checkpoint is lost.

    Against a broker, subscribe with ``T.batching_options(LANDING_MIN_RECORDS,
    LANDING_MAX_DELAY)`` so each batch buffers at least 200 records.
    """
    root = run_dir or new_work_dir(spark, "topic-landing")
    stream = topic(spark, base_dir, [SENTENCES], stream=True)
    positions = table(spark, base_dir, "consumer_offsets")
    if after is not None:
        positions = T.furthest_positions(positions, jobs.landing_positions(spark, after))
    records = T.resume(stream, positions, LANDING_GROUP, start=T.EARLIEST)
    jobs.land_records(records, root, LANDING_GROUP, f"{root}/checkpoint")
    return jobs.landed(spark, root)


def topic_word_changelog(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running counts of the sentences topic split at non-word characters, published
    per micro-batch as changelog messages; returns the last value per key."""
    root = run_dir or new_work_dir(spark, "topic-word-changelog")
    state = ChangelogTable(f"{root}/changelog", ["key"], jobs.MESSAGE_VALUES, compact_every=STATE_COMPACT_EVERY)
    jobs.publish_count_changes(topic(spark, base_dir, [SENTENCES], stream=True), state, f"{root}/checkpoint",
                               CHANGELOG_TOPIC)
    return state.current(spark, jobs.MESSAGE_STATE).select("key", "value")


def persistent_count(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The sentences topic folded into a restart-safe word-count state table."""
    root = run_dir or new_work_dir(spark, "persistent-count")
    state = ChangelogTable(f"{root}/state", ["word"], ["count"], compact_every=STATE_COMPACT_EVERY)
    jobs.persistent_word_count(topic(spark, base_dir, [SENTENCES], stream=True), state, f"{root}/checkpoint")
    return jobs.word_state(state, spark).select("word", "count")


def global_snapshot(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """One running row over the sentences stream: records and words seen so far."""
    root = run_dir or new_work_dir(spark, "global-snapshot")
    jobs.global_totals(topic(spark, base_dir, [SENTENCES], stream=True), f"{root}/snapshot", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/snapshot")


def landing_restart(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The sentences topic landed in two runs: ``(topic, partition, offset, key, value,
    timestamp, run)``.

    The first run lands what group landing-raw had read by its stored positions, and commits its
    own positions after each write.  The second one starts from those and lands all other records.
    A record that is missing, or landed twice, fails the query.  Both runs continue when the query is
    called again with the same ``run_dir``.
    """
    root = run_dir or new_work_dir(spark, "landing-restart")
    stream = topic(spark, base_dir, [SENTENCES], stream=True)
    first = T.read_before(stream, table(spark, base_dir, "consumer_offsets"), LANDING_GROUP)
    jobs.land_records(first, f"{root}/first", LANDING_GROUP, f"{root}/first/checkpoint")
    rest = T.resume(stream, jobs.landing_positions(spark, f"{root}/first"), LANDING_GROUP, start=T.EARLIEST)
    jobs.land_records(rest, f"{root}/second", LANDING_GROUP, f"{root}/second/checkpoint")
    both = jobs.landed(spark, f"{root}/first").withColumn("run", F.lit(1)).unionByName(
        jobs.landed(spark, f"{root}/second").withColumn("run", F.lit(2)))
    jobs.require_landed_once(topic(spark, base_dir, [SENTENCES]), both)
    return both.drop("batch_id")


def topic_rewind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of both topics from 8 May 2026 on, read again by group tally-words: ``(topic,
    partition, offset, key, value, again)``.

    ``again`` tells whether the group had read a record before.  Its new positions are written once
    the records are.
    """
    found = T.rewind(topic(spark, base_dir, [SENTENCES, NOTICES]), table(spark, base_dir, "consumer_offsets"), RESUME_GROUP, REWIND_TO)
    result = land(found.select("topic", "partition", "offset", "key", "value", "again"), "topic-rewind")
    land(T.positions_after(result, RESUME_GROUP), "topic-rewind-positions")
    return result


def topic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps, tombstones, undecodable values and late records of every archived partition."""
    return T.audit(table(spark, base_dir, "topic_records"))


def feed_sessions(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sessions of every source feed of the sentences topic, parted by over half an hour of silence:
    ``(feed, started_at, ended_at, records, resumed_at)``."""
    root = run_dir or new_work_dir(spark, "feed-sessions")
    sessions = session_stream(topic(spark, base_dir, [SENTENCES], stream=True), decode_utf8("key"), root, f"{root}/checkpoint", SILENCE_SECONDS)
    return session_report(sessions, spark)


def count_state_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the sentences topic rebuilt from their changelog and then counted on:
    ``(word, restored, count)``.

    A first run counts what group tally-changes had read by its stored positions and publishes every
    changed count.  The second one has only that changelog and the positions to go on from.
    """
    root = new_work_dir(spark, "count-state-restore")
    stream, offsets = topic(spark, base_dir, [SENTENCES], stream=True), table(spark, base_dir, "consumer_offsets")
    changelog = ChangelogTable(f"{root}/changelog", ["key"], jobs.MESSAGE_VALUES)
    jobs.publish_count_changes(T.read_before(stream, offsets, RESTORE_GROUP), changelog, f"{root}/first", CHANGELOG_TOPIC)

    published = changelog.changes(spark, jobs.MESSAGE_STATE)
    restored = land(jobs.restored_counts(published), "restored-counts")
    next_batch = (published.agg(F.max("batch_id")).first()[0] or 0) + 1
    rest = T.resume(stream, offsets, RESTORE_GROUP, start=T.EARLIEST)
    jobs.count_on(rest, restored, changelog, next_batch, f"{root}/second", CHANGELOG_TOPIC)
    now = jobs.restored_counts(changelog.changes(spark, jobs.MESSAGE_STATE)).withColumnRenamed("restored", "count")
    return now.join(restored, "word", "left").select("word", F.coalesce("restored", F.lit(0)).alias("restored"), "count")
