"""Structured Streaming jobs that keep running aggregates in restart-safe state.

Every job reads a replayable source, keeps its aggregate in Spark's state store (the
checkpoint makes a restart resume without recounting) and lands each micro-batch
through ``foreachBatch`` with an idempotent write keyed by the batch id.  Jobs run
with ``trigger(availableNow=True)``: they drain what the source holds and stop, which
is how a backfill or a scheduled incremental run works; a long-running deployment
passes a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.functions.text import decode_utf8, plain_tokens, tokenizer
from streamtally.operators.impressions import parse_impressions
from streamtally.operators.ordering import ordered_rank, running
from streamtally.sources.topics import TOPIC_SCHEMA, as_topic_records, count_changelog, decode_records
from streamtally.streaming.state import ChangelogTable

WORD_STATE = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
SPEND_STATE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("total", T.DecimalType(28, 6)),
    T.StructField("count", T.LongType()),
])
# Changelog messages kept in the topic-record schema, keyed by ``key``.
MESSAGE_STATE = TOPIC_SCHEMA
MESSAGE_VALUES = ["value", "topic", "partition", "offset", "timestamp", "timestampType"]


def run_until_drained(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a streaming write with its checkpoint and wait until it has processed
    everything the source holds (or, with another ``trigger``, until it stops)."""
    wait_until_drained(start(writer, checkpoint, trigger))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming write with its checkpoint; see :func:`wait_until_drained`."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def wait_until_drained(*queries: StreamingQuery) -> None:
    """Wait for queries that run side by side, and fail if one of them did."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def word_counts_of_values(records: DataFrame, tokenizer_name: str = "plain") -> DataFrame:
    """Running ``(word, count)`` over the decoded values of topic records (null values
    give no words)."""
    words = records.select(F.explode(tokenizer(tokenizer_name)(decode_utf8("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def persist_aggregate(aggregate: DataFrame, table: ChangelogTable, checkpoint: str,
                      trigger: dict | None = None) -> None:
    """Keep a streaming aggregate in ``table``: each micro-batch's changed keys
    (``update`` mode) land in the batch's folder."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(table.write_batch)
    run_until_drained(writer, checkpoint, trigger)


def persistent_word_count(records: DataFrame, table: ChangelogTable, checkpoint: str,
                          tokenizer_name: str = "plain", trigger: dict | None = None) -> None:
    """Fold a stream of topic records into a word-count state table."""
    persist_aggregate(word_counts_of_values(records, tokenizer_name), table, checkpoint, trigger)


def persistent_spend(log: DataFrame, table: ChangelogTable, rejects_path: str, checkpoint_root: str,
                     trigger: dict | None = None) -> None:
    """Keep exact price totals and record counts per key from a stream of raw
    impression records, and land the records that fail to parse in ``rejects_path``.

    Two queries read the same replayable source side by side: the aggregate (``update`` mode
    into ``table``) and the rejects (``append`` into a file sink, exactly once).
    """
    parsed = parse_impressions(log)
    totals = (
        parsed.where(F.col("error").isNull())
        .groupBy("key")
        .agg(F.sum("price").cast("decimal(28,6)").alias("total"), F.count(F.lit(1)).alias("count"))
    )
    rejects = parsed.where(F.col("error").isNotNull()).select("seq", "record", "error")
    wait_until_drained(
        start(totals.writeStream.outputMode("update").foreachBatch(table.write_batch), f"{checkpoint_root}/totals", trigger),
        start(rejects.writeStream.outputMode("append").format("parquet").option("path", rejects_path), f"{checkpoint_root}/rejects", trigger),
    )


LOCATION_STATE = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def latest_per_key(updates: DataFrame, key: str, value: str, seq: str) -> DataFrame:
    """Running ``(key, value, seq)``: per key, the value of its update with the highest
    ``seq`` (a null value is kept as null).  Works on batch and streaming input."""
    return updates.groupBy(key).agg(F.max_by(value, seq).alias(value), F.max(seq).alias(seq))


def persistent_locations(updates: DataFrame, table: ChangelogTable, checkpoint: str,
                         trigger: dict | None = None) -> None:
    """Keep each user's latest location from a stream of updates; every micro-batch
    writes the users it changed to ``table`` in one bulk write."""
    persist_aggregate(latest_per_key(updates, "userid", "location", "seq"), table, checkpoint, trigger)


def spend_state(table: ChangelogTable, spark: SparkSession) -> DataFrame:
    """Current ``(key, total, count)`` of a spend table, totals as doubles."""
    cur = table.current(spark, SPEND_STATE)
    return cur.select("key", F.col("total").cast("double").alias("total"), "count")


def word_state(table: ChangelogTable, spark: SparkSession) -> DataFrame:
    """Current ``(word, count, batch_id)`` of a word-count table."""
    return table.current(spark, WORD_STATE)


# -- replaying stored tables as micro-batches -------------------------------------------------


def assign_batches(df: DataFrame, order_cols: list[str], batch_size: int, cycles: int = 1) -> DataFrame:
    """``batch_id`` (and ``cycle``) for every row fed ``cycles`` times: within a cycle
    rows are ranked 1..N in ``order_cols`` order and batch ``b`` of the cycle holds
    ranks ``b*batch_size+1`` to ``(b+1)*batch_size``; no batch spans two cycles, so
    cycle ``c`` continues the batch ids after the last batch of cycle ``c - 1``."""
    if batch_size < 1 or cycles < 1:
        raise ValueError("batch size and cycles must be positive")
    ranked = ordered_rank(df, order_cols, rank_col="_rank")
    within = F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("bigint")
    if cycles == 1:
        return ranked.withColumn("batch_id", within).drop("_rank")
    rows = df.count()
    per_cycle = -(-rows // batch_size)
    repeated = ranked.withColumn("cycle", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(cycles - 1).cast("bigint"))))
    return repeated.withColumn("batch_id", F.col("cycle") * F.lit(per_cycle) + within).drop("_rank")


def replay_to_folder(df: DataFrame, order_cols: list[str], batch_size: int, root: str, cycles: int = 1) -> None:
    """Write ``df`` as ordered replay batches under ``root`` (a new folder), in one job.

    Rows carry their ``batch_id``, and a file holds a range of whole batches.  The order of the
    batches is that of their ids; it doesn't depend on when a file was written or is read.
    """
    batched = assign_batches(df, order_cols, batch_size, cycles).select(*df.columns, "batch_id")
    batched.repartitionByRange("batch_id").write.parquet(f"{root}/batches")


def replay_stream(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The replay batches under ``root`` as a stream of rows with their ``batch_id``.

    A micro-batch takes all batches that are there, so the number of Spark jobs doesn't grow with
    the rows.  Consumers that depend on the order of the batches take it from ``batch_id``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.readStream.schema(full).parquet(f"{root}/batches")


def persist_batch_counts(words: DataFrame, table: ChangelogTable, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep running word counts of replayed batches in ``table``, one folder for each batch.

    ``words`` is a stream of ``(batch_id, word)``.  A batch's folder holds every word that occurs in
    it, with its count over all batches up to that one.
    """

    def fold(micro_batch: DataFrame, _id: int) -> None:
        spark = micro_batch.sparkSession
        first = micro_batch.agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        # At most one row for each word and batch; a running sum splits the rows of frequent words.
        per_batch = micro_batch.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("_own"))
        summed = running(per_batch, ["batch_id"], F.col("_own"), "sum", "_sum", ["word"])
        before = table.current(spark, WORD_STATE, before=first).select("word", F.col("count").alias("_before"))
        table.write_batches(
            summed.join(before, "word", "left").select("batch_id", "word", (F.col("_sum") + F.coalesce("_before", F.lit(0))).alias("count")), first)

    run_until_drained(words.writeStream.foreachBatch(fold), checkpoint, trigger)


# -- topic changelogs, snapshots and landing ----------------------------------------------------


def publish_count_changes(records: DataFrame, table: ChangelogTable, checkpoint: str, out_topic: str,
                          tokenizer_name: str = "nonword", trigger: dict | None = None) -> None:
    """Running word counts published as changelog messages on ``out_topic``: per
    micro-batch, every word whose count changed, as ``(key bytes, 8-byte big-endian
    count)`` in the topic-record schema.  ``table`` is keyed by ``key`` with
    :data:`MESSAGE_VALUES` as values."""
    messages = as_topic_records(count_changelog(word_counts_of_values(records, tokenizer_name)), out_topic)
    persist_aggregate(messages, table, checkpoint, trigger)


def restored_counts(changelog: DataFrame) -> DataFrame:
    """``(word, restored)``: word counts read back from their published changelog.

    ``changelog`` are messages ``(key, value, batch_id)``; the latest of each key stands, so messages that
    were delivered twice change nothing.
    """
    latest = changelog.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.select(decode_utf8("key").alias("word"), F.conv(F.hex("value"), 16, 10).cast("bigint").alias("restored"))


def count_on(records: DataFrame, restored: DataFrame, changelog: ChangelogTable, first_batch: int, checkpoint: str, out_topic: str,
             tokenizer_name: str = "nonword", trigger: dict | None = None) -> None:
    """Count a record stream on from ``restored`` counts, and publish changed counts to ``changelog``
    in batches numbered from ``first_batch``."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        total = F.col("count") + F.coalesce("restored", F.lit(0))
        counts = changed.join(restored, "word", "left").select("word", total.alias("count"))
        changelog.write_batch(as_topic_records(count_changelog(counts), out_topic), first_batch + batch_id)

    counted = word_counts_of_values(records, tokenizer_name)
    run_until_drained(counted.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def global_totals(records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """One running row ``(records, tokens)`` over a record stream, rewritten in full
    to ``table_path`` after every micro-batch.  ``table_path`` is this job's own
    one-row output table: give it a path no other data uses."""
    totals = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.size(plain_tokens(decode_utf8("value")))).cast("bigint").alias("tokens"),
    )

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        batch.select("records", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")) \
            .coalesce(1).write.mode("overwrite").parquet(table_path)

    run_until_drained(totals.writeStream.outputMode("complete").foreachBatch(overwrite), checkpoint, trigger)


def land_records(records: DataFrame, root: str, group: str, checkpoint: str,
                 trigger: dict | None = None) -> None:
    """Land decoded topic records in ``root/landed/batch_id=N`` and then commit the
    group's positions for that batch in ``root/positions/batch_id=N``.

    A replayed batch rewrites both of its own folders, so each record lands once.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/landed/batch_id={batch_id}"
        decode_records(batch).write.mode("overwrite").parquet(path)
        positions = batch.sparkSession.read.parquet(path).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        positions.select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
                         F.current_timestamp().alias("committed_at")) \
            .write.mode("overwrite").parquet(f"{root}/positions/batch_id={batch_id}")

    run_until_drained(records.writeStream.foreachBatch(land), checkpoint, trigger)


def landing_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions that :func:`land_records` committed under ``root``:
    ``(group_id, topic, partition, next_offset)``, the furthest of each partition."""
    committed = spark.read.option("basePath", f"{root}/positions").parquet(f"{root}/positions/batch_id=*")
    return committed.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed records with the batch that landed them."""
    rows = spark.read.option("basePath", f"{root}/landed").parquet(f"{root}/landed/batch_id=*")
    return rows.select("topic", "partition", "offset", "key", "value", "timestamp",
                       F.col("batch_id").cast("bigint").alias("batch_id"))


def require_landed_once(records: DataFrame, landed_rows: DataFrame) -> None:
    """Fail if a record of ``records`` is missing from ``landed_rows``, landed twice or unknown."""
    name = ["topic", "partition", "offset"]
    both = records.select(*name, F.lit(0).alias("times")).unionByName(landed_rows.select(*name, F.lit(1).alias("times")))
    # Every record has one row with 0, and one with 1 for each time that it landed.
    wrong = both.groupBy(*name).agg(F.sum("times").alias("landed"), F.count_if(F.col("times") == 0).alias("stored")).where(
        "landed <> 1 or stored <> 1")
    if example := wrong.first():
        raise ValueError(f"records are not landed exactly once, for example {example.asDict()}")


def land_each_batch(stream: DataFrame, transform: Callable[[DataFrame, int], DataFrame], out_root: str,
                    checkpoint: str, trigger: dict | None = None) -> None:
    """Apply ``transform(batch, batch_id)`` to every micro-batch of ``stream`` (for
    example: answer a batch of requests against the current state, or count the rows
    of a replayed batch) and land the result in ``out_root/micro_batch=N``, rewritten
    if the batch is retried."""

    def land(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(f"{out_root}/micro_batch={batch_id}")

    run_until_drained(stream.writeStream.foreachBatch(land), checkpoint, trigger)


def landed_batches(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything landed by :func:`land_each_batch`, with the ``micro_batch`` id."""
    return spark.read.option("basePath", out_root).parquet(f"{out_root}/micro_batch=*")
