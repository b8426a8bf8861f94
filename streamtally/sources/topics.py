"""Topic records: subscribing, decoding, resuming from stored positions and publishing.

Records use the schema of Spark's Kafka source.  Every function takes the record
DataFrame (batch or streaming) so the same code runs against a live topic
(``format("kafka")``) or an archived copy of it stored as files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import decode_utf8, encode_utf8
from streamtally.operators.ordering import running

# The record schema of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

EARLIEST = "earliest"
LATEST = "latest"


def batching_options(min_records: int, max_delay: str) -> dict[str, str]:
    """Kafka source options that hold a micro-batch until ``min_records`` records are
    available, but flush a smaller tail once ``max_delay`` has passed."""
    return {"minOffsetsPerTrigger": str(min_records), "maxTriggerDelay": max_delay}


# A file stream skips files much older than the newest one it has seen; an archive may
# receive such files after a restart, and they count too.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def subscribe(
    spark: SparkSession,
    topics: Sequence[str],
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    stream: bool = False,
) -> DataFrame:
    """Records of ``topics``.

    With ``fmt="kafka"`` this subscribes through Spark's Kafka source (``options``
    carries ``kafka.bootstrap.servers`` and the like).  Any other format reads an
    archived copy of the topic at ``path`` with the explicit record schema and keeps
    the subscribed topics; the filter reaches the Parquet scan as a pushed filter.
    """
    reader = spark.readStream if stream else spark.read
    opts = dict(options or {})
    if fmt == "kafka":
        return reader.format("kafka").option("subscribe", ",".join(topics)).options(**opts).load()
    if path is None:
        raise ValueError("an archived topic needs a path")
    if stream:
        opts = ANY_FILE_AGE | opts
    records = reader.schema(TOPIC_SCHEMA).format(fmt).options(**opts).load(path)
    return records.where(F.col("topic").isin(list(topics)))


def decode_records(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, key, value, timestamp)`` with key and value as text.

    Invalid UTF-8 becomes U+FFFD; null stays null; nothing is trimmed.
    """
    return records.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )


def drop_producer_retries(records: DataFrame) -> DataFrame:
    """Records with producer retries removed: a retry repeats the key, value and create
    time of an earlier record of the same partition, so per
    ``(topic, partition, key, value, timestamp)`` only the record with the lowest
    offset is kept.  The grouping is a shuffle on that nearly unique combination, so
    no partition or key concentrates in one task."""
    same = ["topic", "partition", "key", "value", "timestamp"]
    first = records.groupBy(*same).agg(F.min_by(F.struct("offset", "timestampType"), "offset").alias("_first"))
    return first.select("key", "value", "topic", "partition", "_first.offset", "timestamp", "_first.timestampType")


def group_positions(offsets: DataFrame, group: str) -> DataFrame:
    """Stored next offsets of one consumer group: ``(topic, partition, next_offset)``."""
    return offsets.where(F.col("group_id") == group).select("topic", "partition", "next_offset")


def furthest_positions(*offsets: DataFrame) -> DataFrame:
    """Several tables of stored positions as one, with the furthest position of each group's partition."""
    keys = ["group_id", "topic", "partition"]
    rows = [o.select(*keys, "next_offset") for o in offsets]
    return reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(F.max("next_offset").alias("next_offset"))


def resume(records: DataFrame, offsets: DataFrame, group: str, start: str = LATEST) -> DataFrame:
    """Records a consumer group reads: from its stored position where one exists,
    else from ``start`` (``earliest`` reads every stored record, ``latest`` none).

    The stored positions hold one row per partition of the subscribed topics, so the
    join is planned as a broadcast of that side when its size allows.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}")
    pos = group_positions(offsets, group)
    joined = records.join(pos, ["topic", "partition"], "left")
    unstored = F.lit(start == EARLIEST)
    keep = F.when(F.col("next_offset").isNull(), unstored).otherwise(F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).drop("next_offset")


def read_before(records: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Records that a consumer group had read when its positions were stored: those below the
    stored position of their partition, and none where there is no position."""
    joined = records.join(group_positions(offsets, group), ["topic", "partition"])
    return joined.where(F.col("offset") < F.col("next_offset")).select(*records.columns)


def offsets_at(records: DataFrame, time: datetime) -> DataFrame:
    """``(topic, partition, start_offset)``: the lowest offset of each partition whose
    timestamp is at or after ``time``; a partition without such a record has no row.

    Against a broker, the ``startingTimestamp`` option of the Kafka source does this.
    """
    since = records.where(F.col("timestamp") >= F.lit(time))
    return since.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))


def rewind(records: DataFrame, offsets: DataFrame, group: str, time: datetime) -> DataFrame:
    """Records from ``time`` on, wherever the group's stored positions are.

    Reading starts at :func:`offsets_at`, so late records behind that offset are included.
    Adds ``again``: whether the group had read the record before.
    """
    # Both sides of these joins have one row for each partition.
    chosen = records.join(offsets_at(records, time), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    read = F.coalesce(F.col("offset") < F.col("next_offset"), F.lit(False))
    return chosen.join(group_positions(offsets, group), ["topic", "partition"], "left").select(
        *records.columns, read.alias("again"))


def positions_after(records: DataFrame, group: str) -> DataFrame:
    """Positions to store for ``group`` once it has read ``records``, in :data:`OFFSETS_SCHEMA`."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "next_offset", F.current_timestamp().alias("committed_at"))


def audit(records: DataFrame) -> DataFrame:
    """One row for each partition with what a count of its records has to reckon with.

    ``missing`` counts the offsets without a record between ``first_offset`` and
    ``last_offset``, ``null_values`` the tombstones, ``undecodable`` the values that are not
    UTF-8, and ``late`` the records older than one at a lower offset of their partition.
    The latest time before each record is a bucketed running maximum, so a partition is
    spread over many tasks.
    """
    marked = records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").isNull().alias("_null"),
        F.coalesce(~F.is_valid_utf8(F.col("value").cast("string")), F.lit(False)).alias("_bad"),
    )
    placed = running(marked, ["offset"], F.col("timestamp"), "max", "_latest", ["topic", "partition"], inclusive=False)
    counted = placed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("_null").alias("null_values"),
        F.count_if("_bad").alias("undecodable"),
        F.count_if(F.col("timestamp") < F.col("_latest")).alias("late"),
    )
    return counted.select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "null_values", "undecodable", "late")


def starting_offsets(offsets: DataFrame, group: str, partitions: dict[str, int], start: str = LATEST) -> str:
    """The ``startingOffsets`` JSON for a Kafka stream that resumes a consumer group.

    ``partitions`` gives each subscribed topic's partition count (the Kafka source
    needs every partition named).  A partition with a stored position starts there;
    the others start at ``start`` (-2 for earliest, -1 for latest).  The stored
    positions of one group hold one row per partition, so they are read on the driver.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}")
    default = -2 if start == EARLIEST else -1
    stored = {
        (r["topic"], r["partition"]): r["next_offset"]
        for r in group_positions(offsets, group).where(F.col("topic").isin(list(partitions))).collect()
    }
    plan = {
        t: {str(p): int(stored.get((t, p), default)) for p in range(n)}
        for t, n in sorted(partitions.items())
    }
    return json.dumps(plan, sort_keys=True)


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Unread records per stored position: ``end_offset - next_offset`` (at least 0).

    ``end_offset`` is one past the highest stored offset of the partition (0 when it
    has none); it is a partial-then-final aggregate over the records.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = offsets.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return out.select(
        "group_id", "topic", "partition", "next_offset",
        end.alias("end_offset"),
        F.greatest(end - F.col("next_offset"), F.lit(0)).cast("bigint").alias("lag"),
    )


def to_messages(df: DataFrame, topic: str, key: str, value: str) -> DataFrame:
    """Rows as topic messages ``(topic, key, value)``; key and value as UTF-8 bytes.

    A numeric key is written in decimal.  Null values stay null.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        encode_utf8(F.col(key).cast("string")).alias("key"),
        encode_utf8(F.col(value).cast("string")).alias("value"),
    )


def publish(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write messages to a topic sink.

    For Kafka, ``kafka.acks=all`` makes each send wait for all in-sync replicas.  Any
    other format appends the messages as files at ``path`` (an archived topic).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.acks", "all")
        messages.write.format("kafka").options(**opts).save()
        return
    if path is None:
        raise ValueError("an archived topic needs a path")
    messages.write.mode("append").format(fmt).options(**opts).save(path)


def count_changelog(counts: DataFrame, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """``(key, value)`` messages for changed counts: the word's UTF-8 bytes and the
    count as 8 bytes, big-endian two's complement."""
    value = F.unhex(F.lpad(F.hex(F.col(count_col).cast("bigint")), 16, "0"))
    return counts.select(encode_utf8(word_col).alias("key"), value.alias("value"))


def as_topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """``(key, value)`` messages in the full topic-record schema, for a folder that
    stands in for an output topic; partition, offset and timestamps are left to the
    topic and stay null."""
    return messages.select(
        "key", "value",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    )
