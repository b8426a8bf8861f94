"""Sessions of sources that fall silent, corrected when late records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.streaming.jobs import run_until_drained
from streamtally.streaming.state import ChangelogTable

_SESSIONS = "feed string, sessions array<struct<start:long,end:long,records:long>>"


def _merged(spans: DataFrame, gap: int) -> DataFrame:
    """Join spans ``(feed, start, end, records)`` of a feed that lie at most ``gap`` microseconds apart."""
    in_order = Window.partitionBy("feed").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") - reached > gap, F.lit(True)).cast("int")
    numbered = spans.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("feed", "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("records").alias("records")).drop("_session")


def session_stream(records: DataFrame, feed: Column, root: str, checkpoint: str, gap_seconds: int, trigger: dict | None = None) -> ChangelogTable:
    """Keep the sessions of every ``feed`` of a record stream, parted by more than ``gap_seconds`` of silence.

    Records count by their ``timestamp``, however late they arrive: they extend sessions, join two
    or begin one of their own.  A batch rewrites the sessions of the feeds that it brings records for.
    Records without a feed are left out.
    """
    gap = gap_seconds * 1_000_000
    sessions = ChangelogTable(f"{root}/sessions", ["feed"], ["sessions"])

    def extend(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("timestamp")
        named = batch.select(feed.alias("feed"), at.alias("at")).where("feed is not null")
        # Records of a feed that fall in one stretch of the gap's length belong together, so a busy feed
        # leaves a few rows before it meets in one task.
        spans = named.groupBy("feed", F.floor(F.col("at") / max(gap, 1)).alias("_stretch")).agg(
            F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("records")).drop("_stretch")
        known = sessions.current(batch.sparkSession, T.StructType.fromDDL(_SESSIONS), before=batch_id).join(spans, "feed", "left_semi")
        merged = _merged(spans.unionByName(known.select("feed", F.inline("sessions"))), gap)
        sessions.write_batch(merged.groupBy("feed").agg(F.sort_array(F.collect_list(F.struct("start", "end", "records"))).alias("sessions")), batch_id)

    run_until_drained(records.writeStream.foreachBatch(extend), checkpoint, trigger)
    return sessions


def session_report(sessions: ChangelogTable, spark: SparkSession) -> DataFrame:
    """``(feed, started_at, ended_at, records, resumed_at)``: the sessions as they stand now, with the start
    of each feed's next one."""
    current = sessions.current(spark, T.StructType.fromDDL(_SESSIONS))
    following = F.get(F.col("sessions"), F.col("pos") + 1)["start"]
    return current.select("feed", "sessions", F.posexplode("sessions").alias("pos", "own")).select(
        "feed", F.timestamp_micros("own.start").alias("started_at"), F.timestamp_micros("own.end").alias("ended_at"), "own.records",
        F.timestamp_micros(following).alias("resumed_at"))
