"""Ranked lists per hour over a stream of topic records, revised when late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import decode_utf8, tokenizer
from streamtally.functions.time import hour_number, hour_start
from streamtally.streaming.jobs import run_until_drained
from streamtally.streaming.state import ChangelogTable

LIST_LENGTH = 10
HOURLY_COUNTS = T.StructType([T.StructField("hour", T.LongType()), T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
_LISTS = "hour long, words array<struct<rank:int,word:string,count:long,previous:long>>"


def rising_words(counts: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """``(hour, rank, word, count, previous)``: the words that gained most over the hour before.

    ``counts`` are ``(hour, word, count)`` with hours numbered one by one.  Only words that gained are
    listed; ties go to the first in byte order.
    """
    before = counts.select((F.col("hour") + 1).alias("hour"), "word", F.col("count").alias("previous"))
    gained = counts.join(before, ["hour", "word"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)))
    # Spark keeps the first rows of every task before they are shuffled by hour.
    order = Window.partitionBy("hour").orderBy((F.col("count") - F.col("previous")).desc(), "word")
    return gained.where("count > previous").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length).select(
        "hour", "rank", "word", "count", "previous")


def trend_stream(records: DataFrame, tokenizer_name: str, root: str, checkpoint: str, compact_every: int,
                 trigger: dict | None = None) -> ChangelogTable:
    """Keep a list of rising words for every UTC hour of a stream of topic records.

    Words are counted by the hour of their record's timestamp, however late it arrives.  A batch
    that changes an hour's counts publishes the lists of that hour and the next one again.  The
    returned table has one row for each hour with its current list; see :func:`published_lists`.
    """
    counts = ChangelogTable(f"{root}/counts", ["hour", "word"], ["count"], compact_every=compact_every)
    lists = ChangelogTable(f"{root}/lists", ["hour"], ["words"])
    words = records.select(hour_number("timestamp").alias("hour"), F.explode(tokenizer(tokenizer_name)(decode_utf8("value"))).alias("word")).where("word <> ''")

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        counts.write_batch(changed, batch_id)
        now = counts.current(spark, HOURLY_COUNTS).drop("batch_id")
        written = spark.read.schema(HOURLY_COUNTS).parquet(f"{counts.changes_path}/batch_id={batch_id}")
        stale = written.select(F.explode(F.array("hour", F.col("hour") + 1)).alias("hour")).distinct()
        needed = stale.select(F.explode(F.array("hour", F.col("hour") - 1)).alias("hour")).distinct()
        found = rising_words(now.join(needed, "hour", "left_semi")).groupBy("hour").agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count", "previous"))).alias("words"))
        # An hour whose words all fell gets an empty list.
        lists.write_batch(stale.join(found, "hour", "left"), batch_id)

    tallied = words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))
    run_until_drained(tallied.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)
    return lists


def published_lists(lists: ChangelogTable, spark: SparkSession) -> DataFrame:
    """``(hour, rank, word, count, previous)`` of the current lists, ``hour`` as a timestamp."""
    current = lists.current(spark, T.StructType.fromDDL(_LISTS))
    return current.select(hour_start("hour").alias("hour"), F.inline("words"))
