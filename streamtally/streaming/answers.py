"""Answers to word requests, given while the counts run and corrected when late records arrive.

An answer counts the records stamped up to its request's own time, whenever they arrive.  Every
micro-batch adds what it brings: its new requests see all records so far, and earlier requests see
the new records.  Each pair of a request and a record thus counts once, in the batch that
completes it, and the final answers don't depend on where batches are cut.

Batches land in folders named after their ids and only read those of earlier ones, so a retried
batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import decode_utf8, split_nonempty, tokenizer
from streamtally.functions.time import hour_number, hour_start
from streamtally.operators.requests import counts_as_of
from streamtally.streaming.jobs import run_until_drained
from streamtally.streaming.state import ChangelogTable

ANSWERS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("sum", T.LongType()), T.StructField("words", T.LongType())])
HOURLY_ANSWERS = T.StructType([T.StructField("asked_at", T.TimestampType()), T.StructField("sum", T.LongType())])


def _land(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write a batch's rows to its own folder of ``root`` and read all batches back up to it."""
    rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    schema = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
    return rows.sparkSession.read.schema(schema).parquet(root).where(F.col("batch_id") <= batch_id)


def answer_stream(records: DataFrame, requests: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> ChangelogTable:
    """Answer a stream of ``(request_id, args, received_at)`` from a stream of topic records.

    Both are read in one query.  The returned table holds for each request ``sum``, the count of
    its words in all records stamped at or before ``received_at``, and ``words``, their number.
    It can be read while the stream runs.  Resent requests count once.
    """
    answers = ChangelogTable(f"{root}/answers", ["request_id"], ["sum", "words"])
    texts = records.select(decode_utf8("value").alias("text"), F.col("timestamp").alias("t"), F.lit(None).cast("bigint").alias("request_id"))
    events = texts.unionByName(requests.select(F.col("args").alias("text"), F.col("received_at").alias("t"), "request_id"))

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, F.col("batch_id") == batch_id
        texts = _land(batch.where("request_id is null").select("text", "t"), f"{root}/texts", batch_id)
        asked = batch.where("request_id is not null").dropDuplicates(["request_id"]).select("request_id", "text", "t")
        before = answers.current(spark, ANSWERS, before=batch_id)
        known = _land(asked.join(before, "request_id", "left_anti"), f"{root}/requests", batch_id)

        # New requests see all records, earlier ones only the new records: pairs that met before are left out.
        first = counts_as_of(texts, known.where(new))
        later = counts_as_of(texts.where(new), known.where(~new))
        fresh = known.where(new).select("request_id", F.lit(0).cast("bigint").alias("sum"), F.size(split_nonempty("text")).cast("bigint").alias("words"))
        found = first.unionByName(later).withColumn("words", F.lit(0).cast("bigint"))
        changed = fresh.unionByName(found.where("sum > 0")).groupBy("request_id").agg(F.sum("sum").alias("more"), F.sum("words").alias("own"))
        answers.write_batch(
            changed.join(before.select("request_id", "sum", "words"), "request_id", "left").select(
                "request_id", (F.coalesce("sum", F.lit(0)) + F.col("more")).alias("sum"), (F.coalesce("words", F.lit(0)) + F.col("own")).alias("words")),
            batch_id)

    run_until_drained(events.writeStream.foreachBatch(answer), checkpoint, trigger)
    return answers


def hourly_answer_stream(records: DataFrame, word: str, tokenizer_name: str, root: str, checkpoint: str,
                         trigger: dict | None = None) -> ChangelogTable:
    """Ask for the count of ``word`` at every full UTC hour while topic records stream in.

    The returned table ``(asked_at, sum)`` runs from the first hour after the earliest record to the
    first one after the latest, and counts the records stamped before each hour.  A batch writes the
    answers that it adds or corrects.
    """
    answers = ChangelogTable(f"{root}/answers", ["asked_at"], ["sum"])
    hits = F.size(F.filter(tokenizer(tokenizer_name)(decode_utf8("value")), lambda w: w == F.lit(word)))

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = batch.groupBy(hour_number("timestamp").alias("hour")).agg(F.sum(hits).alias("hits"))
        # One row for each hour and batch from here on, however many records there are.
        hours = _land(counted, f"{root}/hours", batch_id).groupBy("hour").agg(F.sum("hits").alias("hits"))
        asked = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null").select(
            F.explode(F.sequence("first", "last")).alias("hour"))
        totals = asked.join(hours, "hour", "left").selectExpr("hour", "sum(coalesce(hits, 0)) over (order by hour) as sum")
        found = totals.select(hour_start(F.col("hour") + 1).alias("asked_at"), "sum")
        before = answers.current(spark, HOURLY_ANSWERS, before=batch_id).select("asked_at", "sum")
        answers.write_batch(found.join(before, ["asked_at", "sum"], "left_anti"), batch_id)

    run_until_drained(records.writeStream.foreachBatch(answer), checkpoint, trigger)
    return answers


def answered(answers: ChangelogTable, spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The answers as they stand now."""
    return answers.current(spark, schema).select(*schema.names)
