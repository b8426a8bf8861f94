"""Per-row running counts over a stream: one output row for every input row.

A streaming aggregate in ``update`` mode emits one row per key and batch, not one per
input row, so the per-row counts are computed inside ``foreachBatch``: each
micro-batch is numbered with :func:`~streamtally.operators.ordering.running_counts`
(no task holds more than one order bucket) and offset by the counts of all
earlier batches, read from two :class:`ChangelogTable` states as of the previous
batch.  A retried batch therefore reads the same offsets and rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators.ordering import running_counts
from streamtally.streaming.jobs import run_until_drained
from streamtally.streaming.state import ChangelogTable

_TOTAL_SCHEMA = T.StructType([T.StructField("scope", T.StringType()), T.StructField("total", T.LongType())])


def running_tally_stream(
    rows: DataFrame,
    order_col: str,
    key_cols: list[str],
    key_out: str,
    total_out: str,
    root: str,
    checkpoint: str,
    compact_every: int = 20,
    trigger: dict | None = None,
) -> None:
    """Land every row of the ``rows`` stream in ``root/rows/batch_id=N`` with
    ``key_out`` (running count of its key) and ``total_out`` (running count of all
    rows), in ``order_col`` order.  Batches are assumed to arrive in that order."""
    # A batch reads the newest snapshot of the earlier counts and the changes since then.
    keys = ChangelogTable(f"{root}/key_counts", key_cols, ["count"], compact_every)
    totals = ChangelogTable(f"{root}/total", ["scope"], ["total"], compact_every)

    def tally(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key_schema = T.StructType([batch.schema[c] for c in key_cols] + [T.StructField("count", T.LongType())])
        # Keys are joined as structs, which are equal also where a key is null.
        key = F.struct(*key_cols).alias("_key")
        prior = keys.current(spark, key_schema, before=batch_id).select(key, F.col("count").alias("_prior"))
        total = totals.current(spark, _TOTAL_SCHEMA, before=batch_id).agg(F.max("total")).first()[0] or 0
        counted = running_counts(batch, order_col, key_cols, "_in_batch_key", "_in_batch_all")
        out = (
            counted.withColumn("_key", key).join(prior, "_key", "left")
            .withColumn(key_out, F.col("_in_batch_key") + F.coalesce(F.col("_prior"), F.lit(0)))
            .withColumn(total_out, F.col("_in_batch_all") + F.lit(total))
            .drop("_key", "_in_batch_key", "_in_batch_all", "_prior")
        )
        path = f"{root}/rows/batch_id={batch_id}"
        out.write.mode("overwrite").parquet(path)
        landed = spark.read.parquet(path)
        keys.write_batch(landed.groupBy(*key_cols).agg(F.max(key_out).alias("count")), batch_id)
        totals.write_batch(landed.agg(F.lit("all").alias("scope"), F.max(total_out).alias("total"))
                           .where(F.col("total").isNotNull()), batch_id)

    run_until_drained(rows.writeStream.foreachBatch(tally), checkpoint, trigger)


def tallied_rows(spark, root: str) -> DataFrame:
    """All rows landed by :func:`running_tally_stream`."""
    return spark.read.option("basePath", f"{root}/rows").parquet(f"{root}/rows/batch_id=*").drop("batch_id")


# Rows handed back at a time by a task that counts a key.
COUNTED_ROWS = 100_000


def count_stream(rows: DataFrame, order_col: str, key_col: str, path: str, checkpoint: str,
                 trigger: dict | None = None) -> None:
    """Land ``(order_col, key_col, count)`` for every row of the ``rows`` stream in ``path``: the
    row's key with the number of its rows so far, in ``order_col`` order.

    A stateful operator keeps one number for each key in Spark's state store, so counts go on
    after a restart.  Batches must arrive in ``order_col`` order; rows within a batch may be stored
    in any order, for which a task holds the order values (8 bytes each) of one key and batch.
    :func:`running_tally_stream` counts keys that are too frequent for that in buckets.
    """
    out = T.StructType([rows.schema[order_col], rows.schema[key_col], T.StructField("count", T.LongType())])
    kept = T.StructType([T.StructField("count", T.LongType())])

    def count(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        order = np.sort(np.concatenate([frame[order_col].to_numpy() for frame in frames]))
        state.update((before + len(order),))
        for lo in range(0, len(order), COUNTED_ROWS):
            part = order[lo : lo + COUNTED_ROWS]
            numbers = np.arange(before + lo + 1, before + lo + 1 + len(part))
            yield pd.DataFrame({order_col: part, key_col: [key[0]] * len(part), "count": numbers})

    counted = rows.select(order_col, key_col).groupBy(key_col).applyInPandasWithState(
        count, out, kept, "append", GroupStateTimeout.NoTimeout)
    run_until_drained(counted.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint, trigger)


def require_same_counts(streamed: DataFrame, rows: DataFrame, order_col: str, key_col: str) -> None:
    """Fail unless ``streamed`` holds the running counts that a batch run gives for ``rows``."""
    batch = running_counts(rows.select(order_col, key_col), order_col, [key_col], "count", "_all").drop("_all")
    marked = streamed.select(*batch.columns, F.lit(1).alias("_side")).unionByName(batch.withColumn("_side", F.lit(-1)))
    different = marked.groupBy(*batch.columns).agg(F.sum("_side").alias("_side")).where("_side <> 0")
    if example := different.first():
        raise ValueError(f"streamed and batch counts differ, for example at {example.asDict()}")
