"""Running aggregates over a total order without sending all rows through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a single
partition.  Here the rows are range-partitioned by their order instead and written once
with the number of their partition, their bucket.  Spark places the boundaries by
sampling the rows, so buckets hold similar numbers of rows however the values are
distributed, and the written copy keeps every row in its bucket when a task is retried.
A window numbers each bucket, and the totals of earlier buckets are added.

The number of buckets is ``buckets``, or else follows ``spark.sql.shuffle.partitions``
and adaptive execution like any other shuffle.  Only rows that are equal in all columns
they are ordered by cannot be split between buckets.  Null keys and null order values
are kept; nulls come first, as in an ascending sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import land


def in_buckets(df: DataFrame, order_cols: list[str], buckets: int | None = None) -> DataFrame:
    """A written copy of ``df`` with ``_bucket``: contiguous ranges of ``order_cols``,
    numbered in ascending order."""
    ranged = df.repartitionByRange(*([buckets] if buckets else []), *order_cols)
    return land(ranged.withColumn("_bucket", F.spark_partition_id()), "ordered")


def _group(cols: list[str]) -> Column:
    """Key columns as one struct, which equals another also where fields are null."""
    return F.struct(F.lit(0).alias("_"), *cols)


def running_values(
    df: DataFrame,
    order_cols: list[str],
    values: dict[str, Column],
    how: str,
    partition_cols: list[str] | None = None,
    inclusive: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add one column for each entry of ``values``: the running ``sum`` or ``max`` of that
    value in ``order_cols`` order within each ``partition_cols`` group, including the row
    itself when ``inclusive`` (else over strictly earlier rows; null when there is none).

    All values share one written copy.  Rows that tie on ``order_cols`` are ordered
    arbitrarily among themselves.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    part = list(partition_cols or [])
    rows = in_buckets(df.withColumns({f"_value_{out}": value for out, value in values.items()}), [*part, *order_cols], buckets)
    rows = rows.withColumn("_group", _group(part))
    totals = rows.groupBy("_group", "_bucket").agg(*[agg(f"_value_{out}").alias(f"_total_{out}") for out in values])
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Groups are contiguous, so only the first group of a bucket can have begun in an
    # earlier one: this table has at most one row per bucket.
    carried = (
        totals.select("_group", "_bucket", *[agg(f"_total_{out}").over(earlier).alias(f"_carried_{out}") for out in values])
        .where(reduce(Column.__or__, [F.col(f"_carried_{out}").isNotNull() for out in values]))
    )
    within = Window.partitionBy("_group", "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    numbered = rows.withColumns({f"_local_{out}": agg(f"_value_{out}").over(within) for out in values}).join(
        F.broadcast(carried), ["_group", "_bucket"], "left")

    def both(out: str) -> Column:
        before, local = F.col(f"_carried_{out}"), F.col(f"_local_{out}")
        return F.coalesce(before + local, before, local) if how == "sum" else F.greatest(before, local)

    return numbered.select(*df.columns, *[both(out).alias(out) for out in values])


def running(
    df: DataFrame,
    order_cols: list[str],
    value: Column,
    how: str,
    out: str,
    partition_cols: list[str] | None = None,
    inclusive: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add the single running column ``out`` (see :func:`running_values`)."""
    return running_values(df, order_cols, {out: value}, how, partition_cols, inclusive, buckets)


def ordered_rank(
    df: DataFrame,
    order_cols: list[str],
    partition_cols: list[str] | None = None,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_cols`` order within
    its ``partition_cols`` group (over the whole frame when there is none)."""
    return running(df, order_cols, F.lit(1).cast("bigint"), "sum", rank_col, partition_cols, buckets=buckets)


def running_counts(
    df: DataFrame,
    order_col: str,
    key_cols: list[str],
    key_out: str,
    total_out: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add two running counts in ``order_col`` order: ``key_out`` over the rows with the
    same ``key_cols`` and ``total_out`` over all rows (both 1-based, row included).

    One written copy serves both counts.
    """
    rows = in_buckets(df, [order_col], buckets).withColumn("_group", _group(key_cols))
    per_key = rows.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    key_offsets = per_key.select("_group", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_key_before"))
    per_bucket = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    all_earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket.
    offsets = F.broadcast(per_bucket.select(
        "_bucket", F.coalesce(F.sum("_rows").over(all_earlier), F.lit(0)).alias("_all_before")))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col)
    in_key = Window.partitionBy("_group", "_bucket").orderBy("_all_local")
    return (
        rows.withColumn("_all_local", F.row_number().over(in_bucket))
        .withColumn("_key_local", F.row_number().over(in_key))
        .join(offsets, "_bucket")
        .join(key_offsets, ["_group", "_bucket"])
        .select(
            *df.columns,
            (F.col("_key_local") + F.col("_key_before")).cast("bigint").alias(key_out),
            (F.col("_all_local") + F.col("_all_before")).cast("bigint").alias(total_out),
        )
    )
