"""Priced impression records: parsing ``A_B_PRICE``, rejects and totals per key.

Prices are summed exactly as ``decimal(18,6)`` (the result type widens to
``decimal(28,6)``) and only the final total is turned into a double, so the total does
not depend on the order in which rows are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.parse import parse_price
from streamtally.functions.text import without_trailing_empty
from streamtally.operators.ordering import running_values
from streamtally.session import land

NULL_RECORD = "null record"
TOO_FEW_PARTS = "too few parts"
BAD_PRICE = "bad price"


def parse_impressions(log: DataFrame, record_col: str = "record") -> DataFrame:
    """Every input row with ``key``, ``price`` and ``error`` added.

    The record is cut at each underscore with ``String.split`` rules; the key is the
    first two pieces joined by an underscore, exactly as written; the third piece is
    the price; later pieces are ignored.  On error the key and price are null.
    """
    rec = F.col(record_col)
    split = _computed_once(log, "_pieces", F.split(rec, "_"))
    cut = _computed_once(split, "_parts", without_trailing_empty(F.col("_pieces"), rec))
    priced = _computed_once(cut, "_price", parse_price(F.get("_parts", 2)))
    ok = F.col("_price").isNotNull()
    error = (
        F.when(rec.isNull(), F.lit(NULL_RECORD))
        .when(F.size("_parts") < 3, F.lit(TOO_FEW_PARTS))
        .when(~ok, F.lit(BAD_PRICE))
    )
    return priced.select(
        *log.columns,
        F.when(ok, F.concat_ws("_", F.get("_parts", 0), F.get("_parts", 1))).alias("key"),
        F.col("_price").alias("price"),
        error.alias("error"),
    )


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later steps can use many times.

    The optimizer copies a plain column's expression into every use and filter.  It doesn't
    look through a generator, here one that gives a single row.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull())


def spend_by_key(parsed: DataFrame) -> DataFrame:
    """``(key, total, count)`` over accepted records: exact total as a double and the
    true number of records per key."""
    return (
        accepted(parsed)
        .groupBy("key")
        .agg(F.sum("price").alias("_total"), F.count(F.lit(1)).alias("count"))
        .select("key", F.col("_total").cast("double").alias("total"), "count")
    )


def reject_summary(parsed: DataFrame, record_col: str = "record") -> DataFrame:
    """``(error, rows, records)``: rejected rows per reason and the number of distinct
    non-null record strings among them."""
    return (
        rejected(parsed)
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(record_col)).alias("records"))
    )


def drop_redelivered(log: DataFrame, seq_col: str = "seq") -> DataFrame:
    """One row per arrival sequence number (redelivered copies are identical rows)."""
    return log.dropDuplicates([seq_col])


def spend_report(parsed: DataFrame) -> DataFrame:
    """``(part1, part2, total, count, share)``: spend per key, with a subtotal row for each
    first key part (``part2`` null) and one grand total (both null).

    ``share`` is a row's part of the grand total, null where that is 0.  One aggregation
    gives all three levels, and totals are exact until they become doubles, so subtotals
    add up.  Without accepted records there is no row.
    """
    parts = accepted(parsed).select(
        F.substring_index("key", "_", 1).alias("part1"), F.substring_index("key", "_", -1).alias("part2"), "price")
    report = land(
        parts.rollup("part1", "part2").agg(
            F.sum("price").alias("total"), F.count(F.lit(1)).alias("count"), F.grouping_id().alias("level")),
        "spend-report")
    grand = report.where(F.col("level") == 3).select("total").first()
    share = F.lit(None) if grand is None or not grand[0] else F.col("total").cast("double") / F.lit(float(grand[0]))
    return report.select("part1", "part2", F.col("total").cast("double").alias("total"), "count",
                         share.cast("double").alias("share"))


def budget_reached(parsed: DataFrame, budget: int, seq_col: str = "seq") -> DataFrame:
    """``(key, seq, total, count, spent_after)``: the record at which each key's running total first
    reaches ``budget``, in ``seq_col`` order, and what the key spends after it.

    Keys that never reach it have no row.  Sums are exact until they become doubles.
    """
    rows = accepted(parsed).select("key", F.col(seq_col).alias("seq"), "price")
    summed = running_values(rows, ["seq"], {"total": F.col("price").cast("decimal(28,6)"), "count": F.lit(1).cast("decimal(28,6)")}, "sum", ["key"])
    reached = F.when(F.col("total") >= budget, F.col("seq"))
    per_key = summed.groupBy("key").agg(F.min_by(F.struct("seq", "total", "count"), reached).alias("_at"), F.sum("price").alias("_all"))
    return per_key.where(F.col("_at").isNotNull()).select(
        "key", "_at.seq", F.col("_at.total").cast("double").alias("total"), F.col("_at.count").cast("bigint").alias("count"),
        (F.col("_all") - F.col("_at.total")).cast("double").alias("spent_after"))
