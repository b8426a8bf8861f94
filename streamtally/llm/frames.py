"""Small DataFrame helpers of the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import new_work_dir, read_table

__all__ = ["land", "read_table", "row_key", "shuffle_width", "unused"]


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names that ``df`` does not have yet, close to ``names``.

    Operators add working columns to a caller's table; this keeps them from clashing.
    """
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values; rows with equal values share it."""
    return F.xxhash64(*(F.col(f"`{c}`") for c in columns))


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result is computed once, later jobs start from it, and it outlives lost executors.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/result"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
