"""Shared pieces of the query plans: table names, parameters and result landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import read_table
from streamtally.sources.topics import ANY_FILE_AGE, subscribe

SENTENCES = "sentences"
NOTICES = "notices"
# State tables fold a snapshot every this many committed micro-batches, so reading
# the current state scans at most this many batch folders beyond the snapshot.
STATE_COMPACT_EVERY = 100


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def topic_path(base_dir: str) -> str:
    """The archived copy of the topics, stored as a Parquet table in the Kafka record schema."""
    return f"{base_dir.rstrip('/')}/topic_records.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path for reading table ``name`` as a file stream, be it a folder or a single file.

    A file stream takes a plain path for a folder.  A pattern, here one that only the table itself
    matches, may also name a file, on any storage that Spark reads.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def topic(spark: SparkSession, base_dir: str, topics: list[str], stream: bool = False) -> DataFrame:
    """Records of ``topics`` from the archived topic table, batch or streaming."""
    if not stream:
        return subscribe(spark, topics, fmt="parquet", path=topic_path(base_dir))
    return subscribe(spark, topics, fmt="parquet", path=stream_path(base_dir, "topic_records"), stream=True)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` read as a stream of its files."""
    schema = read_table(spark, base_dir, name).schema
    return spark.readStream.schema(schema).options(**ANY_FILE_AGE).parquet(stream_path(base_dir, name))
