"""A keyed state table kept as per-batch changelog folders.

A streaming aggregate in ``update`` mode emits, for every micro-batch, the keys whose
value changed.  :class:`ChangelogTable` lands each such batch in its own folder named
after the batch id, overwriting it when the batch is retried, and then writes a commit
marker for that id.  The current state is the latest committed row per key, so the
table is readable (and consistent) while the stream runs, and a restart from the
stream checkpoint never counts a batch twice.

:meth:`ChangelogTable.compact` folds all committed batches up to some id into a
snapshot written to a new folder; readers then combine the newest complete snapshot
with the later batches.  The result does not depend on when compaction runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


class ChangelogTable:
    """Keyed state stored as ``changes/batch_id=N`` folders plus commit markers.

    ``keys`` name the key columns and ``values`` the value columns of a state row.
    With ``compact_every=k``, every k-th committed batch also folds a snapshot, so
    reading the current state never scans more than k batch folders past it.
    """

    def __init__(self, root: str, keys: Sequence[str], values: Sequence[str], compact_every: int | None = None):
        if compact_every is not None and compact_every < 1:
            raise ValueError("compact_every must be positive")
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = compact_every

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Land one micro-batch of changed rows, then mark it committed.

        Rewriting the same batch id replaces its folder, so a retried batch is
        applied once.
        """
        spark = changed.sparkSession
        rows = changed.select(*self.keys, *self.values)
        rows.write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={batch_id}")
        spark.createDataFrame([(int(batch_id),)], _MARKER_SCHEMA).write.mode("overwrite").parquet(
            f"{self.commits_path}/batch_id={batch_id}"
        )
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(spark, rows.schema, int(batch_id))

    def write_batches(self, changed: DataFrame, first: int) -> None:
        """Land the changed rows of several batches, told apart by ``batch_id``, in one job.

        ``first`` is the lowest of their ids.  Each batch gets its own folder, which a retry
        replaces; all are marked committed together.  With ``compact_every=k``, the last snapshot
        that is due is folded.
        """
        spark = changed.sparkSession
        rows = changed.select(*self.keys, *self.values, F.col("batch_id").cast("bigint").alias("batch_id"))
        rows.repartition("batch_id").write.partitionBy("batch_id").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(self.changes_path)
        landed = spark.read.schema(rows.schema).parquet(self.changes_path).where(F.col("batch_id") >= first)
        landed.select("batch_id").distinct().coalesce(1).write.mode("overwrite").parquet(f"{self.commits_path}/batch_id={first}")
        last = landed.agg(F.max("batch_id")).first()[0]
        if self.compact_every and last is not None and last + 1 >= self.compact_every:
            self.compact(spark, rows.drop("batch_id").schema, (last + 1) // self.compact_every * self.compact_every - 1)

    def committed(self, spark: SparkSession) -> DataFrame:
        """Ids of the committed batches."""
        try:
            return spark.read.schema(_MARKER_SCHEMA).parquet(f"{self.commits_path}/*").select("batch_id").distinct()
        except Exception as exc:  # no batch has committed yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return spark.createDataFrame([], _MARKER_SCHEMA)
            raise

    def changes(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rows of all committed batches with their ``batch_id``; folders of batches
        that have not committed are left out."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            rows = spark.read.schema(full).option("basePath", self.changes_path).parquet(f"{self.changes_path}/batch_id=*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return spark.createDataFrame([], full)
            raise
        return rows.join(self.committed(spark), "batch_id", "left_semi")

    def _latest_snapshot(self, spark: SparkSession) -> tuple[str, int] | None:
        try:
            marks = spark.read.parquet(f"{self.snapshots_path}/done/*").orderBy(F.col("upto").desc()).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        return (marks["path"], marks["upto"]) if marks else None

    def current(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The current state: per key, the row of its latest committed batch, with that
        ``batch_id``.  Starts from the newest snapshot when there is one.

        With ``before``, the state as it stood before batch ``before`` (so a retried
        batch reads the same state as its first attempt).
        """
        rows = self.changes(spark, schema)
        snap = self._latest_snapshot(spark)
        if before is not None:
            rows = rows.where(F.col("batch_id") < F.lit(before))
            if snap is not None and snap[1] >= before:
                snap = None
        if snap is not None:
            path, upto = snap
            rows = rows.where(F.col("batch_id") > F.lit(upto)).unionByName(spark.read.parquet(path))
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values, "batch_id"), "batch_id").alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in self.values], "_row.batch_id")

    def compact(self, spark: SparkSession, schema: T.StructType, upto: int) -> str:
        """Fold committed batches up to ``upto`` into a snapshot in a new folder and
        record it; a live snapshot is never overwritten.  Returns the folder."""
        rows = self.changes(spark, schema).where(F.col("batch_id") <= F.lit(upto))
        snap = self._latest_snapshot(spark)
        if snap is not None and snap[1] <= upto:
            rows = rows.where(F.col("batch_id") > F.lit(snap[1])).unionByName(spark.read.parquet(snap[0]))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values, "batch_id"), "batch_id").alias("_row"))
        state = latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in self.values], "_row.batch_id")
        path = f"{self.snapshots_path}/data/upto={upto}-{uuid.uuid4().hex[:8]}"
        state.write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(path, int(upto))], "path string, upto long").write.mode("overwrite").parquet(
            f"{self.snapshots_path}/done/upto={upto}"
        )
        return path
