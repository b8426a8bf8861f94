"""Session-level helpers: reading input tables and choosing a shared work folder.

Jobs that must cut lineage or land intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh temporary folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder is not visible to
    executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session has no local SparkContext
        sc = None
    if sc is None:
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        return root.rstrip("/")
    root = root or sc.getConf().get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="streamtally-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    The result is computed once, survives the loss of executors and never overwrites
    an input or an earlier result.
    """
    path = new_work_dir(df.sparkSession, label) + "/result"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy per-row work.

    A table stored as a few large row groups scans as a few partitions, which would
    leave most cores idle while text is tokenized.  When ``df`` has fewer partitions
    than ``min_partitions`` (default: the cluster's default parallelism) its rows are
    redistributed round-robin; a wide scan, as on any large input, is left untouched,
    so no shuffle is added there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
