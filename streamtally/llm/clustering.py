"""Centroid clustering of vectors, with heap-ordered distance bounds.

Components are rounded down to integers, so that distances, means and ties are exact whatever the
order of the rows.  The vectors are written once, in blocks.  A block keeps a heap for each cluster
with the gap of every member: how much nearer its own centroid is than any other.  When centroids
move, a gap shrinks by no more than its own centroid's drift and the largest drift of the others.
Heaps order the gaps as they were plus the drift at that time, so one number for each cluster, the
drift so far, tells which ones have run out.  Only those vectors are popped and compared with all
centroids again; the others keep their cluster unseen.

A round sends back the sums of the vectors that changed cluster, one row for each task and
cluster.  The driver holds the centroids and their sums, nothing that grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.frames import land, read_table, shuffle_width

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
BLOCK_ROWS = 4096
# Squared distances of larger components would not fit in 64 bits.
LARGEST = 1 << 27
# Up to this size, sums of products are exact in floating point, which is faster.
LARGEST_FLOAT = 1 << 22
# Roundings of a square root or a sum change it by less than this share.
_MARGIN = 1e-12

_BLOCK = "block long, ids binary, vectors binary"
_HEAPS = "block long, gaps array<double>, rows array<int>, sizes array<int>, cluster int, moved array<long>"


@dataclass
class Centroids:
    """Centres, and how much the gaps of each cluster's members have shrunk since the first round."""

    centers: np.ndarray
    shrunk: np.ndarray

    def moved(self, centers: np.ndarray) -> Centroids:
        """The same clusters with new centres."""
        drift = np.sqrt(((centers - self.centers).astype(float) ** 2).sum(axis=1)) * (1 + _MARGIN)
        others = np.array([max(np.delete(drift, i), default=0.0) for i in range(len(drift))])
        return Centroids(centers, (self.shrunk + drift + others) * (1 + _MARGIN))


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centre."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centers).max(initial=0))
    kind = np.float64 if largest <= LARGEST_FLOAT else np.int64
    v, c = vectors.astype(kind), centers.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre (ties: the smallest), and how much farther the next one is."""
    squared = squared_distances(vectors, centers)
    own = squared.argmin(axis=1)
    each = np.arange(len(own))
    near = np.sqrt(squared[each, own].astype(float))
    squared[each, own] = np.iinfo(np.int64).max
    far = np.sqrt(squared.min(axis=1).astype(float)) if len(centers) > 1 else np.full(len(own), np.inf)
    return own, far * (1 - _MARGIN) - near * (1 + _MARGIN)


def rescan(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], now: Centroids, moved: np.ndarray) -> None:
    """Pop the vectors whose gap has run out and push them to the heap of their nearest centre.

    ``moved`` holds the sum and, last, the number of vectors that every cluster gained or lost.
    """
    rows, old = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= now.shrunk[cluster]:
            rows.append(heappop(heap)[1])
            old.append(cluster)
    if not rows:
        return
    own, gaps = nearest(vectors[rows], now.centers)
    for row, cluster, gap in zip(rows, own.tolist(), (gaps + now.shrunk[own]).tolist(), strict=True):
        heappush(heaps[cluster], (gap, row))
    _count_moves(vectors, np.array(rows), np.array(old), own, moved)


def _count_moves(vectors: np.ndarray, rows: np.ndarray, old: np.ndarray, new: np.ndarray, moved: np.ndarray) -> None:
    changed = old != new
    values = np.column_stack([vectors[rows[changed]], np.ones(changed.sum(), dtype=np.int64)]).astype(np.int64)
    np.add.at(moved, new[changed], values)
    known = old[changed] >= 0
    np.subtract.at(moved, old[changed][known], values[known])


def _vectors(column: pa.Array, row: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(column[row].as_py(), dtype="<i4").reshape(-1, dimensions)


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Rows of ``id long, row long, vector array<int>`` as blocks of up to ``BLOCK_ROWS`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<i4")
                with pa.BufferOutputStream() as out:
                    ids = pa.record_batch([part.column("id")], names=["id"])
                    with pa.ipc.new_stream(out, ids.schema) as stream:
                        stream.write_batch(ids)
                    packed = out.getvalue().to_pybytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("row")[0].as_py()]), pa.array([packed], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                    names=["block", "ids", "vectors"],
                )

    return vectors.mapInArrow(pack, _BLOCK)


def _round(now: Centroids, dimensions: int):
    """Task that brings the heaps of its blocks up to date and adds up the moves."""
    count = len(now.centers)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dimensions + 1), dtype=np.int64)
        names = ["block", "gaps", "rows", "sizes", "cluster", "moved"]
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64())]
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = _vectors(batch.column("vectors"), i, dimensions)
                sizes = batch.column("sizes")[i].as_py()
                if sizes is None:  # the first round
                    own, gaps = nearest(vectors, now.centers)
                    heaps = [[] for _ in range(count)]
                    for row, (cluster, gap) in enumerate(zip(own.tolist(), (gaps + now.shrunk[own]).tolist(), strict=True)):
                        heappush(heaps[cluster], (gap, row))
                    _count_moves(vectors, np.arange(len(own)), np.full(len(own), -1), own, total)
                else:
                    entries = list(zip(batch.column("gaps")[i].as_py(), batch.column("rows")[i].as_py(), strict=True))
                    ends = np.cumsum(sizes).tolist()
                    heaps = [entries[end - size : end] for size, end in zip(sizes, ends, strict=True)]
                    rescan(vectors, heaps, now, total)
                state = [
                    [batch.column("block")[i].as_py()],
                    [[gap for heap in heaps for gap, _ in heap]],
                    [[row for heap in heaps for _, row in heap]],
                    [[len(heap) for heap in heaps]],
                    [None],
                    [None],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(state, kinds, strict=True)], names=names)
        changed = np.flatnonzero(total.any(axis=1)).tolist()
        nothing = [None] * len(changed)
        sums = [nothing, nothing, nothing, nothing, changed, total[changed].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(sums, kinds, strict=True)], names=names)

    return update


def _members(now: Centroids, dimensions: int):
    """Task that lists every vector with its cluster and its squared distance from the centre."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = _vectors(batch.column("vectors"), i, dimensions)
                own = np.empty(len(vectors), dtype=np.int32)
                own[batch.column("rows")[i].values.to_numpy()] = np.repeat(np.arange(len(now.centers)), batch.column("sizes")[i].as_py())
                apart = vectors.astype(np.int64) - now.centers[own]
                ids = pa.ipc.open_stream(batch.column("ids")[i].as_buffer()).read_all().combine_chunks()["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, pa.array(own), pa.array((apart * apart).sum(axis=1))], names=["id", "cluster", "distance"])

    return members


def cluster_vectors(
    table: DataFrame,
    id_col: str,
    vector_col: str,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of ``table`` around ``clusters`` centroids in ``rounds`` rounds.

    Every component x counts as floor(scale * x).  The first centroids are the vectors whose ids
    have the smallest SHA-256 digests.  A round gives every vector to the nearest centroid (ties: the
    smaller number) and moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays.  After the last round the vectors are assigned once more.

    Returns ``id, cluster int, distance long`` (squared) for every vector, and the final centroids.

    Left out are vectors that are null, have another number of components or hold a null, a value
    that isn't finite or one whose squares would not fit in 64 bits (beyond 2**27 when scaled).
    Repeated rows count each time; rows without an id are clustered but never start a centroid while
    others can.  With fewer vectors than ``clusters``, every vector starts one; without any, the
    result is empty.
    """
    spark = table.sparkSession
    source = table.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    scaled = F.transform("vector", lambda x: F.floor(x * scale))
    usable = (F.size("vector") == dimensions) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST / scale), F.lit(False))
    )
    kept = source.where(F.coalesce(usable, F.lit(False))).select("id", scaled.cast("array<int>").alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    members = f"id {id_type}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], members), np.zeros((0, dimensions), dtype=np.int64)

    blocks = land(_blocks(kept.withColumn("row", F.monotonically_increasing_id()), dimensions), "vector-blocks")
    # Kept dealt out by block, so that each round moves only the heaps.
    dealt = blocks.repartition(shuffle_width(spark), "block").persist(StorageLevel.MEMORY_AND_DISK)
    now = Centroids(np.array([row["vector"] for row in first], dtype=np.int64), np.zeros(len(first)))
    sums = [[0] * (dimensions + 1) for _ in first]
    heaps = None
    for step in range(rounds + 1):
        if heaps is None:
            rows = dealt.selectExpr("block", "vectors", "null as gaps", "null as rows", "null as sizes")
            rows = rows.withColumns({"gaps": F.col("gaps").cast("array<double>"), "rows": F.col("rows").cast("array<int>"), "sizes": F.col("sizes").cast("array<int>")})
        else:
            rows = dealt.select("block", "vectors").join(heaps, "block")
        written = land(rows.mapInArrow(_round(now, dimensions), _HEAPS), "cluster-heaps")
        heaps = written.where("block is not null").select("block", "gaps", "rows", "sizes")
        if step == rounds:
            break
        # At most one row for each cluster and dimension.
        moves = written.where("cluster is not null").select("cluster", F.posexplode("moved"))
        for row in moves.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum")).collect():
            sums[row["cluster"]][row["pos"]] += int(row["sum"])
        centers = [[s // own[-1] for s in own[:-1]] if own[-1] else old for own, old in zip(sums, now.centers.tolist(), strict=True)]
        now = now.moved(np.array(centers, dtype=np.int64))
    joined = dealt.join(heaps, "block").select("ids", "vectors", "rows", "sizes")
    found = land(joined.mapInArrow(_members(now, dimensions), members), "cluster-members")
    dealt.unpersist()
    return found, now.centers


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every usable vector of ``embeddings``, with the tightness of the clusters.

    Columns: vec_id, cluster, distance (squared, to the cluster's centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all vectors; null where a sum passes 64 bits),
    centroid_sha256 (digest of the centroid's components in decimal, joined by commas).
    """
    found, centers = cluster_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    # One row for each cluster.
    sums = {row["cluster"]: int(row["sum"]) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()}
    total = sum(sums.values())
    names = [
        (cluster, inertia if inertia < 1 << 63 else None, total if total < 1 << 63 else None, ",".join(map(str, centers[cluster].tolist())))
        for cluster, inertia in sums.items()
    ]
    per_cluster = spark.createDataFrame(names, "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
