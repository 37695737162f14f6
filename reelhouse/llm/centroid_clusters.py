"""Groups vectors around centroids, measuring only those that may have changed sides.

A vector's gap is the distance to the second-nearest centroid less that to its own.
Centroids drift from round to round, and as long as a cluster's accumulated drift stays
below a vector's gap, the vector can't have come closer to another centroid. Every cluster
keeps its vectors in a heap with the smallest gap on top; a round pops those whose gap has
expired and measures them alone. A vector that joins a heap late has the drift so far added
to its gap, so nothing else in the heap has to change.

Vectors are whole numbers and so are the sums that make the centroids, so the result is
exact and doesn't depend on how the vectors lie in their files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import Outputs

LARGEST = 1 << 24  # components beyond this count as this, so that squared distances fit 64 bits
BLOCK_ROWS = 4096  # vectors whose heaps are kept together
BLOCKS_AT_ONCE = 16  # blocks that Spark hands to Python at a time
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: A block of vectors. Heaps lie end to end, ``heap_sizes`` long each; ``moved`` has, for each cluster,
#: the change of its number of vectors and of their sum.
BLOCK = "vec_ids array<bigint>, vectors binary, heap_rows array<int>, heap_gaps array<double>, heap_sizes array<int>, moved array<array<bigint>>"


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and the whole-number ``vector`` floor(256 * x) of all vectors with ``dims`` finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.least(F.greatest(F.floor(x.cast("double") * 256), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    kept = vectors.where((F.size("embedding") == dims) & F.forall("embedding", finite))
    return kept.select("vec_id", F.transform("embedding", whole).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first by ``order``; equal ones by their components."""
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (row) to each centroid (column)."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Doubles hold all sums exactly while these stay below 2 ** 53, and multiply much faster.
    kind = np.float64 if 4 * int(largest) ** 2 * centroids.shape[1] < 1 << 53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Block:
    """Some vectors with a heap of (gap, row) for each cluster."""

    def __init__(self, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.heaps = vectors, heaps

    def reassign(self, centroids: np.ndarray, drift: np.ndarray, new: bool) -> np.ndarray:
        """Move every vector whose gap has expired to its nearest centroid, the smaller number among equals.

        new: no vector has a cluster yet. Returns the change of each cluster's number of vectors and of their sum.
        """
        rows, before = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heappop(heap)[1])
                before.append(cluster)
        if new:
            rows = range(len(self.vectors))
        moved = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        if not len(rows):
            return moved
        rows = np.asarray(rows)
        measured = squared_distances(self.vectors[rows], centroids)
        nearest = measured.argmin(axis=1)
        gaps = self._gaps(measured) + drift[nearest]
        for gap, row, cluster in zip(gaps.tolist(), rows.tolist(), nearest.tolist()):
            heappush(self.heaps[cluster], (gap, row))
        counted = np.hstack([np.ones((len(rows), 1), np.int64), self.vectors[rows]])
        np.add.at(moved, nearest, counted)
        if not new:
            np.subtract.at(moved, np.array(before), counted)
        return moved

    @staticmethod
    def _gaps(measured: np.ndarray) -> np.ndarray:
        """Second-smallest distance less the smallest, a little reduced for rounding."""
        if measured.shape[1] == 1:
            return np.full(len(measured), np.inf)
        own, other = np.sqrt(np.partition(measured, 1, axis=1)[:, :2].astype(np.float64)).T
        return other - own - 1e-9 * (1 + other)

    def clusters(self) -> np.ndarray:
        """The cluster of each vector."""
        found = np.empty(len(self.vectors), np.int32)
        for cluster, heap in enumerate(self.heaps):
            found[[row for _, row in heap]] = cluster
        return found

    def columns(self) -> list[pa.Array]:
        """``vectors``, ``heap_rows``, ``heap_gaps`` and ``heap_sizes``, one row each."""
        entries = [entry for heap in self.heaps for entry in heap]
        return [pa.array([self.vectors.astype(np.int32).tobytes()], pa.binary()), pa.array([[row for _, row in entries]], pa.list_(pa.int32())),
                pa.array([[gap for gap, _ in entries]], pa.list_(pa.float64())), pa.array([[len(h) for h in self.heaps]], pa.list_(pa.int32()))]


def _read_blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, Block]]:
    """Ids and vectors of every stored block. A heap's order is kept, so it is a heap again at once."""
    for batch in batches:
        for k in range(len(batch)):
            vectors = np.frombuffer(batch.column("vectors")[k].as_buffer(), np.int32).reshape(-1, dims).astype(np.int64)
            entries = list(zip(batch.column("heap_gaps")[k].values.to_pylist(), batch.column("heap_rows")[k].values.to_pylist()))
            ends = np.cumsum(batch.column("heap_sizes")[k].values.to_numpy()).tolist()
            yield batch.column("vec_ids")[k].values, Block(vectors, [entries[a:b] for a, b in zip([0, *ends], ends)])


def _new_blocks(batches: Iterator[pa.RecordBatch], dims: int, k: int) -> Iterator[tuple[pa.Array, Block]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part.column("vec_id"), Block(part.column("vector").flatten().to_numpy().reshape(-1, dims).astype(np.int64), [[] for _ in range(k)])


def _reassigned(source: DataFrame, centroids: np.ndarray, drift: np.ndarray, new: bool) -> DataFrame:
    """The blocks after a round. source: vectors if new, else blocks."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, block in _new_blocks(batches, dims, k) if new else _read_blocks(batches, dims):
            moved = block.reassign(centroids, drift, new)
            yield pa.RecordBatch.from_arrays(
                [pa.array([vec_ids.to_pylist()], pa.list_(pa.int64())), *block.columns(), pa.array([moved.tolist()], pa.list_(pa.list_(pa.int64())))],
                ["vec_ids", "vectors", "heap_rows", "heap_gaps", "heap_sizes", "moved"])

    return source.mapInArrow(run, BLOCK)


def _assigned(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector after a last round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, block in _read_blocks(batches, centroids.shape[1]):
            block.reassign(centroids, drift, new=False)
            cluster = block.clusters()
            distance = ((block.vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([vec_ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def _write(out: Outputs, name: str, df: DataFrame, blocks_read: bool) -> DataFrame:
    """Write a table, reading few blocks at a time, as a block is large for a row."""
    before = out.spark.conf.get(_BATCH_ROWS)
    if blocks_read:
        out.spark.conf.set(_BATCH_ROWS, str(BLOCKS_AT_ONCE))
    try:
        return out.write(name, df)
    finally:
        out.spark.conf.set(_BATCH_ROWS, before)


def _total_moves(blocks: DataFrame, k: int, width: int) -> np.ndarray:
    """Sum of all blocks' ``moved``: one row of ``width`` numbers per cluster."""
    sums = blocks.select(F.posexplode("moved").alias("cluster", "change")).groupBy("cluster").agg(*[F.sum(F.col("change")[i]) for i in range(width)])
    total = np.zeros((k, width), np.int64)
    for row in sums.collect():
        total[row[0]] = row[1:]
    return total


def cluster(vectors: DataFrame, out: Outputs, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """Cluster and distances of every vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and ``centroid_sha256``.

    vectors: ``vec_id`` and ``embedding``. Vectors of other lengths, or with a null or infinite component or
    NaN, are left out. The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256;
    vectors without id come last there. With fewer than ``k`` vectors there are as many clusters as vectors.
    Repeated rows count each time. A centroid without vectors stays where it is. Each round's blocks are
    written to ``out`` and removed after the next.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims)
    centroids = first_centroids(whole, k, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    k = len(centroids)
    drift, totals, blocks = np.zeros(k), np.zeros((k, dims + 1), np.int64), whole
    for turn in range(rounds):
        blocks = _write(out, f"round-{turn}", _reassigned(blocks, centroids, drift, new=turn == 0), blocks_read=turn > 0)
        if turn:
            out.remove(f"round-{turn - 1}")
        totals += _total_moves(blocks, k, dims + 1)
        filled = totals[:, :1] > 0
        moved_to = np.where(filled, totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)
        steps = np.sqrt(((moved_to - centroids) ** 2).sum(axis=1).astype(np.float64)) * (1 + 1e-9)
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(k)])
        drift, centroids = drift + steps + others, moved_to
    assigned = _write(out, "assigned", _assigned(blocks, centroids, drift), blocks_read=True)
    out.remove(f"round-{rounds - 1}")

    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
