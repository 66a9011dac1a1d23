"""Centroid clustering (Lloyd's rounds) that skips centroids a whole block cannot be nearest to.

1. Vectors become exact integers and are ordered along a Hilbert curve over a few
   projections, so that vectors close to each other mostly end up side by side.
2. Runs of the curve form blocks, each stored with the smallest and largest number of
   every component: its box.
3. In each round, the distances from a block's box to the centroids leave a few
   candidates; only these are compared with the block's vectors, exactly.
4. Tasks add up their vectors for each centroid. The driver gets one number for each
   centroid and component, and sends the new centroids to the next round.

Boxes exclude most centroids where vectors form groups. Vectors that spread evenly in
many dimensions leave nearly all centroids as candidates; the result is the same.

Vectors that are null, have another number of components, or hold null or non-finite ones
take no part, nor do those with components too large for exact 64-bit distances. Repeated
rows count each; a null id is kept. With fewer vectors than centroids there are fewer
centroids, and none for an empty table, whose result is empty.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import map_batches, stored, table

CENTROIDS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256  # of the integers that stand for components
SEED = 2
BLOCK_ROWS = 64
CURVE_AXES, CURVE_BITS = 8, 7
LARGEST = 1 << 27  # squared distances of smaller integers fit 64 bits
_EXACT_AS_DOUBLE = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (integers of ``bits`` bits) on a Hilbert curve."""
    axes = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in axes:
            high = (axis >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & low).astype(np.uint64)
            axes[0] ^= np.where(high, low, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    gray = np.zeros(len(cells), dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    for shift in (1, 2, 4, 8, 16, 32):  # from Gray code to the number it stands for
        gray ^= gray >> np.uint64(shift)
    return gray


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to, or tie for, some point between ``low`` and ``high``."""
    low, high, centroids = (x.astype(float) for x in (low, high, centroids))
    best = centroids[((centroids - (low + high) / 2) ** 2).sum(axis=1).argmin()]
    # How much farther than the best one a centroid is, at the point of the box that favours it most.
    slope = 2 * (best - centroids)
    farther = (centroids**2).sum(axis=1) - (best**2).sum() + np.minimum(slope * low, slope * high).sum(axis=1)
    slack = 1e-9 * (1 + np.abs(slope).sum(axis=1) * np.abs([low, high]).max())
    return np.flatnonzero(farther <= slack)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and its exact squared distance."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) < _EXACT_AS_DOUBLE:
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    apart = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    found = apart.argmin(axis=1)
    distance = apart[np.arange(len(vectors)), found] + (vectors**2).sum(axis=1)
    return found, distance.astype(np.int64)


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


@dataclass(frozen=True)
class Blocks:
    """Vectors along the curve: ``ids``, ``numbers`` (one after the other), ``low`` and ``high``."""

    rows: DataFrame
    start: np.ndarray  # the first centroids


def blocks_of(vectors: DataFrame, centroids: int = CENTROIDS, seed: int = SEED) -> Blocks:
    """Turn ``vec_id`` and ``embedding`` into blocks, and pick the first centroids by hash."""
    axes = np.random.default_rng(SEED).normal(size=(COMPONENTS, CURVE_AXES))

    def project(batches):
        for batch in batches:
            numbers = np.floor(SCALE * _matrix(batch.column("embedding"), float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), _lists(numbers.astype(np.int32), pa.int32()), _lists(numbers @ axes, pa.float64())],
                ["vec_id", "numbers", "place"],
            )

    vector = F.col("embedding")
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(x))
    usable = vectors.select("vec_id", "embedding").where((F.size(vector) == COMPONENTS) & fits)
    rows = stored(map_batches(usable, project, "vec_id bigint, numbers array<int>, place array<double>"), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = [r["numbers"] for r in rows.orderBy(by_hash.asc_nulls_last(), "numbers").limit(centroids).collect()]
    spread = rows.agg(*(f(F.col("place")[i]) for f in (F.avg, F.stddev_pop) for i in range(CURVE_AXES))).first()
    middle, width = np.array([x or 0.0 for x in spread]).reshape(2, -1)

    def order(batches):
        for batch in batches:
            place = (_matrix(batch.column("place"), float) - middle) / np.maximum(width, 1e-9)
            cells = np.clip((place / 5 + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells.astype(np.int64), CURVE_BITS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("vec_id"), batch.column("numbers")], ["key", "vec_id", "numbers"]
            )

    def cut(batches):
        for batch in batches:
            numbers = _matrix(batch.column("numbers"), np.int32)
            starts = np.arange(0, len(numbers), BLOCK_ROWS)
            ends = pa.array(np.append(starts, len(numbers)).astype(np.int32))
            if len(starts):
                ids = pa.ListArray.from_arrays(ends, batch.column("vec_id"))
                wide = pa.ListArray.from_arrays(
                    pa.array(ends.to_numpy() * COMPONENTS), pa.array(numbers.ravel())
                )
                boxes = (_lists(f.reduceat(numbers, starts), pa.int32()) for f in (np.minimum, np.maximum))
                yield pa.RecordBatch.from_arrays([ids, wide, *boxes], ["ids", "numbers", "low", "high"])

    keyed = map_batches(rows, order, "key bigint, vec_id bigint, numbers array<int>")
    # The id splits equal vectors over partitions, however many there are.
    along = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    kind = "ids array<bigint>, numbers array<int>, low array<int>, high array<int>"
    return Blocks(stored(map_batches(along, cut, kind), "blocks"), np.array(start, dtype=np.int64).reshape(-1, COMPONENTS))


def _assigned(batches, centroids: np.ndarray):
    """Per block: its ids, vectors, their clusters and distances."""
    for batch in batches:
        boxes = zip(_matrix(batch.column("low")), _matrix(batch.column("high")))
        for at, (low, high) in enumerate(boxes):
            among = candidates(low, high, centroids)
            numbers = batch.column("numbers")[at].values.to_numpy().astype(np.int64).reshape(-1, COMPONENTS)
            found, distance = nearest(numbers, centroids[among])
            yield batch.column("ids")[at].values, numbers, among[found], distance


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""

    def add(batches):
        totals = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
        for _, numbers, found, _ in _assigned(batches, centroids):
            np.add.at(totals[:, :-1], found, numbers)
            totals[:, -1] += np.bincount(found, minlength=len(centroids))
        cluster, component = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(totals[cluster, component])],
            ["cluster", "component", "total"],
        )

    sums = map_batches(blocks, add, "cluster bigint, component bigint, total bigint")
    totals = [[0] * (COMPONENTS + 1) for _ in centroids]
    for r in sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r["cluster"]][r["component"]] = int(r["total"])
    return np.array([
        [total // n for total in row] if n else old for (*row, n), old in zip(totals, centroids.tolist())
    ], dtype=np.int64).reshape(-1, COMPONENTS)


def cluster_vectors(
    vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids."""
    blocks = blocks_of(vectors, centroids, seed)
    at = blocks.start
    for _ in range(rounds if len(at) else 0):
        at = next_centroids(blocks.rows, at)

    def assign(batches):
        for ids, _, found, distance in _assigned(batches, at):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return stored(map_batches(blocks.rows, assign, "vec_id bigint, cluster int, distance bigint"), "clusters"), at


def run_centroid_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and distance of every vector, with sums of distances and a digest of its centroid."""
    found, centroids = cluster_vectors(table(spark, root, "embeddings"))
    inertia = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    each = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(each, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
