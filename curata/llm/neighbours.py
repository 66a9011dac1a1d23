"""Nearest neighbours by multiprobe hashing with p-stable projections.

Equal vectors are searched once: each keeps the smallest ids that a result can hold.

1. In each of a few hash tables, a vector's bucket is the cell of a grid over random
   projections. Larger tables of vectors get more projections, so buckets stay small.
2. A query visits a table's buckets in the order of their estimated success, which falls
   with the distance from its own projection to the cell, and goes on while it has too few
   candidates. How many buckets it takes to find most true neighbours differs from data to
   data, so it is measured beforehand: some queries are compared with all vectors.
3. Vectors and visits meet in a join on the bucket. A large bucket is cut into pieces on
   both sides. Each piece ranks its candidates by their exact inner product, and Spark
   merges the best of all buckets and tables.

Inner products are not distances. Vectors are therefore extended by one number that
gives all of them the length of the longest, which turns the largest inner product into
the smallest distance.

Vectors that are null, zero, or hold null or non-finite components take no part, and
vectors of different length are never compared. Ties go to the smaller id. Rows that
repeat an id and its vector count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.common import map_batches, ship_package, stored, table

NEAREST = 20
TABLES = 2
WIDTH = 2.0  # of a cell, in standard deviations of the projections
BUCKET_ROWS = 2_000  # aimed at, in large tables
PIECE_ROWS = 8_192
MEASURED_QUERIES = 100
LEAST_FOUND = 0.95  # of the true neighbours of these queries
SEED = 42
_CELL_BITS = 3


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the vectors of each length, as the rows of a matrix."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


@dataclass(frozen=True)
class Grid:
    """The hash tables: projections and cells. ``longest`` is the length of the longest vector."""

    longest: float
    projections: int

    @classmethod
    def over(cls, vectors: int, longest: float) -> Grid:
        return cls(longest, int(np.clip(np.log2(max(vectors, 1) / BUCKET_ROWS) / 1.3, 3, 10)))

    def projected(self, vectors: np.ndarray, extended: bool) -> np.ndarray:
        """For each table, the vectors' coordinates in cells. Queries are not extended."""
        length = vectors.shape[1]
        rng = np.random.default_rng([SEED, length])
        lines = rng.normal(size=(TABLES, length + 1, self.projections))
        found = vectors @ lines[:, :-1]
        if extended:
            rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
            found += rest[:, None] * lines[:, -1:]
        return found / (WIDTH * self.longest) + rng.uniform(size=(TABLES, 1, self.projections))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector (rows) in each table (columns)."""
        half = 1 << _CELL_BITS - 1
        cells = np.clip(np.floor(self.projected(vectors, True)), -half, half - 1).astype(np.int64) + half
        codes = (cells << _CELL_BITS * np.arange(self.projections)).sum(axis=2)
        return (codes + self._first(vectors.shape[1])[:, None]).T

    def _first(self, length: int) -> np.ndarray:
        return length * TABLES + np.arange(TABLES) << _CELL_BITS * self.projections

    def visits(self, queries: np.ndarray, filled: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each table: which of the ``filled`` buckets are its own, and the order in which queries visit them."""
        half, mask = 1 << _CELL_BITS - 1, (1 << _CELL_BITS) - 1
        for first, at in zip(self._first(queries.shape[1]), self.projected(queries, False)):
            own = np.flatnonzero(filled >> _CELL_BITS * self.projections == first >> _CELL_BITS * self.projections)
            cells = (filled[own, None] >> _CELL_BITS * np.arange(self.projections) & mask) - half
            gap = np.zeros((len(queries), len(own)))
            for axis in range(self.projections):
                away = cells[:, axis] - at[:, axis, None]
                gap += np.maximum(np.maximum(away, -away - 1), 0) ** 2
            yield own, np.argsort(gap, axis=1, kind="stable")


def best(vectors: np.ndarray, query: np.ndarray, rough: np.ndarray, names: np.ndarray, nearest: int):
    """Places and exact scores of the nearest vectors, given their roughly computed scores."""
    at = np.arange(len(vectors))
    if len(at) > nearest:
        slack = 1e-9 * (np.abs(rough).max() + 1e-300)
        at = np.flatnonzero(rough >= np.partition(rough, -nearest)[-nearest] - slack)
    score = (vectors[at] * query).sum(axis=1)
    order = np.lexsort((names[at], -score))[:nearest]
    return at[order], score[order]


def _search(nearest: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            (_, base), = _by_length(vectors.column("vector").combine_chunks())
            (_, asked), = _by_length(queries.column("vector").combine_chunks())
            first, names = vectors.column("first").to_numpy(), queries.column("first").to_numpy()
            for start in range(0, len(asked), 512):
                rough = asked[start : start + 512] @ base.T
                for query, name, scores in zip(asked[start:], names[start:], rough):
                    at, score = best(base, query, scores, first, nearest)
                    found.append((np.full(len(at), name), first[at], score))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query", "first", "score"), columns)))

    return run


def visits_needed(index: DataFrame, queries: DataFrame, grid: Grid, filled: np.ndarray, nearest: int) -> int:
    """Buckets to visit in each table so that some queries find `LEAST_FOUND` of their true neighbours."""
    sample = [
        (r["first"], np.array(r["vector"], dtype=float))
        for r in queries.orderBy(F.xxhash64("first")).limit(MEASURED_QUERIES).collect()
    ]

    def compare(batches):
        kept: list[list[tuple]] = [[] for _ in sample]
        for batch in batches:
            first = batch.column("first").to_numpy()
            for rows, vectors in _by_length(batch.column("vector")):
                buckets = grid.buckets(vectors)
                for n, (name, query) in enumerate(sample):
                    if len(query) == vectors.shape[1]:
                        at, score = best(vectors, query, vectors @ query, first[rows], nearest + 1)
                        new = [(s, f, b) for s, f, b in zip(score.tolist(), first[rows][at].tolist(), buckets[at].tolist()) if f != name]
                        kept[n] = sorted(kept[n] + new, key=lambda x: (-x[0], x[1]))[:nearest]
        rows = [(n, *x) for n, found in enumerate(kept) for x in found]
        kinds = (pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.int64()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["n", "score", "first", "buckets"])

    order = Window.partitionBy("n").orderBy(F.desc("score"), "first")
    near = map_batches(index.select("first", "vector"), compare, "n bigint, score double, first bigint, buckets array<bigint>")
    ranks = []
    for r in near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).collect():
        query, visits = sample[r["n"]][1], []
        for own, ordered in grid.visits(query[None], filled):
            visits += [int(np.flatnonzero(filled[own][ordered[0]] == b)[0]) for b in r["buckets"] if b in filled[own]]
        ranks.append(min(visits) + 1)
    return int(np.quantile(ranks, LEAST_FOUND, method="higher")) if ranks else 1


def usable(vector: Column) -> Column:
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(index: DataFrame, queries: DataFrame, grid: Grid, nearest: int) -> DataFrame:
    """``query``, ``first`` and exact ``score`` of the best vectors in the buckets that queries visit.

    Both tables have distinct vectors, each named by its smallest id, ``first``.
    """

    def hashed(batches):
        for batch in batches:
            for rows, vectors in _by_length(batch.column("vector")):
                buckets, rows = grid.buckets(vectors), np.repeat(rows, TABLES)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).take(pa.array(rows)) for n in ("first", "vector")), pa.array(buckets.ravel())],
                    ["first", "vector", "bucket"],
                )

    kind = f"first bigint, vector {index.schema['vector'].dataType.simpleString()}, bucket bigint"
    members = stored(map_batches(index, hashed, kind), "buckets")
    counts = members.groupBy("bucket").count().orderBy("bucket").collect()  # the grid bounds their number
    filled, sizes = (np.array([r[c] for r in counts], dtype=np.int64) for c in ("bucket", "count"))
    most = visits_needed(index, queries, grid, filled, nearest)

    def visited(batches):
        for batch in batches:
            for rows, vectors in _by_length(batch.column("vector")):
                for own, order in grid.visits(vectors, filled):
                    before = np.cumsum(sizes[own][order], axis=1) - sizes[own][order]
                    query, turn = np.nonzero((np.arange(len(own)) < most) | (before <= nearest))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(n).take(pa.array(rows[query])) for n in ("first", "vector")),
                         pa.array(filled[own][order[query, turn]])], ["first", "vector", "bucket"],
                    )

    visits = stored(map_batches(queries, visited, kind), "visits")
    pieces = [
        df.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).cast("long").alias(name))
        for df, name in ((members, "pieces"), (visits, "parts"))
    ]
    cut = pieces[0].join(pieces[1], "bucket")

    def dealt(df: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        """Each row in one of its bucket's own parts, once for each part of the other side."""
        return df.join(cut, "bucket").select(
            "bucket", "first", "vector", F.pmod(F.xxhash64("first"), own_parts).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1).cast("array<bigint>")).alias(other),
        )

    ship_package(index.sparkSession)
    keys = ["bucket", "piece", "part"]
    left = dealt(members, "piece", "pieces", "part", "parts")
    right = dealt(visits, "part", "parts", "piece", "pieces")
    scored = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(nearest + 1), "query bigint, first bigint, score double"
    )
    return scored.distinct()  # a vector may be found in several tables


def nearest_neighbours(vectors: DataFrame, asked: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows found for every row of ``vectors`` that ``asked`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        usable(F.col("vector")) & F.col("vec_id").isNotNull()
    ).distinct()
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= nearest + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first", F.col("ids")[0]), "vectors",
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    count, longest = index.agg(F.count(F.lit(1)), F.max(length)).first()
    queries = stored(
        rows.where(asked).join(index.select("vector", "first"), "vector").select("vec_id", "first", "vector"),
        "queries",
    )
    once = queries.groupBy("first").agg(F.any_value("vector").alias("vector"))
    found = candidates(index.select("first", "vector"), once, Grid.over(count, longest or 1.0), nearest)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = (
        found.join(index.select("first", "ids"), "first")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= nearest + 1)
    )
    own = Window.partitionBy("query_id").orderBy("n")
    return (
        queries.select(F.col("vec_id").alias("query_id"), F.col("first").alias("query"))
        .join(merged, "query").where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
