"""Centroid clustering against plain Lloyd rounds over all vectors and centroids."""

import hashlib

import numpy as np
import pytest

from curata.llm import clustering

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"  # the last clashes with a result


def plain(rows, centroids, rounds):
    vectors = {i: np.floor(clustering.SCALE * np.array(v)).astype(np.int64) for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{clustering.SEED}:{i}".encode()).hexdigest())
    all_, at = np.array(list(vectors.values())), np.array([vectors[i] for i in order[:centroids]])
    for turn in range(rounds + 1):
        apart = np.array([((all_ - c) ** 2).sum(axis=1) for c in at])
        nearest = apart.argmin(axis=0)
        if turn < rounds:
            at = np.array([
                all_[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
                for k, c in enumerate(at)
            ])
    return {i: (int(k), int(d)) for i, k, d in zip(vectors, nearest, apart.min(axis=0))}, at


def grouped(rng, rows, groups):
    middles = rng.normal(size=(groups, clustering.COMPONENTS))
    return middles[rng.integers(groups, size=rows)] + 0.05 * rng.normal(size=(rows, clustering.COMPONENTS))


@pytest.mark.parametrize("kind", ["grouped", "spread", "few", "large"])
def test_clusters_equal_those_of_all_comparisons(spark, kind):
    rng = np.random.default_rng(8)
    vectors = {
        "grouped": lambda: grouped(rng, 900, 12), "spread": lambda: rng.normal(size=(500, clustering.COMPONENTS)),
        "few": lambda: rng.normal(size=(3, clustering.COMPONENTS)),
        "large": lambda: 1e5 * grouped(rng, 200, 5),  # too large for exact arithmetic in doubles
    }[kind]()
    vectors[-1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [1.0] * 63), (9003, [None] * 64), (9004, [float("nan")] * 64),
           (9005, [float("-inf")] + [0.0] * 63), (9006, [1e30] * 64)]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], SCHEMA).repartition(4)
    found, centroids = clustering.cluster_vectors(table, centroids=15, rounds=3)
    want, at = plain(rows, 15, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert (centroids == at).all()


def test_boxes_leave_few_candidates_where_vectors_form_groups():
    rng = np.random.default_rng(3)
    middles = np.floor(256 * rng.normal(size=(40, clustering.COMPONENTS)))
    left = 0
    for middle in middles:
        points = middle + rng.integers(-20, 21, size=(64, clustering.COMPONENTS))
        found = clustering.candidates(points.min(axis=0), points.max(axis=0), middles)
        assert set(clustering.nearest(points, middles)[0]) <= set(found)
        left += len(found)
    assert left < 3 * len(middles)


def test_curve_visits_neighbouring_cells_one_after_the_other():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(clustering.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_empty_table_has_no_clusters(spark):
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == len(centroids) == 0
