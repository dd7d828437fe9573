"""Clustering against a plain version in whole numbers, over made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tickwell.llm.centroids import cluster_vectors, moved_products

SCHEMA = "vec_id long, embedding array<double>, cluster int, x string"


def plain(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v, *_ in rows if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(f"3:{'' if r[0] is None else r[0]}"), r[1]))[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((away(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        members = [[v for (_, v), o in zip(kept, own, strict=True) if o == j] for j in range(len(centroids))]
        centroids = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, centroids, strict=True)]
    last = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, j in last if j == c) for c in range(len(centroids))]
    return sorted(((i, j, d, inertia[j], sum(inertia), digest(",".join(map(str, centroids[j])))) for i, d, j in last), key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    values = np.random.default_rng(6).normal(size=(400, 6))
    values[50:150] = values[3]
    values[200:210] *= 5000
    odd = [(900, None, 1, "x"), (901, [1.0], 1, "x"), (902, [None] * 6, 1, "x"), (903, [float("inf")] * 6, 1, "x"), (None, [0.5] * 6, 1, "x"), (904, [0.0] * 6, 1, "x")]
    return [(i, v.tolist(), 1, "x") for i, v in enumerate(values)] + odd + [(3, values[3].tolist(), 1, "x")]


@pytest.mark.parametrize(("k", "rounds"), [(8, 10), (3, 0), (5, 2)])
def test_matches_plain_version(spark, rows, k, rounds):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, rounds=rounds, size=6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(rows, k, rounds, 6)


def test_few_or_no_vectors(spark, rows):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    found = cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA), size=6).collect()
    assert sorted((r["cluster"], r["distance"]) for r in found) == [(0, 0), (1, 0), (2, 0)]


def test_products_follow_changed_components():
    rng = np.random.default_rng(1)
    vectors, before = rng.integers(-900, 900, (50, 9)), rng.integers(-900, 900, (4, 9))
    after = before.copy()
    after[1, 2] += 5
    after[3] = 0
    assert np.array_equal(moved_products(vectors, vectors @ before.T, before, after), vectors @ after.T)
