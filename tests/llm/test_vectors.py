"""Vector searches against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwell.llm.learned_partitions import approximate_nearest
from tickwell.llm.vectors import usable_vectors
from tickwell.llm.voronoi import exact_nearest

SCHEMA = "vec_id long, embedding array<double>, rank int"


@pytest.fixture(scope="module")
def table(spark):
    values = np.round(np.random.default_rng(5).normal(size=(900, 8)) * 20)
    values[300:420] = values[0]  # many equal vectors
    values[7] = 0
    odd = [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1), (2004, [1.0], 1), (None, [1.0] * 8, 1)]
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(values)] + odd, SCHEMA).repartition(4)


def brute_force(table, every: int, k: int) -> dict[int, list]:
    rows = {r["vec_id"]: np.array(r["embedding"]) for r in table.collect()}
    return {q: sorted(((i, float(v @ rows[q])) for i, v in rows.items() if i != q), key=lambda x: (-x[1], x[0]))[:k] for q in rows if q % every == 0}


def by_query(found) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_usable_vectors(table):
    assert usable_vectors(table).count() == 900
    assert usable_vectors(table, zero_too=False).count() == 899


@pytest.mark.parametrize("per_group", [10, 1000])
def test_exact_search_matches_brute_force(table, per_group):
    vectors = usable_vectors(table)
    assert by_query(exact_nearest(vectors, F.col("vec_id") % 10 == 0, 5, per_group=per_group)) == brute_force(vectors, 10, 5)


def test_approximate_search_finds_most_neighbours(table):
    vectors = usable_vectors(table, zero_too=False)
    found, wanted = by_query(approximate_nearest(vectors, F.col("vec_id") % 10 == 0, 10, parts=8)), brute_force(vectors, 10, 10)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in near}) for q, near in wanted.items())
    assert hits >= 0.9 * 10 * len(wanted)


def test_queries_of_small_parts_find_enough(spark):
    values = np.random.default_rng(2).normal(size=(600, 8))
    values[:588] = values[0]  # equal vectors fill most parts of the sample, and are all placed in one
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(values)], SCHEMA)
    found = by_query(approximate_nearest(vectors, F.col("vec_id") >= 588, 20, parts=16))
    assert {q: len(near) for q, near in found.items()} == dict.fromkeys(range(588, 600), 20)


def test_few_or_no_vectors(table):
    for search in (exact_nearest, approximate_nearest):
        assert search(usable_vectors(table.limit(0)), F.lit(True), 5).count() == 0
        assert search(usable_vectors(table.where("vec_id < 3")), F.lit(True), 5).count() == 6
