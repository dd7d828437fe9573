"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot. Summaries of the groups
(radius, and the data vectors nearest to each pivot) bound from below the k-th
best score of every query in a group. A data vector goes only to the groups
where its own upper bound reaches that, and each group is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tickwell.llm.vectors import BLOCK_SCHEMA, blocks, matrix, nearest_in_blocks


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, and the distance to it."""
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    cell = squares.argmin(axis=1)
    return cell, np.linalg.norm(vectors - pivots[cell], axis=1)


def _least_scores(pivots: np.ndarray, radius: np.ndarray, near_cell: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """For each query group, a score that at least ``k`` of the data vectors near pivots reach for all its queries."""
    lengths = np.linalg.norm(pivots, axis=1)
    products = (pivots @ pivots.T)[:, near_cell]
    least = products - radius[:, None] * lengths[near_cell] - (lengths + radius)[:, None] * near
    return np.sort(least, axis=1)[:, -k] if len(near) >= k else np.full(len(pivots), -np.inf)


def exact_nearest(vectors: DataFrame, is_query: Column, k: int, per_group: int = 512, max_pivots: int = 512, lanes: int = 16) -> DataFrame:
    """The ``k`` other vectors with the largest inner product to each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` (equal lengths, finite). There
    is a pivot for about ``per_group`` queries, at most ``max_pivots``; pivots
    are queries picked by a hash of their id. All data takes part; with fewer
    than ``k`` others, a query gets them all. Of no queries, nothing is found.
    """
    spark = vectors.sparkSession
    queries = vectors.where(is_query)
    n = min(max_pivots, -(-queries.count() // per_group))
    picked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.array([r["embedding"] for r in picked], np.float64)

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = _cells(matrix(batch)[1], pivots)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(away)], ["cell", "away"])

    radius = np.zeros(len(pivots))
    for row in queries.mapInArrow(by_cell, "cell long, away double").groupBy("cell").agg(F.max("away").alias("away")).collect():
        radius[row["cell"]] = row["away"] * (1 + 1e-9)
    nearest = F.row_number().over(W.partitionBy("cell").orderBy("away"))
    summary = vectors.mapInArrow(by_cell, "cell long, away double").withColumn("n", nearest).where(F.col("n") <= k + 1).collect()  # k + 1 rows a pivot
    near_cell, near = np.array([r["cell"] for r in summary], int), np.array([r["away"] for r in summary])
    least = _least_scores(pivots, radius, near_cell, near, k + 1)  # one of them may be the query itself

    def queries_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = matrix(batch)
            cell, _ = _cells(rows, pivots)
            for c in np.unique(cell):
                yield from blocks(int(c), ids[cell == c], rows[cell == c], lanes, whole=True)

    def data_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = matrix(batch)
            most = rows @ pivots.T + np.linalg.norm(rows, axis=1)[:, None] * radius
            wanted = most * (1 + 1e-9 * np.sign(most)) >= least
            for c in range(len(pivots)):
                yield from blocks(c, ids[wanted[:, c]], rows[wanted[:, c]], lanes)

    return nearest_in_blocks(queries.mapInArrow(queries_out, BLOCK_SCHEMA), vectors.mapInArrow(data_out, BLOCK_SCHEMA), k)
