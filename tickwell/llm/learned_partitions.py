"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal
size with few edges between them, and a small classifier learns a vector's
part. It places every data vector in its likeliest part and sends each query
to several, where candidates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.llm.vectors import BLOCK_SCHEMA, blocks, matrix, nearest_in_blocks


@dataclass(frozen=True)
class PartitionModel:
    """Linear classifier of a vector's part, and how many parts a query visits at least."""

    weights: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, likeliest first."""
        return np.argsort(-(_inputs(vectors) @ self.weights), axis=1, kind="stable")


def _inputs(vectors: np.ndarray) -> np.ndarray:
    """Direction, length and a constant."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.maximum(length, 1e-300), np.log1p(length), np.ones((len(vectors), 1))])


def _neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` others of largest inner product, in row blocks."""
    out = np.empty((len(vectors), k), np.int32)
    for at in range(0, len(vectors), 512):
        scores = vectors[at : at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def _balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.05) -> np.ndarray:
    """Cuts the graph into ``parts``: halves along the widest direction, then moves to where most neighbours are."""
    part = np.zeros(len(vectors), np.int64)
    smooth = vectors[near].mean(axis=1) + vectors
    while part.max() + 1 < parts:
        for p in range(part.max() + 1):
            rows = np.flatnonzero(part == p)
            _, _, axes = np.linalg.svd(smooth[rows] - smooth[rows].mean(axis=0), full_matrices=False)
            upper = np.argsort(smooth[rows] @ axes[0], kind="stable")[len(rows) // 2 :]
            part[rows[upper]] += 1 << 20
        part = np.unique(part, return_inverse=True)[1]
    room = int(slack * len(vectors) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in near.T:
            np.add.at(votes, (np.arange(len(vectors)), part[column]), 1)
            np.add.at(votes, (column, part), 1)
        gain = votes - votes[np.arange(len(vectors)), part][:, None]
        target = gain.argmax(axis=1)
        movers = np.flatnonzero(gain[np.arange(len(vectors)), target] > 0)
        sizes = np.bincount(part, minlength=parts)
        for i in movers[np.argsort(-gain[movers, target[movers]], kind="stable")]:
            if sizes[target[i]] < room:
                sizes[part[i]] -= 1
                sizes[target[i]] += 1
                part[i] = target[i]
    return part


def learn_partitions(vectors: np.ndarray, parts: int = 16, k: int = 20, recall: float = 0.97, steps: int = 200) -> PartitionModel:
    """Learns parts (a power of two) from sample vectors, and the visits that find ``recall`` of the sample's neighbours."""
    while parts > 1 and len(vectors) < 8 * parts:
        parts //= 2
    if parts == 1:
        return PartitionModel(np.zeros((vectors.shape[1] + 2, 1)), 1)
    near = _neighbours(vectors, min(k, len(vectors) - 1))
    part = _balanced_parts(vectors, near, parts)
    inputs, wanted = _inputs(vectors), np.eye(parts)[part]
    weights, speed = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts))
    for _ in range(steps):
        fit = inputs @ weights
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        slope = inputs.T @ (fit / fit.sum(axis=1, keepdims=True) - wanted) / len(inputs) + 1e-5 * weights
        speed = 0.9 * speed - 5.0 * slope
        weights += speed
    order = PartitionModel(weights, parts).order(vectors)
    place = np.argsort(order, axis=1)  # when a query would visit each part
    found_at = np.take_along_axis(place, order[:, 0][near], axis=1)
    found = [(found_at < probes).mean() for probes in range(1, parts + 1)]
    return PartitionModel(weights, 1 + int(np.argmax(np.array(found) >= recall)))


def approximate_nearest(vectors: DataFrame, is_query: Column, k: int, sample_rows: int = 8000, parts: int = 16, recall: float = 0.97, lanes: int = 16) -> DataFrame:
    """About the ``k`` nearest others of each query by inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` (equal lengths, finite). The
    partitions are learned from at most ``sample_rows`` rows, picked by a hash
    of the id; every row is indexed and every query searched. Scores are exact.
    A query visits further parts until they hold ``k`` others; up to 8 times
    ``parts`` sampled rows there is one part, and the search is exact.
    """
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toLocalIterator()
    sample = np.array([r["embedding"] for r in picked], np.float64)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = learn_partitions(sample, parts, k, recall)
    weights, probes = model.weights, model.probes

    def grouped(sizes: np.ndarray | None = None):
        """Blocks of data vectors by likeliest part or, given the parts' sizes, of queries by every part they visit."""

        def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = matrix(batch)
                order = PartitionModel(weights, probes).order(rows)
                visited = np.arange(order.shape[1]) < (1 if sizes is None else probes)
                if sizes is not None:
                    before = np.cumsum(sizes[order], axis=1) - sizes[order]
                    visited = visited | (before < k + 1)  # the query itself is in its first part
                for p in range(order.shape[1]):
                    here = ((order == p) & visited).any(axis=1)
                    yield from blocks(p, ids[here], rows[here], lanes, sizes is not None)

        return out

    data = vectors.mapInArrow(grouped(), BLOCK_SCHEMA)
    sizes = np.zeros(weights.shape[1], np.int64)
    for part, size in data.groupBy("part").agg(F.sum(F.octet_length("ids") / 8).cast("long")).collect():
        sizes[part] = size
    return nearest_in_blocks(vectors.where(is_query).mapInArrow(grouped(sizes), BLOCK_SCHEMA), data, k)
