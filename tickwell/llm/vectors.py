"""Vectors in packed blocks, and the nearest of them by inner product.

A block holds up to a few thousand vectors of one group in one row, so joins
move and compare whole matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

BLOCK_SCHEMA = "part long, lane int, ids binary, kind string, vectors binary"
_BLOCK_ROWS = 2048


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", zero_too: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector has finite components only.

    Vectors that are null or empty, and those of another length than most, take
    no part, nor do zero vectors unless ``zero_too``, nor rows without an id.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding")).where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    if not zero_too:
        rows = rows.where(F.exists(x, lambda c: c != 0))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (doubles, a row each) of a batch of usable rows."""
    flat = pc.list_flatten(batch.column("embedding")).to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column("vec_id").to_numpy(), flat.reshape(batch.num_rows, -1)


def blocks(part: int, ids: np.ndarray, vectors: np.ndarray, lanes: int, whole: bool = False) -> Iterator[pa.RecordBatch]:
    """Packs vectors of one group. Each block takes one of ``lanes``, or all of them if ``whole``."""
    for at in range(0, len(ids), _BLOCK_ROWS):
        some, rows = ids[at : at + _BLOCK_ROWS], vectors[at : at + _BLOCK_ROWS]
        kind = next(k for k in ("<i2", "<i4", "<f4", "<f8") if k == "<f8" or (np.abs(rows).max() < 2.0 ** (8 * int(k[2]) - 1) or k[1] == "f") and np.array_equal(rows.astype(k), rows))
        for lane in range(lanes) if whole else [int(some[0]) % lanes]:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([lane], pa.int32()), pa.array([some.astype("<i8").tobytes()]), pa.array([kind]), pa.array([rows.astype(kind).tobytes()])],
                ["part", "lane", "ids", "kind", "vectors"],
            )


def _unpack(ids: bytes, kind: str, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(vectors, kind).astype(np.float64).reshape(len(found), -1)


def nearest_in_blocks(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query, among the blocks of its groups.

    Query blocks stand in every lane, data blocks in one, so a large group is
    spread over as many tasks as there are lanes. Ties go to the smaller id; a
    vector never finds itself. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    pairs = queries.select("part", "lane", *[F.col(c).alias(f"q_{c}") for c in ("ids", "kind", "vectors")]).join(data, ["part", "lane"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, ids, rows = *_unpack(*(batch.column(c)[row].as_py() for c in ("q_ids", "q_kind", "q_vectors"))), *_unpack(*(batch.column(c)[row].as_py() for c in ("ids", "kind", "vectors")))
                order = np.argsort(ids, kind="stable")
                ids, rows = ids[order], rows[order]
                lengths = np.linalg.norm(rows, axis=1).max() * np.linalg.norm(q, axis=1)
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for low in range(0, len(q), 256):
                    scores = q[low : low + 256] @ rows.T
                    scores[q_ids[low : low + 256, None] == ids] = -np.inf
                    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
                    for i, bound in enumerate(least - 1e-12 * lengths[low : low + 256]):
                        near = np.flatnonzero((scores[i] >= bound) & (ids != q_ids[low + i]))
                        exact = (rows[near] * q[low + i]).sum(axis=1)  # equal vectors get equal scores
                        best = np.argsort(-exact, kind="stable")[:k]
                        found.append((np.full(len(best), q_ids[low + i]), ids[near[best]], exact[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    best_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
