"""Clustering vectors around centroids, exactly, with an incremental distance matrix.

Components are whole numbers, and every vector keeps its dot product with every
centroid. When centroids move, only the components that changed are multiplied
and added to the kept products; distances and the nearest centroid follow from
these. Vectors travel in packed blocks, written to the shared folder each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.sources.tables import new_workspace, overwrite_table

#: Components beyond it could make squared distances overflow.
LARGEST = 1 << 27
_ROWS = 4096
_STATE = "ids array<bigint>, kind string, vectors binary, products binary, clusters binary, distances binary, sums array<bigint>"


def _narrow(numbers: np.ndarray) -> tuple[str, bytes]:
    """Whole numbers in the smallest type that holds them all."""
    most = int(np.abs(numbers).max(initial=0))
    kind = "<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8"
    return kind, numbers.astype(kind).tobytes()


def _packed(vectors: DataFrame, size: int, k: int) -> DataFrame:
    """Vectors in blocks of one row each, with products of 0 with all centroids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                some = batch.slice(low, _ROWS)
                kind, raw = _narrow(pc.list_flatten(some.column("x")).to_numpy(zero_copy_only=False))
                none = np.zeros((some.num_rows, k), "<i8").tobytes()
                columns = [pa.array([some.column("vec_id")], pa.list_(pa.int64())), *(pa.array([v]) for v in (kind, raw, none, b"", b"")), pa.array([[]], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _STATE.split(", ")])

    return vectors.mapInArrow(pack, _STATE)


def moved_products(vectors: np.ndarray, products: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Dot products with the centroids ``after``, from those with ``before`` and the components that changed."""
    products = products.copy()
    for j, change in enumerate(after - before):
        changed = np.flatnonzero(change)
        if len(changed):
            products[:, j] += vectors[:, changed] @ change[changed]
    return products


def _assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Brings the products up to date and assigns every vector; ``sums`` are each cluster's count, distances and components."""
    k, size = after.shape
    squares = (after**2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                kind, raw, products = (row.column(c)[0].as_py() for c in ("kind", "vectors", "products"))
                x = np.frombuffer(raw, kind).astype(np.int64).reshape(-1, size)
                products = moved_products(x, np.frombuffer(products, "<i8").reshape(-1, k), before, after)
                distances = (x**2).sum(axis=1)[:, None] - 2 * products + squares
                cluster = distances.argmin(axis=1)
                least = distances[np.arange(len(x)), cluster]
                sums = np.zeros((k, size + 2), np.int64)
                for j in np.unique(cluster):
                    own = cluster == j
                    sums[j] = [own.sum(), least[own].sum(), *x[own].sum(axis=0)]
                new = [products.astype("<i8").tobytes(), cluster.astype("<i4").tobytes(), least.astype("<i8").tobytes()]
                columns = [*(row.column(c) for c in ("ids", "kind", "vectors")), *(pa.array([v]) for v in new), pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return state.mapInArrow(assign, _STATE)


def _totals(state: DataFrame, k: int, size: int) -> list[list[int]]:
    """Each cluster's count, summed distances and summed components, as exact numbers."""
    sums = state.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    flat = {r["place"]: int(r["total"]) for r in sums.collect()}  # k * (size + 2) numbers
    return [[flat.get(j * (size + 2) + i, 0) for i in range(size + 2)] for j in range(k)]


def _remove(spark: SparkSession, path: str) -> None:
    """Deletes a table that this run wrote and has replaced."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, steps: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Clusters vectors of ``size`` components, in steps of one ``steps``-th, around ``k`` centroids.

    Centroids start as the ``k`` vectors whose ids have the smallest SHA-256
    after ``seed``. Each of ``rounds`` rounds assigns every vector to its nearest
    centroid (of equally near ones the first) and moves each centroid that has
    vectors to their mean, rounded down. After a last assignment, a row for each
    vector has ``vec_id``, ``cluster``, the squared ``distance``,
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Vectors that are null, have another length, or hold null, non-finite or huge
    components (``LARGEST`` steps or more) are left out. Each row counts as a
    vector of its own, repeated ones too; a missing id reads as empty text. With
    fewer than ``k`` vectors, each is a centroid.
    """
    spark, x = table.sparkSession, F.col("x")
    folder = new_workspace(spark, "centroids")
    sound = (F.size(x) == size) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(LARGEST) / steps))
    vectors = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("x")).where(sound)
    vectors = vectors.withColumn("x", F.transform("x", lambda c: F.floor(c * steps)))
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["x"] for r in vectors.orderBy(picked, "x").limit(k).collect()], np.int64).reshape(-1, size)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    k = len(centroids)

    state, before, written = _packed(vectors, size, k), np.zeros_like(centroids), None
    for step in range(rounds + 1):
        path = f"{folder}/{step}"
        state = overwrite_table(_assigned(state, before, centroids), path)
        if written:
            _remove(spark, written)
        written, totals = path, _totals(state, k, size)
        means = np.array([[s // n for s in sums] if n else old for (n, _, *sums), old in zip(totals, centroids.tolist(), strict=True)], np.int64)
        if step == rounds or np.array_equal(means, centroids):  # nothing moves any more
            break
        before, centroids = centroids, means

    inertia = np.array([t[1] for t in totals])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                cluster, distance = (np.frombuffer(batch.column(c)[at].as_py(), kind) for c, kind in (("clusters", "<i4"), ("distances", "<i8")))
                shared = [pa.array(inertia[cluster]), pa.array(np.full(len(cluster), inertia.sum())), pa.array(digests).take(pa.array(cluster))]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[at].values, pa.array(cluster), pa.array(distance), *shared], ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return state.select("ids", "clusters", "distances").mapInArrow(unpack, schema)
