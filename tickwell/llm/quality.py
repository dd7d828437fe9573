"""Quality scores: hashed word n-gram logistic regression, trained by
follow-the-regularised-leader updates and scored as sparse dot products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.llm.samples import bounded_sample
from tickwell.llm.text import hashes, mixed, slices_by_size, sums_between, words_of
from tickwell.sources.tables import new_workspace, overwrite_table

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed feature, and the weight that every text gets."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashed n-grams of each text in four families, and each family's bounds.

    Words, word pairs, word shapes (runs of capitals, small letters and digits
    as one sign each) and shape pairs. A pair of equal words reads as "repeat",
    whichever word it is.
    """
    codes, bounds, vocabulary = words_of(texts, lower=False)
    if not len(codes):
        return [np.zeros(0, np.int64)] * 4, [bounds] * 4
    shapes = vocabulary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    word = hashes(pc.utf8_lower(vocabulary))[codes]
    shape = hashes(shapes.dictionary)[shapes.indices.to_numpy(zero_copy_only=False)][codes]
    within = np.ones(len(codes), bool)  # a pair ends here: not at a text's first word
    within[bounds[:-1][bounds[:-1] < len(codes)]] = False
    pair_bounds = np.concatenate([[0], np.cumsum(within)])[bounds]
    before, after = np.flatnonzero(within) - 1, np.flatnonzero(within)
    pairs = np.where(word[before] == word[after], np.uint64(1), word[before] * np.uint64(31) + word[after])
    families = (word, pairs, shape + np.uint64(7), shape[before] * np.uint64(37) + shape[after])
    return [(mixed(h + np.uint64(k)) % np.uint64(buckets)).astype(np.int64) for k, h in enumerate(families)], [bounds, pair_bounds, bounds, pair_bounds]


def _scores(texts: pa.Array, model: QualityModel, scale: float) -> np.ndarray:
    ids, bounds = _features(texts, len(model.weights))
    total = np.full(len(texts), model.bias)
    for family, at in zip(ids, bounds, strict=True):
        total += scale * sums_between(model.weights[family], at) / np.maximum(1, np.diff(at))
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    id_col: str = "doc_id",
    per_label: int = 8000,
    buckets: int = 1 << 20,
    shards: int = 6,
    epochs: int = 2,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.5,
    scale: float = 10.0,
) -> QualityModel:
    """Learns the 0/1 labels of documents from whole texts of a bounded sample.

    ``labels`` names documents by ``id_col``. The sample is picked there, so
    that only its texts are fetched: about ``per_label`` rows of either label,
    weighted so that both count as often as in all rows. In each epoch,
    ``shards`` tasks update the same state over their rows, and the states are
    averaged. Rows whose label is not 0 or 1 teach nothing; with no rows, every
    text scores 0.5.
    """
    spark = docs.sparkSession
    rows = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    picked = F.broadcast(bounded_sample(rows, "label", per_label, 2))  # about twice per_label ids
    sample = texts.join(picked, "doc_id").select("text", "label", F.xxhash64("doc_id").alias("at"))
    path = new_workspace(spark, "quality-sample")
    sample = overwrite_table(sample.withColumn("shard", F.pmod("at", F.lit(shards))), path)
    weight = {k: max(1.0, n / per_label) for k, n in totals.items()}
    mean = sum(weight[k] * min(n, per_label) for k, n in totals.items()) / max(1, sum(min(n, per_label) for n in totals.values()))
    weight = {k: v / mean for k, v in weight.items()}
    z, n = np.zeros(buckets + 1, np.float32), np.zeros(buckets + 1, np.float32)

    def weights_at(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs if totals else 0):
        state = spark.sparkContext.broadcast((z, n))

        def epoch(group):
            z, n = (x.copy() for x in state.value)
            group = group.sort_by([("at", "ascending"), ("label", "ascending")]).combine_chunks()
            for part in slices_by_size(iter(group.to_batches()), "text", _SLICE_BYTES):
                ids, bounds = _features(part.column("text"), buckets)
                for row, label in enumerate(part.column("label").to_pylist()):
                    found = [x[at[row] : at[row + 1]] for x, at in zip(ids, bounds, strict=True)]
                    found, where = np.unique(np.concatenate([*found, [buckets]]), return_inverse=True)
                    share = np.concatenate([*(np.full(at[row + 1] - at[row], scale / max(1, at[row + 1] - at[row])) for at in bounds), [1.0]])
                    x = np.bincount(where, share)
                    w = weights_at(z[found], n[found])
                    g = weight[label] * (1 / (1 + np.exp(-np.clip(w @ x, -50, 50))) - label) * x
                    grown = n[found] + g * g
                    z[found] += g - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
                    n[found] = grown
            return pa.table({"z": [z.astype("<f4").tobytes()], "n": [n.astype("<f4").tobytes()]})

        states = sample.groupBy("shard").applyInArrow(epoch, "z binary, n binary").toLocalIterator()
        z_sum, n_sum, parts = np.zeros(buckets + 1), np.zeros(buckets + 1), 0
        for one in states:
            z_sum += np.frombuffer(one["z"], "<f4")
            n_sum += np.frombuffer(one["n"], "<f4")
            parts += 1
        z, n = (z_sum / max(1, parts)).astype(np.float32), (n_sum / max(1, parts)).astype(np.float32)
        state.unpersist()
    w = weights_at(z, n).astype(np.float32)
    return QualityModel(w[:-1], float(w[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score", scale: float = 10.0) -> DataFrame:
    """Adds the probability of label 1 to every row, from its whole text (null: empty).

    Other columns stay; a column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != score_col])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = QualityModel(*shared.value)
        for part in slices_by_size(batches, text_col, _SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_scores(part.column(text_col), known, scale), pa.float64())], [*part.schema.names, score_col])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())]))
