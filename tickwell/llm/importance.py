"""Drawing documents that resemble a target text collection (importance resampling).

A document is described by its runs of one to three words, hashed into buckets.
A bucket's gain says how much more frequent it is in the target than in the
documents at hand; a document's weight is the sum over its runs. Random noise
on the weights turns the highest scores into a draw without replacement, in
which a document's chance follows its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from tickwell.llm.text import id_and_text, slices_by_size
from tickwell.sources.tables import new_workspace, overwrite_table

BUCKETS = 10_000
#: Everything but digits, small letters and signs beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LONGEST_RUN = 3
_PIECE = 1 << 20
_SLICE_BYTES = 8 << 20


def _pieces(text: str) -> Iterator[str]:
    """Cuts a very long text at separators, so that its words never stand in memory all at once."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end < len(text) and (text[end] > "\x7f" or text[end].isalnum()):
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_run_buckets(text: str, splitter: PreTokenizer) -> tuple[int, np.ndarray]:
    """The number of words of a lower-cased text, and the bucket of every run of one to three words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo the number of buckets.
    """
    words, found, before = 0, [], []
    for piece in _pieces(text):
        spans = splitter.pre_tokenize_str(piece)
        if not spans:
            continue
        words += len(spans)
        line = before + [word for word, _ in spans]
        joined = " ".join(line)
        raw = joined.encode()
        if len(raw) == len(joined):  # offsets in signs are offsets in bytes
            offsets = np.array([span for _, span in spans], np.int64)
            sizes = np.concatenate([np.array([len(w) for w in before], np.int64), offsets[:, 1] - offsets[:, 0]])
        else:
            sizes = np.array([len(w.encode()) for w in line], np.int64)
        ends = np.cumsum(sizes + 1) - 1
        starts, ends = (ends - sizes).tolist(), ends.tolist()
        for more in range(_LONGEST_RUN):  # runs that end in this piece
            first = max(0, len(before) - more)
            found.append(np.array([crc32(raw[a:b]) for a, b in zip(starts[first:], ends[first + more :], strict=False)], np.int64))
        before = line[-(_LONGEST_RUN - 1) :]
    return words, (np.concatenate(found) % BUCKETS).astype("<u2") if found else np.zeros(0, "<u2")


def _bucketed(texts: DataFrame, path: str) -> DataFrame:
    """Writes ``doc_id``, the number of words and all buckets of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(SEPARATORS), "removed")
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            lowered = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
            rows = [word_run_buckets(text.as_py(), splitter) for text in lowered]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), pa.array([b.tobytes() for _, b in rows], pa.binary())], ["doc_id", "words", "buckets"])

    return overwrite_table(texts.mapInArrow(describe, "doc_id long, words long, buckets binary"), path)


def _histogram(bucketed: DataFrame) -> np.ndarray:
    """How often each bucket occurs: one row a task, then one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of the buckets' smoothed shares, rounded down."""
    in_target, in_source = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target))) for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id; a missing id reads as empty text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents by their likeness to the texts of ``target``.

    Returns a row for each document: ``doc_id``, ``n_features`` (its word runs),
    ``weight``, ``score`` and ``rank``, which counts the drawn documents from the
    highest score and is null for all others. Documents with fewer than
    ``least_words`` words are never drawn, nor counted for the share. Ties go to
    the smaller id, a missing id first. A null text is empty and weighs 0. Rows
    with one id get the same noise and are drawn one by one.
    """
    folder = new_workspace(docs.sparkSession, "importance")
    source = _bucketed(id_and_text(docs, id_col, text_col), f"{folder}/documents")
    wanted = _bucketed(target.select(F.lit(0).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), f"{folder}/target")
    gains = bucket_gains(_histogram(wanted), _histogram(source))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("buckets")]
            columns = [pa.array([len(r) for r in rows], pa.int64()), pa.array([int(gains[r].sum()) for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("words"), *columns], ["doc_id", "words", "n_features", "weight"])

    scored = source.mapInArrow(weigh, "doc_id long, words long, n_features long, weight long").withColumn("score", F.col("weight") + _noise(seed))
    eligible = F.coalesce(F.col("words") >= least_words, F.lit(False))
    # Dealt in ranges of the order, so that a range's first rank is the number of rows in the ranges before it.
    ranged = scored.withColumn("eligible", eligible).repartitionByRange(~F.col("eligible"), F.desc("score"), F.asc("doc_id"))
    ranged = overwrite_table(ranged.withColumn("part", F.spark_partition_id()), f"{folder}/scores")
    parts = ranged.where("eligible").groupBy("part").count().orderBy("part").collect()
    draws = sum(r["count"] for r in parts) * percent // 100
    firsts = [(r["part"], sum(q["count"] for q in parts[:i])) for i, r in enumerate(parts)]
    firsts = docs.sparkSession.createDataFrame([f for f in firsts if f[1] < draws], "part int, before long")
    place = F.col("before") + F.row_number().over(W.partitionBy("part").orderBy(F.desc("score"), "doc_id"))
    results = ["doc_id", "n_features", "weight", "score"]
    top = ranged.where("eligible").join(F.broadcast(firsts), "part").select(*results, place.alias("rank"))
    rest = ranged.join(F.broadcast(firsts), "part", "left").where("not eligible or before is null").select(*results, F.lit(None).cast("long").alias("rank"))
    return top.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank"))).unionByName(rest)


def drawn_documents(docs: DataFrame, draw: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id was drawn, as they are."""
    ids = draw.where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("__drawn")).distinct()
    return docs.join(ids, F.col(id_col).cast("long").eqNullSafe(F.col("__drawn")), "left_semi")
