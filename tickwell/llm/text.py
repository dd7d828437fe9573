"""Arrow and numpy helpers for whole texts: slicing batches by size, UTF-8 views, words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns most operators work on, as ``doc_id`` (long) and ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def compressed(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with a text column as compressed bytes (null: empty), which halves what a shuffle writes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress(text.as_buffer() if text.is_valid else b"") for text in batch.column(column)]
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(packed, pa.binary()))

    fields = [T.StructField(column, T.BinaryType()) if f.name == column else f for f in docs.schema]
    return docs.mapInArrow(pack, T.StructType(fields))


def decompressed_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Like :func:`slices_by_size` for a column of compressed texts, which come as texts again."""
    opener = zstandard.ZstdDecompressor()
    for batch in batches:
        packed = batch.column(column).to_pylist()
        ends = np.cumsum([zstandard.frame_content_size(x) for x in packed])
        start = 0
        while start < len(packed):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + max_bytes, side="right")))
            texts = pa.array([opener.decompress(x) for x in packed[start:stop]], pa.binary()).cast(pa.string())
            yield batch.slice(start, stop - start).set_column(batch.schema.get_field_index(column), column, texts)
            start = stop


def slices_by_size(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``max_bytes`` of ``column`` text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and the n + 1 offsets that part them; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range ``bounds[i]:bounds[i + 1]``; empty ranges give 0."""
    out = np.zeros(len(bounds) - 1, values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full])
    return out


def words_of(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space (space and 0x09-0x0D), in order.

    Returns the code of each word, the n + 1 offsets of the texts' words and the
    distinct words by code. ``lower`` folds A-Z only.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:  # what stands before the first and after the last white space
        kept = codes != blank
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        codes = codes[kept]
    return codes, bounds, encoded.dictionary


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (an invertible mix)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
