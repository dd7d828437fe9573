"""Tokenised documents as raw id files with a keyed index.

Each shard is two files: ``<name>.ids`` holds the ids of its documents one
after another, as little-endian unsigned integers, and ``<name>.index.npz`` a
minimal perfect hash from document id to place and length. Documents stand in
ascending id order, within a shard and from shard to shard. A small table, the
manifest, lists the shards.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwell.llm.perfect_hash import PerfectHash, build_perfect_hash
from tickwell.llm.text import id_and_text, slices_by_size
from tickwell.llm.tokenizers import batch_encoder, hugging_tokenizer, read_bytes
from tickwell.sources.tables import overwrite_table

_SLICE_BYTES = 16 << 20


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shards: int | None = None
) -> DataFrame:
    """Encodes every whole text, ends it with ``end_id`` and writes shards to ``folder``.

    ``folder`` must be one that all executors share. Returns the manifest, with
    ``start``, the number of ids in all shards before. Null texts are empty.
    Rows with a null id are left out, as no key leads to them; of repeated ids
    every text is stored, and the key leads to the first. A task that runs
    again writes files of another name, and the manifest names one complete
    set. ``shards`` defaults to the session's shuffle partitions.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_bytes(tokenizer))
    rows = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    rows = (rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")).sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = hugging_tokenizer(shared.value)
        kind = np.dtype("<u2" if max(library.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        encode, store, name = batch_encoder(library), None, uuid.uuid4().hex
        keys, lengths = [], []
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            if store is None:
                system, path = fs.FileSystem.from_uri(folder)
                system.create_dir(path)
                store = system.open_output_stream(f"{path}/{name}.ids")
            ids, bounds = encode(part.column("text"))
            store.write(np.insert(ids, bounds[1:], end_id).astype(kind).tobytes())
            keys.append(part.column("doc_id").to_numpy())
            lengths.append(np.diff(bounds) + 1)
        if store is None:
            return
        store.close()
        keys, lengths = np.concatenate(keys), np.concatenate(lengths)
        distinct, first = np.unique(keys, return_index=True)
        index = build_perfect_hash(distinct.view(np.uint64))
        slots = index.slots(distinct.view(np.uint64))
        places = np.zeros((2, len(distinct)), np.int64)
        places[:, slots] = (np.cumsum(lengths) - lengths)[first], lengths[first]
        packed = io.BytesIO()
        np.savez(packed, words=index.words, levels=index.levels, ranks=index.ranks, fingerprints=index.fingerprints, starts=places[0], lengths=places[1])
        with system.open_output_stream(f"{path}/{name}.index.npz") as file:
            file.write(packed.getvalue())
        row = [name, kind.itemsize, int(keys[0]), int(keys[-1]), len(keys), int(lengths.sum())]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["name", "id_bytes", "first_id", "last_id", "n_docs", "n_ids"])

    written = rows.mapInArrow(write, "name string, id_bytes long, first_id long, last_id long, n_docs long, n_ids long")
    written = overwrite_table(written, f"{folder.rstrip('/')}/written")
    listed, start = [], 0
    for one in sorted(written.collect(), key=lambda r: r["first_id"]):  # one row a shard
        listed.append((*one, start))
        start += one["n_ids"]
    manifest = spark.createDataFrame(listed, "name string, id_bytes long, first_id long, last_id long, n_docs long, n_ids long, start long")
    return overwrite_table(manifest.coalesce(1), f"{folder.rstrip('/')}/manifest")


def read_token_shards(keys: DataFrame, folder: str, manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Looks the ids of each key's document up in the shards' indexes.

    Returns ``doc_id``, ``start`` (ids stored before the document) and ``ids``
    (binary, little-endian unsigned 32-bit), a row for each row of ``keys``;
    keys that no shard holds give nulls.
    """
    shards = [tuple(r) for r in manifest.select("first_id", "name", "id_bytes", "start").orderBy("first_id").collect()]
    shared = keys.sparkSession.sparkContext.broadcast(shards)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.array([s[0] for s in shared.value], np.int64)
        for part in batches:
            wanted = part.column("doc_id").fill_null(0).to_numpy()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.searchsorted(firsts, wanted, side="right") - 1)], ["doc_id", "shard"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            of = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.diff(of, prepend=-2, append=-2))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                wanted = batch.column("doc_id").slice(low, high - low)
                if of[low] < 0:
                    yield pa.RecordBatch.from_arrays([wanted, pa.nulls(len(wanted), pa.int64()), pa.nulls(len(wanted), pa.binary())], ["doc_id", "start", "ids"])
                    continue
                _, name, width, before = shared.value[of[low]]
                if opened != name:
                    system, path = fs.FileSystem.from_uri(folder)
                    with system.open_input_file(f"{path}/{name}.index.npz") as file:
                        arrays = np.load(io.BytesIO(file.read()))
                        index = PerfectHash(*(arrays[k] for k in ("words", "levels", "ranks", "fingerprints")))
                        starts, lengths = arrays["starts"], arrays["lengths"]
                    payload, opened = system.open_input_file(f"{path}/{name}.ids"), name
                slots = index.slots(wanted.fill_null(0).to_numpy().view(np.uint64))
                slots[wanted.is_null().to_numpy(zero_copy_only=False)] = -1
                for at in range(0, len(slots), 1000):
                    some = slots[at : at + 1000]
                    found = [payload.read_at(int(lengths[s]) * width, int(starts[s]) * width) if s >= 0 else None for s in some]
                    ids = [x if x is None else np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in found]
                    begins = pa.array(np.where(some >= 0, before + starts[some], 0), mask=some < 0)
                    yield pa.RecordBatch.from_arrays([wanted.slice(at, 1000), begins, pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    placed = keys.select(F.col(id_col).cast("long").alias("doc_id")).mapInArrow(place, "doc_id long, shard long")
    # As many tasks as shards: the keys alone are small, the files behind them are not.
    placed = placed.repartitionByRange(max(1, len(shards)), "shard", "doc_id").sortWithinPartitions("shard", "doc_id")
    return placed.mapInArrow(look_up, "doc_id long, start long, ids binary")
