"""Removing passages that occur earlier in the corpus, byte by byte.

A passage is a string of ``depth`` bytes. All occurrences of one have the same
smallest hash of a short byte string inside them, so the corpus is cut into
runs of starts with one such minimum, and only runs whose minimum occurs again
elsewhere are looked at. Their suffixes are sorted to find equal passages:
first within each task, which leaves one occurrence of what is frequent there,
then by minimum over the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.llm.suffix_sort import sort_suffixes
from tickwell.llm.text import compressed, decompressed_slices, mixed, slices_by_size, utf8_view
from tickwell.sources.tables import new_workspace, overwrite_table, read_path

_SLICE_BYTES = 6 << 20
_HASHED_BYTES = 2 << 20  # hashing takes some 50 times its input in memory
_GRAM = 32
_LONGEST_RUN = 1 << 12
_LANES = 64


def _least_hashes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of a 32-byte string within each ``depth`` bytes, and where it first stands.

    Hashes compare by their upper bits, as the lower ones hold the place.
    """
    wide = data.astype(np.uint64)
    hashed, have = wide, 1
    while have < _GRAM:
        hashed = hashed[:-have] * np.uint64((0x9E3779B97F4A7C15 ^ (have * 0x10001)) | 1) + (hashed[have:] ^ (hashed[have:] >> np.uint64(29)))
        have *= 2
    hashed = mixed(hashed)
    place = np.uint64((1 << max(28, len(hashed).bit_length())) - 1)
    least, width, have = (hashed & ~place) | np.arange(len(hashed), dtype=np.uint64), depth - _GRAM + 1, 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if width > have:
        least = np.minimum(least[: len(least) - (width - have)], least[width - have :])
    at = (least & place).astype(np.int64)
    return hashed[at], at


def _runs(texts: pa.Array, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one minimum: text, first start, number of starts, minimum, and whether it stands twice in the run."""
    data, bounds = utf8_view(texts)
    if len(data) < depth:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64), none > 0
    least, at = _least_hashes(data, depth)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    ends = np.maximum(bounds[:-1], bounds[1:] - depth + 1)  # no passage of the text starts from here on
    pieces = [np.arange(a, b, _LONGEST_RUN) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]  # equal texts are cut alike
    cuts = np.unique(np.concatenate([change, bounds[:-1], ends, *pieces, [len(least)]]))
    cuts = cuts[cuts <= len(least)]
    first, size = cuts[:-1], np.diff(cuts)
    of = np.searchsorted(bounds, first, side="right") - 1
    kept = first < ends[of]
    return of[kept], (first - bounds[of])[kept], size[kept], least[first[kept]], (at[first] != at[first + size - 1])[kept]


def repeated_starts(doc: np.ndarray, begin: np.ndarray, size: np.ndarray, data: np.ndarray, depth: int) -> np.ndarray:
    """Which passage starts, of all segments in a row, have an equal passage before them.

    Segment i holds ``size[i]`` starts and so ``size[i] + depth - 1`` bytes of
    ``data``; segments stand in the order of documents and places.
    """
    lengths = size + depth - 1
    local = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    order, same = sort_suffixes(data, np.repeat(np.cumsum(lengths) - lengths, size) + local, depth)
    repeated = np.zeros(len(order), bool)
    repeated[order[same]] = True
    return repeated


_RUN = ["least", "doc_id", "mark", "begin", "size"]
_RUN_SCHEMA = "least long, doc_id long, mark long, begin int, size int"


def _suspects(texts: DataFrame, depth: int) -> DataFrame:
    """Runs whose minimum stands at two places of the corpus, copies of one text counting once.

    A minimum that is repeated within a task is known to be: its runs are
    dealt out over many lanes, and a single witness goes where others of that
    minimum are compared, in sorted order and without holding them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "text", _HASHED_BYTES):
            of, begin, size, least, twice = _runs(part.column("text"), depth)
            doc, mark = part.column("doc_id").to_numpy()[of], part.column("mark").to_numpy()[of]
            order = np.lexsort((doc, begin, mark, least))
            least, doc, mark, begin, size, twice = (x[order] for x in (least, doc, mark, begin, size, twice))
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (mark[1:] != mark[:-1]) | (begin[1:] != begin[:-1])
            least, doc, mark, begin, size, twice = (x[new] for x in (least, doc, mark, begin, size, twice))
            if not len(least):
                continue
            head = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            rows_of = np.diff(np.append(head, len(least)))
            sure = (rows_of > 1) | np.logical_or.reduceat(twice, head)
            known, witness = np.repeat(sure, rows_of), head[sure]
            lane = np.where(known, 1 + (doc + begin) % _LANES, 0)
            least, doc, mark, begin, size = (np.concatenate([x, x[witness]]) for x in (least.view(np.int64), doc, mark, begin, size))
            kind = np.concatenate([known.astype(np.int64), np.full(len(witness), 2)])
            lane = np.concatenate([lane, np.zeros(len(witness), np.int64)])
            place = ((2 - kind) << 61) | (begin << 30) | (size << 15) | lane
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (least, doc, mark, place)], ["least", "doc_id", "mark", "place"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, sure = None, None, False  # a run that may be the only one, the last minimum, whether it is repeated
        for batch in batches:
            table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            least, doc, mark, place = (table.column(c).to_numpy() for c in table.column_names)
            kind, begin, size = 2 - (place >> 61), (place >> 30) & 0x7FFFFFFF, (place >> 15) & 0x7FFF
            copy = np.zeros(len(least), bool)
            copy[1:] = (kind[1:] == 0) & (kind[:-1] == 0) & (least[1:] == least[:-1]) & (mark[1:] == mark[:-1]) & (begin[1:] == begin[:-1])
            head = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            repeated = (np.add.reduceat((~copy).astype(np.int64), head) > 1) | (np.maximum.reduceat(kind, head) > 0)
            repeated[0] |= sure and least[0] == last
            sizes = np.diff(np.append(head, len(least)))
            out = np.repeat(repeated, sizes) & ~copy & (kind < 2)
            held = None if repeated[-1] else table.slice(int(head[-1]), 1).to_batches()[0]
            last, sure = least[-1], bool(repeated[-1])
            yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in (least, doc, mark, begin.astype(np.int32), size.astype(np.int32))], _RUN)

    # Kind, begin, size and lane share one number, upper bits first, as these rows are most of what is shuffled.
    found = texts.mapInArrow(find, "least long, doc_id long, mark long, place long")
    dealt = found.repartition("least", F.col("place").bitwiseAND(0x7FFF)).sortWithinPartitions("least", F.shiftright("place", 61), "mark", "place", "doc_id")
    return dealt.mapInArrow(confirm, _RUN_SCHEMA)


_SEGMENT_SCHEMA = "least long, doc_id long, mark long, begin int, size int, bytes binary"


def _settle(columns: list, depth: int) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of some segments; gives the repeated starts (without bytes) and what else is left of the segments."""
    least, doc, mark, begin, size, texts = columns
    order = np.lexsort((begin, mark, doc))
    least, doc, mark, begin, size = (x[order].astype(np.int64) for x in (least, doc, mark, begin, size))
    texts = [texts[i] for i in order.tolist()]
    data = np.frombuffer(b"".join(texts), np.uint8)
    repeated = repeated_starts(doc, begin, size, data, depth)
    bounds = np.cumsum(size) - size
    cuts = np.union1d(bounds, np.flatnonzero(repeated[1:] != repeated[:-1]) + 1)
    lengths = np.diff(np.append(cuts, len(repeated)))
    of = np.searchsorted(bounds, cuts, side="right") - 1
    skip = cuts - bounds[of]
    left = [None if r else texts[o][s : s + n + depth - 1] for r, o, s, n in zip(repeated[cuts].tolist(), of.tolist(), skip.tolist(), lengths.tolist(), strict=True)]
    arrays = [pa.array(least[of]), pa.array(doc[of]), pa.array(mark[of]), pa.array((begin[of] + skip).astype(np.int32)), pa.array(lengths.astype(np.int32)), pa.array(left, pa.binary())]
    yield pa.RecordBatch.from_arrays(arrays, [*_RUN, "bytes"])


def _repeats(texts: DataFrame, runs: DataFrame, depth: int, folder: str) -> DataFrame:
    """Runs of repeated starts: ``doc_id, mark, begin, size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in decompressed_slices(batches, "text", _SLICE_BYTES // 2):
            data, bounds = utf8_view(part.column("text"))
            lists = part.column("runs")
            of = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            least, begin, size = (x.to_numpy() for x in lists.flatten().flatten())
            at = bounds[of] + begin
            raw = data.tobytes()
            segments = [raw[a : a + n + depth - 1] for a, n in zip(at.tolist(), size.tolist(), strict=True)]
            yield from _settle([least, part.column("doc_id").to_numpy()[of], part.column("mark").to_numpy()[of], begin, size, segments], depth)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            least = batch.column("least").to_numpy()
            waiting.append(batch)
            held += batch.nbytes
            if held > _SLICE_BYTES and least[0] != least[-1]:  # all but the last minimum are complete
                complete = int(np.searchsorted(least, least[-1]))
                waiting[-1] = batch.slice(0, complete)
                yield from settled(waiting)
                waiting, held = [batch.slice(complete)], batch.nbytes * (batch.num_rows - complete) // batch.num_rows
        if waiting:
            yield from settled(waiting)

    def settled(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting)
        for out in _settle([*(table.column(c).to_numpy() for c in _RUN), table.column("bytes").to_pylist()], depth):
            yield out.filter(out.column("bytes").is_null())

    # Of equal rows one is looked at, else each would repeat the other.
    by_doc = runs.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("least", "begin", "size")).alias("runs"))
    texts = compressed(texts.select("doc_id", "mark", "text")).dropDuplicates(["doc_id", "mark"])
    segments = texts.join(by_doc, ["doc_id", "mark"]).mapInArrow(cut, _SEGMENT_SCHEMA)
    segments.write.option("compression", "zstd").parquet(f"{folder}/segments")
    local = read_path(segments.sparkSession, f"{folder}/segments", _SEGMENT_SCHEMA)
    across = local.where("bytes is not null").repartition("least").sortWithinPartitions("least").mapInArrow(compare, _SEGMENT_SCHEMA)
    return local.where("bytes is null").unionByName(across).select("doc_id", "mark", "begin", "size")


def remove_repeated_passages(docs: DataFrame, depth: int = 100, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Removes every byte covered by a ``depth``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or before in the same text;
    strings are judged on the texts as given. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``, a row
    for each row; with ``with_text`` also the ``text`` that is left, without
    characters that lost some of their bytes, and ``row``, a struct of the row's
    other columns. Null texts are empty. A missing
    id comes before all others. Equal rows count as one document, and so get
    the same result; different texts of one id come in the order of a hash.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "repeated-passages")
    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] if with_text else []
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *others)
    texts = texts.withColumn("mark", F.xxhash64("text"))
    # Of equal long texts, only the first keeps anything; the others go whole.
    first = texts.where(F.octet_length("text") >= depth).select("doc_id", "mark", F.unhex(F.md5("text")).alias("digest"))
    first = overwrite_table(first, f"{folder}/digests")
    copies = first.join(first.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1"), "digest").where("doc_id > least").select("doc_id", "mark").distinct()
    copies = overwrite_table(copies, f"{folder}/copies")
    runs = _suspects(texts.select("doc_id", "text", "mark"), depth).join(copies, ["doc_id", "mark"], "left_anti")
    spans = _repeats(texts, runs, depth, folder).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("begin", "size")).alias("spans"))
    spans = spans.unionByName(copies.withColumn("spans", F.array(F.struct(F.lit(0).alias("begin"), F.lit(-1).alias("size")))))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in decompressed_slices(batches, "text", _SLICE_BYTES):
            data, bounds = utf8_view(part.column("text"))
            rows = []
            for i, spans in enumerate(part.column("spans")):
                text = data[bounds[i] : bounds[i + 1]]
                edge = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid and len(spans.values):
                    begin, size = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, np.where(size < 0, len(text), np.minimum(len(text), begin + size + depth - 1)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                left = text[~gone].tobytes()
                row = (len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()), hashlib.sha256(left).hexdigest())
                rows.append((*row, _whole_characters(text, gone)) if with_text else row)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()] * 2, strict=False)]
            columns += [part.column("row")] if with_text else []
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], schema.names)

    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text)
    schema = T.StructType([*schema, *(f for f in texts.schema if f.name == "row")])
    done = compressed(texts).join(spans, ["doc_id", "mark"], "left").drop("mark").mapInArrow(remove, schema)
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> str:
    """What is left of a text, less the characters of which only some bytes are."""
    if not gone.any():
        return text.tobytes().decode("utf-8")
    begins = np.flatnonzero((text & 0xC0) != 0x80)
    lost = np.repeat(np.maximum.reduceat(gone, begins), np.diff(np.append(begins, len(text))))
    return text[~lost].tobytes().decode("utf-8")
