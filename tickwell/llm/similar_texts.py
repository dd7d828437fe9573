"""Groups of texts with similar sets of word shingles (Jaccard join).

Shingles are put in one global order, rare ones first. Two sets of the wanted
similarity share their first two common shingles within short prefixes, so a
shared rare shingle, or a shared pair of frequent ones, finds every candidate.
Texts with equal sets are joined beforehand, and a group of many copies is
first linked to its most typical member; only texts still apart are compared
pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.llm.components import components
from tickwell.llm.scratch import Scratch
from tickwell.llm.text import hashes, id_and_text, mixed, slices_by_size, words_of

_SLICE_BYTES = 4 << 20
_COUNTERS = 1 << 22
_STRIPES = 16
#: Sets up to this size index pairs of frequent shingles; larger ones, whose pairs would be many, single ones.
_PAIRS_UP_TO = 200
_PARITY_BITS = 2048
#: Up to so many ids are sent to all tasks (a few megabytes); more are joined by a shuffle.
_BROADCAST_IDS = 200_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words stand between ASCII white space, with A-Z lower-cased. A text with
    fewer than ``words`` words has one shingle of all of them; without words, none.
    """
    codes, bounds, vocabulary = words_of(texts)
    word = hashes(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.full(max(0, len(word) - words + 1), words, np.uint64)
    for k in range(words):
        rolled = mixed(rolled * np.uint64(31) + word[k : k + len(rolled)])
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= words:
            yield np.unique(rolled[low : high - words + 1])
        elif high > low:
            whole = np.array([high - low], np.uint64)
            for at in range(low, high):
                whole = mixed(whole * np.uint64(31) + word[at : at + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def _levels(texts: DataFrame, words: int) -> tuple[np.ndarray, int]:
    """How frequent shingles are, by hashed counter: quarter powers of two, and the level from which they count as frequent.

    Every text is counted. The table has a fixed size; where shingles share a
    counter, only the order among them changes, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.uint32)
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            some = [x for x in shingle_sets(part.column("text"), words) if len(x)]
            if some:
                total += np.bincount((np.concatenate(some) % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS).astype(np.uint32)
        for stripe, counts in enumerate(np.split(total, _STRIPES)):
            kind = "<u1" if counts.max() < 256 else "<u4"
            yield pa.RecordBatch.from_arrays([pa.array([stripe]), pa.array([kind]), pa.array([counts.astype(kind).tobytes()])], ["stripe", "kind", "counts"])

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in groups:
            for stripe, kind, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[stripe] = sums.get(stripe, 0) + np.frombuffer(counts, kind).astype(np.int64)
        for stripe, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([stripe]), pa.array(["<i8"]), pa.array([counts.astype("<i8").tobytes()])], ["stripe", "kind", "counts"])

    schema = "stripe long, kind string, counts binary"
    counts = np.zeros((_STRIPES, _COUNTERS // _STRIPES), np.int64)
    for stripe, _, found in texts.select("text").mapInArrow(count, schema).repartition(_STRIPES, "stripe").mapInArrow(add, schema).toLocalIterator():
        counts[stripe] = np.frombuffer(found, "<i8")
    level = lambda n: np.round(4 * np.log2(np.maximum(1, n))).astype(np.uint8)
    return level(counts.ravel()), int(level(np.array([64 + 4 * counts.mean()]))[0])


def _prefix_keys(ordered: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set in global order, and the place of each key's last shingle."""
    n = len(ordered)
    prefix = min(n, n + (-percent * n) // 100 + 2)
    head, often = ordered[:prefix], frequent[:prefix]
    rare, common = np.flatnonzero(~often), np.flatnonzero(often)
    keys, places = [head[rare]], [rare]
    if n <= _PAIRS_UP_TO:
        one, other = np.triu_indices(len(common), 1)
        keys.append(mixed(head[common[one]] * np.uint64(31) + head[common[other]]))
        places.append(common[other])
    if 100 * n >= percent * _PAIRS_UP_TO:
        keys.append(head[common] + np.uint64(1))
        places.append(common)
    return np.concatenate(keys), np.concatenate(places)


def _plausible(found: DataFrame, parity: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` that may reach the wanted similarity.

    Sizes, and the places of a shared key in the global order, bound what two
    sets share from above; so do the bits that count their shingles modulo 2,
    as each bit that differs stands for a shingle that is not shared.
    """
    enough = lambda shared, sizes: (100 + percent) * shared >= percent * sizes
    shared = F.least("at", "other_at") + F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    pairs = found.where(enough(shared, F.col("n") + F.col("other_n")))
    pairs = pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(parity.withColumnsRenamed({"doc_id": end, "n": f"n_{end}", "parity": f"parity_{end}"}), end)
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    sizes = F.col("n_a") + F.col("n_b")
    return pairs.where(enough((sizes - apart) / 2, sizes)).select("a", "b").distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links texts whose shingle sets share ``percent`` of their union: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links reach. A row comes back for
    each row. Texts that are null or have no word are empty and linked with
    nothing. Rows with one id count as one document; a row without an id is
    linked with equal texts only, and its component may be null.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar-texts")
    texts = id_and_text(docs, id_col, text_col)
    levels, frequent = _levels(texts, words)
    shared = spark.sparkContext.broadcast(levels)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            sizes, digests, keys, places, parities, rare = [], [], [], [], [], []
            for found in shingle_sets(part.column("text"), words):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                level = shared.value[(found % np.uint64(_COUNTERS)).astype(np.int64)]
                order = np.argsort(level, kind="stable")
                key, at = _prefix_keys(found[order], level[order] >= frequent, percent) if len(found) > 1 else (found[:0], found[:0])
                rare.append(int((level < frequent).sum()))
                keys.append(key.astype("<u8").tobytes())
                places.append(at.astype("<i4").tobytes())
                odd = np.bincount((found % np.uint64(_PARITY_BITS)).astype(np.int64), minlength=_PARITY_BITS) % 2
                parities.append(np.packbits(odd.astype(bool)).view(np.int64))
            columns = [pa.array(sizes, pa.int32()), pa.array(rare, pa.int32()), pa.array(digests), pa.array(keys), pa.array(places), pa.array(parities, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "rare", "digest", "keys", "places", "parity"])

    described = scratch.stored(texts.mapInArrow(describe, "doc_id long, n int, rare int, digest binary, keys binary, places binary, parity array<bigint>"), "sets")
    least = described.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = described.where("n > 1").join(least.withColumnRenamed("first", "doc_id"), ["doc_id", "digest"], "left_semi")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                keys = [np.frombuffer(x, "<i8") for x in some.column("keys").to_pylist()]
                at = np.concatenate([np.frombuffer(x, "<i4") for x in some.column("places").to_pylist()])
                repeat = [len(k) for k in keys]
                columns = [np.concatenate(keys), *(np.repeat(some.column(c).to_numpy(), repeat) for c in ("doc_id", "n", "rare")), at]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "n", "rare", "at"])

    index = firsts.select("doc_id", "n", "rare", "keys", "places").mapInArrow(spread, "key long, doc_id long, n int, rare int, at int")
    index = index.repartition("key")  # one shuffle serves the search for repeated keys and the join with them
    # A document with few rare shingles is typical: the same one for all keys of a group of copies.
    own = F.col("rare") * F.lit(1 << 31) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    typical = index.groupBy("key").agg(F.count("*").alias("rows"), *[F.min_by(c, own).alias(f"other_{c}") for c in ("doc_id", "n", "at")])
    typical = typical.where("rows > 1").drop("rows")
    index = scratch.stored(index.join(typical, "key"), "index")
    parity = described.where("n > 1").select("doc_id", "n", "parity")
    # The same bits folded to a quarter, as columns that the comparison of many pairs can carry along.
    fold = lambda i: F.element_at("parity", i + 1).bitwiseXOR(F.element_at("parity", i + 9)).bitwiseXOR(F.element_at("parity", i + 17)).bitwiseXOR(F.element_at("parity", i + 25))
    folded = parity.select("doc_id", *[fold(i).alias(f"bits{i}") for i in range(_PARITY_BITS // 256)])

    stars = _plausible(index.where("doc_id <> other_doc_id"), parity, percent)
    near = scratch.stored(components(_linked(stars, texts, words, percent, scratch, "stars")), "near")
    scratch.drop("stars", "stars-sets")
    placed = index.select("key", "doc_id", "n", "at").join(near, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    placed = scratch.stored(placed.join(apart, "key", "left_semi").join(folded, "doc_id"), "apart")
    scratch.drop("index")
    other = placed.select("key", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "key"])
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in folded.columns[1:]), F.lit(0))
    near_enough = (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("other_n"))
    pairs = _plausible(placed.join(other, "key").where((F.col("component") < F.col("other_component")) & near_enough), parity, percent)
    late = _linked(pairs, texts, words, percent, scratch, "pairs")
    for end in ("a", "b"):
        late = late.join(near.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = components(late).select(F.col("node").alias("component"), F.col("component").alias("final"))
    scratch.drop("apart", "pairs", "pairs-sets")

    groups = near.join(joined, "component", "left").select("node", F.coalesce("final", "component").alias("group"))
    groups = groups.unionByName(joined.select(F.col("component").alias("node"), F.col("final").alias("group"))).groupBy("node").agg(F.min("group").alias("group"))
    classes = least.join(groups, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("group", "first").alias("component_id"))
    with_class = described.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
    return with_class.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs whose sets share enough; the sets are made again from the texts of these documents."""
    pairs = scratch.stored(pairs, name)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() <= _BROADCAST_IDS // 2:
        wanted = F.broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "text", 1 << 20):
            found = [x.view(np.int64) for x in shingle_sets(part.column("text"), words)]
            ends = np.cumsum([0, *(len(x) for x in found)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(found))], ["doc_id", "shingles"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = scratch.stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(collect, schema), f"{name}-sets")
    both = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "of_a"}), "a").join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "of_b"}), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where((100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b")
