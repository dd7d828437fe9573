"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes those it is close to, and vectors that
share a filter are compared. Filters are built from few short codewords per
block of components (a random product code), so all filters that a vector
passes are listed without trying each. Groups of near copies are first gathered
in balls so small that all their members are linked; balls, not their members,
are then compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.llm.components import components
from tickwell.llm.text import mixed
from tickwell.sources.tables import new_workspace, overwrite_table

#: Filters that one code makes a vector pass on average, and most codewords of a block.
_PASSED = 3
_CODEWORDS = 1500
#: Unrelated vectors that pass one filter on average, whatever the size of the table.
_STRANGERS = 0.5
_LEAST_COMPONENTS = 16
_PLANES = 128
_ROWS = 1024


def _cap_height(share: float, size: int) -> float:
    """The inner product with a fixed direction that a ``share`` of all unit vectors exceeds."""
    angle = np.linspace(0, np.pi, 200_001)
    below = np.cumsum(np.sin(angle) ** (size - 2))
    return float(np.cos(np.interp(share, below / below[-1], angle)))


@dataclass(frozen=True)
class CapCode:
    """A product code: a filter's direction has one codeword in each block of turned components."""

    blocks: list[np.ndarray]
    height: float

    @staticmethod
    def random(size: int, blocks: int, codewords: int, height: float, rng: np.random.Generator) -> CapCode:
        turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
        made = []
        for columns in np.array_split(np.arange(size), blocks):
            words = rng.standard_normal((codewords, len(columns)))
            words /= np.linalg.norm(words, axis=1, keepdims=True) * math.sqrt(blocks)
            made.append(turn[:, columns] @ words.T)
        return CapCode(made, height)

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter that each unit vector passes: the vectors' places, and the filters' numbers.

        Block by block, the sums are kept that can still reach the height with the best codewords to come.
        """
        scores = [units @ b for b in self.blocks]
        orders = [np.argsort(-s, axis=1) for s in scores]
        scores = [np.take_along_axis(s, o, 1) for s, o in zip(scores, orders, strict=True)]
        best = np.array([s[:, 0] for s in scores])
        who, total, number = np.arange(len(units)), np.zeros(len(units)), np.zeros(len(units), np.int64)
        for k, (score, order) in enumerate(zip(scores, orders, strict=True)):
            least = self.height - total - best[k + 1 :].sum(axis=0)[who]
            low, high = np.zeros(len(who), np.int64), np.full(len(who), score.shape[1])
            while (low < high).any():  # how many of the sorted codewords are good enough
                middle = (low + high) // 2
                enough = (low < high) & (score[who, np.minimum(middle, score.shape[1] - 1)] >= least)
                low, high = np.where(enough, middle + 1, low), np.where(enough, high, np.minimum(high, middle))
            of = np.repeat(np.arange(len(who)), low)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(low) - low, low)
            total, number = total[of] + score[who[of], nth], number[of] * score.shape[1] + order[who[of], nth]
            who = who[of]
        return who, number


def cap_codes(rows: int, size: int, cosine: float, recall: float, seed: int = 0) -> list[CapCode]:
    """Codes for ``rows`` vectors of ``size`` components that find a share ``recall`` of pairs just as close as ``cosine``.

    Heights grow with the number of rows, so that strangers per filter stay as
    few. Codes are added until enough of a fixed number of random pairs meet.
    """
    rng = np.random.default_rng(seed)
    share = _STRANGERS / max(rows, 256)
    blocks = next(n for n in range(1, size + 1) if (_PASSED / share) ** (1 / n) <= _CODEWORDS)
    codewords, height = math.ceil((_PASSED / share) ** (1 / blocks)), _cap_height(share, size)
    one, other = rng.standard_normal((2, 2000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = cosine * one + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    codes, met = [], np.zeros(len(one), bool)
    while met.mean() < recall:
        codes.append(CapCode.random(size, blocks, codewords, height, rng))
        (a, x), (b, y) = codes[-1].passed(one), codes[-1].passed(other)
        pair = lambda row, number: mixed(number.astype(np.uint64)) ^ row.astype(np.uint64)
        met[a[np.isin(pair(a, x), pair(b, y))]] = True
    return codes


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors, a row each, with zeros up to the least length."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # huge and tiny ones neither overflow nor vanish
    flat /= np.linalg.norm(flat, axis=1, keepdims=True)
    return np.pad(flat, ((0, 0), (0, max(0, _LEAST_COMPONENTS - flat.shape[1]))))


def _with_angle(pairs: DataFrame) -> DataFrame:
    """Replaces the vectors ``x`` and ``y`` of each row, equally long, by their ``cosine`` and ``angle``."""
    kept = [f for f in pairs.schema if f.name not in ("x", "y")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine, sizes = np.zeros(batch.num_rows), pc.list_value_length(batch.column("x")).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                one, other = (_units(batch.column(c).take(pa.array(rows))) for c in ("x", "y"))
                cosine[rows] = (one * other).sum(axis=1)
            columns = [*(batch.column(f.name) for f in kept), pa.array(cosine), pa.array(np.arccos(np.clip(cosine, -1, 1)))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "cosine", "angle"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", cosine double, angle double"
    return pairs.where(F.size("x") == F.size("y")).select(*(f.name for f in kept), "x", "y").mapInArrow(compare, schema)


def _sketched(vectors: DataFrame) -> DataFrame:
    """Adds ``s0`` and ``s1``: on which side of 128 random planes each vector ``x`` lies."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, sizes = np.zeros((batch.num_rows, 2), np.int64), pc.list_value_length(batch.column("x")).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                units = _units(batch.column("x").take(pa.array(rows)))
                planes = np.random.default_rng(size).standard_normal((units.shape[1], _PLANES))
                signs[rows] = np.packbits(units @ planes > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs[:, 0]), pa.array(signs[:, 1])], [*batch.schema.names, "s0", "s1"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(sketch, f"{columns}, s0 long, s1 long")


def _may_be_within(angle: Column) -> Column:
    """Whether the sketches ``s0, s1`` and ``t0, t1`` allow this angle; one true pair in about ten billion is denied."""
    apart = F.bit_count(F.col("s0").bitwiseXOR(F.col("t0"))) + F.bit_count(F.col("s1").bitwiseXOR(F.col("t1")))
    share = F.least(angle / math.pi, F.lit(1.0))
    return apart <= _PLANES * share + 6.5 * F.sqrt(_PLANES * share * (1 - share))


def _caps(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """A row for each filter that a vector passes: ``node``, ``cap``."""
    sizes = nodes.groupBy(F.size("x").alias("size")).count().collect()
    codes = {r["size"]: cap_codes(r["count"], max(r["size"], _LEAST_COMPONENTS), cosine, recall) for r in sizes}
    shared = nodes.sparkSession.sparkContext.broadcast(codes)  # a few megabytes, whatever the table's size

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("x")).to_numpy()
            for size in np.unique(lengths).tolist():
                some = np.flatnonzero(lengths == size)
                for at in range(0, len(some), _ROWS):
                    rows = some[at : at + _ROWS]
                    units, ids = _units(batch.column("x").take(pa.array(rows))), batch.column("node").to_numpy()[rows]
                    for number, code in enumerate(shared.value[size]):
                        who, cap = code.passed(units)
                        cap = mixed(cap.astype(np.uint64) ^ np.uint64((size * 1000 + number) << 40))
                        yield pa.RecordBatch.from_arrays([pa.array(ids[who]), pa.array(cap.view(np.int64))], ["node", "cap"])

    return nodes.select("node", "x").mapInArrow(describe, "node long, cap long")


def _shared(caps: DataFrame) -> DataFrame:
    """The filters that two nodes or more pass, with their number ``n`` and a ``centre`` picked among them by a hash."""
    shared = caps.groupBy("cap").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node")).alias("centre"))
    return caps.join(shared.where("n > 1"), "cap")


def _in_balls(nodes: DataFrame, caps: DataFrame, limit: float) -> DataFrame:
    """Every node with the centre of its ``ball`` and the angle ``away`` from it, half the limit at most.

    A node looks for its ball in the fullest of its filters. Found too far from
    the centre there, it has a ball of its own.
    """
    homes = caps.groupBy("node").agg(F.max_by("centre", F.struct("n", "cap")).alias("ball")).where("node <> ball")
    sketches = nodes.select("node", "s0", "s1")
    near = homes.join(sketches, "node").join(sketches.toDF("ball", "t0", "t1"), "ball").where(_may_be_within(F.lit(limit / 2))).select("node", "ball")
    vectors = nodes.select("node", "x")
    away = _with_angle(near.join(vectors, "node").join(vectors.toDF("ball", "y"), "ball")).where(F.col("angle") <= limit / 2 - 1e-9)
    placed = nodes.select("node", "h0", "h1", "least", "rows").join(away.select("node", "ball", F.col("angle").alias("away")), "node", "left")
    return placed.withColumns({"ball": F.coalesce("ball", "node"), "away": F.coalesce("away", F.lit(0.0))})


def _ball_pairs(nodes: DataFrame, caps: DataFrame, placed: DataFrame, limit: float) -> DataFrame:
    """Balls ``a`` and ``b`` whose members share a filter and may be linked, with the angle of their centres."""
    balls = placed.groupBy("ball").agg(F.max("away").alias("radius")).join(nodes.select(F.col("node").alias("ball"), "s0", "s1"), "ball")
    passed = caps.join(placed.select("node", "ball"), "node").select("cap", "ball").distinct().join(balls, "ball")
    met = passed.join(passed.toDF("other", "cap", "other_radius", "t0", "t1"), "cap").where("ball < other")
    met = met.where(_may_be_within(limit + F.col("radius") + F.col("other_radius")))
    pairs = met.select(F.col("ball").alias("a"), F.col("other").alias("b"), F.col("radius").alias("radius_a"), F.col("other_radius").alias("radius_b")).distinct()
    vectors = nodes.select("node", "x")
    pairs = _with_angle(pairs.join(vectors.toDF("a", "x"), "a").join(vectors.toDF("b", "y"), "b"))
    return pairs.where(F.col("angle") - F.col("radius_a") - F.col("radius_b") <= limit + 1e-9)


def near_vectors(table: DataFrame, cosine: float = 0.9, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links vectors whose cosine is at least ``cosine``: ``vec_id, n_links, component_id, kept``.

    A row comes back for each row. ``n_links`` counts the other vectors linked
    with it, ``component_id`` is the smallest id that links reach, and ``kept``
    says that it is the row's own. No pair below ``cosine`` is linked; of pairs
    just as close, about ``recall`` are found, of closer ones more. Vectors that
    are null, empty, zero or hold null or non-finite components are linked with
    nothing, and vectors of different lengths are not linked with each other.
    Each row is a vector of its own, repeated ones too; a missing id gives way
    to any other.

    Members of two balls are compared one by one only where the balls lie so
    that some of their members may be linked and others not.
    """
    if not 0.5 <= cosine < 1:
        raise ValueError("the cosine must be at least 0.5 and below 1")
    folder, limit, x = new_workspace(table.sparkSession, "near-vectors"), math.acos(cosine), F.col("x")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("x"))
    hashed = {"h0": F.when(sound, F.xxhash64("x")), "h1": F.when(sound, F.xxhash64(F.lit("second"), "x"))}
    rows = rows.withColumns(hashed)

    # Equal vectors are one node, with as many rows as there are.
    equal = rows.where("h0 is not null").groupBy("h0", "h1").agg(F.min("vec_id").alias("least"), F.count("*").alias("rows"), F.first("x").alias("x"))
    nodes = overwrite_table(_sketched(equal.withColumn("node", F.monotonically_increasing_id())), f"{folder}/nodes")
    caps = overwrite_table(_shared(overwrite_table(_caps(nodes, cosine, recall), f"{folder}/caps")), f"{folder}/shared-caps")
    placed = overwrite_table(_in_balls(nodes, caps, limit), f"{folder}/placed")
    pairs = overwrite_table(_ball_pairs(nodes, caps, placed, limit), f"{folder}/pairs")

    points = (F.col("radius_a") == 0) & (F.col("radius_b") == 0)
    whole = F.when(points, F.col("cosine") >= cosine).otherwise(F.col("angle") + F.col("radius_a") + F.col("radius_b") <= limit - 1e-9)
    linked = pairs.where(whole).select("a", "b")
    partly = _member_links(nodes, placed, pairs.where(~whole & ~points).select("a", "b"), cosine, limit, folder)

    sizes = placed.groupBy("ball").agg(F.sum("rows").alias("size"), F.min("least").alias("first"))
    both = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    beside = both.join(sizes.select(F.col("ball").alias("b"), "size"), "b").groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("beside"))
    groups = components(linked.unionByName(partly.select(F.col("ball").alias("a"), F.col("other").alias("b"))))
    balls = sizes.join(beside, "ball", "left").join(groups.withColumnRenamed("node", "ball"), "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    firsts = balls.groupBy("component").agg(F.min("first").alias("component_id"))
    more = partly.groupBy("node").agg(F.sum("rows").alias("more"))
    found = placed.select("node", "ball", "h0", "h1").join(balls, "ball").join(firsts, "component").join(more, "node", "left")
    links = F.col("size") - 1 + F.coalesce("beside", F.lit(0)) + F.coalesce("more", F.lit(0))
    found = rows.select("vec_id", "h0", "h1").join(found.select("h0", "h1", "component_id", links.alias("n_links")), ["h0", "h1"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _member_links(nodes: DataFrame, placed: DataFrame, pairs: DataFrame, cosine: float, limit: float, folder: str) -> DataFrame:
    """Links of members with another ball: ``node, ball, other``, and the number of ``rows`` linked there.

    A member's angle to the other centre mostly tells whether it is linked with
    all or none; only members in between are compared with each of the others.
    """
    vectors = nodes.select("node", "x")
    both = pairs.toDF("ball", "other").unionByName(pairs.toDF("other", "ball"))
    extent = placed.groupBy(F.col("ball").alias("other")).agg(F.max("away").alias("radius"), F.sum("rows").alias("rows"))
    members = placed.select("node", "ball").join(both, "ball").join(extent, "other")
    seen = overwrite_table(_with_angle(members.join(vectors, "node").join(vectors.toDF("other", "y"), "other")), f"{folder}/members")
    all_of = F.col("angle") + F.col("radius") <= limit - 1e-9
    open_ = seen.where(~all_of & (F.col("angle") - F.col("radius") <= limit + 1e-9)).select("node", "ball", "other")
    others = placed.select(F.col("ball").alias("other"), F.col("node").alias("one"), "rows")
    single = _with_angle(open_.join(others, "other").join(vectors, "node").join(vectors.toDF("one", "y"), "one")).where(F.col("cosine") >= cosine)
    single = single.groupBy("node", "ball", "other").agg(F.sum("rows").alias("rows"))
    return overwrite_table(seen.where(all_of).select("node", "ball", "other", "rows").unionByName(single), f"{folder}/partly")
