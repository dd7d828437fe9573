"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over training time, from 0 to 1. Its area
is the source's overall weight, which sets how many words the mix takes from
it; its running area is the demand up to a moment. Turning that demand around
gives each document the moment at which its words are due, and documents are
sorted by it. Everything is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tickwell.sources.tables import new_workspace, overwrite_table

#: A word is a run of anything but space and the control characters 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def _source_key(source: Column) -> Column:
    """A non-null text that sorts sources by code point, null last."""
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source.cast("string")))


def cycled_schedules(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), lean: float = 0.5, source_col: str = "source") -> DataFrame:
    """A schedule ``(source, t, weight)`` that deals ``weights`` out in turn, sources by code point, null last.

    The first weight's sources lean towards the start of training by the share
    ``lean``, the last weight's towards its end; every area equals the weight.
    """
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    turn = F.row_number().over(W.orderBy(_source_key(F.col("source")))) - 1  # one row a source
    turn = turn % len(weights)
    slant = F.lit(lean) * (1 - 2 * turn / F.lit(max(1, len(weights) - 1)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ends = F.array(F.struct(F.lit(0.0).alias("t"), (weight * (1 + slant)).alias("weight")), F.struct(F.lit(1.0).alias("t"), (weight * (1 - slant)).alias("weight")))
    return sources.select("source", ends.alias("ends")).select("source", F.inline("ends"))


def _areas(schedule: DataFrame) -> DataFrame:
    """Per source its overall weight and the schedule's stretches, each with the area before it."""
    by_time = W.partitionBy("key").orderBy("t", "weight")
    stretches = (
        schedule.select(_source_key(F.col("source")).alias("key"), F.col("t").cast("double"), F.greatest(F.lit(0.0), F.col("weight").cast("double")).alias("weight"))
        .withColumn("span", F.lead("t").over(by_time) - F.col("t"))
        .withColumn("slope", F.try_divide(F.lead("weight").over(by_time) - F.col("weight"), F.col("span")))
        .withColumn("area", F.coalesce((F.col("weight") + F.lead("weight").over(by_time)) / 2 * F.col("span"), F.lit(0.0)))
        .withColumn("before", F.sum("area").over(by_time.rowsBetween(W.unboundedPreceding, 0)) - F.col("area"))
    )
    listed = F.sort_array(F.collect_list(F.when(F.col("area") > 0, F.struct("before", "t", "weight", "slope"))))
    return stretches.groupBy("key").agg(F.sum("area").alias("weight"), listed.alias("stretches"))


def _moment(share: Column) -> Column:
    """When a source's demand reaches ``share`` of its whole area."""
    due = share * F.col("weight")
    part = F.element_at(F.filter("stretches", lambda s: s["before"] <= due), -1)
    left = due - part["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), part["weight"] * part["weight"] + 2 * part["slope"] * left))
    return F.least(F.lit(1.0), part["t"] + F.coalesce(F.try_divide(2 * left, part["weight"] + root), F.lit(0.0)))


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: by weight, and at most ``most`` times its size.

    What a full source leaves is shared among the others by weight. Sources
    fill up in the order of size over weight, so one pass over them, a row
    each, finds the common level.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    order = W.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), "key")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (
        sources.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", F.try_divide(share * F.sum("source_size").over(everything) - full, others))
        .withColumn("target", F.coalesce(F.least("limit", F.max("level").over(everything) * F.col("weight")), F.lit(0.0)))
        .drop("limit", "level")
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    share: float = 1.0,
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How often, and when, the mix takes each document.

    The mix takes ``share`` times all words. Returns, sorted by ``position``:
    ``doc_id``, ``size`` (words; null text: 0), ``source_size``, ``target``
    (words to take from the source), ``taken`` (words taken, repeats counted),
    ``copies`` and ``position`` (the moment of the first copy; null if none).
    The source is gone through in an order given by a hash of the id, again
    from the start where it is repeated, until its target is met; a copy is
    taken if its middle lies before the target. Sources without a schedule
    have target 0. Rows with null or repeated ids count as documents of their own;
    ``row_col``, a number that no two rows share, is returned as ``row`` to tell them apart.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    row = [F.col(row_col).alias("row")] if row_col else []
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), _source_key(F.col(source_col)).alias("key"), size.alias("size"), *row)
    sized = overwrite_table(sized.withColumn("order", F.xxhash64("doc_id", F.lit("mix"))), new_workspace(spark, "mix-sizes"))
    parts = max(1, math.isqrt(sized.count()))  # as many parts of a source as rows in a part
    sized = sized.withColumn("part", F.pmod("order", F.lit(parts)))
    by_part = sized.groupBy("key", "part").agg(F.sum("size").alias("part_size"))
    sources = by_part.groupBy("key").agg(F.sum("part_size").alias("source_size"))
    sources = _targets(sources.join(_areas(schedule), "key", "left").fillna(0.0, ["weight"]), share, most)
    earlier = F.sum("part_size").over(W.partitionBy("key").orderBy("part")) - F.col("part_size")
    by_part = by_part.withColumn("earlier", earlier).drop("part_size").join(sources, "key")
    within = W.partitionBy("key", "part").orderBy("order", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    start = F.col("earlier") + F.col("through") - F.col("size")
    rounds = F.ceil(F.try_divide(F.col("target") - start - F.col("size") / 2, F.col("source_size")))
    planned = (
        sized.withColumn("through", F.sum("size").over(within))
        .join(by_part, ["key", "part"])
        .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(math.ceil(most)), F.coalesce(rounds, F.lit(0)))).cast("int"))
        .withColumn("position", F.when(F.col("copies") > 0, _moment(F.least(F.lit(1.0), start / F.col("target")))))
        .withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: _moment(F.least(F.lit(1.0), (start + k * F.col("source_size")) / F.col("target"))))))
    )
    taken = (F.col("size") * F.col("copies")).alias("taken")
    columns = ["doc_id", "size", "source_size", "target", taken, "copies", "position", "positions", *(["row"] if row_col else [])]
    return planned.select(columns).sort("position", "doc_id")


def mixed_documents(docs: DataFrame, plan: DataFrame, row_col: str, id_col: str = "doc_id") -> DataFrame:
    """The documents as the plan takes them: a row for each copy, in training order.

    The plan must be made with the same ``row_col``, by which each row, whatever
    its id, follows its own line. Columns are those of ``docs``.
    """
    due = plan.where("copies > 0").select(F.col("row").alias("__due"), F.col("positions").alias("__at"))
    named = [F.col(f"`{c}`") for c in docs.columns]
    copies = docs.join(due, F.col(row_col) == F.col("__due")).select(*named, F.explode("__at").alias("__at"))
    return copies.repartitionByRange("__at", id_col).sortWithinPartitions("__at", id_col).drop("__at")
