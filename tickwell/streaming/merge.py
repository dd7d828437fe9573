"""Streaming insert-only merges: landed rows into the warehouse, run by run.

The stream lands its micro-batches, which follow files; the merge then takes
every row landed since the last one and merges it run by run, in the order in
which the runs began to land (ties: smaller run id). A run inserts all its rows,
repeats included, whose key neither the warehouse nor another run holds. So it
makes no difference over how many files or batches a run is spread.

Each merge writes its own folder and records how far it came only afterwards: a
restart repeats an unfinished merge in the same folder and none that finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import first_delivery_wins
from ..sources.tables import clustered, overwrite_table
from .sinks import read_batches, write_batch

INSERTED_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)
LANDED_SCHEMA = T.StructType([*INSERTED_SCHEMA.fields, T.StructField("landed_at", T.TimestampType())])
RUN_STARTS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("_run_start", T.TimestampType())])
MERGED_SCHEMA = T.StructType([T.StructField("through", T.LongType())])


def landing_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function landing rows under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*LANDED_SCHEMA.fieldNames()), f"{root}/landed", batch_id)

    return write


def merge_landed(spark: SparkSession, warehouse: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Merges what landed under ``root`` since the last merge into ``warehouse`` plus ``root``'s inserted rows."""
    keys = list(keys)
    merged = read_batches(spark, f"{root}/merged", MERGED_SCHEMA)
    last, through = merged.agg(F.max("batch_id"), F.max("through")).first()
    number = 0 if last is None else last + 1
    rows = read_batches(spark, f"{root}/landed", LANDED_SCHEMA)
    rows = rows.where(F.col("batch_id") > F.lit(-1 if through is None else through))
    # An equal key implies that the target row lies within the range of the
    # landed keys' time column, so the target is read for that range only.
    column = "ts_ms" if "ts_ms" in keys else "date"
    newest, lo, hi, count = rows.agg(F.max("batch_id"), F.min(column), F.max(column), F.count(F.lit(1))).first()
    if newest is None:
        return
    in_range = F.col(column).between(F.lit(lo), F.lit(hi))

    # One row per run: when it began to land, in this merge or an earlier one.
    begun = read_batches(spark, f"{root}/run_starts", RUN_STARTS_SCHEMA, before=number).drop("batch_id")
    starts = rows.groupBy("run_id").agg(F.min("landed_at").alias("_run_start"))
    starts = starts.unionByName(begun).groupBy("run_id").agg(F.min("_run_start").alias("_run_start"))
    starts = overwrite_table(starts, f"{root}/run_starts/batch_id={number}")

    free = rows
    if number:  # before the first merge, no run holds a key
        earlier = read_batches(spark, f"{root}/inserted", INSERTED_SCHEMA, before=number).where(in_range)
        holders = earlier.select(*keys, F.col("run_id").alias("_holder")).distinct()
        held_by_another = [rows[key] == holders[key] for key in keys] + [rows["run_id"] != holders["_holder"]]
        free = clustered(rows, count, *keys).join(holders, held_by_another, "left_anti")
    inserted = first_delivery_wins(free.join(starts, on="run_id"), warehouse.where(in_range), keys, ["_run_start", "run_id"], count)
    write_batch(inserted.select(*INSERTED_SCHEMA.fieldNames()), f"{root}/inserted", number)
    write_batch(spark.createDataFrame([(newest,)], MERGED_SCHEMA), f"{root}/merged", number)
