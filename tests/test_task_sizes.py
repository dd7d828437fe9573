"""Large tables are dealt out by their rows, and only rows that may be late are shuffled."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tickwell.operators.ticks import current_ticks, current_ticks_by_series
from tickwell.sources import tables


def _largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_get_few_ticks_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 500)
    bronze = spark.range(20_000).select(
        F.concat(F.lit("coin"), (F.col("id") % 200).cast("string")).alias("coin_id"),
        (F.col("id") * 1000).alias("ts_ms"),
        F.lit(1.0).alias("price"),
        F.timestamp_seconds("id").alias("landed_at"),
    )
    for ticks in (current_ticks(bronze), current_ticks_by_series(bronze)):
        assert ticks.count() == 20_000
        assert _largest_task(ticks) <= 2_000


def _landed(spark):
    return spark.range(20_000).select(
        F.concat(F.lit("coin"), (F.col("id") % 200).cast("string")).alias("coin_id"),
        (F.col("id") * 1000).alias("ts_ms"),
        F.lit(None).cast("date").alias("date"),
        F.lit(1.0).alias("price"),
        (F.col("id") % 5).alias("run_id"),
        F.timestamp_seconds("id").alias("landed_at"),
    )
