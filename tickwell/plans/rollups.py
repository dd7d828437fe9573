"""Figures rolled up from stored daily summaries, and upkeep of stored tables.

Summaries merge: counts and sums add up, and medians come from quantile
sketches. A new batch computes only the coin-days it touches again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_date_of_millis
from ..operators.ticks import current_ticks
from ..sources.tables import new_workspace, overwrite_table, read_table, stored_once
from ..sources.versions import AppendedTable, VersionedTable
from .incremental import SILVER_INCREMENTAL_REFRESH_SQL
from .loads import BRONZE_SCHEMA, new_bronze_rows

#: Size of a quantile sketch; its ranks are off by less than half a percent, the report allows two.
SKETCH_SIZE = 800

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("coin_id", T.StringType()), T.StructField("date", T.DateType()), T.StructField("ticks", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("total", "open", "high", "low", "close")]
    + [T.StructField("sketch", T.BinaryType())]
)


def daily_summaries(deliveries: DataFrame) -> DataFrame:
    """One row per coin and UTC day of bronze-shaped rows, with 0 ``ticks`` where no tick has a price."""
    price, priced_at = F.col("price"), F.when(F.col("price").isNotNull(), F.col("ts_ms"))
    return current_ticks(deliveries).groupBy("coin_id", "date").agg(
        F.count(price).alias("ticks"),
        F.sum(price).alias("total"),
        F.min_by(price, priced_at).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, priced_at).alias("close"),
        F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch"),
    )


def update_summaries(summaries: VersionedTable, bronze: DataFrame, batch: DataFrame) -> int:
    """Computes the coin-days that ``batch`` touches again, from ``bronze`` and the batch, and puts them in.

    Only the batch's range of times is read from ``bronze``.
    """
    touched = stored_once(batch.groupBy("coin_id", utc_date_of_millis(F.col("ts_ms")).alias("_day")).agg(F.min("ts_ms").alias("_ts")), "touched_days")
    first, last = touched.agg(F.min("_ts"), F.max("_ts")).first()
    if first is None:
        return summaries.newest()
    day_ms = 86_400_000
    near = bronze.where((F.col("ts_ms") >= first // day_ms * day_ms) & (F.col("ts_ms") < (last // day_ms + 1) * day_ms))
    deliveries = near.select(*batch.columns).unionByName(batch).withColumn("_day", utc_date_of_millis(F.col("ts_ms")))
    again = daily_summaries(deliveries.join(touched.select("coin_id", "_day"), on=["coin_id", "_day"], how="left_semi"))
    return summaries.put(stored_once(again.select(*SUMMARY_SCHEMA.names), "summaries_again"), ["coin_id", "date"])


def monthly_figures(summaries: DataFrame) -> DataFrame:
    """Rolls daily summaries up to coins and calendar months."""
    days = summaries.where(F.col("ticks") > 0).withColumn("month", F.trunc("date", "month"))
    merged = days.groupBy("coin_id", "month").agg(
        F.sum("ticks").alias("ticks"),
        F.count(F.lit(1)).alias("days"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        (F.sum("total") / F.sum("ticks")).alias("mean_price"),
        F.kll_merge_agg_double("sketch").alias("_sketch"),
    )
    return merged.withColumn("median_price", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))).drop("_sketch")


def monthly_price_report(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Monthly price figures of every coin, after the stored responses' ticks have landed.

    The daily summaries are built from bronze only where ``workspace`` holds
    none yet; the new batch updates the days it touches.
    """
    root, bronze = workspace or new_workspace(spark, "monthly_report"), read_table(spark, data_dir, "bronze_ticks")
    summaries = VersionedTable(spark, f"{root}/daily_summaries", SUMMARY_SCHEMA)
    if not summaries.newest():
        summaries.publish(daily_summaries(bronze))
    batch = overwrite_table(new_bronze_rows(read_table(spark, data_dir, "price_payloads")), f"{root}/bronze_appended")
    update_summaries(summaries, bronze, batch)
    return monthly_figures(summaries.read())


# All columns but the median, which is approximate.
MONTHLY_PRICE_REPORT_SQL = f"""
SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS ticks, count(DISTINCT date) AS days,
       arg_min(price, ts_ms) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts_ms) AS close, avg(price) AS mean_price
FROM ({SILVER_INCREMENTAL_REFRESH_SQL}) WHERE price IS NOT NULL GROUP BY ALL
"""


def bronze_compaction(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Stores bronze as the loads leave it, each run's rows in files of their own, and rewrites it into few files.

    No row changes. Readers see the small files or the large ones, never both,
    so the job can stop at any step and be repeated.
    """
    table = AppendedTable(spark, f"{workspace or new_workspace(spark, 'bronze_compaction')}/bronze", BRONZE_SCHEMA)
    if not table.newest():
        table.append(read_table(spark, data_dir, "bronze_ticks"), by="run_id")
    table.compact()
    return table.read()


BRONZE_COMPACTION_SQL = "SELECT coin_id, ts_ms, date, price, run_id, landed_at FROM bronze_ticks"
