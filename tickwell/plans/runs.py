"""Jobs over load-run arguments: dates, bounds, coin lists, requests, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import epoch_seconds_of_date
from ..sources.catalog import catalog_entries, known_ids
from ..sources.payloads import judged
from ..sources.runs import listed_coins, parsed_runs, requests, with_bounds
from ..sources.tables import new_workspace, overwrite_table, read_table

# DuckDB forms of the argument rules, shared by the DuckDB queries below.
_RUN_DATE_SQL = (
    "CASE WHEN regexp_full_match(mydate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_strptime(mydate, '%Y-%m-%d')::DATE END"
)
_LIST_OK_SQL = (
    "regexp_full_match(coin_list, '\\[\\s*(?:(?:''[^'']*''|\"[^\"]*\")(?:\\s*,\\s*(?:''[^'']*''|\"[^\"]*\"))*)?\\s*\\]')"
)


def date_to_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's date argument as midnight UTC in epoch seconds; null when invalid."""
    runs = parsed_runs(read_table(spark, data_dir, "load_runs"))
    return runs.select("run_id", "mydate", epoch_seconds_of_date(F.col("run_date")).alias("epoch_s"))


DATE_TO_EPOCH_SECONDS_SQL = f"""
SELECT run_id, mydate, CAST(epoch({_RUN_DATE_SQL}) AS BIGINT) AS epoch_s FROM load_runs
"""


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid run's three-day lookback range: run date -2 days to +1 day."""
    runs = with_bounds(parsed_runs(read_table(spark, data_dir, "load_runs")).where(F.col("date_ok")))
    return runs.select("run_id", "run_date", "from_date", "to_date", "from_s", "to_s")


LOOKBACK_BOUNDS_SQL = f"""
WITH r AS (SELECT run_id, {_RUN_DATE_SQL} AS run_date FROM load_runs)
SELECT run_id, run_date, run_date - 2 AS from_date, run_date + 1 AS to_date,
       CAST(epoch(run_date - 2) AS BIGINT) AS from_s, CAST(epoch(run_date + 1) AS BIGINT) AS to_s
FROM r WHERE run_date IS NOT NULL
"""


def parse_coin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of each run's coin list; invalid and empty lists give none."""
    return listed_coins(read_table(spark, data_dir, "load_runs"))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-history request of every listed coin of every run with valid arguments."""
    return requests(read_table(spark, data_dir, "load_runs"))


def run_validation(spark: SparkSession, data_dir: str, rejects_target: str | None = None) -> DataFrame:
    """Checks every run's date, coin list and listed ids before anything is fetched.

    Runs whose status is not ``ok`` are also written to a rejected-runs table.
    """
    runs = parsed_runs(read_table(spark, data_dir, "load_runs"))
    known = known_ids(catalog_entries(read_table(spark, data_dir, "catalog_pages"))).withColumnRenamed("id", "coin_id")
    entries = runs.select("run_id", F.explode(F.array_distinct("coins")).alias("coin_id"))
    unknown = entries.join(known, on="coin_id", how="left_anti").groupBy("run_id").agg(F.count(F.lit(1)).alias("unknown"))
    counted = runs.select(
        "run_id",
        "date_ok",
        "list_ok",
        F.coalesce(F.array_size("coins").cast("long"), F.lit(0).cast("long")).alias("entries"),
        F.coalesce(F.array_size(F.array_distinct("coins")).cast("long"), F.lit(0).cast("long")).alias("distinct_entries"),
    )
    status = (
        F.when(~F.col("date_ok"), "bad_date")
        .when(~F.col("list_ok"), "bad_list")
        .when(F.col("entries") == 0, "empty")
        .otherwise("ok")
    )
    report = (
        counted.join(unknown, on="run_id", how="left")
        .withColumn("unknown", F.coalesce(F.col("unknown"), F.lit(0).cast("long")))
        .withColumn("status", status)
        .select("run_id", "date_ok", "list_ok", "entries", "distinct_entries", "unknown", "status")
    )
    path = rejects_target or f"{new_workspace(spark, 'run_rejects')}/rejected_runs"
    overwrite_table(report.where(F.col("status") != "ok"), path)
    return report


def run_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: coins requested, coins and rows landed, and good and rejected payloads."""
    runs = parsed_runs(read_table(spark, data_dir, "load_runs")).select(
        "run_id", F.coalesce(F.array_size(F.array_distinct("coins")).cast("long"), F.lit(0).cast("long")).alias("requested")
    )
    # Two-level counts: per (run, coin) first, so no distinct aggregate has to
    # hold a hot run's rows in one group.
    landed = (
        read_table(spark, data_dir, "bronze_ticks")
        .groupBy("run_id", "coin_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("landed_coins"), F.sum("n").alias("landed_rows"))
    )
    payloads = (
        judged(read_table(spark, data_dir, "price_payloads"))
        .groupBy("run_id", "payload_id")
        .agg(F.max(F.col("reason").isNull().cast("int")).alias("good"))
        .groupBy("run_id")
        .agg(
            F.sum(F.col("good")).alias("good_payloads"),
            F.sum(1 - F.col("good")).alias("rejected_payloads"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        runs.join(landed, on="run_id", how="left")
        .join(payloads, on="run_id", how="left")
        .select(
            "run_id",
            "requested",
            F.coalesce(F.col("landed_coins"), zero).alias("landed_coins"),
            F.coalesce(F.col("landed_rows"), zero).alias("landed_rows"),
            F.coalesce(F.col("good_payloads").cast("long"), zero).alias("good_payloads"),
            F.coalesce(F.col("rejected_payloads").cast("long"), zero).alias("rejected_payloads"),
        )
    )
