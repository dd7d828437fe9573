"""Reports over bronze and the warehouse: deduplication, corrections, lateness,
coverage, summaries, quality, approximate statistics and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import MS_PER_HOUR, millis_of_date_text, millis_of_timestamp, utc_date_of_millis
from ..operators.quality import LATE_AFTER_MS, gaps, top_k
from ..operators.series import BUCKET, with_series_buckets
from ..operators.ticks import current_ticks, latest_prices
from ..sources.tables import new_workspace, overwrite_table, read_table
from .averages import CURRENT_TICKS_SQL


def landing_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One current row per tick with its delivery count and first landing; written out."""
    ticks = current_ticks(read_table(spark, data_dir, "bronze_ticks"), delivery_stats=True)
    path = target or f"{new_workspace(spark, 'dedup')}/ticks"
    return overwrite_table(ticks, path)


LANDING_DEDUP_SQL = """
SELECT coin_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date,
       max(price) FILTER (WHERE landed_at = last_landed) AS price,
       count(*) AS deliveries, timezone('UTC', min(landed_at)) AS first_landed_at
FROM (SELECT *, max(landed_at) OVER (PARTITION BY coin_id, ts_ms) AS last_landed FROM bronze_ticks)
GROUP BY coin_id, ts_ms
"""


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose deliveries carry two or more distinct non-null prices.

    Deliveries are clustered once by tick, and each aggregation groups finer
    than that. A price counts once, at its latest landing.
    """
    bronze = read_table(spark, data_dir, "bronze_ticks").repartition("coin_id", "ts_ms")
    by_price = bronze.groupBy("coin_id", "ts_ms", "price").agg(F.max("landed_at").alias("_landed"))
    by_landing = by_price.groupBy("coin_id", "ts_ms", "_landed").agg(
        F.count("price").alias("_n"), F.min("price").alias("_lo"), F.max("price").alias("_hi")
    )
    ticks = by_landing.groupBy("coin_id", "ts_ms").agg(
        F.sum("_n").alias("prices"),
        F.min("_lo").alias("min_price"),
        F.max("_hi").alias("max_price"),
        F.max_by("_hi", "_landed").alias("current_price"),
    )
    return ticks.where(F.col("prices") >= 2)


PRICE_CORRECTIONS_SQL = """
SELECT coin_id, ts_ms, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price,
       max(price) FILTER (WHERE landed_at = last_landed) AS current_price
FROM (SELECT *, max(landed_at) OVER (PARTITION BY coin_id, ts_ms) AS last_landed FROM bronze_ticks)
GROUP BY coin_id, ts_ms HAVING count(DISTINCT price) >= 2
"""


def late_ticks_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, rows landed more than three days after their tick, worst lateness in hours."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    late = millis_of_timestamp(F.col("landed_at")) - F.col("ts_ms")
    return bronze.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late > LATE_AFTER_MS, True)).alias("late_rows"),
        (F.max(late) / F.lit(float(MS_PER_HOUR))).alias("max_lateness_hours"),
    )


LATE_TICKS_BY_RUN_SQL = """
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) // 1000 - ts_ms > 259200000) AS late_rows,
       max(epoch_us(landed_at) // 1000 - ts_ms) / 3600000.0 AS max_lateness_hours
FROM bronze_ticks GROUP BY run_id
"""


def latest_price_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's latest current tick with a non-null price."""
    latest = latest_prices(current_ticks(read_table(spark, data_dir, "bronze_ticks")))
    return latest.select("coin_id", "ts_ms", "price", utc_date_of_millis(F.col("ts_ms")).alias("date"))


LATEST_PRICE_PER_COIN_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT coin_id, max(ts_ms) AS ts_ms, arg_max(price, ts_ms) AS price, CAST(epoch_ms(max(ts_ms)) AS DATE) AS date
FROM current_ticks WHERE price IS NOT NULL GROUP BY coin_id
"""


def daily_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and UTC day: distinct ticks, deliveries and null-price deliveries."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    per_tick = bronze.groupBy("coin_id", "ts_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("price").isNull(), True)).alias("nulls")
    )
    return (
        per_tick.withColumn("date", utc_date_of_millis(F.col("ts_ms")))
        .groupBy("coin_id", "date")
        .agg(F.count(F.lit(1)).alias("ticks"), F.sum("n").alias("deliveries"), F.sum("nulls").alias("null_prices"))
    )


DAILY_TICK_COUNTS_SQL = """
SELECT coin_id, CAST(epoch_ms(ts_ms) AS DATE) AS date, count(DISTINCT ts_ms) AS ticks, count(*) AS deliveries,
       count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM bronze_ticks GROUP BY 1, 2
"""


def coverage_gaps(spark: SparkSession, data_dir: str, min_gap_hours: float = 2.0) -> DataFrame:
    """Periods longer than ``min_gap_hours`` in which a coin has no tick."""
    return gaps(read_table(spark, data_dir, "bronze_ticks"), int(min_gap_hours * MS_PER_HOUR))


COVERAGE_GAPS_SQL = """
SELECT coin_id, prev AS gap_start_ms, ts_ms AS gap_end_ms, (ts_ms - prev) / 3600000.0 AS gap_hours
FROM (SELECT coin_id, ts_ms, lag(ts_ms) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS prev
      FROM (SELECT DISTINCT coin_id, ts_ms FROM bronze_ticks))
WHERE ts_ms - prev > 7200000
"""


def series_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin, the time buckets in which the averaging jobs process it, and the ticks in each.

    A bucket ends with its last tick. Buckets hold many ticks each, so one
    coin's list is short.
    """
    bronze = read_table(spark, data_dir, "bronze_ticks").select("coin_id", "ts_ms")
    ticks = with_series_buckets(bronze, ["coin_id"]).repartition("coin_id", BUCKET).distinct()
    end = F.max("ts_ms") + 1
    buckets = ticks.groupBy("coin_id", F.col(BUCKET).alias("start_ms")).agg(
        end.alias("end_ms"), (end - F.col("start_ms")).alias("width_ms"), F.count(F.lit(1)).alias("rows")
    )
    listed = F.array_sort(F.collect_list(F.struct("start_ms", "end_ms", "width_ms", "rows")))
    return buckets.groupBy("coin_id").agg(
        F.sum("rows").alias("ticks"), listed.alias("buckets"), F.max("rows").alias("max_rows")
    )


def stale_series(spark: SparkSession, data_dir: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Coins whose latest tick lags the newest tick overall by more than ``max_lag_hours``."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    newest = bronze.agg(F.max("ts_ms")).scalar()
    last = bronze.groupBy("coin_id").agg(F.max("ts_ms").alias("last_ts_ms"))
    return last.where(newest - F.col("last_ts_ms") > F.lit(int(max_lag_hours * MS_PER_HOUR))).select(
        "coin_id", "last_ts_ms", ((newest - F.col("last_ts_ms")) / F.lit(float(MS_PER_HOUR))).alias("hours_stale")
    )


STALE_SERIES_SQL = """
SELECT coin_id, max(ts_ms) AS last_ts_ms, ((SELECT max(ts_ms) FROM bronze_ticks) - max(ts_ms)) / 3600000.0 AS hours_stale
FROM bronze_ticks GROUP BY coin_id
HAVING (SELECT max(ts_ms) FROM bronze_ticks) - max(ts_ms) > 86400000
"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series: span, current ticks, null prices, price range and days covered."""
    ticks = current_ticks(read_table(spark, data_dir, "bronze_ticks"))
    per_day = ticks.groupBy("coin_id", "date").agg(
        F.min("ts_ms").alias("first"),
        F.max("ts_ms").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("price").isNull(), True)).alias("nulls"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    return per_day.groupBy("coin_id").agg(
        F.min("first").alias("first_ts_ms"),
        F.max("last").alias("last_ts_ms"),
        F.sum("n").alias("ticks"),
        F.sum("nulls").alias("null_prices"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        F.count(F.lit(1)).alias("days"),
    )


SERIES_SUMMARY_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT coin_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS ticks,
       count(*) FILTER (WHERE price IS NULL) AS null_prices, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT date) AS days
FROM current_ticks GROUP BY coin_id
"""


def tick_quality_report(spark: SparkSession, data_dir: str, flagged_target: str | None = None) -> DataFrame:
    """Per run: rows with null or non-positive prices, wrong stored dates and exact repeats.

    Exact copies are counted first, so all measures come from one pass. Runs
    with any problem are also written to a flagged-runs table.
    """
    bronze = read_table(spark, data_dir, "bronze_ticks")
    copies = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))

    def rows_with(problem: Column) -> Column:
        return F.sum(F.when(problem, F.col("_n")).otherwise(0))

    measured = copies.groupBy("run_id").agg(
        F.sum("_n").alias("rows"),
        rows_with(F.col("price").isNull()).alias("null_price"),
        rows_with(F.col("price") <= 0).alias("bad_price"),
        rows_with(F.col("date") != utc_date_of_millis(F.col("ts_ms"))).alias("date_off"),
        F.sum(F.col("_n") - 1).alias("repeated"),
    )
    root = new_workspace(spark, "quality")
    report = overwrite_table(measured, f"{root}/report")
    flagged = report.where(F.col("null_price") + F.col("bad_price") + F.col("date_off") + F.col("repeated") > 0)
    overwrite_table(flagged, flagged_target or f"{root}/flagged_runs")
    return report


TICK_QUALITY_REPORT_SQL = """
WITH d AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM bronze_ticks) GROUP BY run_id)
SELECT b.run_id, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE price <= 0) AS bad_price,
       count(*) FILTER (WHERE date <> CAST(epoch_ms(ts_ms) AS DATE)) AS date_off,
       count(*) - any_value(d.n) AS repeated
FROM bronze_ticks b JOIN d ON b.run_id = d.run_id GROUP BY b.run_id
"""


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per coin and UTC day: tick count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so no group's prices are gathered in one place.
    """
    ticks = current_ticks(read_table(spark, data_dir, "bronze_ticks")).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        ticks.groupBy("coin_id", "date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("coin_id", "date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_coins_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated number of distinct coins with a row that day."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    return bronze.groupBy(utc_date_of_millis(F.col("ts_ms")).alias("date")).agg(
        F.approx_count_distinct("coin_id", rsd).alias("coins")
    )


def approx_distinct_ticks_per_coin(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per coin: exact row count and estimated number of distinct tick times."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    return bronze.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ts_ms", rsd).alias("ticks")
    )


def top_coins_by_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` coins with the most landed rows, with their share of all rows."""
    bronze = read_table(spark, data_dir, "bronze_ticks")
    total = bronze.agg(F.count(F.lit(1))).scalar()
    counts = bronze.groupBy("coin_id").agg(F.count(F.lit(1)).alias("rows"))
    best = top_k(counts, k, "rows", "coin_id")
    return best.select(
        F.col("rank").cast("int").alias("rank"), "coin_id", "rows", (F.col("rows") / total.cast("double")).alias("share")
    )


TOP_COINS_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, coin_id) AS INTEGER) AS rank, coin_id, rows,
       rows / (SELECT count(*) FROM bronze_ticks)::DOUBLE AS share
FROM (SELECT coin_id, count(*) AS rows FROM bronze_ticks GROUP BY coin_id)
ORDER BY rows DESC, coin_id LIMIT 10
"""


def warehouse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse keys ``(coin_id, stored date)`` held by more than one row."""
    warehouse = read_table(spark, data_dir, "warehouse_ticks").select("coin_id", "ts_ms", "date", "price")
    copies = warehouse.groupBy("coin_id", "ts_ms", "date", "price").agg(F.count(F.lit(1)).alias("_n"))
    per_tick = copies.groupBy("coin_id", "date", "ts_ms").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_tick.groupBy("coin_id", "date")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ticks"),
            (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        )
        .where(F.col("rows") > 1)
    )


WAREHOUSE_DUPLICATES_SQL = """
WITH d AS (SELECT coin_id, date, count(*) AS n FROM (SELECT DISTINCT coin_id, ts_ms, date, price FROM warehouse_ticks) GROUP BY 1, 2)
SELECT w.coin_id, w.date, count(*) AS rows, count(DISTINCT ts_ms) AS distinct_ticks, count(*) - any_value(d.n) AS exact_repeats
FROM warehouse_ticks w JOIN d ON w.coin_id = d.coin_id AND w.date = d.date
GROUP BY w.coin_id, w.date HAVING count(*) > 1
"""


def epoch_millis_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse row's stored date beside the UTC date of its tick time."""
    warehouse = read_table(spark, data_dir, "warehouse_ticks")
    utc = utc_date_of_millis(F.col("ts_ms"))
    return warehouse.select(
        "coin_id",
        "ts_ms",
        F.col("date").alias("stored_date"),
        utc.alias("utc_date"),
        (F.col("date") == utc).alias("date_ok"),
    )


EPOCH_MILLIS_TO_DATE_SQL = """
SELECT coin_id, ts_ms, date AS stored_date, CAST(epoch_ms(ts_ms) AS DATE) AS utc_date,
       date = CAST(epoch_ms(ts_ms) AS DATE) AS date_ok
FROM warehouse_ticks
"""


def time_range_filter(spark: SparkSession, data_dir: str, start: str = "2024-05-01", end: str = "2024-05-08") -> DataFrame:
    """Bronze rows with ``start <= ts_ms < end`` (midnight UTC), all columns, repeats kept.

    The bounds are literals on a stored column, so the filter reaches the
    Parquet scan and skips row groups outside the range.
    """
    lo, hi = millis_of_date_text(start), millis_of_date_text(end)
    bronze = read_table(spark, data_dir, "bronze_ticks")
    return bronze.where((F.col("ts_ms") >= lo) & (F.col("ts_ms") < hi)).select(
        "coin_id", "ts_ms", "date", "price", "run_id", "landed_at"
    )


TIME_RANGE_FILTER_SQL = """
SELECT coin_id, ts_ms, date, price, run_id, timezone('UTC', landed_at) AS landed_at FROM bronze_ticks
WHERE ts_ms >= 1714521600000 AND ts_ms < 1715126400000
"""


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` warehouse rows by coin, tick time, price (nulls first) and date."""
    warehouse = read_table(spark, data_dir, "warehouse_ticks")
    ordered = warehouse.orderBy(
        F.col("coin_id").asc_nulls_first(),
        F.col("ts_ms").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
    )
    return ordered.limit(n).select("coin_id", "ts_ms", "price", "date")


PREVIEW_SQL = """
SELECT coin_id, ts_ms, price, date FROM warehouse_ticks
ORDER BY coin_id NULLS FIRST, ts_ms NULLS FIRST, price NULLS FIRST, date NULLS FIRST LIMIT 20
"""

