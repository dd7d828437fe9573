"""Keeping silver current after each landed batch or backfill without recomputing all of bronze.

The stored silver table is a :class:`VersionedTable`, partitioned by UTC date.
Beside the published columns it keeps ``_landed_at``, the latest landing time
among the tick's deliveries. The current price of a tick is the largest price
among its latest deliveries, i.e. the maximum of ``(landed_at, price)`` over
them, so a new batch merges with the stored tick by taking the larger pair.

A refresh averages only ticks that can differ: those that changed and the 20
after each. It puts them into the stored table as a new version, in which only
their days are written again. A refresh that fails leaves the version before in
place and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import millis_of_date_text, utc_date_of_millis
from ..operators.averages import LONG_PRECEDING, with_moving_averages
from ..operators.ticks import current_ticks_by_series
from ..sources.tables import new_workspace, overwrite_table, read_table, stored_once
from ..sources.versions import VersionedTable, differing
from .averages import SILVER_COLUMNS, SILVER_SQL
from .loads import GOOD_PAIRS_SQL, TICK_SCHEMA, new_bronze_rows

STORED_SCHEMA = T.StructType(
    [
        *TICK_SCHEMA.fields,
        T.StructField("moving_avg_5", T.DoubleType()),
        T.StructField("moving_avg_20", T.DoubleType()),
        T.StructField("_landed_at", T.TimestampType()),
    ]
)
TICK = ["coin_id", "ts_ms"]
STORED_TICK = ["coin_id", "ts_ms", "date", "price", "_landed_at"]


def current_with_landing(deliveries: DataFrame) -> DataFrame:
    """Current ticks keeping the winning landing time: ``coin_id, ts_ms, date, price, _landed_at``.

    The batch is small, so one aggregation keyed by tick is enough.
    """
    per_landing = deliveries.groupBy("coin_id", "ts_ms", "landed_at").agg(F.max("price").alias("_p"))
    return per_landing.groupBy("coin_id", "ts_ms").agg(
        F.max_by("_p", "landed_at").alias("price"), F.max("landed_at").alias("_landed_at")
    ).withColumn("date", utc_date_of_millis(F.col("ts_ms")))


def stored_silver(spark: SparkSession, root: str) -> VersionedTable:
    """The silver table kept under ``root``."""
    return VersionedTable(spark, f"{root}/silver", STORED_SCHEMA)


def built_silver(spark: SparkSession, root: str, bronze: DataFrame) -> VersionedTable:
    """The silver table kept under ``root``, computed from all of ``bronze`` if there is none yet."""
    silver = stored_silver(spark, root)
    if not silver.newest():
        silver.publish(with_moving_averages(current_ticks_by_series(bronze, keep_landing=True)))
    return silver


def _around(silver: VersionedTable, spans: DataFrame, after: bool) -> DataFrame:
    """Stored ticks of each coin of ``spans`` from ``_from`` until before ``_to``, with the 20 before it.

    With ``after``, also the 20 from ``_to`` on. The days that hold them are
    found by counting the coin's stored ticks per day, which reads two columns.
    """
    per_day = silver.read().groupBy("coin_id", "date").agg(F.count(F.lit(1)).alias("_n")).join(spans, on="coin_id")
    first, last = (utc_date_of_millis(F.col(c)) for c in ("_from", "_to"))
    backward = Window.partitionBy("coin_id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    forward = Window.partitionBy("coin_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    near = {
        "_older": F.coalesce(F.sum(F.when(F.col("date") < first, F.col("_n"))).over(backward), F.lit(0)),
        "_newer": F.coalesce(F.sum(F.when(F.col("date") > last, F.col("_n"))).over(forward), F.lit(0)),
    }
    enough = ((F.col("date") >= first) | (F.col("_older") < LONG_PRECEDING)) & ((F.col("date") <= last) | (F.col("_newer") < LONG_PRECEDING if after else F.lit(False)))
    needed = stored_once(per_day.withColumns(near).where(enough).select("coin_id", "date", "_from", "_to"), "silver_days")
    days = [row["date"] for row in needed.select("date").distinct().collect()]
    return silver.read(days=days).select(*STORED_TICK).join(needed, on=["coin_id", "date"])


def refresh_silver(silver: VersionedTable, batch: DataFrame) -> int:
    """Applies one landed batch (bronze-shaped rows) to the stored silver table; returns its version.

    A batch that changes nothing, such as one applied before, makes no version.
    """
    ticks = stored_once(current_with_landing(batch), "batch_ticks")
    # Everything of a coin from its earliest tick in the batch on may have to be averaged again.
    spans = ticks.groupBy("coin_id").agg(F.min("ts_ms").alias("_from"), F.lit(253402300799999).alias("_to"))
    pair = F.struct(F.col("_landed_at").alias("l"), F.col("price").alias("p"))
    merged = (
        _around(silver, spans, after=False)
        .select(*STORED_TICK, F.lit(True).alias("_known"))
        .unionByName(ticks.select(*STORED_TICK, F.lit(False).alias("_known")))
        .groupBy("coin_id", "ts_ms", "date")
        .agg(F.max(pair).alias("_b"), (~F.max(F.when(F.col("_known"), pair)).eqNullSafe(F.max(pair))).alias("_changed"))
        .select("coin_id", "ts_ms", "date", F.col("_b.p").alias("price"), F.col("_b.l").alias("_landed_at"), "_changed")
    )
    reached = lambda w: F.max("_changed").over(w.rowsBetween(-LONG_PRECEDING, Window.currentRow))
    stale = with_moving_averages(stored_once(merged, "merged_ticks"), more={"_stale": reached}).where("_stale")
    return silver.put(stored_once(stale.select(*STORED_SCHEMA.names), "stale_rows"), TICK)


def refresh_window(silver: VersionedTable, bronze: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Recomputes the stored rows that ticks in ``[from_ms, to_ms)`` can have changed, and puts them in.

    These are, of every coin with a tick in the range, the ticks there and the
    20 after it. Prices in the range come from ``bronze``, those around it from
    the stored table, so only the range is read from ``bronze``.
    """
    inside = lambda column: (F.col(column) >= from_ms) & (F.col(column) < to_ms)
    ticks = stored_once(current_with_landing(bronze.where(inside("ts_ms"))), "window_ticks")
    spans = ticks.select("coin_id").distinct().withColumns({"_from": F.lit(from_ms), "_to": F.lit(to_ms)})
    around = _around(silver, spans, after=True).where(~inside("ts_ms")).select(*STORED_TICK)
    averaged = with_moving_averages(stored_once(ticks.select(*STORED_TICK).unionByName(around), "window_and_context"))
    later = F.row_number().over(Window.partitionBy("coin_id").orderBy("ts_ms"))
    following = averaged.where(F.col("ts_ms") >= to_ms).withColumn("_k", later).where(F.col("_k") <= LONG_PRECEDING)
    rows = averaged.where(inside("ts_ms")).select(*STORED_SCHEMA.names).unionByName(following.select(*STORED_SCHEMA.names))
    rows = stored_once(rows, "window_rows")
    silver.put(rows, TICK)
    return rows


def _landed_batch(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The stored responses' ticks, landed at their fetch time and written beside bronze."""
    return overwrite_table(new_bronze_rows(read_table(spark, data_dir, "price_payloads")), f"{root}/bronze_appended")


def silver_incremental_refresh(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Lands the stored responses' ticks and brings silver up to date with them.

    Silver is built from bronze only where ``workspace`` holds none yet. The new
    batch is every pair of every good response, landed at its fetch time.
    """
    root = workspace or new_workspace(spark, "silver_incremental")
    silver = built_silver(spark, root, read_table(spark, data_dir, "bronze_ticks"))
    refresh_silver(silver, _landed_batch(spark, data_dir, root))
    return silver.read().select(*SILVER_COLUMNS)


SILVER_INCREMENTAL_REFRESH_SQL = f"""
WITH {GOOD_PAIRS_SQL},
bronze AS (SELECT coin_id, ts_ms, price, landed_at FROM bronze_ticks
           UNION ALL SELECT coin_id, ts_ms, price, fetched_at FROM good_pairs),
cur AS (
    SELECT coin_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date,
           max(price) FILTER (WHERE landed_at = last_landed) AS price
    FROM (SELECT *, max(landed_at) OVER (PARTITION BY coin_id, ts_ms) AS last_landed FROM bronze)
    GROUP BY coin_id, ts_ms
)
SELECT coin_id, ts_ms, date, price,
       avg(price) OVER (PARTITION BY coin_id ORDER BY ts_ms ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg_5,
       avg(price) OVER (PARTITION BY coin_id ORDER BY ts_ms ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS moving_avg_20
FROM cur
"""


def silver_refresh_window(
    spark: SparkSession, data_dir: str, start: str = "2024-06-03", end: str = "2024-06-17", workspace: str | None = None
) -> DataFrame:
    """After a backfill of ``[start, end)``, recomputes the silver rows that it can have changed, and returns them.

    They are put into the silver table of ``workspace``, which is built from
    bronze only where there is none yet.
    """
    bronze = read_table(spark, data_dir, "bronze_ticks")
    silver = built_silver(spark, workspace or new_workspace(spark, "silver_window"), bronze)
    return refresh_window(silver, bronze, millis_of_date_text(start), millis_of_date_text(end)).select(*SILVER_COLUMNS)


SILVER_REFRESH_WINDOW_SQL = f"""
WITH silver AS ({SILVER_SQL}),
later AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ts_ms) AS k FROM silver WHERE ts_ms >= 1718582400000)
SELECT * FROM silver WHERE ts_ms >= 1717372800000 AND ts_ms < 1718582400000
UNION ALL
SELECT * EXCLUDE (k) FROM later
WHERE k <= 20 AND coin_id IN (SELECT coin_id FROM silver WHERE ts_ms >= 1717372800000 AND ts_ms < 1718582400000)
"""


def changes_between(silver: VersionedTable, old: int, new: int) -> DataFrame:
    """Rows that a version added to an earlier one or changed in it, with old and new values.

    Only days written between the two versions are read.
    """
    days, values = silver.changed_days(old, new), ["price", "moving_avg_5", "moving_avg_20"]
    named = lambda version, prefix: silver.read(version, days).select(*TICK, *[F.col(v).alias(f"{prefix}_{v}") for v in values])
    both = named(new, "new").join(named(old, "old").withColumn("_known", F.lit(True)), on=TICK, how="left")
    changed = differing("old_price", "new_price") | differing("old_moving_avg_5", "new_moving_avg_5") | differing("old_moving_avg_20", "new_moving_avg_20")
    change = F.when(F.col("_known").isNull(), "added").when(changed, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*TICK, "change", *[f"{p}_{v}" for v in values for p in ("old", "new")])


def silver_publish_changes(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Publishes silver with the stored responses' ticks as a new version and reports every row it adds or changes.

    Readers keep the version before until the new one is complete. Publishing
    the same batch again reports nothing.
    """
    root = workspace or new_workspace(spark, "silver_publish")
    silver = built_silver(spark, root, read_table(spark, data_dir, "bronze_ticks"))
    old = silver.newest()
    new = refresh_silver(silver, _landed_batch(spark, data_dir, root))
    return overwrite_table(changes_between(silver, old, new), f"{root}/changes/{old}-{new}")


_DIFFERS_SQL = " OR ".join(
    f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c}))"
    for c in ("price", "moving_avg_5", "moving_avg_20")
)

SILVER_PUBLISH_CHANGES_SQL = f"""
WITH o AS ({SILVER_SQL}), n AS ({SILVER_INCREMENTAL_REFRESH_SQL})
SELECT n.coin_id, n.ts_ms, CASE WHEN o.coin_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.price AS old_price, n.price AS new_price, o.moving_avg_5 AS old_moving_avg_5, n.moving_avg_5 AS new_moving_avg_5,
       o.moving_avg_20 AS old_moving_avg_20, n.moving_avg_20 AS new_moving_avg_20
FROM n LEFT JOIN o ON o.coin_id = n.coin_id AND o.ts_ms = n.ts_ms
WHERE o.coin_id IS NULL OR {_DIFFERS_SQL}
"""
