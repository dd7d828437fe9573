"""Jobs that build, plan and repair stored price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import epoch_seconds_of_date, millis_of_date_text, utc_date_of_millis
from ..functions.payloads import explode_pairs, has_short_pair, series_pairs
from ..operators.averages import SHORT_PRECEDING, with_moving_averages
from ..operators.ticks import current_ticks
from ..sources.catalog import coins_named, latest_snapshot
from ..sources.payloads import judged, latest_response_wins, pairs, rejects_of
from ..sources.tables import (
    new_workspace,
    overwrite_table,
    read_catalog_table,
    read_format,
    read_table,
    save_as_table,
)
from .averages import CURRENT_TICKS_SQL
from .catalog import COIN_ID_LOOKUP_SQL
from .loads import GOOD_PAIRS_SQL


def coin_history_by_name(
    spark: SparkSession,
    data_dir: str,
    name: str = "Aurelion",
    start: str = "2024-06-01",
    end: str = "2024-10-01",
    table: str = "coin_history",
    fmt: str = "parquet",
) -> DataFrame:
    """A coin's averaged history from its display name, by way of a named table.

    The history of every coin of that name is saved as ``table`` in format
    ``fmt``, replacing what the table held, and averaged as SQL readers see it.
    Readers of the format must find the same number of rows.
    """
    lo, hi = millis_of_date_text(start), millis_of_date_text(end)
    ids = coins_named(latest_snapshot(read_table(spark, data_dir, "catalog_pages")), name)
    payloads = read_table(spark, data_dir, "price_payloads").join(ids.withColumnRenamed("id", "coin_id"), "coin_id", "left_semi")
    rows = pairs(payloads, keep=["coin_id", "payload_id", "fetched_at"])
    rows = rows.where((F.col("ts_ms") >= lo) & (F.col("ts_ms") < hi))
    history = latest_response_wins(rows, ["coin_id", "ts_ms"]).withColumnRenamed("coin_id", "id")
    path = new_workspace(spark, "named_history")
    save_as_table(history, table, fmt=fmt, path=path)
    saved = read_catalog_table(spark, table)
    if saved.count() != read_format(spark, fmt, path=path).count():
        raise RuntimeError(f"table {table} and its files at {path} differ")
    averaged = with_moving_averages(saved, {"moving_avg": SHORT_PRECEDING}, keys=["id"])
    date = utc_date_of_millis(F.col("ts_ms")).alias("date")
    return averaged.select("id", F.lit(name).alias("name"), "ts_ms", date, "price", "moving_avg")


COIN_HISTORY_BY_NAME_SQL = f"""
WITH {GOOD_PAIRS_SQL},
history AS (
    SELECT coin_id AS id, ts_ms, arg_max_null(price, (fetched_at, payload_id, pos)) AS price FROM good_pairs
    WHERE coin_id IN ({COIN_ID_LOOKUP_SQL}) AND ts_ms >= 1717200000000 AND ts_ms < 1727740800000
    GROUP BY coin_id, ts_ms)
SELECT id, 'Aurelion' AS name, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date, price,
       avg(price) OVER (PARTITION BY id ORDER BY ts_ms ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg
FROM history
"""


def daily_market_history(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Open, high, low, close, market cap and volume of every coin and day, from the stored responses.

    A day needs a price. Responses that cannot be loaded are set aside; a good
    one whose market caps or volumes are missing or misshapen still gives its
    prices.
    """
    root = workspace or new_workspace(spark, "market_history")
    read = judged(read_table(spark, data_dir, "price_payloads"))
    for member in ("market_caps", "total_volumes"):
        read = read.withColumn(member, F.when(F.col("reason").isNull(), series_pairs(F.col("body"), member)))
    parsed = overwrite_table(read.drop("body"), f"{root}/parsed_payloads")
    overwrite_table(rejects_of(parsed), f"{root}/payload_rejects")

    good = parsed.where(F.col("reason").isNull())
    series = F.explode(F.create_map(*[c for m in ("market_caps", "total_volumes") for c in (F.lit(m), F.col(m))], F.lit("prices"), F.col("_pairs")))
    listed = good.select("coin_id", "payload_id", "fetched_at", series.alias("series", "_pairs"))
    rows = explode_pairs(listed.where(~has_short_pair(F.col("_pairs"))), ["coin_id", "series", "payload_id", "fetched_at"])
    values = latest_response_wins(rows, ["coin_id", "series", "ts_ms"]).where(F.col("price").isNotNull())

    def at(series: str):
        return F.when(F.col("series") == series, F.col("ts_ms"))

    price = F.when(F.col("series") == "prices", F.col("price"))
    days = values.groupBy("coin_id", utc_date_of_millis(F.col("ts_ms")).alias("date")).agg(
        F.count(price).alias("ticks"),
        F.min_by("price", at("prices")).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by("price", at("prices")).alias("close"),
        F.max_by("price", at("market_caps")).alias("market_cap"),
        F.max_by("price", at("total_volumes")).alias("volume"),
    )
    return overwrite_table(days.where(F.col("ticks") > 0), f"{root}/days")


_MARKET_SERIES_SQL = " UNION ALL ".join(
    f"""SELECT coin_id, fetched_at, payload_id, '{member}' AS series,
        TRY_CAST(json_extract(body, '$.{member}') AS DOUBLE[][]) AS pairs FROM good"""
    for member in ("prices", "market_caps", "total_volumes")
)

DAILY_MARKET_HISTORY_SQL = f"""
WITH {GOOD_PAIRS_SQL},
good AS (SELECT * FROM price_payloads WHERE payload_id IN (SELECT payload_id FROM good_pairs)),
listed AS ({_MARKET_SERIES_SQL}),
points AS (
    SELECT *, unnest(pairs) AS p, generate_subscripts(pairs, 1) AS pos FROM listed
    WHERE len(list_filter(pairs, lambda x: x IS NULL OR len(x) < 2)) = 0),
latest AS (
    SELECT coin_id, series, CAST(p[1] AS BIGINT) AS ts_ms, arg_max_null(p[2], (fetched_at, payload_id, pos)) AS v
    FROM points GROUP BY 1, 2, 3)
SELECT coin_id, CAST(epoch_ms(ts_ms) AS DATE) AS date, count(v) FILTER (series = 'prices') AS ticks,
       arg_min(v, ts_ms) FILTER (series = 'prices') AS open, max(v) FILTER (series = 'prices') AS high,
       min(v) FILTER (series = 'prices') AS low, arg_max(v, ts_ms) FILTER (series = 'prices') AS close,
       arg_max(v, ts_ms) FILTER (series = 'market_caps') AS market_cap,
       arg_max(v, ts_ms) FILTER (series = 'total_volumes') AS volume
FROM latest GROUP BY 1, 2 HAVING count(v) FILTER (series = 'prices') > 0
"""


def history_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that fill every day missing between a coin's first stored day and the latest of any coin.

    Only coins that the latest catalog lists are planned, since the others
    cannot be requested. One row per unbroken stretch of missing days.
    """
    day = utc_date_of_millis(F.col("ts_ms")).alias("date")
    tables = [read_table(spark, data_dir, name).select("coin_id", day) for name in ("warehouse_ticks", "bronze_ticks")]
    stored = tables[0].unionByName(tables[1]).distinct()
    listed = latest_snapshot(read_table(spark, data_dir, "catalog_pages")).select(F.col("id").alias("coin_id"))
    after_last = F.date_add(stored.agg(F.max("date")).scalar(), 1)
    # At most one row per coin and calendar day, whatever the tick rate.
    following = F.lead("date").over(Window.partitionBy("coin_id").orderBy("date"))
    stretches = stored.join(listed, "coin_id", "left_semi").select(
        "coin_id", F.date_add("date", 1).alias("from_date"), following.alias("_next")
    )
    stretches = stretches.withColumn("to_date", F.coalesce("_next", after_last)).where("from_date < to_date")
    return stretches.select(
        "coin_id",
        "from_date",
        "to_date",
        F.datediff("to_date", "from_date").cast("long").alias("days"),
        epoch_seconds_of_date(F.col("from_date")).alias("from_s"),
        epoch_seconds_of_date(F.col("to_date")).alias("to_s"),
    )


HISTORY_BACKFILL_PLAN_SQL = f"""
WITH stored AS (
    SELECT coin_id, CAST(epoch_ms(ts_ms) AS DATE) AS date FROM warehouse_ticks
    UNION SELECT coin_id, CAST(epoch_ms(ts_ms) AS DATE) FROM bronze_ticks),
wanted AS (
    SELECT coin_id, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM stored), INTERVAL 1 DAY)) AS DATE) AS date
    FROM stored WHERE coin_id IN ({COIN_ID_LOOKUP_SQL.replace("AND name = 'Aurelion'", "")}) GROUP BY coin_id),
missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY coin_id ORDER BY date) AS INTEGER) AS stretch
    FROM (SELECT * FROM wanted EXCEPT SELECT * FROM stored))
SELECT coin_id, min(date) AS from_date, max(date) + 1 AS to_date, count(*) AS days,
       CAST(epoch(min(date)) AS BIGINT) AS from_s, CAST(epoch(max(date) + 1) AS BIGINT) AS to_s
FROM missing GROUP BY coin_id, stretch
"""


def warehouse_rebuild(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The warehouse with lost ticks added, corrected prices applied, dates mended and repeats removed.

    Bronze decides a tick's price where it has one. The rebuilt table is written
    to a folder of its own, so the old one stays usable if the job fails.
    """
    bronze = current_ticks(read_table(spark, data_dir, "bronze_ticks"))
    fresh = bronze.select("coin_id", "ts_ms", F.col("price").alias("_fresh"))
    stored = read_table(spark, data_dir, "warehouse_ticks").select("coin_id", "ts_ms", F.col("price").alias("_stored"))
    ticks = (
        fresh.unionByName(stored, allowMissingColumns=True)
        .groupBy("coin_id", "ts_ms")
        .agg(F.coalesce(F.max("_fresh"), F.max("_stored")).alias("price"))
    )
    rebuilt = ticks.select("coin_id", "ts_ms", utc_date_of_millis(F.col("ts_ms")).alias("date"), "price")
    return overwrite_table(rebuilt, target or f"{new_workspace(spark, 'rebuild')}/warehouse")


WAREHOUSE_REBUILD_SQL = f"""
WITH {CURRENT_TICKS_SQL},
stored AS (SELECT coin_id, ts_ms, max(price) AS price FROM warehouse_ticks GROUP BY coin_id, ts_ms)
SELECT coin_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date, coalesce(c.price, s.price) AS price
FROM current_ticks c FULL JOIN stored s USING (coin_id, ts_ms)
"""
