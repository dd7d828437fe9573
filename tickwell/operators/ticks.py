"""Reducing landed deliveries to ticks, daily closes and latest prices.

Bronze holds every delivery: most ticks arrive several times from
overlapping runs, some deliveries repeat exactly and a few revise the price.
The *current* tick of a ``(coin_id, ts_ms)`` takes its price from the
deliveries with the latest ``landed_at``: the largest non-null price among
them, or null when all are null.

The reduction clusters the deliveries once by ``(coin_id, series bucket)``
(see :mod:`.series`), so the per-series windows that follow reuse that
clustering without another shuffle, and a hot coin is spread over many
buckets. Both aggregation steps keep fixed-width buffers, so Spark runs them
as hash aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date_of_millis
from ..sources.tables import clustered
from .series import BUCKET, with_series_buckets


def current_ticks(
    bronze: DataFrame,
    landed_col: str = "landed_at",
    delivery_stats: bool = False,
) -> DataFrame:
    """One row per ``(coin_id, ts_ms)``: ``coin_id, ts_ms, date, price``.

    ``date`` is the UTC date of ``ts_ms`` (a stored date is ignored). With
    ``delivery_stats``, adds ``deliveries`` (rows, repeats counted) and
    ``first_landed_at``. Deliveries are clustered by ``(coin_id, ts_ms)``.
    """
    return _reduce(clustered(bronze, bronze.count(), "coin_id", "ts_ms"), landed_col, delivery_stats)


def current_ticks_by_series(
    bronze: DataFrame, landed_col: str = "landed_at", target_rows: int | None = None, keep_landing: bool = False
) -> DataFrame:
    """Current ticks with their series bucket, clustered by ``(coin_id, bucket)``.

    With ``keep_landing``, adds ``_landed_at``, the
    latest landing time among the tick's deliveries.
    """
    bucketed = with_series_buckets(bronze, ["coin_id"], "ts_ms", target_rows)
    return _reduce(clustered(bucketed, bronze.count(), "coin_id", BUCKET), landed_col, False, keep_landing)


def _reduce(deliveries: DataFrame, landed_col: str, delivery_stats: bool, keep_landing: bool = False) -> DataFrame:
    keep_bucket = BUCKET in deliveries.columns
    tick_key = ["coin_id", BUCKET, "ts_ms"] if keep_bucket else ["coin_id", "ts_ms"]
    # Both steps group by keys that contain the clustering keys, so neither
    # needs another exchange.
    per_landing = deliveries.groupBy(*tick_key, landed_col).agg(
        F.max("price").alias("_p"), F.count(F.lit(1)).alias("_n")
    )
    aggs = [F.max_by("_p", landed_col).alias("price")]
    if delivery_stats:
        aggs += [F.sum("_n").alias("deliveries"), F.min(landed_col).alias("first_landed_at")]
    if keep_landing:
        aggs.append(F.max(landed_col).alias("_landed_at"))
    ticks = per_landing.groupBy(*tick_key).agg(*aggs)
    ticks = ticks.withColumn("date", utc_date_of_millis(F.col("ts_ms")))
    cols = ["coin_id", "ts_ms", "date", "price"]
    if delivery_stats:
        cols += ["deliveries", "first_landed_at"]
    if keep_landing:
        cols.append("_landed_at")
    if keep_bucket:
        cols.append(BUCKET)
    return ticks.select(*cols)


def daily_closes(
    ticks: DataFrame,
    date_col: str | None = None,
    ts_col: str = "ts_ms",
    keys: tuple[str, ...] = ("coin_id",),
    unique_ticks: bool = False,
) -> DataFrame:
    """Per coin and UTC day: ``date``, and ``ts_ms`` and ``price`` of the close.

    The close is the row with the largest ``ts_ms`` among rows with a non-null
    price; ties on ``ts_ms`` take the largest price. Days without a non-null
    price have no close. ``date_col`` names a precomputed UTC date column;
    otherwise it is derived from ``ts_ms``. With ``unique_ticks`` (one row
    per key and tick, as current ticks are) the per-tick step is skipped.
    """
    day = F.col(date_col) if date_col else utc_date_of_millis(F.col(ts_col))
    priced = ticks.where(F.col("price").isNotNull()).withColumn("date", day)
    # Largest price per (key, day, tick) first, so the close needs only max_by.
    per_tick = priced if unique_ticks else priced.groupBy(*keys, "date", ts_col).agg(F.max("price").alias("price"))
    return per_tick.groupBy(*keys, "date").agg(
        F.max(ts_col).alias("ts_ms"), F.max_by("price", ts_col).alias("price")
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Per coin: ``ts_ms`` and ``price`` of its latest tick with a non-null price.

    ``ticks`` must be unique per ``(coin_id, ts_ms)``.
    """
    return (
        ticks.where(F.col("price").isNotNull())
        .groupBy("coin_id")
        .agg(F.max("ts_ms").alias("ts_ms"), F.max_by("price", "ts_ms").alias("price"))
    )
