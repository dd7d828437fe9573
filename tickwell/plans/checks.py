"""Price checks: expected prices against stored daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ticks import daily_closes
from ..sources.tables import read_table
from .averages import WAREHOUSE_CLOSES_SQL

RELATIVE_TOLERANCE = 1e-6


def checked_prices(expected: DataFrame, warehouse: DataFrame, tolerance: float = RELATIVE_TOLERANCE) -> DataFrame:
    """Each expected row with the stored close and ``ok``, ``mismatch`` or ``missing``.

    Closes are one row per coin and day, so the left join keeps exactly the
    expected rows, repeats included.
    """
    closes = daily_closes(warehouse).select("coin_id", "date", F.col("price").alias("actual_price"))
    joined = expected.join(closes, on=["coin_id", "date"], how="left")
    within = F.abs(F.col("actual_price") - F.col("expected_price")) <= F.lit(tolerance) * F.abs(F.col("expected_price"))
    status = (
        F.when(F.col("actual_price").isNull(), "missing")
        .when(F.col("expected_price").isNotNull() & within, "ok")
        .otherwise("mismatch")
    )
    return joined.select("coin_id", "date", "expected_price", "actual_price", status.alias("status"))


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every expected price against the warehouse daily close of that coin and day."""
    return checked_prices(read_table(spark, data_dir, "expected_prices"), read_table(spark, data_dir, "warehouse_ticks"))


PRICE_CHECK_SQL = f"""
WITH {WAREHOUSE_CLOSES_SQL}
SELECT e.coin_id, e.date, e.expected_price, c.price AS actual_price,
       CASE WHEN c.price IS NULL THEN 'missing'
            WHEN e.expected_price IS NOT NULL AND abs(c.price - e.expected_price) <= 1e-6 * abs(e.expected_price) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM expected_prices e LEFT JOIN closes c ON e.coin_id = c.coin_id AND e.date = c.date
"""


def price_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin of the expectations: checks and counts of each outcome."""
    checked = price_check(spark, data_dir)
    return checked.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("status") == "ok", True)).alias("ok"),
        F.count(F.when(F.col("status") == "mismatch", True)).alias("mismatch"),
        F.count(F.when(F.col("status") == "missing", True)).alias("missing"),
    )


PRICE_CHECK_SUMMARY_SQL = f"""
WITH c AS ({PRICE_CHECK_SQL})
SELECT coin_id, count(*) AS checks, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'mismatch') AS mismatch, count(*) FILTER (WHERE status = 'missing') AS missing
FROM c GROUP BY coin_id
"""
