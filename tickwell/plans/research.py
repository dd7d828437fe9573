"""Studies of the merged warehouse: which averages would have paid, and which coins move alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.correlations import daily_returns, most_similar
from ..operators.ticks import daily_closes
from ..operators.tuning import tuned_averages
from ..sources.tables import read_table
from .averages import WAREHOUSE_MOVING_AVERAGES_SQL


def signal_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin, the average lengths whose signals earned most in the first half of its closes.

    Beside that growth stands what the pair earned in the second half, what
    the usual lengths earned there, and what holding the coin would have.
    """
    return tuned_averages(daily_closes(read_table(spark, data_dir, "warehouse_ticks")))


# DuckDB SQL: every pair's signals as positions, one period at a time.
SIGNAL_TUNING_SQL = f"""
WITH numbered AS (
    SELECT coin_id, price, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS i, count(*) OVER (PARTITION BY coin_id) AS n,
           min(price) OVER (PARTITION BY coin_id) AS least
    FROM ({WAREHOUSE_MOVING_AVERAGES_SQL})),
closes AS (SELECT coin_id, price, i, i > n // 2 AS later FROM numbered WHERE n >= 2 AND least > 0),
means AS (
    SELECT a.coin_id, a.i, k, avg(b.price) AS mean
    FROM closes a CROSS JOIN range(1, 31) t(k) JOIN closes b ON a.coin_id = b.coin_id AND b.i BETWEEN a.i - k AND a.i
    GROUP BY ALL),
sided AS (
    SELECT s.coin_id, s.i, s.k AS short, l.k AS long,
           CASE WHEN s.mean - l.mean > 1e-9 * greatest(s.mean, l.mean) THEN 1
                WHEN s.mean - l.mean < -1e-9 * greatest(s.mean, l.mean) THEN -1 END AS side
    FROM means s JOIN means l ON s.coin_id = l.coin_id AND s.i = l.i AND s.k < l.k),
scanned AS (
    SELECT *, lag(side) OVER (PARTITION BY coin_id, short, long ORDER BY i) AS before FROM sided WHERE side IS NOT NULL),
ends AS (SELECT coin_id, later, arg_max(price, i) AS last_price, arg_min(price, i) AS first_price FROM closes GROUP BY ALL),
positions AS (
    SELECT s.coin_id, short, long, later, side, price,
           lead(price) OVER (PARTITION BY s.coin_id, short, long, later ORDER BY s.i) AS sold
    FROM scanned s JOIN closes c ON s.coin_id = c.coin_id AND s.i = c.i WHERE side <> before),
earned AS (
    SELECT coin_id, short, long, later, product(coalesce(sold, last_price) / price) AS growth
    FROM positions JOIN ends USING (coin_id, later) WHERE side = 1 GROUP BY ALL),
growths AS (
    SELECT e.coin_id, s.k AS short, l.k AS long, e.later, coalesce(growth, 1.0) AS growth
    FROM ends e CROSS JOIN range(1, 31) s(k) JOIN range(1, 31) l(k) ON s.k < l.k
    LEFT JOIN earned g ON g.coin_id = e.coin_id AND g.short = s.k AND g.long = l.k AND g.later = e.later),
ranked AS (
    SELECT *, max(growth) OVER (PARTITION BY coin_id) AS most FROM growths WHERE NOT later),
best AS (
    SELECT * FROM ranked WHERE growth >= most * (1 - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY short, long) = 1)
SELECT b.coin_id, CAST(b.short AS INTEGER) AS short, CAST(b.long AS INTEGER) AS long, b.growth AS past_growth,
       l.growth AS later_growth, d.growth AS default_growth, last_price / first_price AS hold_growth
FROM best b JOIN growths l ON l.coin_id = b.coin_id AND l.later AND l.short = b.short AND l.long = b.long
JOIN growths d ON d.coin_id = b.coin_id AND d.later AND d.short = 5 AND d.long = 20
JOIN ends e ON e.coin_id = b.coin_id AND e.later
"""


def similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every coin, the five coins whose daily returns are most correlated with its own."""
    return most_similar(daily_returns(daily_closes(read_table(spark, data_dir, "warehouse_ticks"))))


# DuckDB SQL: all pairs of returns on one date.
SIMILAR_COINS_SQL = f"""
WITH closes AS (SELECT coin_id, date, price FROM ({WAREHOUSE_MOVING_AVERAGES_SQL})),
returns AS (
    SELECT a.coin_id, a.date, a.price / b.price - 1 AS r
    FROM closes a JOIN closes b ON a.coin_id = b.coin_id AND b.date = a.date - 1 WHERE b.price <> 0),
pairs AS (
    SELECT a.coin_id, b.coin_id AS partner_id, count(*) AS days, corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b ON a.date = b.date AND a.coin_id <> b.coin_id GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT coin_id, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY round(correlation, 12) DESC, partner_id) AS INTEGER) AS rank,
       partner_id, days, correlation
FROM pairs QUALIFY rank <= 5
"""
