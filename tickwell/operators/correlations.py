"""Coins whose daily prices move alike.

Every coin is compared with every other. Coins are dealt into blocks, and each
pair of blocks is one task's work: a few matrix products give the sums behind
all correlations between the two blocks. Only each coin's best partners leave
the task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors may not have this package installed: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Coins in a block. A block with ten years of returns takes some 15 MB.
BLOCK_COINS = 512
#: Correlations that are equal to so many decimals count as equal.
DECIMALS = 12
#: Below this share of the mean square, a variance is computed again from the differences to the mean.
_SMALL_SPREAD = 1e-4


def daily_returns(closes: DataFrame) -> DataFrame:
    """``coin_id, date, return``: each close over that of the calendar day before, less 1.

    Days whose day before has no close, or one of 0, have no return.
    """
    w = Window.partitionBy("coin_id").orderBy("date")
    before = closes.select("coin_id", "date", "price", F.lag("price").over(w).alias("_price"), F.lag("date").over(w).alias("_date"))
    next_day = before.where((F.date_diff("date", "_date") == 1) & (F.col("_price") != 0))
    return next_day.select("coin_id", "date", (F.col("price") / F.col("_price") - 1).alias("return"))


def correlations(x: np.ndarray, y: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations of all rows of ``x`` with all rows of ``y``, and the days used.

    Missing returns are NaN. A pair with fewer than ``least_days`` common
    days, or with a side that never changes on them, has NaN.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    in_x, in_y, x, y = has_x.astype(float), has_y.astype(float), np.nan_to_num(x), np.nan_to_num(y)
    days = in_x @ in_y.T
    sum_x, sum_y, square_x, square_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    enough = days >= least_days
    n = np.where(enough, days, np.nan)
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    small = enough & ((spread_x <= _SMALL_SPREAD * square_x) | (spread_y <= _SMALL_SPREAD * square_y))
    spread_x[small] = np.nan
    found = (x @ y.T - sum_x * sum_y / n) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    for i, j in zip(*np.nonzero(small & (square_x > 0) & (square_y > 0))):
        both = has_x[i] & has_y[j]
        a, b = x[i, both], y[j, both]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            found[i, j] = np.corrcoef(a, b)[0, 1]
    return np.clip(found, -1, 1), days.astype(np.int64)


def _matrix(histories: pd.DataFrame, first: int, last: int) -> np.ndarray:
    returns = np.full((len(histories), last - first + 1), np.nan)
    for row, days, values in zip(returns, histories["days"], histories["returns"]):
        row[np.asarray(days) - first] = values
    return returns


def _best(coins: np.ndarray, partners: np.ndarray, found: np.ndarray, days: np.ndarray, most: int) -> pd.DataFrame:
    """Each coin's best partners; ``partners`` is sorted, so equal correlations keep its order."""
    order = np.argsort(-np.round(found, DECIMALS), axis=1, kind="stable")[:, :most]
    take = lambda values: np.take_along_axis(values, order, axis=1).ravel()
    rows = pd.DataFrame(
        {
            "coin_id": np.repeat(coins, order.shape[1]),
            "partner_id": partners[order].ravel(),
            "days": take(days),
            "correlation": take(found),
        }
    )
    return rows.dropna(subset=["correlation"])


def most_similar(returns: DataFrame, most: int = 5, least_days: int = 30, block_coins: int = BLOCK_COINS) -> DataFrame:
    """Each coin's ``most`` partners with the highest correlation of daily returns.

    Gives ``coin_id, rank, partner_id, days, correlation``. Pairs with fewer
    than ``least_days`` common days, or with a coin whose returns on them are
    all equal, have no correlation. Of equal correlations, the partner first in
    code point order ranks higher.
    """
    histories = returns.groupBy("coin_id").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return"))).alias("_r"))
    blocks = max(1, -(-returns.select("coin_id").distinct().count() // block_coins))
    placed = histories.select(
        "coin_id", F.col("_r.day").alias("days"), F.col("_r.return").alias("returns"), F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int").alias("block")
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    met = placed.select("*", other).select(
        "coin_id", "days", "returns", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("coin_id")
        first, last = min(d[0] for d in group["days"]), max(d[-1] for d in group["days"])
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        left, right = group[group["block"] == low], group[group["block"] == high]
        names, others = left["coin_id"].to_numpy(object), right["coin_id"].to_numpy(object)
        found, days = correlations(_matrix(left, first, last), _matrix(right, first, last), least_days)
        if low == high:
            np.fill_diagonal(found, np.nan)
            return _best(names, others, found, days, most)
        return pd.concat([_best(names, others, found, days, most), _best(others, names, found.T, days.T, most)])

    best = met.groupBy("low", "high").applyInPandas(compare, "coin_id string, partner_id string, days bigint, correlation double")
    rank = F.row_number().over(Window.partitionBy("coin_id").orderBy(F.round("correlation", DECIMALS).desc(), "partner_id"))
    return best.select("coin_id", rank.alias("rank"), "partner_id", "days", "correlation").where(F.col("rank") <= most)
