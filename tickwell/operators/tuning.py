"""Trying all pairs of moving average lengths on each coin's daily closes."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .averages import LONG_PRECEDING, SHORT_PRECEDING
from .signals import TIE_BAND

# Executors may not have this package installed: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 30
#: Growths that differ by no more than this share count as equal.
EQUAL_GROWTH = 1e-9

_RESULT = (
    "coin_id string, short int, long int, past_growth double, later_growth double, default_growth double, hold_growth double"
)


def trailing_means(prices: np.ndarray, longest: int) -> np.ndarray:
    """Row ``k`` holds the mean of each price and the up to ``k`` prices before it."""
    sums = np.empty((longest + 1, len(prices)))
    sums[0] = prices
    for k in range(1, longest + 1):
        sums[k] = sums[k - 1]
        sums[k, k:] += prices[: max(0, len(prices) - k)]
    return sums / np.minimum(np.arange(1, len(prices) + 1), np.arange(1, longest + 2)[:, None])


def _crossings(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The latest side at each close, and whether the close is a signal; one row per pair of lengths."""
    band, gap = TIE_BAND * np.maximum(short, long), short - long
    side = (gap > band).astype(np.int8) - (gap < -band).astype(np.int8)
    latest = np.maximum.accumulate(np.where(side != 0, np.arange(side.shape[1]), 0), axis=1)
    side = np.take_along_axis(side, latest, axis=1)
    signal = np.zeros(side.shape, bool)
    signal[:, 1:] = side[:, 1:] * side[:, :-1] == -1
    return side, signal


def _growth(prices: np.ndarray, side: np.ndarray, signal: np.ndarray) -> np.ndarray:
    """The gain over one period of holding the coin from each BUY to the next SELL or the last close."""
    held = (side == 1) & np.logical_or.accumulate(signal, axis=1)
    return np.exp(held[:, :-1] @ np.diff(np.log(prices)))


def _tuned(closes: pd.DataFrame) -> pd.DataFrame:
    closes = closes.sort_values("date")
    prices = closes["price"].to_numpy()
    half, means = len(prices) // 2, trailing_means(prices, LONGEST)
    pairs, past, later = [], [], []
    for long in range(2, LONGEST + 1):
        side, signal = _crossings(means[1:long], means[long])
        pairs += [(short, long) for short in range(1, long)]
        past.append(_growth(prices[:half], side[:, :half], signal[:, :half]))
        later.append(_growth(prices[half:], side[:, half:], signal[:, half:]))
    past, later = np.concatenate(past), np.concatenate(later)
    best = min(np.flatnonzero(past >= past.max() * (1 - EQUAL_GROWTH)), key=pairs.__getitem__)
    usual = pairs.index((SHORT_PRECEDING, LONG_PRECEDING))
    row = (closes["coin_id"].iloc[0], *pairs[best], past[best], later[best], later[usual], prices[-1] / prices[half])
    return pd.DataFrame([row], columns=[field.split()[0] for field in _RESULT.split(", ")])


def tuned_averages(closes: DataFrame) -> DataFrame:
    """Per coin, the pair of average lengths that earned most in the first half of its daily closes.

    ``closes`` has one row per ``coin_id`` and ``date``. Coins with fewer than
    two closes, or with a close of 0 or less, are left out. Among equal
    growths the smallest short length wins, then the smallest long one.
    A coin's closes are one row a day, so they fit in a task whatever the tick rate.
    """
    usable = closes.groupBy("coin_id").agg(F.count("price").alias("_n"), F.min("price").alias("_least"))
    usable = usable.where("_n >= 2 and _least > 0").select("coin_id")
    return closes.select("coin_id", "date", "price").join(usable, "coin_id").groupBy("coin_id").applyInPandas(_tuned, _RESULT)
