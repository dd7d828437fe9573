"""Trying average lengths, and correlations of daily returns, on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickwell.operators.correlations import daily_returns, most_similar
from tickwell.operators.tuning import tuned_averages

_START = dt.date(2024, 1, 1)


def _closes(spark, series: dict[str, list[float | None]]):
    """One close a day; None leaves the day out."""
    rows = [(coin, _START + dt.timedelta(i), p) for coin, prices in series.items() for i, p in enumerate(prices) if p is not None]
    return spark.createDataFrame(rows, "coin_id string, date date, price double")


def test_series_without_signals_take_the_shortest_lengths(spark):
    closes = _closes(spark, {"rising": [1.0, 2.0, 4.0], "two": [3.0, 6.0], "flat": [5.0] * 40, "one": [1.0], "free": [0.0, 1.0, 2.0]})
    found = {r.coin_id: tuple(r)[1:] for r in tuned_averages(closes).collect()}
    assert found == {
        "rising": (1, 2, 1.0, 1.0, 1.0, 2.0),
        "two": (1, 2, 1.0, 1.0, 1.0, 1.0),
        "flat": (1, 2, 1.0, 1.0, 1.0, 1.0),
    }


def test_a_position_is_closed_at_the_end_of_its_period(spark):
    # Falls, then rises. The means of 2 and 3 closes cross first, at 7; the second half brings no new signal.
    prices = [8.0, 7.0, 6.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0]
    row = tuned_averages(_closes(spark, {"a": prices})).first()
    assert row.past_growth == pytest.approx(8 / 7)
    assert row.later_growth == 1.0
    assert row.hold_growth == pytest.approx(15 / 9)


def test_partners_are_the_same_for_blocks_of_any_size(spark):
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.02, 60)
    series = {f"c{i:02d}": np.cumprod(1 + market + rng.normal(0, 0.01, 60)).tolist() for i in range(23)}
    series["twin-b"] = series["twin-a"] = series["c00"]
    series["still"] = [2.0] * 60  # never changes: no correlation
    series["short"] = series["c01"][:30]  # 29 returns: too few
    series["gaps"] = [None if i % 10 == 5 else p for i, p in enumerate(series["c02"])]
    returns = daily_returns(_closes(spark, series))
    by_coin = {}
    for r in returns.collect():
        by_coin.setdefault(r.coin_id, {})[r.date] = r["return"]

    want = []
    for coin, mine in by_coin.items():
        partners = []
        for partner, theirs in by_coin.items():
            days = sorted(mine.keys() & theirs.keys())
            a, b = [mine[d] for d in days], [theirs[d] for d in days]
            if partner != coin and len(days) >= 30 and min(a) < max(a) and min(b) < max(b):
                correlation = np.corrcoef(a, b)[0, 1]
                partners.append((-round(correlation, 12), partner, len(days), correlation))
        want += [(coin, rank, p, days, pytest.approx(c)) for rank, (_, p, days, c) in enumerate(sorted(partners)[:5], 1)]
    for block_coins in (4, 512):
        got = sorted(tuple(r) for r in most_similar(returns, block_coins=block_coins).collect())
        assert got == sorted(want, key=lambda row: row[:2])
    assert {row[0] for row in want}.isdisjoint({"still", "short"})


def test_no_closes_give_no_rows(spark):
    none = _closes(spark, {"a": [1.0]}).where("false")
    assert tuned_averages(none).count() == 0
    assert most_similar(daily_returns(none)).count() == 0
