"""Bucketed series windows equal plain per-series windows exactly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tickwell.operators.series import previous_non_null, trailing_window

from .compare import same_rows


def _series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for coin, n, gap in [("hot", 900, 60_000), ("sparse", 40, 86_400_000 * 3), ("mid", 200, 3_600_000), ("one", 1, 1)]:
        ts = 1_700_000_000_000
        for _ in range(n):
            ts += rnd.randint(1, gap)
            price = None if rnd.random() < 0.05 else round(rnd.uniform(1, 100), 4)
            rows.append((coin, ts, price))
    return spark.createDataFrame(rows, "coin_id string, ts_ms bigint, price double")


@pytest.mark.parametrize("target", [1, 3, 25, 10_000])
def test_trailing_window_matches_plain_window(spark, target):
    df = _series(spark)
    got = trailing_window(
        df,
        ["coin_id"],
        ["ts_ms"],
        20,
        {
            "a5": lambda w: F.avg("price").over(w.rowsBetween(-5, 0)),
            "a20": lambda w: F.avg("price").over(w.rowsBetween(-20, 0)),
            "prev": lambda w: F.lag("ts_ms", 1).over(w),
        },
        target_rows=target,
    ).select("coin_id", "ts_ms", "price", "a5", "a20", "prev")
    w = Window.partitionBy("coin_id").orderBy("ts_ms")
    want = df.select(
        "*",
        F.avg("price").over(w.rowsBetween(-5, 0)).alias("a5"),
        F.avg("price").over(w.rowsBetween(-20, 0)).alias("a20"),
        F.lag("ts_ms", 1).over(w).alias("prev"),
    )
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, msg


@pytest.mark.parametrize("target", [1, 7, 10_000])
def test_previous_non_null_matches_plain_scan(spark, target):
    df = _series(spark, seed=3)
    got = previous_non_null(df, ["coin_id"], ["ts_ms"], "price", "prev", target_rows=target).select(
        "coin_id", "ts_ms", "prev"
    )
    w = Window.partitionBy("coin_id").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("coin_id", "ts_ms", F.last("price", ignorenulls=True).over(w).alias("prev"))
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, msg


def _bursty(spark):
    rows = [("b", 1_700_000_000_000 + i * 86_400_000, float(i)) for i in range(60)]
    burst_start = 1_700_000_000_000 + 30 * 86_400_000 + 1
    rows += [("b", burst_start + i * 7, float(i % 13)) for i in range(600)]
    rows += [("flat", 1_700_000_000_000 + i * 3_600_000, float(i)) for i in range(50)]
    return spark.createDataFrame(rows, "coin_id string, ts_ms bigint, price double")


def test_dense_periods_are_split_again(spark):
    from tickwell.operators.series import BUCKET, with_series_buckets

    frame = with_series_buckets(_bursty(spark), ["coin_id"], target_rows=10)
    largest = frame.groupBy("coin_id", BUCKET).count().agg(F.max("count")).first()[0]
    assert largest <= 4 * 10 * 2
    # Buckets follow time order within each series.
    w = Window.partitionBy("coin_id").orderBy("ts_ms")
    out_of_order = frame.withColumn("_prev", F.lag(BUCKET).over(w)).where(F.col("_prev") > F.col(BUCKET))
    assert out_of_order.count() == 0


def test_trailing_window_over_a_burst_matches_plain_window(spark):
    df = _bursty(spark)
    got = trailing_window(
        df, ["coin_id"], ["ts_ms"], 20, {"a20": lambda w: F.avg("price").over(w.rowsBetween(-20, 0))}, target_rows=10
    ).select("coin_id", "ts_ms", "a20")
    w = Window.partitionBy("coin_id").orderBy("ts_ms")
    want = df.select("coin_id", "ts_ms", F.avg("price").over(w.rowsBetween(-20, 0)).alias("a20"))
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, msg


def test_trailing_window_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=5_000),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=3).map(float)),
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=st.lists(row, min_size=1, max_size=120), target=st.integers(min_value=1, max_value=30))
    def check(rows, target):
        df = spark.createDataFrame(rows, "coin_id string, ts_ms bigint, price double")
        got = trailing_window(
            df,
            ["coin_id"],
            ["ts_ms", "price"],
            4,
            {"a": lambda w: F.avg("price").over(w.rowsBetween(-4, 0)), "n": lambda w: F.count("price").over(w.rowsBetween(-2, 0))},
            target_rows=target,
        ).select("coin_id", "ts_ms", "price", "a", "n")
        w = Window.partitionBy("coin_id").orderBy(F.col("ts_ms"), F.col("price").asc_nulls_first())
        want = df.select(
            "*", F.avg("price").over(w.rowsBetween(-4, 0)).alias("a"), F.count("price").over(w.rowsBetween(-2, 0)).alias("n")
        )
        ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert ok, msg

    check()


def test_previous_non_null_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from(["a", "b"]),
        st.integers(min_value=0, max_value=3_000),
        st.one_of(st.none(), st.sampled_from([-1, 1])),
    )

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=st.lists(row, min_size=1, max_size=100, unique_by=lambda r: (r[0], r[1])), target=st.integers(1, 20))
    def check(rows, target):
        df = spark.createDataFrame(rows, "coin_id string, ts_ms bigint, side int")
        got = previous_non_null(df, ["coin_id"], ["ts_ms"], "side", "prev", target_rows=target).select(
            "coin_id", "ts_ms", "prev"
        )
        w = Window.partitionBy("coin_id").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("coin_id", "ts_ms", F.last("side", ignorenulls=True).over(w).alias("prev"))
        ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert ok, msg

    check()
