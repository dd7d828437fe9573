"""The whole hourly job, and the buckets that the averaging jobs report."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickwell.operators import series
from tickwell.plans import loads, reports
from tickwell.sources.tables import read_table


def test_buckets_hold_every_tick_once(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(series, "TARGET_BUCKET_ROWS", 50)
    report = {r.coin_id: r for r in reports.series_bucket_report(spark, tiny_dir).collect()}
    ticks = read_table(spark, tiny_dir, "bronze_ticks").select("coin_id", "ts_ms").distinct()
    times = {r.coin_id: r.times for r in ticks.groupBy("coin_id").agg(F.collect_list("ts_ms").alias("times")).collect()}
    assert report.keys() == times.keys()
    assert max(len(row.buckets) for row in report.values()) > 1
    for coin, row in report.items():
        assert row.ticks == len(times[coin]) == sum(b.rows for b in row.buckets)
        assert row.max_rows == max(b.rows for b in row.buckets)
        assert all(a.end_ms <= b.start_ms for a, b in zip(row.buckets, row.buckets[1:]))
        for b in row.buckets:
            assert b.rows == sum(b.start_ms <= t < b.end_ms for t in times[coin]) and b.width_ms == b.end_ms - b.start_ms
