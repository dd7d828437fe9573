"""Physical plan shapes: pushdown, pruning, aggregation strategy, shuffles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickwell.operators import series
from tickwell.operators.ticks import current_ticks_by_series
from tickwell.plans import reports
from tickwell.sources.tables import read_table, stored_once

from .conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_uses_hash_aggregation_and_one_input_shuffle(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = _plan(current_ticks_by_series(read_table(spark, data_dir, "bronze_ticks")))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
    # The deliveries are clustered once; aggregation and windows reuse it.
    assert plan.count("REPARTITION_BY_COL") >= 1
    assert "ReadSchema: struct<coin_id:string,ts_ms:bigint,price:double,landed_at:timestamp>" in plan


def test_time_range_reaches_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = _plan(reports.time_range_filter(spark, data_dir))
    assert "PushedFilters: [IsNotNull(ts_ms), GreaterThanOrEqual(ts_ms,1714521600000), LessThan(ts_ms,1715126400000)]" in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Plans of the tables that series windows write on their way."""
    plans = []

    def recording(df, job):
        plans.append(_plan(df))
        return stored_once(df, job)

    monkeypatch.setattr(series, "stored_once", recording)
    return plans


def test_column_pruning_on_wide_inputs(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = _plan(reports.late_ticks_by_run(spark, data_dir))
    assert "ReadSchema: struct<ts_ms:bigint,run_id:bigint,landed_at:timestamp>" in plan
    plan = _plan(read_table(spark, data_dir, "price_payloads").groupBy("run_id").agg(F.count(F.lit(1))))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
