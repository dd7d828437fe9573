"""Load cycles and replays: order, resume, idempotence and argument checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tickwell.plans import loads
from tickwell.sources.tables import read_path, read_table

from .compare import same_rows
from .conftest import data_root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_resumed_replay_empties_landing_left_by_a_stop(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    workspace = os.path.join(tempfile.mkdtemp(prefix="stopped-"), "ws")
    before = _rows(loads.replay_hourly_runs(spark, data_dir, workspace=workspace))
    left = spark.createDataFrame([("coin", 1, None, 1.0)], loads.TICK_SCHEMA)  # made up for the test
    left.write.mode("overwrite").parquet(f"{workspace}/landing")
    ok, msg = same_rows(_rows(loads.replay_hourly_runs(spark, data_dir, workspace=workspace)), before)
    assert ok, msg
    assert read_path(spark, f"{workspace}/landing", loads.TICK_SCHEMA).count() == 0


def test_cycle_repeated_after_merge_inserts_nothing(spark):
    data_dir = os.path.join(data_root(), "odd")
    workspace = os.path.join(tempfile.mkdtemp(prefix="cycle-"), "ws")
    first = loads.hourly_incremental_load(spark, data_dir, workspace=workspace).count()
    assert first > 0
    before = read_path(spark, f"{workspace}/warehouse_inserted").count()
    loads.hourly_incremental_load(spark, data_dir, workspace=workspace)
    assert read_path(spark, f"{workspace}/warehouse_inserted").count() == before
    assert read_path(spark, f"{workspace}/landing").count() == 0


def test_cycle_rejects_bad_arguments(spark):
    data_dir = os.path.join(data_root(), "odd")
    runs = read_table(spark, data_dir, "load_runs")
    bad = runs.where(~F.col("coin_list").startswith("[")).select("run_id").first()
    with pytest.raises(loads.RunArgumentError):
        loads.hourly_incremental_load(spark, data_dir, run_id=bad.run_id)


def test_history_load_validates_dates(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    with pytest.raises(ValueError):
        loads.history_range_load(spark, data_dir, from_date="2024-02-30")


def test_bronze_append_keeps_existing_rows(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    bronze = read_table(spark, data_dir, "bronze_ticks").count()
    pairs = loads.extract_price_pairs(spark, data_dir).count()
    assert loads.bronze_append_load(spark, data_dir).count() == bronze + pairs
