"""Every job runs on empty input tables and returns no rows (or only what the
empty input implies) instead of failing."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickwell.plans import  loads, runs

from .conftest import data_root

TABLES = ["catalog_pages", "load_runs", "price_payloads", "bronze_ticks", "warehouse_ticks", "expected_prices"]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    source = os.path.join(data_root(), "sf0.001")
    for name in TABLES:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_single_run_load_needs_a_run(spark, empty_dir):
    with pytest.raises(loads.RunArgumentError):
        loads.hourly_incremental_load(spark, empty_dir)
