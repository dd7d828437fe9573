"""Keeping silver current: only days that can change are written, and a failed refresh can be repeated."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tickwell.plans import incremental
from tickwell.plans.incremental import built_silver, silver_publish_changes
from tickwell.plans.loads import BRONZE_SCHEMA
from tickwell.sources.versions import VersionedTable

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY_MS = 86_400_000


def _landed(coin, hours, price, landed_day):
    at = START + dt.timedelta(hours=hours)
    return (coin, int(at.timestamp() * 1000), at.date(), price, 1, START + dt.timedelta(days=landed_day))


# Ticks made up for the tests: four a day and coin over 30 days.
OLD = [_landed(coin, 6 * i, float(i % 7), 31) for coin in ("a", "b") for i in range(120)]
LATE = [_landed("a", 6 * 40 + 1, 50.0, 32), _landed("c", 5, 1.0, 32)]


@pytest.fixture
def table(spark) -> VersionedTable:
    return built_silver(spark, tempfile.mkdtemp(prefix="silver-"), spark.createDataFrame(OLD, BRONZE_SCHEMA))


def test_publishing_a_batch_again_reports_nothing(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="publish-")
    assert silver_publish_changes(spark, tiny_dir, workspace=root).count() > 0
    assert silver_publish_changes(spark, tiny_dir, workspace=root).count() == 0
    assert incremental.stored_silver(spark, root).newest() == 2
