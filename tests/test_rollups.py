"""Monthly figures from stored daily summaries, and compaction."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tickwell.plans.loads import BRONZE_SCHEMA
from tickwell.plans.rollups import BRONZE_COMPACTION_SQL, MONTHLY_PRICE_REPORT_SQL, bronze_compaction, monthly_price_report
from tickwell.sources.tables import read_table
from tickwell.sources.versions import AppendedTable

from .compare import duck_rows, same_rows, spark_rows
from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_figures_match_sql_and_medians_their_bound(spark, folder):
    data_dir, root = f"{data_root()}/{folder}", tempfile.mkdtemp(prefix="monthly-")
    found = monthly_price_report(spark, data_dir, workspace=root)
    exact = found.drop("median_price")
    ok, msg = same_rows(spark_rows(exact), duck_rows(data_dir, MONTHLY_PRICE_REPORT_SQL))
    assert ok, msg
    again = monthly_price_report(spark, data_dir, workspace=root)  # the same batch once more
    ok, msg = same_rows(spark_rows(again.drop("median_price")), duck_rows(data_dir, MONTHLY_PRICE_REPORT_SQL))
    assert ok, msg

    from tickwell.plans.incremental import silver_incremental_refresh

    ticks = silver_incremental_refresh(spark, data_dir).where("price is not null").withColumn("month", F.trunc("date", "month"))
    sides = ticks.join(found.select("coin_id", "month", "median_price", "ticks"), ["coin_id", "month"]).groupBy("coin_id", "month", "ticks").agg(F.count_if(F.col("price") <= F.col("median_price")).alias("below"), F.count_if(F.col("price") >= F.col("median_price")).alias("above"))
    assert sides.where("below < 0.48 * ticks or above < 0.48 * ticks").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_keeps_every_row(spark, folder):
    data_dir, root = f"{data_root()}/{folder}", tempfile.mkdtemp(prefix="compaction-")
    wanted = duck_rows(data_dir, BRONZE_COMPACTION_SQL)
    for _ in range(2):  # compacting again changes nothing
        ok, msg = same_rows(spark_rows(bronze_compaction(spark, data_dir, workspace=root)), wanted)
        assert ok, msg
    table = AppendedTable(spark, f"{root}/bronze", BRONZE_SCHEMA)
    assert table.versions() == [1, 2]
    assert len(table.files(2)) == 1 < len(table.files(1))


def test_a_compaction_that_fails_leaves_the_table_whole(spark, tiny_dir, monkeypatch):
    table = AppendedTable(spark, tempfile.mkdtemp(prefix="compaction-"), BRONZE_SCHEMA)
    rows = read_table(spark, tiny_dir, "bronze_ticks")
    table.append(rows, by="run_id")

    def failing(self, listed, schema):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(AppendedTable, "_commit", failing)
        with pytest.raises(RuntimeError, match="lost"):
            table.compact()
    assert table.read().count() == rows.count() and len(table.files()) > 1
    table.compact()
    table.append(rows.limit(5))
    assert table.read().count() == rows.count() + 5 and len(table.files()) == 2
