"""Table sinks and sources: catalog tables, overwrite, append, truncate, union."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickwell.plans.loads import TICK_SCHEMA
from tickwell.sources.tables import (
    append_table,
    overwrite_table,
    read_catalog_table,
    read_format,
    read_path,
    save_as_table,
    truncate_catalog_table,
    truncate_table,
    union_batches,
)


def _ticks(spark, n, coin="c"):
    return spark.createDataFrame([(coin, i, None, float(i)) for i in range(n)], TICK_SCHEMA)


def test_catalog_table_overwrite_replaces_rows_and_schema(spark):
    name = "tickwell_history_test"
    save_as_table(_ticks(spark, 3), name)
    save_as_table(_ticks(spark, 2).withColumn("id", F.lit("x")), name)
    back = read_catalog_table(spark, name)
    assert back.count() == 2 and "id" in back.columns
    truncate_catalog_table(spark, name)
    assert read_catalog_table(spark, name).count() == 0
    assert "id" in read_catalog_table(spark, name).columns
    spark.sql(f"DROP TABLE {name}")


def test_path_tables_append_overwrite_truncate(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "landing")
    append_table(_ticks(spark, 3), path)
    append_table(_ticks(spark, 3), path)
    assert read_path(spark, path).count() == 6
    assert overwrite_table(_ticks(spark, 1), path).count() == 1
    truncate_table(spark, path, TICK_SCHEMA)
    emptied = read_path(spark, path)
    assert emptied.count() == 0 and emptied.columns == [f.name for f in TICK_SCHEMA.fields]
    assert read_format(spark, "parquet", path=path).count() == 0


def test_union_batches_keeps_every_row(spark):
    combined = union_batches([_ticks(spark, 2, "a"), _ticks(spark, 3, "b"), _ticks(spark, 2, "a")])
    assert combined.count() == 7
