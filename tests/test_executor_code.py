"""Executor-side Python runs even when workers cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

from .conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_udfs_and_fetch_run_without_the_package_on_workers():
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {tempfile.mkdtemp(prefix="shipped-")!r}).getOrCreate())
        from tickwell.plans import catalog, runs
        from tickwell.sources.fetch import fetch_histories
        data_dir = {os.path.join(data_root(), "sf0.001")!r}
        print(catalog.catalog_name_collisions(spark, data_dir).count())
        fetched = fetch_histories(runs.build_requests(spark, data_dir), lambda request: (200, "{{}}"), parallelism=2)
        print(fetched.count())
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
