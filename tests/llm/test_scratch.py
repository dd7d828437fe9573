"""Tables of a job's own are removed on request, and nothing else is."""

from __future__ import annotations

import pytest

from tickwell.llm.scratch import Scratch
from tickwell.sources.tables import path_exists


def test_only_own_tables_are_removed(spark):
    scratch = Scratch(spark, "test")
    kept, gone = scratch.stored(spark.range(3), "kept"), scratch.stored(spark.range(4), "gone")
    path = gone.inputFiles()[0]
    scratch.drop("gone")
    assert kept.count() == 3 and not path_exists(spark, path)
    with pytest.raises(KeyError):
        scratch.drop("other")
    with pytest.raises(ValueError):
        scratch.stored(spark.range(1), "kept")
