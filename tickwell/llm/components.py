"""Connected components of a table of links, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwell.sources.tables import new_workspace, overwrite_table


def _with_least(links: DataFrame) -> DataFrame:
    """Each link from both ends, with the least of the end's neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``. Every round links nodes to the
    least neighbour of a neighbour, first those above a node, then those below
    it, until nothing changes; each round's links are written to the shared
    folder. A null end, or a node linked with itself only, gives no row.
    """
    spark = links.sparkSession
    folder = new_workspace(spark, "components")
    links = overwrite_table(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), f"{folder}/0")
    mark, step = None, 0
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if seen == mark:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
        mark, step = seen, step + 1
        large = _with_least(links).where("b > a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(down, "b").select(F.explode(F.array(F.struct(F.col("least").alias("x"), F.col("a").alias("y")), F.struct(F.col("least").alias("x"), F.col("b").alias("y")))).alias("e"))
        links = overwrite_table(small.select(F.col("e.x").alias("a"), F.col("e.y").alias("b")).where("a < b").distinct(), f"{folder}/{step}")
