"""Tables that a job writes for its own use and removes when it is done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwell.sources.tables import new_workspace, overwrite_table


class Scratch:
    """A fresh folder in the shared storage, for one run of one job."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._folder, self._written = spark, new_workspace(spark, job), set()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written under a new name and read back."""
        if name in self._written:
            raise ValueError(f"{name} is written already")
        self._written.add(name)
        return overwrite_table(df, f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Removes tables written here; no DataFrame that is still to be computed may read them."""
        for name in names:
            self._written.remove(name)  # a KeyError for anything not written here
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
