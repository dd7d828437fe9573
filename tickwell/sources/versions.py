"""Tables kept in versions, with one switch from each version to the next.

A version is a small list of the folders that hold its rows; what did not
change is shared with the version before. Rows are written to a fresh folder
first and the list last, and a list counts only once it is complete. So readers
see the old version or the new one, never a mix, a job that fails at any step
leaves the old one in place and can be repeated, and earlier versions stay
readable. One job at a time may publish to a table.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class _Versioned:
    """The table at ``root`` with the columns of ``schema``."""

    spark: SparkSession
    root: str
    schema: T.StructType

    def versions(self) -> list[int]:
        """Numbers of all complete versions, oldest first."""
        return self._numbers("versions/*/_SUCCESS", up=1)

    def newest(self) -> int:
        """The number of the current version, 0 if there is none."""
        return max(self.versions(), default=0)

    def _commit(self, listed: list[tuple], schema: str) -> int:
        """Writes the list of a new version, which is the current one once that is complete."""
        number = max(self._numbers("versions/*"), default=0) + 1
        self.spark.createDataFrame(listed, schema).coalesce(1).write.parquet(f"{self.root}/versions/{number}")
        return number

    def _matches(self, pattern: str) -> list[str]:
        return list(self._sizes(pattern))

    def _sizes(self, pattern: str) -> dict[str, int]:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        return {status.getPath().toString(): status.getLen() for status in path.getFileSystem(conf).globStatus(path) or []}

    def _numbers(self, pattern: str, up: int = 0) -> list[int]:
        return sorted(int(path.split("/")[-1 - up]) for path in self._matches(pattern))


class VersionedTable(_Versioned):
    """A table partitioned by ``date``, one of its columns. Each date is written as a whole."""

    def days(self, version: int | None = None) -> dict[dt.date, str]:
        """The folder that holds each date of a version (the current one by default): one entry a day."""
        version = self.newest() if version is None else version
        if not version:
            return {}
        listed = self.spark.read.schema("date date, part string").parquet(f"{self.root}/versions/{version}")
        return {row["date"]: row["part"] for row in listed.collect()}

    def read(self, version: int | None = None, days: Sequence[dt.date] | None = None) -> DataFrame:
        """The rows of a version (the current one by default), of all dates or only of ``days``."""
        held = self.days(version)
        wanted = held if days is None else {day: held[day] for day in days if day in held}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/part={part}/date={day}" for day, part in sorted(wanted.items())]
        full = T.StructType([*self.schema.fields, T.StructField("part", T.StringType())])
        return self.spark.read.schema(full).option("basePath", f"{self.root}/data").parquet(*paths).select(*self.schema.names)

    def publish(self, rows: DataFrame) -> int:
        """Makes a new version in which ``rows`` are all rows of the dates they have; returns its number.

        Other dates stay as they are. Without rows, the current version stays.
        """
        held, part = self.days(), uuid.uuid4().hex[:12]
        folder = f"{self.root}/data/part={part}"
        # A task gets few dates, and a date with many rows several tasks.
        rows.select(*self.schema.names).hint("rebalance", "date").write.partitionBy("date").parquet(folder)
        written = self._dates(folder)
        if not written and held:
            return self.newest()
        return self._commit(sorted((held | dict.fromkeys(written, part)).items()), "date date, part string")

    def put(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Publishes a version with ``rows`` put in: they replace rows with the same ``keys``, whose date is the same too."""
        days = [row["date"] for row in rows.select("date").distinct().collect()]
        kept = self.read(days=days).join(rows.select(*keys), on=list(keys), how="left_anti")
        return self.publish(kept.select(*self.schema.names).unionByName(rows.select(*self.schema.names)))

    def changed_days(self, old: int, new: int) -> list[dt.date]:
        """Dates whose rows were written again between two versions."""
        before, after = self.days(old), self.days(new)
        return sorted(day for day, part in after.items() if before.get(day) != part)

    def _dates(self, folder: str) -> list[dt.date]:
        names = self._matches(f"{folder.removeprefix(self.root + '/')}/date=*")
        return [dt.date.fromisoformat(name.rsplit("=", 1)[1]) for name in names]


class AppendedTable(_Versioned):
    """A table that grows by batches, with files of their own, until it is compacted."""

    def folders(self, version: int | None = None) -> list[str]:
        """The folders whose files make up a version (the current one by default)."""
        version = self.newest() if version is None else version
        if not version:
            return []
        listed = self.spark.read.schema("folder string").parquet(f"{self.root}/versions/{version}")
        return [row["folder"] for row in listed.collect()]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version (the current one by default)."""
        paths = [f"{self.root}/data/{folder}" for folder in self.folders(version)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def append(self, rows: DataFrame, by: str | None = None) -> int:
        """Adds rows as they are. With ``by``, those of each value of this column get files of their own."""
        folder = uuid.uuid4().hex[:12]
        rows = rows.select(*self.schema.names)
        if by:  # the column itself stays in the files
            rows.withColumn("_batch", F.col(by)).hint("rebalance", "_batch").write.partitionBy("_batch").parquet(f"{self.root}/data/{folder}")
        else:
            rows.write.parquet(f"{self.root}/data/{folder}")
        return self._commit([*((f,) for f in self.folders()), (folder,)], "folder string")

    def compact(self, file_bytes: int = 128 << 20) -> int:
        """Writes all rows of the current version again, into files of about ``file_bytes``, as a new version.

        Rows aren't shuffled, since Spark reads many small files in one task. The
        files before stay for readers of earlier versions.
        """
        files = self.files()
        if len(files) <= (wanted := max(1, math.ceil(sum(files.values()) / file_bytes))):
            return self.newest()
        folder = uuid.uuid4().hex[:12]
        self.read().coalesce(wanted).write.parquet(f"{self.root}/data/{folder}")
        return self._commit([(folder,)], "folder string")

    def files(self, version: int | None = None) -> dict[str, int]:
        """The data files of a version (the current one by default) with their sizes in bytes."""
        found = {}
        for folder in self.folders(version):
            for depth in ("*.parquet", "*/*.parquet"):
                found |= self._sizes(f"data/{folder}/{depth}")
        return found


def differing(one: str, other: str, relative: float = 1e-9):
    """Whether two number columns differ: one of them is null, or they are further apart than ``relative``."""
    a, b = F.col(one), F.col(other)
    apart = F.abs(a - b) > relative * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())
