"""Table storage: the job workspace, reads, overwrites, appends and truncation.

Tables are Parquet directories. Jobs keep their outputs under the shared
folder that the session names in ``spark.checkpoint.dir``, so every executor
sees them and lineage can be cut by writing a table. On a local session with
no such folder, a fresh temporary folder is set up, as tests need.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ROOT_NAME = "tickwell"
# Rows that a task groups or sorts in a few hundred MB of memory.
TASK_ROWS = 500_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a new temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwell-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark).rstrip('/')}/{_ROOT_NAME}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def table_path(data_dir: str, name: str) -> str:
    """Path of the input table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads a table written by these jobs (a Parquet directory)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the table at ``path`` (rows and schema) and returns it read back.

    The read uses the written schema, so an empty partitioned table (which
    has no files to infer a schema from) reads back as an empty table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.select(*df.columns) if partition_by else written  # partition columns would come last


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for plans that read it more than once.

    The copy survives lost executors, and its file sizes tell Spark whether a
    join may broadcast it.
    """
    return overwrite_table(df, new_workspace(df.sparkSession, job))


def clustered(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of ``rows`` rows, dealt out by ``keys`` so that no task gets many more than ``TASK_ROWS``.

    Spark joins small partitions by their compressed size, and prices compress so
    well that a task could get millions of rows. It is left to do so only where
    a share for each core is small enough.
    """
    spark = df.sparkSession
    if rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than the session's own number, a join would deal the rows out again.
    return df.repartition(max(math.ceil(rows / TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Appends rows to the table at ``path`` without removing duplicates."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def truncate_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Empties the table at ``path`` and keeps its schema."""
    # The limit lets Spark see that there is nothing to compute.
    spark.createDataFrame([], schema).limit(0).write.mode("overwrite").parquet(path)


def save_as_table(
    df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet", path: str | None = None
) -> None:
    """Writes a catalog table; ``overwrite`` replaces rows and schema.

    With ``path`` the files lie there, outside the catalog's own folder.
    """
    writer = df.write.format(fmt).mode(mode)
    (writer.option("path", path) if path else writer).saveAsTable(name)


def truncate_catalog_table(spark: SparkSession, name: str) -> None:
    """Empties a managed catalog table and keeps its schema (``TRUNCATE TABLE``)."""
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")


def quote_name(name: str) -> str:
    """Back-quotes each part of a possibly qualified table name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """One DataFrame of several batches with the same columns (``UNION ALL`` by name)."""
    if not frames:
        raise ValueError("no batches to union")
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Reads a whole catalog table, as ``select * from name`` does."""
    return spark.sql(f"SELECT * FROM {quote_name(name)}")


def read_format(spark: SparkSession, fmt: str, options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Reads a table through any Spark data source (Parquet by default)."""
    reader = spark.read.format(fmt or "parquet").options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()
