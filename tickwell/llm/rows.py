"""Numbers that tell the rows of a table apart, whatever its columns hold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tickwell.sources.tables import stored_once

#: Bits for a row's place in its file; the file's number stands above them.
_PLACE_BITS = 40


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a long column ``name`` that no two rows share.

    The number is made of the row's file and its place there, so it stays the
    same however often the table is read, also after executors were lost. A table
    that doesn't come straight from Parquet files is written first.
    """
    try:
        placed = _with_places(docs)
    except AnalysisException:  # the plan keeps no places
        placed = _with_places(stored_once(docs, "numbered"))
    files = placed.select("__file").distinct()
    files = stored_once(files.select("__file", F.row_number().over(W.orderBy("__file")).cast("long").alias("__number")), "files")  # one row a file
    number = F.shiftleft("__number", _PLACE_BITS) + F.col("__place")
    return placed.join(F.broadcast(files), "__file").select(*[F.col(f"`{c}`") for c in docs.columns], number.alias(name))


def _with_places(docs: DataFrame) -> DataFrame:
    return docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
