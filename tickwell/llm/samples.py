"""Bounded training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_column: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int, max_labels: int, id_column: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each of the ``max_labels`` most frequent labels.

    Rows are chosen by a hash of their id, so reruns agree; a label with fewer
    rows keeps them all. Only the labels' counts reach the driver.
    """
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_labels).collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], min(1.0, per_label / r["count"]))])
    chance = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(chance < F.try_element_at(share, F.col(label)))
