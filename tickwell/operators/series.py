"""Skew-safe sequential operators over per-key ordered series.

A plain ``Window.partitionBy(coin)`` sends a coin's whole history to one task,
so a hot coin holding a large share of all ticks becomes one huge task. The
operators here split every series into time buckets whose width is chosen
per series so that a bucket holds a bounded number of rows (a hot series gets
narrow buckets, a sparse one a single wide bucket), and run the window per
``(key, bucket)``:

* trailing ``ROWS`` frames of at most ``lookback`` rows are right at once for
  all but a bucket's first ``lookback`` rows. Those are computed again over the
  bucket *edges*, the first and last ``lookback`` rows of every bucket;
* "most recent earlier non-null value" scans combine an in-bucket scan with a
  per-bucket carry computed over bucket summaries.

Tables of all sizes take the same path. Results equal the single-partition
window exactly. Edges and summaries of one series meet in one task: at the
default target they are a few thousandths of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..sources.tables import stored_once

BUCKET = "_bucket"
WIDTH = "_width"
ORIGIN = "_origin"

# Rows a bucket should hold on average: large enough that the work per bucket
# edge is negligible, small enough that one bucket is a modest task.
TARGET_BUCKET_ROWS = 200_000
# A bucket with more than this many times the target rows is split again.
REFINE_FACTOR = 4
_BASE_WIDTH_MS = 1


def _power_of_two_width(span_ms: Column, rows: Column, target_rows: int) -> Column:
    """``2^k`` ms giving about ``target_rows`` rows per bucket at the given density."""
    ideal = span_ms.cast("double") * F.lit(float(target_rows)) / rows / F.lit(float(_BASE_WIDTH_MS))
    exponent = F.least(F.greatest(F.ceil(F.log2(F.greatest(ideal, F.lit(1.0)))), F.lit(0)), F.lit(45))
    width = (F.lit(_BASE_WIDTH_MS) * F.pow(F.lit(2), exponent)).cast("long")
    return F.coalesce(width, F.lit(_BASE_WIDTH_MS).cast("long"))


def series_widths(df: DataFrame, keys: Sequence[str], ts_col: str = "ts_ms", target_rows: int | None = None) -> DataFrame:
    """Per series: a bucket width in ms giving about ``target_rows`` rows per bucket.

    Widths are ``2^k`` ms, from the series' row count and time span, so a
    hot series gets narrow buckets and a sparse one a single wide bucket.
    Also returns ``_origin``, the series' first time, and ``_rows``.
    """
    target_rows = target_rows or TARGET_BUCKET_ROWS
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last")
    )
    span = F.col("_last") - F.col("_first") + 1
    width = _power_of_two_width(span, F.col("_rows"), target_rows)
    return stats.select(*keys, F.col("_first").alias(ORIGIN), width.alias(WIDTH), "_rows")


def with_series_buckets(
    df: DataFrame, keys: Sequence[str], ts_col: str = "ts_ms", target_rows: int | None = None
) -> DataFrame:
    """Adds ``_bucket``, the start (in ms) of the row's time bucket within its series.

    A series' buckets start at its first tick, and widths come from its average
    density (:func:`series_widths`), so a series of at most ``target_rows`` rows
    is one bucket. Where a series is dense in one period, a bucket may hold many
    more rows than intended; such buckets (over ``REFINE_FACTOR`` times the
    target) are split again with a finer width until none is left or all its
    rows share one millisecond. Only rows of buckets split last are counted
    again. As a bucket's id is its start time, buckets of all widths order
    correctly.
    """
    keys = list(keys)
    target_rows = target_rows or TARGET_BUCKET_ROWS
    widths = stored_once(series_widths(df, keys, ts_col, target_rows), "series_widths")
    if keys:
        layout = df.join(widths.select(*keys, ORIGIN, WIDTH), on=keys, how="left")
    else:
        # A single series: its origin and width are two values.
        row = widths.first()
        layout = df.withColumns({c: F.lit(row[c]).cast("long") for c in (ORIGIN, WIDTH)})
    coarse = F.col(ORIGIN) + F.floor((F.col(ts_col) - F.col(ORIGIN)) / F.col(WIDTH)) * F.col(WIDTH)
    # Only a series this large can hold an oversized bucket.
    unsettled = (widths.agg(F.max("_rows")).first()[0] or 0) > REFINE_FACTOR * target_rows
    recount = layout
    while unsettled:
        counts = recount.groupBy(*keys, coarse.alias("_coarse"), WIDTH).agg(
            F.count(F.lit(1)).alias("_n"), (F.max(ts_col) - F.min(ts_col) + 1).alias("_span")
        )
        # A dense bucket is re-cut from its own start with a finer width.
        fine = F.least(_power_of_two_width(F.col("_span"), F.col("_n"), target_rows), F.col(WIDTH))
        dense = stored_once(
            counts.where(F.col("_n") > REFINE_FACTOR * target_rows)
            .select(*keys, "_coarse", WIDTH, fine.alias("_fine"))
            .where(F.col("_fine") < F.col(WIDTH))
            .drop(WIDTH),
            "dense_buckets",
        )
        unsettled = not dense.isEmpty()
        if unsettled:
            layout = layout.withColumn("_coarse", coarse).join(dense, on=keys + ["_coarse"], how="left")
            cut = F.col("_fine").isNotNull()
            layout = layout.withColumns(
                {
                    ORIGIN: F.when(cut, F.col("_coarse")).otherwise(F.col(ORIGIN)),
                    WIDTH: F.coalesce(F.col("_fine"), F.col(WIDTH)),
                    "_cut": cut,
                }
            ).drop("_coarse", "_fine")
            recount = layout.where("_cut")
    return layout.withColumn(BUCKET, coarse.cast("long")).select(*df.columns, BUCKET)


def _bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts_col: str, target_rows: int | None) -> DataFrame:
    if order[0] != ts_col:
        raise ValueError("the order must start with the bucketed time column")
    return df if BUCKET in df.columns else with_series_buckets(df, keys, ts_col, target_rows)


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    columns: Mapping[str, Callable[[WindowSpec], Column]],
    ts_col: str = "ts_ms",
    target_rows: int | None = None,
) -> DataFrame:
    """Adds window columns whose frames reach back at most ``lookback`` rows.

    ``columns`` maps an output name to a function that, given a window spec
    partitioned per series and ordered by ``order`` (ascending, nulls first),
    returns a window expression, e.g. ``lambda w: F.avg('price').over(
    w.rowsBetween(-5, 0))``. Frames must not reach more than ``lookback``
    rows back, nor forward. ``order`` must start with ``ts_col`` so that the
    buckets follow the order. Rows that already have ``_bucket`` keep it.

    The result has every input row once with the new columns, exactly as a
    window partitioned by ``keys`` alone would give. The rows are shuffled and
    sorted once and written to the shared folder; the first rows of each bucket
    are then mended from the edges alone. The ``lookback`` rows before such a
    row are all edges: rows of its own bucket's head, then the last rows of the
    buckets before it.
    """
    keys = list(keys)
    base = _bucketed(df, keys, order, ts_col, target_rows)
    ascending = [F.col(c).asc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*ascending)
    in_series = Window.partitionBy(*keys).orderBy(*ascending)
    computed = stored_once(
        base.select(
            "*",
            (F.row_number().over(in_bucket) <= lookback).alias("_head"),
            F.lead(F.lit(1), lookback).over(in_bucket).isNull().alias("_tail"),
            *[fn(in_bucket).alias(name) for name, fn in columns.items()],
        ),
        "series_window",
    )
    edges = computed.where(F.col("_head") | F.col("_tail")).drop(*columns)
    mended = edges.select("*", *[fn(in_series).alias(name) for name, fn in columns.items()])
    result = [*base.columns, *columns]
    return computed.where(~F.col("_head")).select(*result).unionByName(mended.where("_head").select(*result))


def previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output: str,
    ts_col: str = "ts_ms",
    target_rows: int | None = None,
) -> DataFrame:
    """Adds ``output``: ``value`` of the series' most recent earlier row where it is not null.

    Earlier means strictly before in ``order`` (which must start with
    ``ts_col`` and be unique per series). Computed per bucket, with the last
    non-null value of earlier buckets carried over one summary row per bucket.
    """
    part = [*keys, BUCKET]
    base = _bucketed(df, keys, order, ts_col, target_rows)
    earlier_rows = (
        Window.partitionBy(*part)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_bucket = base.withColumn("_prev_in", F.last(F.col(value), ignorenulls=True).over(earlier_rows))
    # Last non-null value of each bucket that has one.
    place = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    per_bucket = base.groupBy(*part).agg(F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias("_last"))
    earlier_buckets = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*part, F.last("_last", ignorenulls=True).over(earlier_buckets).alias("_carry"))
    joined = in_bucket.join(carried, on=part, how="left")
    return joined.withColumn(output, F.coalesce("_prev_in", "_carry")).drop("_prev_in", "_carry")
