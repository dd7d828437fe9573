"""Loading jobs: parse stored responses, land ticks and merge them into the warehouse.

The warehouse and bronze inputs are read-only tables. A job that appends to
them keeps its own rows in a folder of its workspace and reads the table as
the input plus that folder, so nothing is copied and the input never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import millis_of_date_text, utc_date_of_millis
from ..operators.merge import DAY_KEY, TICK_KEY, first_delivery_wins, insert_only
from ..operators.ticks import current_ticks
from ..sources.payloads import judged, latest_response_wins, pairs, pairs_of, parsed_once, rejects, rejects_of
from ..sources.runs import parsed_runs, with_bounds
from ..sources.tables import (
    append_table,
    new_workspace,
    overwrite_table,
    path_exists,
    read_path,
    read_table,
    truncate_table,
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
    ]
)
BRONZE_SCHEMA = T.StructType(
    TICK_SCHEMA.fields
    + [T.StructField("run_id", T.LongType()), T.StructField("landed_at", T.TimestampType())]
)
INSERTED_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField("run_id", T.LongType())])


def layered(spark: SparkSession, base: DataFrame, own_path: str, schema: T.StructType) -> DataFrame:
    """A table made of a read-only input and the rows this job appended at ``own_path``."""
    cols = [f.name for f in schema.fields if f.name in base.columns]
    if not path_exists(spark, own_path):
        return base.select(*cols)
    return base.select(*cols).unionByName(read_path(spark, own_path, schema).select(*cols))


# ---------------------------------------------------------------- responses

# DuckDB SQL: every pair of every good response, with its position.
GOOD_PAIRS_SQL = """
good_pairs AS (
    SELECT payload_id, run_id, coin_id, fetched_at, from_s, to_s, pos, CAST(p[1] AS BIGINT) AS ts_ms, p[2] AS price
    FROM (
        SELECT *, unnest(prices) AS p, generate_subscripts(prices, 1) AS pos FROM (
            SELECT *, TRY_CAST(json_extract(body, '$.prices') AS DOUBLE[][]) AS prices
            FROM price_payloads WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
        WHERE prices IS NOT NULL AND len(list_filter(prices, lambda x: x IS NULL OR len(x) < 2)) = 0
    )
)"""


def extract_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (time, price) pair of every good response row."""
    return pairs(read_table(spark, data_dir, "price_payloads")).select("payload_id", "coin_id", "ts_ms", "price")


EXTRACT_PRICE_PAIRS_SQL = f"WITH {GOOD_PAIRS_SQL} SELECT payload_id, coin_id, ts_ms, price FROM good_pairs"


def payload_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Responses that cannot be loaded, with the reason; written to a quarantine table."""
    path = target or f"{new_workspace(spark, 'quarantine')}/payload_rejects"
    return overwrite_table(rejects(read_table(spark, data_dir, "price_payloads")), path)


def payload_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's final response and whether it can be loaded.

    The verdict is computed where the rows are read; only small columns are
    shuffled, never the bodies.
    """
    verdicts = judged(read_table(spark, data_dir, "price_payloads")).select(
        "run_id", "coin_id", "payload_id", "fetched_at", "status", F.col("reason").isNull().alias("ok")
    )
    final = F.max_by(F.struct("payload_id", "status", "ok"), F.struct("fetched_at", "payload_id"))
    return (
        verdicts.groupBy("run_id", "coin_id")
        .agg(F.count_distinct("payload_id").alias("attempts"), final.alias("_f"))
        .select(
            "run_id",
            "coin_id",
            "attempts",
            F.col("_f.payload_id").alias("payload_id"),
            F.col("_f.status").alias("status"),
            F.col("_f.ok").alias("ok"),
        )
    )


def history_range_load(
    spark: SparkSession,
    data_dir: str,
    coin: str = "aurelion",
    from_date: str = "2024-08-01",
    to_date: str = "2024-09-01",
    target: str | None = None,
) -> DataFrame:
    """One coin's prices in ``[from_date, to_date)`` from stored responses; overwrites the history table.

    Bad date arguments raise before any work. For a tick delivered by several
    responses, the latest-fetched response wins.
    """
    lo, hi = millis_of_date_text(from_date), millis_of_date_text(to_date)
    payloads = read_table(spark, data_dir, "price_payloads").where(F.col("coin_id") == F.lit(coin))
    rows = pairs(payloads, keep=["payload_id", "fetched_at"]).where((F.col("ts_ms") >= lo) & (F.col("ts_ms") < hi))
    history = latest_response_wins(rows, ["ts_ms"]).select(
        F.lit(coin).alias("id"), "ts_ms", utc_date_of_millis(F.col("ts_ms")).alias("date"), "price"
    )
    path = target or f"{new_workspace(spark, 'history')}/history"
    return overwrite_table(history, path)


def multi_coin_history_load(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Every coin's history from all stored responses in one job; overwrites the target table.

    Pairs outside their response's requested range are dropped; the latest
    response wins per tick. Bad responses go to a quarantine table.
    """
    root = workspace or new_workspace(spark, "multi_coin_history")
    parsed = parsed_once(read_table(spark, data_dir, "price_payloads"), f"{root}/parsed_payloads")
    overwrite_table(rejects_of(parsed), f"{root}/payload_rejects")
    rows = pairs_of(parsed, keep=["payload_id", "coin_id", "fetched_at", "from_s", "to_s"]).where(
        (F.col("ts_ms") >= F.col("from_s") * 1000) & (F.col("ts_ms") < F.col("to_s") * 1000)
    )
    ticks = latest_response_wins(rows, ["coin_id", "ts_ms"]).select(
        "coin_id", "ts_ms", utc_date_of_millis(F.col("ts_ms")).alias("date"), "price"
    )
    return overwrite_table(ticks, f"{root}/ticks")


MULTI_COIN_HISTORY_LOAD_SQL = f"""
WITH {GOOD_PAIRS_SQL}
SELECT coin_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date, arg_max_null(price, (fetched_at, payload_id, pos)) AS price
FROM good_pairs WHERE ts_ms >= from_s * 1000 AND ts_ms < to_s * 1000
GROUP BY coin_id, ts_ms
"""

HISTORY_RANGE_LOAD_SQL = f"""
WITH {GOOD_PAIRS_SQL}
SELECT 'aurelion' AS id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date, arg_max_null(price, (fetched_at, payload_id, pos)) AS price
FROM good_pairs WHERE coin_id = 'aurelion' AND ts_ms >= 1722470400000 AND ts_ms < 1725148800000
GROUP BY ts_ms
"""


def new_bronze_rows(payloads: DataFrame, judged_already: bool = False) -> DataFrame:
    """Bronze rows of every pair of every good response row, landed at its fetch time."""
    keep = ["coin_id", "run_id", "fetched_at"]
    rows = pairs_of(payloads, keep) if judged_already else pairs(payloads, keep=keep)
    return rows.select(
        "coin_id",
        "ts_ms",
        utc_date_of_millis(F.col("ts_ms")).alias("date"),
        "price",
        "run_id",
        F.col("fetched_at").alias("landed_at"),
    )


def bronze_append_load(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Appends every stored response's pairs to bronze, unmodified and not deduplicated.

    Rejected responses are set aside with their reason. Returns the bronze
    table after the append.
    """
    root = workspace or new_workspace(spark, "bronze_append")
    parsed = parsed_once(read_table(spark, data_dir, "price_payloads"), f"{root}/parsed_payloads")
    overwrite_table(rejects_of(parsed), f"{root}/payload_rejects")
    appended = f"{root}/bronze_appended"
    append_table(new_bronze_rows(parsed, judged_already=True), appended)
    bronze = layered(spark, read_table(spark, data_dir, "bronze_ticks"), appended, BRONZE_SCHEMA)
    return bronze.select("coin_id", "ts_ms", "date", "price", "run_id")


# ------------------------------------------------------------------ merges


def _merge_into_warehouse(
    spark: SparkSession, data_dir: str, keys: Sequence[str], workspace: str | None, job: str
) -> DataFrame:
    root = workspace or new_workspace(spark, job)
    source = read_table(spark, data_dir, "bronze_ticks").select("coin_id", "ts_ms", "date", "price")
    inserted = f"{root}/warehouse_inserted"
    target = layered(spark, read_table(spark, data_dir, "warehouse_ticks"), inserted, TICK_SCHEMA)
    # Land the merge output first: the target must not change while it is read.
    staged = overwrite_table(insert_only(source, target, keys), f"{root}/merge_output")
    append_table(staged, inserted)
    return staged


def warehouse_merge_day_key(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Insert-only merge of bronze into the warehouse on ``(coin_id, stored date)``."""
    return _merge_into_warehouse(spark, data_dir, DAY_KEY, workspace, "merge_day_key")


def warehouse_merge_tick_key(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Insert-only merge of bronze into the warehouse on ``(coin_id, ts_ms)``."""
    return _merge_into_warehouse(spark, data_dir, TICK_KEY, workspace, "merge_tick_key")


WAREHOUSE_MERGE_DAY_KEY_SQL = """
SELECT coin_id, ts_ms, date, price FROM bronze_ticks b
WHERE NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = b.coin_id AND w.date = b.date)
"""

WAREHOUSE_MERGE_TICK_KEY_SQL = """
SELECT coin_id, ts_ms, date, price FROM bronze_ticks b
WHERE NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = b.coin_id AND w.ts_ms = b.ts_ms)
"""


# ------------------------------------------------------------ load cycles


def landing_candidates(runs: DataFrame, payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landing rows of every run with valid arguments, tagged with ``run_id``.

    Pairs of the run's good responses for coins on its list, with ``ts_ms`` in
    ``[run date - 2 days, run date + 1 day)``. With ``dedupe``, one row per
    ``(run_id, coin_id, ts_ms)`` from the latest-fetched response.
    """
    valid = with_bounds(parsed_runs(runs).where(F.col("date_ok") & F.col("list_ok")))
    listed = valid.select("run_id", "from_s", "to_s", F.explode(F.array_distinct("coins")).alias("coin_id"))
    rows = pairs(payloads, keep=["run_id", "payload_id", "coin_id", "fetched_at"]).join(
        listed, on=["run_id", "coin_id"], how="inner"
    )
    rows = rows.where((F.col("ts_ms") >= F.col("from_s") * 1000) & (F.col("ts_ms") < F.col("to_s") * 1000))
    if dedupe:
        rows = latest_response_wins(rows, ["run_id", "coin_id", "ts_ms"])
    return rows.select("run_id", "coin_id", "ts_ms", utc_date_of_millis(F.col("ts_ms")).alias("date"), "price")


class RunArgumentError(ValueError):
    """A load run's date or coin list is malformed."""


def _run_order(runs: DataFrame, payloads: DataFrame) -> list:
    """(run_id, arguments valid, from_s, to_s) of every run with payloads, in trigger order.

    One row per run reaches the driver: the schedule, not the data.
    """
    with_payloads = payloads.select("run_id").distinct()
    ordered = (
        with_bounds(parsed_runs(runs))
        .join(with_payloads, on="run_id", how="left_semi")
        .select("run_id", "triggered_at", (F.col("date_ok") & F.col("list_ok")).alias("ok"), "from_s", "to_s")
        .orderBy("triggered_at", "run_id")
    )
    return [(row.run_id, row.ok, row.from_s, row.to_s) for row in ordered.collect()]


def merge_target(
    spark: SparkSession,
    warehouse: DataFrame,
    inserted: str,
    keys: Sequence[str],
    run_id: int,
    from_s: int,
    to_s: int,
    earlier: Sequence[int] | None = None,
) -> DataFrame:
    """The warehouse rows a landing of ``[from_s, to_s)`` can match, with rows that other runs inserted.

    Landing rows have ``ts_ms`` in the range and ``date`` its UTC day, so an
    equal tick key implies ``ts_ms`` in the range and an equal day key implies
    ``date`` in ``[from date, to date)``. Filtering the target by these is
    exact, reaches the Parquet scans, and prunes the date partitions of the
    inserted rows, so a cycle reads days, not the whole warehouse.

    ``earlier`` names the runs that can have inserted rows in the range. Then
    only their folders are listed, not those of every run so far.
    """
    lo_ms, hi_ms = from_s * 1000, to_s * 1000
    first_day = utc_date_of_millis(F.lit(lo_ms))
    end_day = utc_date_of_millis(F.lit(hi_ms))
    in_days = (F.col("date") >= first_day) & (F.col("date") < end_day)
    in_ticks = (F.col("ts_ms") >= lo_ms) & (F.col("ts_ms") < hi_ms)
    base = warehouse.where(in_ticks if list(keys) == list(TICK_KEY) else in_days).select(*keys)
    if not path_exists(spark, inserted):
        return base
    if earlier is None:
        own = read_path(spark, inserted, INSERTED_SCHEMA)
    elif earlier:
        folders = [f"{inserted}/run_id={run}" for run in earlier]
        own = spark.read.schema(INSERTED_SCHEMA).option("basePath", inserted).parquet(*folders)
    else:
        return base
    own = own.where(in_days & (F.col("run_id") != F.lit(run_id)))
    if list(keys) == list(TICK_KEY):
        own = own.where(in_ticks)
    return base.unionByName(own.select(*keys))


def load_cycle(
    spark: SparkSession,
    candidates: DataFrame,
    run_id: int,
    warehouse: DataFrame,
    root: str,
    keys: Sequence[str],
    from_s: int,
    to_s: int,
    earlier: Sequence[int] | None = None,
) -> None:
    """One cycle: land the run's rows, merge them into the warehouse, then empty landing.

    Safe to repeat after a failure at any step: landing is rebuilt from the
    stored responses, the merge replaces whatever an earlier attempt of this
    cycle inserted, and landing is emptied only after the merge's rows are
    committed. ``earlier`` is described at :func:`merge_target`.
    """
    landing = f"{root}/landing"
    inserted = f"{root}/warehouse_inserted"
    landed = candidates.where(F.col("run_id") == F.lit(run_id)).select("coin_id", "ts_ms", "date", "price")
    landed = overwrite_table(landed, landing)
    # Joined by a shuffle: a broadcast would send the target of every cycle through the driver.
    target = merge_target(spark, warehouse, inserted, keys, run_id, from_s, to_s, earlier).hint("merge")
    overwrite_table(insert_only(landed, target, keys), f"{inserted}/run_id={run_id}", partition_by=["date"])
    truncate_table(spark, landing, TICK_SCHEMA)


def _replay(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    dedupe: bool,
    workspace: str | None,
    job: str,
    stop_after: int | None = None,
) -> DataFrame:
    root = workspace or new_workspace(spark, job)
    runs = read_table(spark, data_dir, "load_runs")
    payloads = read_table(spark, data_dir, "price_payloads")
    order = _run_order(runs, payloads)
    # Parse every response once; each cycle then reads its run's partition.
    staged = f"{root}/landing_candidates"
    fresh = landing_candidates(runs, payloads, dedupe)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        # A task gets few runs, and a run with many rows several tasks.
        overwrite_table(fresh.hint("rebalance", "run_id"), staged, partition_by=["run_id"])
    candidates = read_path(spark, staged, fresh.schema)
    inserted = f"{root}/warehouse_inserted"
    # A run is finished once its merge is committed. A stop may have left its landing rows.
    finished = {run_id for run_id, *_ in order if path_exists(spark, f"{inserted}/run_id={run_id}/_SUCCESS")}
    if finished:
        truncate_table(spark, f"{root}/landing", TICK_SCHEMA)
    warehouse = read_table(spark, data_dir, "warehouse_ticks")
    done_now = 0
    merged: list[tuple] = []  # (run_id, from_s, to_s) of the cycles before
    for run_id, valid, from_s, to_s in order:
        if run_id not in finished:
            if stop_after is not None and done_now >= stop_after:
                break
            if valid:
                earlier = [run for run, start, end in merged if start < to_s and from_s < end]
                load_cycle(spark, candidates, run_id, warehouse, root, keys, from_s, to_s, earlier)
            done_now += 1
        if valid:
            merged.append((run_id, from_s, to_s))
    if not path_exists(spark, inserted):
        return spark.createDataFrame([], INSERTED_SCHEMA).select("run_id", "coin_id", "ts_ms", "date", "price")
    return read_path(spark, inserted, INSERTED_SCHEMA).select("run_id", "coin_id", "ts_ms", "date", "price")


def replay_hourly_runs(
    spark: SparkSession, data_dir: str, workspace: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Runs the load cycle of every fetched run in trigger order, merging on the tick key.

    A rerun with the same ``workspace`` resumes after the last run whose merge
    is committed.
    """
    return _replay(spark, data_dir, TICK_KEY, True, workspace, "replay_tick_key", stop_after=stop_after)


def replay_hourly_runs_day_key(
    spark: SparkSession, data_dir: str, workspace: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Replays every fetched run in order with the day-keyed merge and no landing deduplication."""
    return _replay(spark, data_dir, DAY_KEY, False, workspace, "replay_day_key", stop_after=stop_after)


def backfill_runs(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = TICK_KEY,
    dedupe: bool = True,
    workspace: str | None = None,
) -> DataFrame:
    """All fetched runs' merges computed in one pass, for backfills of many runs.

    Gives the rows the run-by-run replay inserts (the first run in trigger
    order that delivers a new key inserts it) with one parse of the responses,
    one anti-join and one aggregation, instead of one cycle per run; the rows
    are appended to the warehouse's inserted table partitioned by run and date.
    """
    root = workspace or new_workspace(spark, "backfill")
    runs = read_table(spark, data_dir, "load_runs")
    payloads = read_table(spark, data_dir, "price_payloads")
    candidates = landing_candidates(runs, payloads, dedupe)
    # One row per run: its place in trigger order.
    order = runs.select("run_id", F.row_number().over(Window.orderBy("triggered_at", "run_id")).alias("_order"))
    ordered = candidates.join(order, on="run_id")
    inserted = first_delivery_wins(ordered, read_table(spark, data_dir, "warehouse_ticks"), keys, ["_order"])
    rows = inserted.select("coin_id", "ts_ms", "date", "price", "run_id")
    append_table(rows, f"{root}/warehouse_inserted", partition_by=["run_id", "date"])
    return read_path(spark, f"{root}/warehouse_inserted", INSERTED_SCHEMA).select(
        "run_id", "coin_id", "ts_ms", "date", "price"
    )


def hourly_incremental_load(
    spark: SparkSession, data_dir: str, run_id: int | None = None, workspace: str | None = None
) -> DataFrame:
    """One load cycle for one run, merging on the tick key; returns the rows it inserted.

    The default run is the earliest-triggered run that has responses. A run
    with a malformed date or coin list raises and inserts nothing.
    """
    root = workspace or new_workspace(spark, "hourly_load")
    runs = read_table(spark, data_dir, "load_runs")
    payloads = read_table(spark, data_dir, "price_payloads")
    if run_id is None:
        order = _run_order(runs, payloads)
        if not order:
            raise RunArgumentError("no run has responses")
        run_id = order[0][0]
    this_run = F.col("run_id") == F.lit(run_id)
    args = with_bounds(parsed_runs(runs.where(this_run))).select(
        "mydate", "date_ok", "list_ok", "from_s", "to_s"
    ).first()
    if args is None:
        raise RunArgumentError(f"unknown run {run_id}")
    if not args.date_ok:
        raise RunArgumentError(f"run {run_id}: bad date {args.mydate!r}")
    if not args.list_ok:
        raise RunArgumentError(f"run {run_id}: bad coin list")
    candidates = landing_candidates(runs.where(this_run), payloads.where(this_run))
    warehouse = read_table(spark, data_dir, "warehouse_ticks")
    load_cycle(spark, candidates, run_id, warehouse, root, TICK_KEY, args.from_s, args.to_s)
    inserted = read_path(spark, f"{root}/warehouse_inserted", INSERTED_SCHEMA)
    return inserted.where(this_run).select("coin_id", "ts_ms", "date", "price")


# ---------------------------------------------------------- merge previews


def day_key_lost_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bronze ticks a day-keyed merge would never store.

    A tick is lost when the warehouse holds its coin on its UTC day but not the
    tick itself; UTC days of ``ts_ms`` are used on both sides.
    """
    ticks = current_ticks(read_table(spark, data_dir, "bronze_ticks"))
    warehouse = read_table(spark, data_dir, "warehouse_ticks").select(
        "coin_id", "ts_ms", utc_date_of_millis(F.col("ts_ms")).alias("date")
    )
    # The anti-join on the tick key comes first: current ticks are already
    # clustered by it, so only the warehouse side moves.
    return (
        ticks.join(warehouse.select("coin_id", "ts_ms"), on=["coin_id", "ts_ms"], how="left_anti")
        .join(warehouse.select("coin_id", "date"), on=["coin_id", "date"], how="left_semi")
        .select("coin_id", "ts_ms", "date", "price")
    )


DAY_KEY_LOST_TICKS_SQL = """
WITH cur AS (
    SELECT coin_id, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS date,
           max(price) FILTER (WHERE landed_at = last_landed) AS price
    FROM (SELECT *, max(landed_at) OVER (PARTITION BY coin_id, ts_ms) AS last_landed FROM bronze_ticks)
    GROUP BY coin_id, ts_ms
)
SELECT * FROM cur c
WHERE EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = c.coin_id AND CAST(epoch_ms(w.ts_ms) AS DATE) = c.date)
  AND NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = c.coin_id AND w.ts_ms = c.ts_ms)
"""


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source coin: rows, and what the day-keyed and tick-keyed merges would insert.

    Target keys are deduplicated before the left joins, so no source row is
    multiplied; ``new_ticks`` is a distinct count that Spark plans in two
    steps, per (coin, tick) first, so a hot coin is not gathered in one group.
    """
    source = read_table(spark, data_dir, "bronze_ticks").select("coin_id", "ts_ms", "date")
    target = read_table(spark, data_dir, "warehouse_ticks")
    day_keys = target.select("coin_id", "date").distinct().withColumn("_day_hit", F.lit(True))
    tick_keys = target.select("coin_id", "ts_ms").distinct().withColumn("_tick_hit", F.lit(True))
    flagged = source.join(day_keys, on=["coin_id", "date"], how="left").join(tick_keys, on=["coin_id", "ts_ms"], how="left")
    new_tick = F.col("_tick_hit").isNull()
    return flagged.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("_day_hit").isNull(), True)).alias("insert_day_key"),
        F.count(F.when(new_tick, True)).alias("insert_tick_key"),
        F.count_distinct(F.when(new_tick, F.col("ts_ms"))).alias("new_ticks"),
    )


MERGE_PREVIEW_SQL = """
SELECT coin_id, count(*) AS source_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = b.coin_id AND w.date = b.date)) AS insert_day_key,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = b.coin_id AND w.ts_ms = b.ts_ms)) AS insert_tick_key,
       count(DISTINCT ts_ms) FILTER (WHERE NOT EXISTS (SELECT 1 FROM warehouse_ticks w WHERE w.coin_id = b.coin_id AND w.ts_ms = b.ts_ms)) AS new_ticks
FROM bronze_ticks b GROUP BY coin_id
"""
