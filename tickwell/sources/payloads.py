"""Price-history responses: verdicts, rejects and price pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import explode_pairs, with_payload_verdict
from ..operators.pick import pick_first
from .tables import overwrite_table

REJECT_COLUMNS = ["payload_id", "run_id", "coin_id", "status", "reason"]


def judged(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``_pairs`` (parsed prices) and ``reason`` (null when good)."""
    return with_payload_verdict(payloads)


def parsed_once(payloads: DataFrame, path: str) -> DataFrame:
    """Judged payloads without their bodies, written once to ``path`` and read back.

    Jobs that need both the rejects and the pairs parse every body once this
    way instead of twice.
    """
    return overwrite_table(judged(payloads).drop("body"), path)


def rejects(payloads: DataFrame) -> DataFrame:
    """Payload rows that cannot be loaded, with the reason; repeats included."""
    return rejects_of(judged(payloads))


def rejects_of(judged_payloads: DataFrame) -> DataFrame:
    """Rejects of already judged payloads."""
    return judged_payloads.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def pairs(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per price pair of every good payload row (repeats yield pairs again).

    Columns: ``keep`` (payload columns, default ``payload_id, coin_id``),
    ``pos`` (1-based position in the array), ``ts_ms`` and ``price``.
    """
    return pairs_of(judged(payloads), keep)


def pairs_of(judged_payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pairs of already judged payloads (see :func:`pairs`)."""
    keep = keep or ["payload_id", "coin_id"]
    return explode_pairs(judged_payloads.where(F.col("reason").isNull()), keep)


def latest_response_wins(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the pair from the latest-fetched payload.

    Ties on ``fetched_at`` go to the larger ``payload_id``, then to the later
    position in the array. Null prices are kept.
    """
    order = [("fetched_at", False), ("payload_id", False), ("pos", False)]
    return pick_first(rows, keys, order, "price").drop("fetched_at")
