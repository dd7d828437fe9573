"""Date and epoch arithmetic that never depends on the session time zone.

All instants are epoch milliseconds (``ts_ms``) or epoch seconds; calendar
dates are UTC days computed by integer arithmetic, so a session in any zone
gets the same answer.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# Run dates are year-month-day text; month and day may lack a leading zero.
RUN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_run_date(text: Column) -> Column:
    """Date of a ``YYYY-M-D`` string, or null when the text is not a real date.

    Surrounding spaces, other layouts and impossible days (``2024-02-30``)
    give null instead of raising.
    """
    return F.when(text.rlike(RUN_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def utc_date_of_millis(ts_ms: Column) -> Column:
    """UTC calendar date containing the instant ``ts_ms`` ms after the epoch."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_number(ts_ms: Column) -> Column:
    """Days since 1970-01-01 of the UTC day holding ``ts_ms`` (a bigint)."""
    return F.floor(ts_ms / F.lit(MS_PER_DAY))


def epoch_seconds_of_date(day: Column) -> Column:
    """Midnight UTC of a date, in epoch seconds."""
    return F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY)


def epoch_millis_of_date(day: Column) -> Column:
    """Midnight UTC of a date, in epoch milliseconds."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)


def millis_of_timestamp(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column (an absolute instant)."""
    return F.unix_millis(ts)


def timestamp_of_millis(ts_ms: Column) -> Column:
    """Timestamp (an absolute instant) of epoch milliseconds."""
    return F.timestamp_millis(ts_ms)


def lookback_range(run_date: Column, days_before: int = 2, days_after: int = 1) -> tuple[Column, Column]:
    """The run's request range ``[run_date - days_before, run_date + days_after)``."""
    return F.date_sub(run_date, days_before), F.date_add(run_date, days_after)


def millis_of_date_text(text: str) -> int:
    """Midnight UTC of a ``YYYY-M-D`` string, in epoch ms; raises on bad text.

    Used for job parameters, which must fail loudly rather than load nothing.
    """
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        raise ValueError(f"not a year-month-day date: {text!r}")
    year, month, day = (int(part) for part in text.split("-"))
    day_value = _dt.date(year, month, day)
    return (day_value - _dt.date(1970, 1, 1)).days * MS_PER_DAY
