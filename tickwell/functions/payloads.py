"""Parsing price-history responses.

A response is *good* when its status is 200 and its body is a JSON object whose
``prices`` member is an array of arrays with at least two elements each (an
empty array is good). Element 1 is the tick time in epoch ms, element 2 the
price, which may be null. Other members are ignored, whatever their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# View of one series of a body. Elements are read as text, so that one that is no
# number leaves the shape of the others to be judged.
SERIES_SCHEMA = "array<struct<{member}: array<array<string>>>>"
# Untyped view used only to tell "no prices member" from "bad elements".
RAW_PRICE_BODY_SCHEMA = "array<struct<prices: array<string>>>"
STRICT_JSON = {"allowNonNumericNumbers": "false"}

REASON_STATUS = "status"
REASON_NO_PRICES = "no_prices"
REASON_SHORT_PAIR = "short_pair"


def only_value(body: Column, schema: str, last: str) -> Column:
    """The body read by an array schema of one element, or null if more than one JSON value stands in it.

    In brackets, anything that follows a value makes it a longer array or none.
    ``last`` is the sign that must end the value.
    """
    ends = F.rtrim(body, F.lit(" \t\r\n")).endswith(last)
    values = F.from_json(F.when(ends, F.concat(F.lit("["), body, F.lit("]"))), schema, STRICT_JSON)
    single = F.filter(F.array(values), lambda found: F.size(found) == 1)  # names the parsed body once, so it is parsed once
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def series_pairs(body: Column, member: str = "prices") -> Column:
    """``array<array<double>>`` of a member of the body such as ``prices``, null if absent.

    Elements that are no finite number become null. Nothing but white space may
    follow the object.
    """
    pairs = only_value(body, SERIES_SCHEMA.format(member=member), "}").getField(member)
    number = lambda x: F.when(x.rlike("^-?[0-9]"), x.try_cast("double"))
    return F.transform(pairs, lambda pair: F.transform(pair, number))


def has_short_pair(pairs: Column) -> Column:
    """True when some element is not an array of at least two elements."""
    return F.exists(pairs, lambda p: p.isNull() | (F.size(p) < 2))


def with_payload_verdict(payloads: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Adds ``_pairs`` (parsed prices) and ``reason`` (null for a good payload).

    ``reason`` is ``status`` for a non-200 response, ``no_prices`` when the body
    is not an object with an array member ``prices``, and ``short_pair`` when
    some element of ``prices`` is not an array of at least two elements. The
    untyped parse runs only for the rare bodies the typed parse rejects.
    """
    parsed = payloads.withColumn(
        "_pairs", F.when(F.col(status) == 200, series_pairs(F.col(body)))
    )
    raw_prices = only_value(F.col(body), RAW_PRICE_BODY_SCHEMA, "}").getField("prices")
    reason = (
        F.when(F.col(status).isNull() | (F.col(status) != 200), F.lit(REASON_STATUS))
        .when(F.col("_pairs").isNotNull(), F.when(has_short_pair(F.col("_pairs")), F.lit(REASON_SHORT_PAIR)))
        .when(raw_prices.isNull(), F.lit(REASON_NO_PRICES))
        .otherwise(F.lit(REASON_SHORT_PAIR))
    )
    return parsed.withColumn("reason", reason)


def explode_pairs(good: DataFrame, keep: list[str]) -> DataFrame:
    """One row per pair of good payloads: ``keep`` columns, ``pos``, ``ts_ms``, ``price``.

    ``pos`` is the 1-based position of the pair in the array, used to break
    ties within one response.
    """
    exploded = good.select(*keep, F.posexplode("_pairs").alias("pos", "_pair"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).alias("pos"),
        F.get(F.col("_pair"), 0).cast("long").alias("ts_ms"),
        F.get(F.col("_pair"), 1).alias("price"),
    )
