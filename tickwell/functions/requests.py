"""Building price-history request paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_PATH_PREFIX = "coins/"
HISTORY_PATH_SUFFIX = "/market_chart/range"


def percent_encode(text: Column) -> Column:
    """Percent-encodes every UTF-8 byte except letters, digits, ``-_.~``.

    ``url_encode`` is form encoding; three fix-ups turn it into strict
    percent-encoding: a space becomes ``%20``, ``*`` is encoded and ``~`` is not.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def history_path(coin_id: Column) -> Column:
    """``coins/<coin id, percent-encoded>/market_chart/range``."""
    return F.concat(F.lit(HISTORY_PATH_PREFIX), percent_encode(coin_id), F.lit(HISTORY_PATH_SUFFIX))
