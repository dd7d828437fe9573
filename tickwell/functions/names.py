"""Normalising catalog names for case- and form-insensitive matching."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Executors may not have this package installed: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(name: str | None) -> str | None:
    """NFC form, surrounding white space removed, lower-cased; None if empty."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).strip().lower()
    return folded or None


@F.pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalized_name(name: Column) -> Column:
    """Column form of :func:`normalize_text`, run Arrow-batched.

    Spark has no built-in Unicode normalisation, so this small helper is the
    one vectorised Python step; it only runs over catalog-sized data.
    """
    return _normalize_names(name)
