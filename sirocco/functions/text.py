"""Normalisation of free-text place names for matching.

Spark has no Unicode normalisation function, so the key is computed by a
vectorised (Arrow-batched) pandas UDF. Callers apply it to the *distinct*
names of a column and join the keys back, so the Python work is bounded by
the number of distinct names, not by the rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SEPARATORS = re.compile(r"[\s_\-]+")


def name_key(text: str | None) -> str | None:
    """NFC, accents removed, lower case, separators collapsed to one space, trimmed."""
    if text is None:
        return None
    s = unicodedata.normalize("NFC", text)
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    s = _SEPARATORS.sub(" ", s.lower())
    return s.strip()


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def match_key(c) -> Column:
    """Column expression of :func:`name_key`; prefer :func:`with_match_key` on large inputs."""
    col = F.col(c) if isinstance(c, str) else c
    return _name_key_udf(col)


def with_match_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``key`` = :func:`name_key` of ``column``, computed once per distinct value."""
    keys = df.select(column).distinct().withColumn(key, match_key(F.col(column)))
    return df.join(keys, column, "left")
