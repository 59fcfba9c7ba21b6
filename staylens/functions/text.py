"""Normalization of place names from the hotel list.

Hotel names and cities arrive with mixed case, surrounding spaces and accents
both composed and decomposed. Spark has no Unicode normalization function, so
this one is a vectorized pandas UDF. Apply it to the hotel list (a dimension
table) before joining, never to the booking feed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalize_place(names: pd.Series) -> pd.Series:
    """Trim white space, compose accents (NFC) and lower-case."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower(),
        na_action="ignore")


def country_code(country: Column | str) -> Column:
    """Two-letter country code, trimmed and upper-cased."""
    c = F.col(country) if isinstance(country, str) else country
    return F.upper(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
