"""Text helpers: white-space trimming, phone digits, sentinels, Unicode normalization."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Python UDFs of this module are shipped by value, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leading or trailing white space of any kind (spaces, tabs, line breaks).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def phone_digits(c: Column) -> Column:
    """Keep only digits and '+' of a phone number."""
    return F.regexp_replace(c.cast("string"), r"[^0-9+]", "")


def sentinel_to_null(c: Column, sentinel: str = "false") -> Column:
    """A text cell equal to ``sentinel`` means "no value"."""
    return F.when(c != F.lit(sentinel), c).when(c.isNull(), None)


def empty_to_null(c: Column) -> Column:
    """An empty text cell means "no value"."""
    return F.nullif(c, F.lit(""))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Arrow-batched; Spark SQL has no normalize function)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
