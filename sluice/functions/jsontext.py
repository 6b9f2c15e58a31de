"""Canonical JSON text: keys sorted by code point at every level, no white space, ',' and ':'
separators, standard escapes with every non-ASCII character as a lower-case \\uXXXX escape,
integers in plain decimal, and no non-finite numbers.

Spark's ``to_json`` keeps non-ASCII characters raw and has no key sorting for arbitrary JSON,
so this one step runs as an Arrow-batched pandas UDF with the standard library's JSON codec;
everything around it (selection, validity flags, joins) stays in Spark.
"""

from __future__ import annotations

import sys

import json
import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Python UDFs of this module are shipped by value, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(f"non-finite number {name}")


def _has_non_finite(value) -> bool:
    if isinstance(value, float):
        return not math.isfinite(value)
    if isinstance(value, dict):
        return any(_has_non_finite(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_non_finite(v) for v in value)
    return False


def canonical_json_text(text: str | None, drop_keys: tuple[str, ...] = ()) -> str | None:
    """Canonical text of a JSON document, or None when it is not valid strict JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    if _has_non_finite(value):
        return None
    if drop_keys and isinstance(value, dict):
        value = {k: v for k, v in value.items() if k not in drop_keys}
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True, allow_nan=False)


@F.pandas_udf(T.StringType())
def canonical_json(s: pd.Series) -> pd.Series:
    """Canonical JSON text per value; null for null or invalid JSON."""
    return s.map(canonical_json_text)


@F.pandas_udf(T.StringType())
def canonical_json_without_links(s: pd.Series) -> pd.Series:
    """Canonical JSON text of a record object with its 'links' member removed."""
    return s.map(lambda t: canonical_json_text(t, ("links",)))
