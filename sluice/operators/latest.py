"""Keep the latest row per key.

``latest_by`` is an aggregation, not a window: it takes the maximum of a struct whose leading
fields are the ordering terms, so Spark combines partial maxima on the map side before the
shuffle. A hot key that holds a large share of the rows therefore reaches its reducer as one
partial row per input partition instead of as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` terms compare left to right with nulls lowest, so a null term ranks below every
    value. Pass ``F.desc``-style reversal as a negated or inverted expression when a term must
    prefer smaller values. ``columns`` are the value columns kept (default: all but ``keys``).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)],
    )
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_m"))
    return agg.select(*keys, *[F.col(f"_m._v{i}").alias(c) for i, c in enumerate(columns)])


def columns_desc_terms(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Ordering terms "remaining columns in ascending name order, greater value first"."""
    return [F.col(n) for n in sorted(names)]
