"""Incremental source reads: the inclusive cursor filter and the next watermark.

A cursor is a timestamp, a sequence number or an opaque token. Timestamps and sequences are
ordered, so a run reads rows at or after the stored cursor (inclusive: rows at the boundary
are read again and deduplicated by the write mode) and the new watermark is the greatest
cursor seen, never below the stored one. Opaque tokens cannot be ordered: such an endpoint is
always read in full and keeps no watermark. A full refresh ignores the stored cursor but still
records the greatest cursor it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURSOR_KINDS = ("timestamp", "sequence", "opaque")


class CursorKindError(ValueError):
    """Unknown cursor kind, or a missing cursor field."""


def _typed(value, kind: str) -> Column:
    return F.lit(value).try_cast("timestamp") if kind == "timestamp" else F.lit(value).try_cast("bigint")


def read_since(df: DataFrame, cursor: str, kind: str, since=None, full_refresh: bool = False) -> DataFrame:
    """Rows to read this run; the filter reaches the Parquet scan when ``cursor`` is a column."""
    if kind not in CURSOR_KINDS:
        raise CursorKindError(f"unknown cursor kind {kind!r}")
    if not cursor or cursor not in df.columns:
        raise CursorKindError("an incremental read needs a cursor field")
    if kind == "opaque" or full_refresh or since is None:
        return df
    return df.filter(F.col(cursor) >= _typed(since, kind))


def next_watermark(read: DataFrame, cursor: str, kind: str, since=None) -> Column | None:
    """Scalar column: the greatest cursor read, never below ``since``; None for opaque tokens."""
    if kind == "opaque":
        return None
    seen = read.agg(F.max(cursor).alias("m")).select("m").scalar()
    return seen if since is None else F.greatest(seen, _typed(since, kind))
