"""Deterministic windows: an ordered window must end its ORDER BY with a column known to be
unique within the partition, so ranks and "previous row" never depend on physical order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.window import WindowSpec


class NonDeterministicWindow(ValueError):
    """The window's order has no unique tie-breaker."""


def det_window(partition: Sequence[str], order: Sequence[str | Column], unique: str) -> WindowSpec:
    """Window over ``partition`` ordered by ``order`` then by the unique column ``unique``."""
    if not unique:
        raise NonDeterministicWindow("a unique tie-breaking column is required")
    terms = list(order)
    if not (terms and isinstance(terms[-1], str) and terms[-1] == unique):
        terms.append(unique)
    return Window.partitionBy(*partition).orderBy(*terms)
