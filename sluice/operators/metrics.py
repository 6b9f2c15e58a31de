"""Governed metrics: declared aggregations evaluated overall and per dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGGREGATIONS = ("count", "count_distinct", "sum", "average", "minimum", "maximum")


@dataclass(frozen=True)
class Metric:
    name: str
    aggregation: str
    field: str | None = None

    def __post_init__(self):
        if self.aggregation not in AGGREGATIONS:
            raise ValueError(f"unknown aggregation {self.aggregation!r}")
        if self.aggregation != "count" and not self.field:
            raise ValueError(f"metric {self.name!r} needs a field")

    def column(self) -> Column:
        f = F.col(self.field) if self.field else None
        expr = {
            "count": lambda: F.count(F.lit(1)),
            "count_distinct": lambda: F.count_distinct(f),
            "sum": lambda: F.sum(f),
            "average": lambda: F.avg(f),
            "minimum": lambda: F.min(f),
            "maximum": lambda: F.max(f),
        }[self.aggregation]()
        return expr.alias(self.name)


def evaluate_metrics(df: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = (), with_total: bool = True) -> DataFrame:
    """One row per group of ``by`` plus, when asked, one total row with null dimensions.

    Groups and the total come from one ``GROUPING SETS`` aggregation, so the table is read once.
    """
    names = [m.name for m in metrics]
    if len(set(names)) != len(names):
        raise ValueError("metric names must be unique")
    aggs = [m.column() for m in metrics]
    if not by:
        return df.agg(*aggs)
    if not with_total:
        return df.groupBy(*by).agg(*aggs)
    return df.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid")).filter(
        (F.col("_gid") == 0) | (F.col("_gid") == (1 << len(by)) - 1)
    ).drop("_gid")
