"""Data tests: not_null, unique, accepted_values, relationships.

Each test is a count of failing rows (or duplicated values) named ``model.column.kind``. All
tests on one table fold into a single aggregation pass; unique and relationships need one
shuffle each. Messages and results name tests, never row values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class DataTestFailure(AssertionError):
    """One or more data tests failed; the message lists test names only."""


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple = ()
    parent: DataFrame | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.model}.{self.column}.{self.kind}"


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null")


def unique(model: str, column: str) -> Check:
    return Check(model, column, "unique")


def accepted_values(model: str, column: str, values: Sequence) -> Check:
    if not values:
        raise ValueError("accepted_values needs a non-empty list")
    return Check(model, column, "accepted_values", tuple(values))


def relationships(model: str, column: str, parent: DataFrame, parent_column: str) -> Check:
    if parent_column not in parent.columns:
        raise ValueError(f"parent column {parent_column!r} is not declared")
    return Check(model, column, "relationships", parent=parent, parent_column=parent_column)


def _row_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """not_null and accepted_values of one table in one aggregation pass."""
    exprs = []
    for c in checks:
        col = F.col(c.column)
        if c.kind == "not_null":
            exprs.append(F.count_if(col.isNull()).alias(c.name))
        elif c.kind == "accepted_values":
            exprs.append(F.count_if(col.isNotNull() & ~col.isin(*c.values)).alias(c.name))
    if not exprs:
        return None
    wide = df.agg(*exprs)
    names = [e for e in wide.columns]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(f"`{n}`").cast("bigint").alias("failures")) for n in names]))
    return wide.select(stacked.alias("r")).select("r.*")


def _unique(df: DataFrame, c: Check) -> DataFrame:
    dup = (
        df.filter(F.col(c.column).isNotNull())
        .groupBy(c.column).count()
        .filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return dup.select(F.lit(c.name).alias("test_name"), F.col("failures").cast("bigint"))


def _relationships(df: DataFrame, c: Check) -> DataFrame:
    """Child rows whose value has no parent. Child values are counted per value first, so a
    value shared by many rows joins as one row."""
    parent = c.parent.select(F.col(c.parent_column).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    orphans = (
        df.select(F.col(c.column).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
        .join(parent, F.col("_c") == F.col("_p"), "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))
    )
    return orphans.select(F.lit(c.name).alias("test_name"), F.col("failures").cast("bigint"))


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run every check (all of them, even after a failure) and return one row per test."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, cs in by_model.items():
        df = tables[model]
        counts = _row_counts(df, cs)
        if counts is not None:
            parts.append(counts)
        for c in cs:
            if c.kind == "unique":
                parts.append(_unique(df, c))
            elif c.kind == "relationships":
                parts.append(_relationships(df, c))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", "failures", (F.col("failures") == 0).alias("passed"))


def raise_on_failures(results: DataFrame) -> list[str]:
    """Raise once, listing failing test names; return the passing count otherwise."""
    failing = sorted(r["test_name"] for r in results.filter(~F.col("passed")).select("test_name").collect())
    if failing:
        raise DataTestFailure("data tests failed: " + ", ".join(failing))
    return failing
