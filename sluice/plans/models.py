"""SQL models built in dependency order.

A model is one Spark SQL query plus metadata: how it is materialized (a view, a table
published as a new version, or an incremental table) and which other models it reads. Models
refer to each other by name; each built model is registered as a temporary view under its name,
so ``FROM other_model`` in the SQL resolves to it and Catalyst sees one plan across models.
Unknown references and cycles fail before any query runs. Incremental models use the
high-water form: a run takes source rows at or above the stored maximum cursor, keeps the
greatest row per unique key and upserts them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by
from sluice.operators.writes import scd1_upsert
from sluice.sinks.versioned import VersionedTable

MATERIALIZATIONS = ("view", "table", "incremental")


class ModelGraphError(ValueError):
    """Unknown model reference, cycle, or invalid model metadata."""


@dataclass
class Model:
    name: str
    sql: str
    materialized: str = "view"
    depends_on: Sequence[str] = field(default_factory=tuple)
    unique_key: str | None = None
    cursor: str | None = None

    def __post_init__(self):
        if self.materialized not in MATERIALIZATIONS:
            raise ModelGraphError(f"{self.name}: unknown materialization {self.materialized!r}")
        if self.materialized == "incremental" and not (self.unique_key and self.cursor):
            raise ModelGraphError(f"{self.name}: incremental models need unique_key and cursor")


def build_order(models: Sequence[Model], sources: Sequence[str] = (), selected: Sequence[str] | None = None) -> list[Model]:
    """Selected models and their model ancestors in dependency order (depth-first)."""
    by_name = {m.name: m for m in models}
    known = set(by_name) | set(sources)
    for m in models:
        unknown = [d for d in m.depends_on if d not in known]
        if unknown:
            raise ModelGraphError(f"{m.name}: unknown references {unknown}")
    order: list[Model] = []
    state: dict[str, str] = {}

    def visit(name: str, path: list[str]) -> None:
        if name not in by_name:
            return
        if state.get(name) == "done":
            return
        if state.get(name) == "active":
            cycle = path[path.index(name):] + [name]
            raise ModelGraphError("cycle: " + " -> ".join(cycle))
        state[name] = "active"
        for dep in by_name[name].depends_on:
            visit(dep, path + [name])
        state[name] = "done"
        order.append(by_name[name])

    for name in (selected or [m.name for m in models]):
        if name not in by_name:
            raise ModelGraphError(f"unknown model {name!r}")
        visit(name, [])
    return order


class ModelRunner:
    """Builds models into views and versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.built: dict[str, DataFrame] = {}

    def register_source(self, name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(name)
        self.built[name] = df

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def build(self, models: Sequence[Model], selected: Sequence[str] | None = None) -> dict[str, DataFrame]:
        order = build_order(models, sources=list(self.built), selected=selected)
        for m in order:
            query = self.spark.sql(m.sql)
            if m.materialized == "view":
                result = query
            elif m.materialized == "table":
                t = self.table(m.name)
                t.publish(query)
                result = t.read()
            else:
                result = self._incremental(m, query)
            result.createOrReplaceTempView(m.name)
            self.built[m.name] = result
        return {m.name: self.built[m.name] for m in order}

    def _incremental(self, m: Model, query: DataFrame) -> DataFrame:
        t = self.table(m.name)
        stored = t.read()
        cols = query.columns
        rest = sorted(c for c in cols if c not in (m.unique_key, m.cursor))
        order = [F.col(m.cursor), *[F.col(c) for c in rest]]
        if stored is None:
            new = latest_by(query, [m.unique_key], order, cols).select(*cols)
        else:
            mark = stored.agg(F.max(m.cursor).alias("m")).select("m").scalar()
            # An empty target has no mark yet: every row is new.
            taken = query.filter(mark.isNull() | (F.col(m.cursor) >= mark))
            batch = latest_by(taken, [m.unique_key], order, cols).select(*cols)
            new = scd1_upsert(stored.select(*cols), batch, [m.unique_key], [F.lit(0)])
        t.publish(new)
        return t.read()
