"""Graph targets: source projection, field mappings, ordered operations, two-input joins.

A graph target is declared as data (mappings and operations) and compiled into one DataFrame
plan: select only the declared source fields, map them onto target fields, apply the listed
operations in order, and hand the result to a write mode. Wiring is checked before any data is
read: every target field must be mapped exactly once and mappings may only read declared
source fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from dataclasses import field as dc_field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import phone_digits, trim_whitespace
from sluice.operators.expressions import check_expression


class GraphWiringError(ValueError):
    """Fields are mapped twice, not mapped, or read from undeclared sources."""


# Named custom transforms a mapping may call, by registry key.
TRANSFORMS = {
    "transforms.lower": F.lower,
    "transforms.upper": F.upper,
    "transforms.trim": trim_whitespace,
    "transforms.normalize_phone": phone_digits,
}


@dataclass(frozen=True)
class Mapping:
    target: str
    kind: str  # direct | constant | expression | function
    source: str | None = None
    value: Any = None
    sql: str | None = None
    inputs: tuple[str, ...] = ()
    function: str | None = None
    cast_to: str | None = None

    def column(self) -> Column:
        if self.kind == "direct":
            c = F.col(self.source)
        elif self.kind == "constant":
            c = F.lit(self.value)
        elif self.kind == "expression":
            c = F.expr(self.sql)
        elif self.kind == "function":
            c = TRANSFORMS[self.function](F.col(self.source))
        else:
            raise GraphWiringError(f"unknown mapping kind {self.kind!r}")
        if self.cast_to:
            c = c.try_cast(self.cast_to)
        return c.alias(self.target)

    def reads(self) -> tuple[str, ...]:
        if self.kind in ("direct", "function"):
            return (self.source,)
        if self.kind == "expression":
            return self.inputs
        return ()


def direct(target: str, source: str, cast_to: str | None = None) -> Mapping:
    return Mapping(target, "direct", source=source, cast_to=cast_to)


def constant(target: str, value: Any, cast_to: str | None = None) -> Mapping:
    return Mapping(target, "constant", value=value, cast_to=cast_to)


def expression(target: str, sql: str, inputs: Sequence[str], cast_to: str | None = None) -> Mapping:
    return Mapping(target, "expression", sql=sql, inputs=tuple(inputs), cast_to=cast_to)


def function(target: str, name: str, source: str) -> Mapping:
    if name not in TRANSFORMS:
        raise GraphWiringError(f"unknown transform {name!r}")
    return Mapping(target, "function", source=source, function=name)


def check_wiring(source_fields: Sequence[str], target_fields: Sequence[str], mappings: Sequence[Mapping]) -> None:
    """Each target field mapped exactly once; mappings read declared source fields only, and their
    expressions compute one value from one row."""
    targets = [m.target for m in mappings]
    twice = sorted({t for t in targets if targets.count(t) > 1})
    unmapped = sorted(set(target_fields) - set(targets))
    unknown_target = sorted(set(targets) - set(target_fields))
    unknown_source = sorted({r for m in mappings for r in m.reads() if r not in source_fields})
    if twice or unmapped or unknown_target or unknown_source:
        raise GraphWiringError(
            f"mapped twice {twice}, unmapped {unmapped}, undeclared targets {unknown_target}, "
            f"undeclared sources {unknown_source}"
        )
    for m in mappings:
        if m.kind == "expression":
            check_expression(m.sql, m.inputs)


def project_source(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep only the declared source fields (the scan then reads only these columns)."""
    if not fields:
        raise GraphWiringError("a source must declare at least one field")
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise GraphWiringError(f"declared source fields missing: {missing}")
    return df.select(*fields)


def map_fields(df: DataFrame, mappings: Sequence[Mapping], target_fields: Sequence[str]) -> DataFrame:
    check_wiring(df.columns, target_fields, mappings)
    by_target = {m.target: m for m in mappings}
    return df.select(*[by_target[t].column() for t in target_fields])


# Operations -----------------------------------------------------------------------------------

@dataclass(frozen=True)
class Condition:
    field: str
    op: str  # eq ne gt gte lt lte in not_in is_null is_not_null
    value: Any = None

    def column(self) -> Column:
        c = F.col(self.field)
        op = self.op
        if op in ("is_null", "is_not_null"):
            if self.value is not None:
                raise ValueError(f"{op} takes no value")
            return c.isNull() if op == "is_null" else c.isNotNull()
        if op in ("in", "not_in"):
            if not isinstance(self.value, (list, tuple)) or not self.value:
                raise ValueError(f"{op} needs a non-empty list")
            return c.isin(*self.value) if op == "in" else ~c.isin(*self.value)
        v = F.lit(self.value)
        return {"eq": c == v, "ne": c != v, "gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v}[op]


@dataclass(frozen=True)
class Operation:
    kind: str  # trim_whitespace | truncate_string | default_value | filter_rows
    field: str | None = None
    max_length: int | None = None
    value: Any = None
    conditions: tuple[Condition, ...] = dc_field(default_factory=tuple)
    logic: str = "all"


def trim(field_name: str) -> Operation:
    return Operation("trim_whitespace", field=field_name)


def truncate(field_name: str, max_length: int) -> Operation:
    if max_length < 0:
        raise ValueError("max_length must be >= 0")
    return Operation("truncate_string", field=field_name, max_length=max_length)


def default(field_name: str, value: Any) -> Operation:
    return Operation("default_value", field=field_name, value=value)


def filter_rows(conditions: Sequence[Condition], logic: str = "all") -> Operation:
    if logic not in ("all", "any") or not conditions:
        raise ValueError("filter_rows needs conditions and logic 'all' or 'any'")
    return Operation("filter_rows", conditions=tuple(conditions), logic=logic)


def combined(conditions: Sequence[Condition], logic: str) -> Column:
    """AND or OR of the conditions under SQL three-valued logic (unknown drops the row)."""
    op = (lambda a, b: a & b) if logic == "all" else (lambda a, b: a | b)
    return reduce(op, [c.column() for c in conditions])


def apply_operations(df: DataFrame, ops: Sequence[Operation]) -> DataFrame:
    """Apply operations in listed order; the schema stays the same."""
    types = dict(df.dtypes)
    for op in ops:
        if op.kind == "filter_rows":
            df = df.filter(combined(op.conditions, op.logic))
            continue
        if op.field not in types:
            raise GraphWiringError(f"operation on unknown field {op.field!r}")
        c = F.col(op.field)
        if op.kind == "trim_whitespace":
            if types[op.field] != "string":
                raise GraphWiringError("trim_whitespace needs a string field")
            new = trim_whitespace(c)
        elif op.kind == "truncate_string":
            if types[op.field] != "string":
                raise GraphWiringError("truncate_string needs a string field")
            new = F.substring(c, 1, op.max_length) if op.max_length > 0 else F.when(c.isNotNull(), F.lit(""))
        elif op.kind == "default_value":
            new = F.coalesce(c, F.lit(op.value).cast(types[op.field]))
        else:
            raise GraphWiringError(f"unknown operation {op.kind!r}")
        df = df.withColumn(op.field, new)
    return df


def join_inputs(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], how: str) -> DataFrame:
    """Two-input equality join on declared key pairs; null keys never match.

    Right and full joins are an inner or left join plus the right rows without a match: Spark can split a key
    that holds many rows of the left side in each of these, but not in a right or full outer join.
    """
    if how not in ("inner", "left", "right", "full"):
        raise GraphWiringError(f"unknown join type {how!r}")
    if not keys:
        raise GraphWiringError("a join needs at least one key pair")
    cond = reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in keys])
    if how in ("inner", "left"):
        return left.join(right, on=cond, how=how)
    found = left.select(*[F.col(lk).alias(f"_key{i}") for i, (lk, _) in enumerate(keys)]).distinct()
    same = reduce(lambda a, b: a & b, [right[rk] == found[f"_key{i}"] for i, (_, rk) in enumerate(keys)])
    alone = right.join(found, on=same, how="left_anti")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    return left.join(right, on=cond, how="left" if how == "full" else "inner").union(alone.select(*absent, *[F.col(c) for c in right.columns]))
