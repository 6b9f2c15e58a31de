"""Checks on SQL expressions that come from a declaration, made on Spark's parsed tree before any row is read."""

from __future__ import annotations

from collections.abc import Collection, Iterator

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

# Functions that an expression may call. All look at one row only.
FUNCTIONS = {
    "abs", "ceil", "coalesce", "concat", "current_date", "current_timestamp", "date", "floor", "greatest", "if", "ifnull",
    "least", "length", "localtimestamp", "lower", "mod", "nullif", "regexp_extract", "regexp_replace", "replace", "round",
    "substring", "timestamp", "trim", "upper",
}
# What else may stand in a tree, by the names that Spark's parser gives its parts.
OPERATORS = {
    "Literal", "Cast", "CaseWhen", "And", "Or", "Not", "EqualTo", "EqualNullSafe", "LessThan", "LessThanOrEqual", "GreaterThan",
    "GreaterThanOrEqual", "In", "IsNull", "IsNotNull", "Like", "RLike", "Add", "Subtract", "Multiply", "Divide", "Remainder",
    "UnaryMinus", "Concat", "StringTrim",
}


class ExpressionError(ValueError):
    """An expression is not valid SQL, not scalar and row-local, or reads what it does not declare."""


def _nodes(tree) -> Iterator:
    yield tree
    children = tree.children()
    for k in range(children.size()):
        yield from _nodes(children.apply(k))


def check_expression(sql: str, inputs: Collection[str]) -> None:
    """Accept ``sql`` only if it computes one value from one row, by allowed functions, from exactly ``inputs``."""
    try:
        tree = SparkSession.active()._jsparkSession.sessionState().sqlParser().parseExpression(sql)
    except ParseException as error:
        raise ExpressionError(f"not a valid expression: {sql}") from error
    columns, refused, local = set(), set(), True
    for node in _nodes(tree):
        kind = node.getClass().getSimpleName()
        if kind == "UnresolvedAttribute":
            name = node.nameParts().head()
            if name in inputs or name.lower() not in FUNCTIONS:  # current_date needs no parentheses
                columns.add(name)
        elif kind == "UnresolvedFunction":
            name = ".".join(node.nameParts().apply(k) for k in range(node.nameParts().size())).lower()
            if name not in FUNCTIONS:
                refused.add(name)
        elif kind not in OPERATORS:
            local = False
    if refused:
        raise ExpressionError(f"functions {sorted(refused)} are not allowed in {sql}")
    if not local:
        raise ExpressionError(f"not scalar and row-local: {sql}")
    if columns != set(inputs):
        raise ExpressionError(f"{sql} reads {sorted(columns)} but declares {sorted(inputs)}")
