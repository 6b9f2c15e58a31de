"""Graph target wiring checks, ordered operations and SQL three-valued filter logic."""

from __future__ import annotations

import pytest

from sluice.operators import graph
from sluice.operators.expressions import ExpressionError


def test_wiring_errors():
    with pytest.raises(graph.GraphWiringError):
        graph.check_wiring(["a"], ["x", "y"], [graph.direct("x", "a")])
    with pytest.raises(graph.GraphWiringError):
        graph.check_wiring(["a"], ["x"], [graph.direct("x", "a"), graph.constant("x", 1)])
    with pytest.raises(graph.GraphWiringError):
        graph.check_wiring(["a"], ["x"], [graph.direct("x", "b")])


def test_operations_apply_in_order(spark):
    df = spark.createDataFrame([("  padded name that is long  ", None, 1), ("x", "kept", None)], "name string, ind string, n int")
    ops = [graph.trim("name"), graph.truncate("name", 6), graph.default("ind", "Unknown"),
           graph.filter_rows([graph.Condition("n", "ne", 2)], "all")]
    got = [tuple(r) for r in graph.apply_operations(df, ops).collect()]
    assert got == [("padded", "Unknown", 1)]


def test_filter_three_valued_logic(spark):
    df = spark.createDataFrame([(None,), ("Web",), ("Other",), ("Ads",)], "src string")
    keep = graph.apply_operations(df, [graph.filter_rows([graph.Condition("src", "not_in", ["Web", "Other"])])])
    assert [r.src for r in keep.collect()] == ["Ads"]
    anyop = graph.apply_operations(df, [graph.filter_rows([graph.Condition("src", "ne", "Web"), graph.Condition("src", "is_null")], "any")])
    assert sorted(str(r.src) for r in anyop.collect()) == ["Ads", "None", "Other"]


def test_expressions_are_checked_before_rows_are_read(spark):
    def wired(sql, *inputs):
        graph.check_wiring(["a", "b"], ["x"], [graph.expression("x", sql, inputs)])

    wired("CASE WHEN a > 1 THEN upper(b) ELSE nullif(trim(b), '') END || CAST(a % 2 AS string)", "a", "b")
    wired("current_date")
    for sql, inputs, message in [
        ("sum(a)", ["a"], "not allowed"), ("java_method('java.lang.System', 'exit')", [], "not allowed"), ("row_number() OVER (ORDER BY a)", ["a"], "not allowed"),
        ("lower(a) OVER (ORDER BY a)", ["a"], "row-local"), ("(SELECT 1)", [], "row-local"), ("a IN (SELECT b FROM t)", ["a"], "row-local"),
        ("*", [], "valid|row-local"), ("a +", ["a"], "valid"), ("a + b", ["a"], "declares"), ("a", ["a", "b"], "declares"), ("a + 1 AS c", ["a"], "row-local"),
    ]:
        with pytest.raises(ExpressionError, match=message):
            wired(sql, *inputs)


def test_joins_return_rows(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "d")], "k int, l string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], "id int, r string")
    both = [(2, "b", 2, "x"), (2, "d", 2, "x")]
    alone_left, alone_right = [(1, "a", None, None), (None, "c", None, None)], [(None, None, 3, "y"), (None, None, None, "z")]
    wanted = {"inner": both, "left": both + alone_left, "right": both + alone_right, "full": both + alone_left + alone_right}
    for how, rows in wanted.items():
        assert sorted(map(tuple, graph.join_inputs(left, right, [("k", "id")], how).collect()), key=repr) == sorted(rows, key=repr), how
