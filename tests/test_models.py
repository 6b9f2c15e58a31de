"""Model graph: dependency order, errors before any query, and high-water incremental runs."""

from __future__ import annotations

import pytest

from sluice.plans.models import Model, ModelGraphError, ModelRunner, build_order
from sluice.session import new_run_dir


def test_build_order_and_errors():
    models = [
        Model("c", "SELECT * FROM b", depends_on=["b"]),
        Model("b", "SELECT * FROM a", depends_on=["a"]),
        Model("a", "SELECT 1 AS x", depends_on=[]),
    ]
    assert [m.name for m in build_order(models)] == ["a", "b", "c"]
    assert [m.name for m in build_order(models, selected=["b"])] == ["a", "b"]
    with pytest.raises(ModelGraphError, match="cycle"):
        build_order([Model("a", "", depends_on=["b"]), Model("b", "", depends_on=["a"])])
    with pytest.raises(ModelGraphError, match="unknown"):
        build_order([Model("a", "", depends_on=["missing"])])
    with pytest.raises(ModelGraphError):
        Model("inc", "SELECT 1", materialized="incremental")


def test_incremental_model_skips_late_new_keys(spark):
    runner = ModelRunner(spark, new_run_dir(spark, "model_test"))
    model = Model("inc", "SELECT id, v, c FROM src", "incremental", ["src"], unique_key="id", cursor="c")
    runner.register_source("src", spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, v string, c int"))
    runner.build([model])
    # Second run: an update at the mark, a late new key below it, and a new key above it.
    runner.register_source("src", spark.createDataFrame([(1, "a2", 20), (3, "late", 5), (4, "new", 30)], "id int, v string, c int"))
    out = sorted(tuple(r) for r in runner.build([model])["inc"].collect())
    assert out == [(1, "a2", 20), (2, "b", 20), (4, "new", 30)]


def test_table_model_is_published(spark):
    runner = ModelRunner(spark, new_run_dir(spark, "model_test"))
    runner.register_source("src", spark.createDataFrame([(1,), (2,)], "x int"))
    built = runner.build([Model("t", "SELECT sum(x) AS s FROM src", "table", ["src"])])
    assert built["t"].collect()[0].s == 3
