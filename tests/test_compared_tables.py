"""Comparing copies of a table by their digests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sluice import jobs
from sluice.plans import opportunities as opp
from sluice.session import new_run_dir
from sluice.sinks.compared import ComparedTable, differences, differing_leaves, rows_in
from sluice.sources.tables import read_landed
from tests.conftest import data_dir


def published(spark, rows, leaf_rows=50):
    table = ComparedTable(spark, new_run_dir(spark, "compared_test"), "id", leaf_rows)
    table.publish(rows)
    return table


def test_only_ranges_that_differ_are_read(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).cast("string").alias("b"), F.when(F.col("id") % 5 > 0, "x").alias("a"))
    edited = rows.filter("id <> 17").withColumns({  # 23 moves a value to the next column, 30 loses one
        "a": F.when(F.col("id") == 23, F.lit(None)).otherwise(F.col("a")),
        "b": F.when(F.col("id") == 23, "x").when(F.col("id") == 30, None).otherwise(F.col("b"))}).union(spark.sql("SELECT 9999L, 'b', 'a'"))
    full, same, other = published(spark, rows), published(spark, rows.orderBy(F.rand()), 200), published(spark, edited, 200)
    assert differing_leaves(full, same)[0].count() == 0 and differences(full, same).count() == 0
    assert sorted(map(tuple, differences(full, other).collect())) == [
        (17, "missing", []), (23, "changed", ["a", "b"]), (30, "changed", ["b"]), (9999, "extra", [])]
    leaves, bits = differing_leaves(full, other)
    read = rows_in(full, leaves, bits)
    assert leaves.count() <= 4 and read.count() < 5000 / 4
    assert re.search(r"PartitionFilters: \[[^]]*_folder#\d+L? (IN|=)", read._jdf.queryExecution().toString())
    nothing = published(spark, rows.limit(0))
    assert differences(full, nothing).groupBy("difference").count().collect() == [("missing", 5000)]
    full.data.publish(rows.withColumns({"_leaf": F.lit(0), "_folder": F.lit(0)}))
    with pytest.raises(RuntimeError, match="another version"):
        differences(full, other)


def test_model_drift_equals_a_plain_comparison(spark):
    base = data_dir("odd")
    changes = read_landed(spark, base, "opportunity_changes")
    full, model = ({r["Id"]: r.asDict() for r in table(changes).collect()} for table in (opp.replace_current, opp.model_highwater))
    wanted = [(k, "missing", []) for k in full.keys() - model.keys()] + [(k, "extra", []) for k in model.keys() - full.keys()]
    for k in full.keys() & model.keys():
        columns = sorted(c for c, v in full[k].items() if v != model[k][c])
        wanted += [(k, "changed", columns)] * bool(columns)
    assert wanted and sorted(map(tuple, jobs.opportunity_model_drift(spark, base).collect()), key=repr) == sorted(wanted, key=repr)
