"""Partitioned and clustered layouts: what filters leave unread, and that no row is lost."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sluice import jobs
from sluice.plans import opportunities as opp
from sluice.session import new_run_dir
from sluice.sinks.clustering import period, publish_clustered
from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import read_landed
from tests.conftest import data_dir


def files_that_may_hold(table, column, value):
    """Files whose least and greatest value leave room for ``value``."""
    spans = table.groupBy(F.input_file_name().alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return spans.filter((F.col("low") <= F.lit(value)) & (F.col("high") >= F.lit(value))).count()


def test_a_filter_on_any_clustering_column_skips_most_files(spark):
    changes = read_landed(spark, data_dir("sf0.1"), "opportunity_changes").withColumn("extracted_at", F.lit("2026-03-05 01:00:00").cast("timestamp"))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'layout_test')}/t")
    publish_clustered(table, changes, opp.LOOKUP_COLUMNS, time_column="extracted_at", file_rows=300)
    stored = table.read()
    files = stored.select(F.input_file_name()).distinct().count()
    row = changes.filter(f"Id <> '{opp.DEFAULT_LOOKUP_KEY}' and AccountId is not null and OwnerId is not null").orderBy(F.xxhash64("Id")).first()
    left = {c: files_that_may_hold(table.read(), c, row[c]) for c in opp.LOOKUP_COLUMNS}
    assert files > 400 and max(left.values()) < files * 0.4, (files, left)
    assert stored.drop("period").exceptAll(changes.select(*stored.columns[:-1])).count() == 0 and stored.count() == changes.count()


def test_periods_and_refused_layouts(spark):
    at = spark.sql("SELECT TIMESTAMP '2026-03-05 13:45:00' AS at")
    found = at.select(*[period("at", u).cast("string") for u in ("hour", "day", "month", "year")]).first()
    assert tuple(found) == ("2026-03-05 13:00:00", "2026-03-05", "2026-03-01", "2026-01-01")
    table = VersionedTable(spark, f"{new_run_dir(spark, 'layout_test')}/t")
    for columns, options in ((["at", "at"], {}), ([], {}), (["at"], {"unit": "week"}), (["at"], {"partition": "at"})):
        with pytest.raises(ValueError):
            publish_clustered(table, at, columns, time_column="at", **options)
    publish_clustered(table, at.limit(0), ["at"], time_column="at")
    assert table.read().count() == 0


def test_snapshots_compare_with_the_days_of_the_batch_only(spark):
    base, root = data_dir("odd"), new_run_dir(spark, "snapshot_test")
    changes = read_landed(spark, base, "opportunity_changes")
    stored = jobs.opportunity_snapshot_append(spark, base, root)
    rows = changes.distinct().count()
    assert stored.count() == rows and jobs.opportunity_snapshot_append(spark, base, root).count() == rows
    day = stored.agg(F.max("snapshot_date")).first()[0]
    batch = changes.withColumn("snapshot_date", F.to_date("extracted_at")).filter(F.col("snapshot_date") == F.lit(day))
    left = opp.snapshot_append_rows(stored, batch.withColumn("Name", F.lit("renamed")))
    assert left.count() == batch.withColumn("Name", F.lit("renamed")).distinct().count() > 0
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_date#\d+ = ", left._jdf.queryExecution().executedPlan().toString())
