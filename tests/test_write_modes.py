"""Write modes on small hand-built batches, and the laws they must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import writes
from sluice.operators.latest import latest_by
from sluice.sinks import bucketed
from sluice.sinks.bucketed import BucketedTable
from sluice.sinks.versioned import VersionedTable, VersionMarkers
from sluice.session import new_run_dir

SCHEMA = "id string, v string, cursor long, seq long"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scd1_last_record_wins_and_rerun_is_noop(spark):
    b1 = spark.createDataFrame([("a", "x", 1, 1), ("a", "y", 1, 2), ("b", None, 1, 3)], SCHEMA)
    t1 = writes.scd1_upsert(None, b1, ["id"], ["seq"])
    assert rows(t1) == [("a", "y", 1, 2), ("b", None, 1, 3)]
    b2 = spark.createDataFrame([("b", "z", 2, 4), ("c", "w", 2, 5)], SCHEMA)
    t2 = writes.scd1_upsert(t1, b2, ["id"], ["seq"])
    assert rows(t2) == [("a", "y", 1, 2), ("b", "z", 2, 4), ("c", "w", 2, 5)]
    assert rows(writes.scd1_upsert(t2, b2, ["id"], ["seq"])) == rows(t2)


def test_guarded_upsert_ignores_late_rows(spark):
    stored = spark.createDataFrame([("a", "new", 10, 1), ("b", "old", None, 2)], SCHEMA)
    batch = spark.createDataFrame([("a", "late", 5, 3), ("b", "any", 1, 4), ("c", "ins", 1, 5), ("a", "tie", 10, 6)], SCHEMA)
    out = writes.guarded_upsert(stored, batch, ["id"], "cursor", ["seq"])
    assert rows(out) == [("a", "tie", 10, 6), ("b", "any", 1, 4), ("c", "ins", 1, 5)]


def test_snapshot_append_collapses_and_is_idempotent(spark):
    schema = "id string, v string, snap timestamp"
    t0 = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame([("a", None, t0), ("a", None, t0), ("b", "x", t0)], schema)
    first = writes.snapshot_append(None, batch, "snap")
    assert first.count() == 2
    again = writes.snapshot_append(first, batch, "snap")
    assert again.count() == 0


def test_scd2_history_keeps_one_current_version(spark):
    schema = "id string, v string, seq long"
    t1, t2, t3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    h = writes.scd2_apply(None, spark.createDataFrame([("a", "x", 1), ("b", None, 2)], schema), ["id"], ["seq"], F.lit(t1))
    h = writes.scd2_apply(h, spark.createDataFrame([("a", "y", 3), ("b", None, 4)], schema).drop("seq").withColumn("seq", F.lit(1).cast("long")), ["id"], ["seq"], F.lit(t2))
    h = writes.scd2_apply(h, spark.createDataFrame([("a", "y", 5)], schema).drop("seq").withColumn("seq", F.lit(1).cast("long")), ["id"], ["seq"], F.lit(t3))
    got = sorted((r.id, r.v, r.valid_from, r.valid_to, r.is_current) for r in h.collect())
    assert [g for g in got if g[0] == "a"] == [("a", "x", t1, t2, False), ("a", "y", t2, None, True)]
    assert [g for g in got if g[0] == "b"] == [("b", None, t1, None, True)]


def test_scd2_rejects_reserved_columns(spark):
    batch = spark.createDataFrame([("a", True)], "id string, is_current boolean")
    with pytest.raises(writes.WriteModeError):
        writes.scd2_apply(None, batch, ["id"], [F.lit(0)], F.current_timestamp())


def test_replace_keeps_previous_version_when_the_write_fails(spark):
    table = VersionedTable(spark, f"{new_run_dir(spark, 'replace_test')}/t")
    table.publish(spark.createDataFrame([("a", 1)], "id string, n int"))
    bad = spark.createDataFrame([("b", 0)], "id string, n int").select("id", (F.lit(1) / F.col("n")).cast("int").alias("n"))
    with pytest.raises(Exception):
        table.publish(bad)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    empty = spark.createDataFrame([], "id string, n int")
    table.publish(empty)
    assert table.read().count() == 0 and table.read().schema.simpleString() == "struct<id:string,n:int>"


def test_buckets_split_when_full_and_others_keep_their_files(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.LongType())])
    table = BucketedTable(spark, f"{new_run_dir(spark, 'bucket_test')}/t", "id", schema, capacity=50)
    wanted = {}

    def merge(stored, incoming):
        rows = incoming if stored is None else stored.unionByName(incoming)
        return latest_by(rows, ["id"], ["v"], ["v"]).select("id", "v")

    def load(rows):
        before = table.manifest()
        batch = spark.createDataFrame(rows, schema)
        touched = {r[0] for r in batch.select(table.bucket()).collect()}
        table.upsert(batch, merge)
        after = table.manifest()
        wanted.update(rows)
        assert {r.id: r.v for r in table.read().collect()} == wanted
        assert max(after["rows"].values()) <= 50 and sum(after["rows"].values()) == len(wanted)
        assert all(after["buckets"][b] == folder for b, folder in before["buckets"].items() if b not in touched)
        return before, after

    load([(f"k{i}", 1) for i in range(120)])
    first, last = load([(f"k{i}", 2) for i in range(100, 1200)])
    assert len(last["buckets"]) > 2 * len(first["buckets"])
    before, after = load([("k3", 5)])
    assert sum(before["buckets"].get(b) != folder for b, folder in after["buckets"].items()) == 1
    assert table.upsert(spark.createDataFrame([], schema), merge) == after["version"]


def test_one_of_two_writers_publishes_a_version(spark):
    root = f"{new_run_dir(spark, 'marker_test')}/t"
    first, second = VersionMarkers(spark, root), VersionMarkers(spark, root)
    assert first.latest() is None and first.next() == second.next() == 1
    first.create(1, "a")
    with pytest.raises(RuntimeError, match="another writer"):
        second.create(1, "b")
    # A writer that stopped before it wrote its marker's content leaves the table as it was.
    first._fs.create(first._Path(f"{first.folder}/2"), False).close()
    assert (second.latest(), second.content(1), second.next()) == (1, "a", 3)


def test_several_tasks_write_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(bucketed, "TASK_ROWS", 100)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])
    table = BucketedTable(spark, f"{new_run_dir(spark, 'bucket_test')}/t", "id", schema, capacity=2000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins rows as few as these
    try:
        for add in range(2):
            table.upsert(spark.range(1000).select("id", (F.col("id") + add).alias("v")), lambda stored, batch: batch)
            assert len(table.manifest()["buckets"]) == 1
            assert {(r["id"], r["v"]) for r in table.read().collect()} == {(i, i + add) for i in range(1000)}
            files = table.read().groupBy(F.input_file_name()).count().collect()
            assert len(files) > 3 and max(r["count"] for r in files) < 500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_added_batches_rewrite_the_buckets_seldom(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])
    table = BucketedTable(spark, f"{new_run_dir(spark, 'bucket_test')}/t", "id", schema)

    def merge(stored, batch):
        return latest_by(batch if stored is None else stored.unionByName(batch), ["id"], ["v"], ["id", "v"]).select("id", "v")

    wanted, folders = {}, set()
    for n in range(1, 10):  # each batch changes a fifth of the keys, one of them twice
        rows = [(i, n) for i in range(n % 5, 100, 5)] + [(7, n), (7, -n)]
        table.add(spark.createDataFrame(rows, schema), merge)
        wanted |= {i: v for i, v in rows if v > 0}
        assert sorted(map(tuple, table.read(merge).collect())) == sorted(wanted.items())
        folders |= set(table.manifest()["buckets"].values())
    assert len(folders) <= 4 and table.manifest()["version"] == 9
    with pytest.raises(ValueError, match="needs their merge"):
        table.read()
    table.upsert(spark.createDataFrame([(7, 50)], schema), merge)
    assert {r["id"]: r["v"] for r in table.read().collect()} == wanted | {7: 50}
