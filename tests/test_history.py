"""Histories that grow by deliveries, against versions worked out row by row."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import jobs
from sluice.plans import hr_jobs
from sluice.plans import opportunities as opp
from sluice.plans.loads import opportunity_history, posting_history
from sluice.session import RunFolder, new_run_dir
from sluice.sinks.history import HistoryTable
from sluice.sources.tables import read_landed
from tests.conftest import data_dir


def rows_of(df):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=repr)


def test_deliveries_add_up_to_the_whole_history(spark):
    changes = read_landed(spark, data_dir("odd"), "opportunity_changes")
    history = opportunity_history(spark, new_run_dir(spark, "history_test"))
    history.table.capacity = 200
    batches = [r[0] for r in changes.groupBy("batch_id").agg(F.min("extracted_at").alias("at")).orderBy("at", "batch_id").collect()]
    third = -(-len(batches) // 3)
    for number in range(3):
        history.apply(changes.filter(F.col("batch_id").isin(batches[number * third: (number + 1) * third] or [""])), number)
    whole = opp.scd2_history(changes)
    assert rows_of(history.read().select(*whole.columns)) == rows_of(whole)
    before = history.table.manifest()
    assert history.apply(changes, 2) == before["version"]  # a delivery number that was applied
    history.apply(changes.limit(50))  # rows that were seen, without a number
    assert rows_of(history.read().select(*whole.columns)) == rows_of(whole)
    after = history.table.manifest()
    assert after["closed"] == before["closed"]


def test_an_upsert_leaves_closed_versions_and_other_buckets_alone(spark):
    changes = read_landed(spark, data_dir("odd"), "opportunity_changes")
    history = opportunity_history(spark, new_run_dir(spark, "history_test"))
    history.table.capacity = 100
    history.apply(changes)
    before = history.table.manifest()
    edit = changes.filter("Id is not null").limit(1).withColumns({"extracted_at": F.lit("2040-01-01").cast("timestamp"), "Name": F.lit("renamed")})
    key = edit.first()["Id"]
    history.apply(spark.createDataFrame(edit.collect(), changes.schema))
    after = history.table.manifest()
    assert sum(before["buckets"].get(b) != at for b, at in after["buckets"].items()) == 1 < len(after["buckets"])
    assert after["closed"][:-1] == before["closed"]
    own = {r["valid_from"].year: r for r in history.read().filter(F.col("Id") == key).collect()}
    assert own[2040]["is_current"] and sum(r["is_current"] for r in own.values()) == 1


def test_posting_history_equals_a_replay(spark):
    for folder in ("odd", "sf0.01"):
        base = data_dir(folder)
        valid = hr_jobs.valid_postings(read_landed(spark, base, "job_postings"))[0]
        latest = {}
        for r in valid.collect():
            key = (r["id"], r["fetched_at"])
            if key not in latest or r["updated_at"] > latest[key]["updated_at"]:
                latest[key] = r
        wanted, current = [], {}
        for (key, at), r in sorted(latest.items(), key=lambda x: x[0]):
            row = {c: v for c, v in r.asDict(recursive=True).items() if c in hr_jobs.JOB_COLUMNS}
            if key in current and {c: current[key][c] for c in row} == row:
                continue
            if key in current:
                current[key] |= {"valid_to": at, "is_current": False}
            current[key] = row | {"valid_from": at, "valid_to": None, "is_current": True}
            wanted.append(current[key])
        assert rows_of(jobs.job_posting_history(spark, base)) == sorted(wanted, key=repr)


def test_reordered_metadata_is_no_change(spark):
    posting = read_landed(spark, data_dir("sf0.001"), "job_postings").filter("location is not null").first().asDict(recursive=True)
    history = posting_history(spark, new_run_dir(spark, "history_test"))
    schema = read_landed(spark, data_dir("sf0.001"), "job_postings").schema
    draw = random.Random(1)
    for day in range(1, 4):
        pairs = [("a", 1), ("b", {"x": 1, "y": [2]}), ("c", None)]
        draw.shuffle(pairs)
        changed = {"metadata": json.dumps(dict(pairs)), "fetched_at": posting["fetched_at"].replace(year=2030 + day)}
        if day == 3:
            changed["location"] = {"name": None}
        history.apply(hr_jobs.valid_postings(spark.createDataFrame([posting | changed], schema))[0])
    assert [r["valid_from"].year for r in history.read().orderBy("valid_from").collect()] == [2031, 2033]


def test_a_key_spread_over_many_tasks_keeps_one_history(spark, tmp_path):
    schema = T.StructType.fromDDL("k string, v int, at timestamp, n int")
    draw, start = random.Random(3), dt.datetime(2025, 1, 1)
    rows = [("hot" if i % 5 else f"k{i % 40}", draw.choice([None, 1, 1, 1, 2]), start + dt.timedelta(hours=i // 2), i) for i in range(900)]
    expected = {}
    for k, v, at in sorted({(k, at): (k, v, at) for k, v, at, _ in rows}.values(), key=lambda r: r[2]):
        own = expected.setdefault(k, [])
        if not own or own[-1][0] != v:
            own.append((v, at))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = HistoryTable(spark, str(tmp_path), "k", schema, order=["at"], ties=["n"], compare=["v"])
        for part in (rows[:600], rows[500:]):
            table.apply(spark.createDataFrame(part, schema).repartition(3))
        found = table.read().orderBy("k", "valid_from").collect()
        # One pass finds the versions: what is left to do moves no row.
        plan = table._merged(None, table.table.read().filter("is_current"), RunFolder(spark, "history"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = [(r["k"], r["v"], r["valid_from"], r["valid_to"], r["is_current"]) for r in found]
    assert got == [(k, v, at, following[1] if following else None, following is None)
                   for k in sorted(expected) for (v, at), following in zip(expected[k], [*expected[k][1:], None])]
    assert "hashpartitioning" not in plan and "Window" not in plan
