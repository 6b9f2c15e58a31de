"""CSV header checks, deterministic windows, the watermark store and hierarchy depth."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice import jobs
from sluice.operators.windows import det_window
from sluice.sources.csv_pages import CsvHeaderError, check_header, read_csv_pages
from tests.conftest import data_dir


def test_csv_header_rules(spark):
    check_header(["﻿Id", "Name"], ["Id", "Name", "Type"], ["Id"])
    for bad in (["Id", "Id"], ["Id", ""], ["Id", "Other"], ["Name"]):
        with pytest.raises(CsvHeaderError):
            check_header(bad, ["Id", "Name"], ["Id"])
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "page1.csv"), "w", encoding="utf-8") as f:
        f.write("Id,Name,IsDeleted\n1,,False\n2,Zoë,false\n")
    df = read_csv_pages(spark, folder, ["Id", "Name", "IsDeleted"], ["Id"])
    assert sorted(tuple(r) for r in df.collect()) == [("1", None, "False"), ("2", "Zoë", "false")]
    with open(os.path.join(folder, "page2.csv"), "w", encoding="utf-8") as f:
        f.write("Id,Name,IsDeleted\n3,x\n")
    with pytest.raises(Exception):
        read_csv_pages(spark, folder, ["Id", "Name", "IsDeleted"], ["Id"]).collect()


def test_det_window_appends_unique_tie_breaker(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 1, 1)], "k string, v int, id int")
    w = det_window(["k"], ["v"], "id")
    assert [r.id for r in df.withColumn("rn", F.row_number().over(w)).orderBy("rn").collect()] == [1, 2]


def test_hierarchy_depth_matches_walk(spark):
    for name in ("odd", "sf0.01"):
        base = data_dir(name)
        from sluice.plans import accounts as acc
        from sluice.sources.tables import read_landed

        landed = acc.land_accounts(read_landed(spark, base, "account_rows")).select("account_id", "parent_account_id").collect()
        parent = {r.account_id: r.parent_account_id for r in landed}
        want = {}
        for a in parent:
            seen, cur, d = set(), a, 0
            while parent.get(cur) is not None and parent[cur] in parent:
                if cur in seen:
                    d = None
                    break
                seen.add(cur)
                cur = parent[cur]
                d += 1
            want[a] = d
        got = {r.account_id: r.depth for r in jobs.account_hierarchy_depth(spark, base).collect()}
        assert got == want, name


def test_incremental_reads_by_cursor_kind(spark):
    from sluice.sources.incremental import CursorKindError, next_watermark, read_since

    df = spark.createDataFrame([(1, "a"), (5, "b"), (9, "c")], "seq long, tok string")
    got = read_since(df, "seq", "sequence", since=5)
    assert sorted(r.seq for r in got.collect()) == [5, 9]
    assert got.select(next_watermark(got, "seq", "sequence", since=5).alias("w")).first().w == 9
    assert read_since(df, "tok", "opaque", since="b").count() == 3
    assert next_watermark(df, "tok", "opaque") is None
    empty = read_since(df, "seq", "sequence", since=50)
    assert df.select(next_watermark(empty, "seq", "sequence", since=50).alias("w")).first().w == 50
    with pytest.raises(CursorKindError):
        read_since(df, "seq", "clock", since=1)
