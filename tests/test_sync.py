"""Sync runs: what they report, record and leave alone when they run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice import jobs
from sluice.plans import bench, hr_jobs, sync
from sluice.session import new_run_dir
from sluice.sinks.versioned import AppendLog, VersionedTable
from sluice.sources.tables import read_landed
from tests.conftest import data_dir

SAME_OUTPUT = {
    "opportunities": jobs.load_opportunities_scd1, "accounts": jobs.land_accounts_csv, "companies": jobs.land_company_pages,
    "customers": jobs.land_customer_pages, "incidents": jobs.stg_incidents, "partners": jobs.stg_partners, "jobs": jobs.land_job_postings,
    "workers": jobs.land_workers,
}


def records(spark, root):
    return AppendLog(spark, f"{root}/run_log", sync.RUN_RECORD).read()


def test_a_second_run_changes_no_table_and_no_cursor(spark):
    base, root = data_dir("sf0.001"), new_run_dir(spark, "sync_test")
    first = {r["endpoint"]: r for r in jobs.sync_all_sources(spark, base, root).collect()}
    assert {name: first[name]["loaded_rows"] for name in SAME_OUTPUT} == {name: job(spark, base).count() for name, job in SAME_OUTPUT.items()}
    changes = read_landed(spark, base, "opportunity_changes")
    assert first["opportunities"]["committed_cursor"] == changes.agg(F.max("SystemModstamp")).first()[0]
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in first if name != "opportunities"}
    versions = {name: table.current_version() for name, table in tables.items()}
    again = {r["endpoint"]: r for r in jobs.sync_all_sources(spark, base, root).collect()}
    assert again == first and versions == {name: table.current_version() for name, table in tables.items()}
    assert [r["status"] for r in records(spark, root).groupBy("run_id").agg(F.max_by("status", "step").alias("status")).collect()] == ["succeeded"] * 2


@pytest.mark.parametrize("stage, error, code", [
    ("transform", KeyError("x"), "transform_failed"), ("ingest", KeyError("x"), "unexpected_error")])
def test_a_run_that_raises_ends_as_failed(spark, stage, error, code):
    root = new_run_dir(spark, "sync_test")
    with pytest.raises(type(error)), sync.recorded_run(spark, root, "r") as run:
        if stage != "ingest":
            run.enter(stage)
        raise error
    last = run.last_record().first()
    assert (last["status"], last["failure_code"], last["failure_stage"]) == ("failed", code, stage)


def test_building_the_models_records_tests_and_metrics(spark):
    base, root = data_dir("sf0.001"), new_run_dir(spark, "crm_test")
    mart = jobs.build_crm_models(spark, base, root)
    last = records(spark, root).orderBy(F.col("step").desc()).first()
    assert (last["status"], last["models"], last["assertions"]) == ("succeeded", 4, 8)
    assert VersionedTable(spark, f"{root}/test_results").read().filter("passed").count() == 8
    total = VersionedTable(spark, f"{root}/metrics").read().agg(F.max("active_opportunity_count")).first()[0]
    assert total == mart.select("opportunity_id").distinct().count()


def test_landing_jobs_record_rows_and_cursor(spark):
    base, root = data_dir("odd"), new_run_dir(spark, "land_test")
    accounts = jobs.land_accounts_csv(spark, base, root)
    found = AppendLog(spark, f"{root}/endpoint_results", sync.ENDPOINT_RESULT).read().first()
    assert (found["loaded_rows"], found["quarantined"]) == (accounts.count(), jobs.account_cast_quarantine(spark, base).count())
    newest = accounts.agg(F.max("system_modified_at")).first()[0]
    assert found["committed_cursor"] == newest.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    last = records(spark, root).orderBy(F.col("step").desc()).first()
    assert (last["status"], last["endpoints"], last["affected"]) == ("succeeded", 1, accounts.count())


def test_staged_jobs_and_benchmark_publish_their_tests(spark):
    base, root = data_dir("sf0.01"), new_run_dir(spark, "staged_test")
    staged = jobs.stg_jobs(spark, base, root)
    assert VersionedTable(spark, f"{root}/test_results").read().filter("passed").count() == 3
    assert VersionedTable(spark, f"{root}/metrics").read().first()["published_job_count"] == staged.count()
    facts = read_landed(spark, base, "bench_facts")
    late = facts.limit(5).withColumn("updated_at", F.lit(7).cast("long"))
    built = bench.run_workload(spark, f"{root}/bench", facts.unionByName(late), read_landed(spark, base, "bench_dimensions"))
    assert {tuple(r) for r in built["tests"].groupBy("round", "passed").count().collect()} == {(1, True, 8), (2, True, 8), (3, True, 8)}
    assert built["raw_facts"].filter("updated_at = 7").count() == late.select("id").distinct().count()


def test_relanding_takes_repaired_rows_out_of_quarantine_once(spark):
    root = new_run_dir(spark, "reland_test")
    reports = [  # values made up for this test
        ("a", "1", "1,234.50", "03/04/2020", "2026-01-02T00:00:00"), ("a", "true", "9", "2020-03-04", "2026-01-01T00:00:00Z"),
        ("b", "maybe", "1", None, "2026-01-01T00:00:00Z"), ("c", "", "12,34", None, "2026-01-01T00:00:00Z"), ("d", "0", "", "", ""),
    ]
    schema = "worker_id string, active string, base_pay string, hire_date string, updated_at string, row_no int"
    rows = spark.createDataFrame([(*r, i) for i, r in enumerate(reports)], schema).withColumns({
        "report_run": F.lit("r"), **{c: F.lit(None).cast("string") for c in ("employee_number", "preferred_name", "business_title", "organization_id")}})
    for _ in range(2):
        landed = hr_jobs.reland_quarantine(spark, rows, root).collect()
        assert [(r["worker_id"], r["active"], str(r["base_pay"]), str(r["hire_date"]), r["was_repaired"]) for r in landed] == [
            ("a", True, "1234.500000000", "2020-03-04", True)]
        quarantine = VersionedTable(spark, f"{root}/quarantine")
        assert {(r["worker_id"], *r["failed_fields"]) for r in quarantine.read().collect()} == {("b", "active"), ("c", "base_pay"), ("d", "updated_at")}
    assert quarantine.current_version() == 1
