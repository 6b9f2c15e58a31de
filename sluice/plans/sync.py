"""Sync runs: land every endpoint of a source, build the models, and keep a record of what happened.

A run is recorded as running before its first endpoint. Each endpoint publishes its table and its quarantine,
and commits its cursor after that. Models are built and tested once all endpoints are done. The run's last
record says how it ended: an error is classified, recorded and raised again. A rerun on the same input finds
its tables and cursors as they should be and changes neither.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import DataTestFailure
from sluice.operators.writes import WriteModeError
from sluice.plans import accounts as acc
from sluice.plans import crm, hr_jobs, itsm, pages
from sluice.plans.cursors import WatermarkConflict, Watermarks
from sluice.plans.loads import load_opportunities
from sluice.plans.resume import CURSOR_TEXT
from sluice.sinks.versioned import AppendLog, VersionedTable, VersionTaken
from sluice.sources.tables import read_landed

COUNTERS = ("endpoints", "extracted", "affected", "models", "assertions")
RUN_RECORD = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("step", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("event_at", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS],
    T.StructField("failure_code", T.StringType()), T.StructField("failure_stage", T.StringType()),
])
ENDPOINT_RESULT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("endpoint", T.StringType()), T.StructField("loaded_rows", T.LongType()),
    T.StructField("quarantined", T.LongType()), T.StructField("committed_cursor", T.StringType()),
])
# Codes of the errors that this library raises; anything else goes by the stage in which it happened.
FAILURE_CODES = {
    WatermarkConflict: "lease_failed", VersionTaken: "destination_write_failed", WriteModeError: "destination_write_failed",
    DataTestFailure: "test_failed",
}
STAGE_CODES = {"transform": "transform_failed", "metadata": "catalog_failed"}


@dataclass
class Run:
    """One run's records in the log. ``stage`` is where it is now."""

    spark: SparkSession
    log: AppendLog
    run_id: str
    stage: str = "ingest"
    step: int = 0
    finished: bool = False
    counters: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTERS, 0))

    def record(self, status: str, code: str | None = None) -> None:
        self.step += 1
        self.finished = status != "running"
        now = dt.datetime.now(dt.timezone.utc)
        row = (self.run_id, self.step, status, self.stage, now, *self.counters.values(), code, self.stage if code else None)
        self.log.append(self.spark.createDataFrame([row], RUN_RECORD))

    def enter(self, stage: str) -> None:
        self.stage = stage
        self.record("running")

    def last_record(self) -> DataFrame:
        own = self.log.read().filter(F.col("run_id") == self.run_id)
        return own.orderBy(F.col("step").desc()).limit(1)


@contextmanager
def recorded_run(spark: SparkSession, root: str, run_id: str) -> Iterator[Run]:
    """A run that is in the log from its start and ends there in any case."""
    run = Run(spark, AppendLog(spark, f"{root}/run_log", RUN_RECORD), run_id)
    run.record("running")
    try:
        yield run
    except Exception as error:
        code = next((c for kind, c in FAILURE_CODES.items() if isinstance(error, kind)), STAGE_CODES.get(run.stage, "unexpected_error"))
        run.record("failed", code)
        raise
    if not run.finished:
        run.stage = "metadata"
        run.record("succeeded")


@dataclass(frozen=True)
class Endpoint:
    """A source's table. ``load`` gives its current rows and those refused, from the landed ``table``.

    ``cursor`` is the column of its cursor. Where an older version of a record can have a greater one than the
    current version, ``valid`` gives all valid records. ``record`` identifies a landed row, and ``changed`` a
    change; without them every landed row was read, and every current row changed.
    """

    name: str
    source: str
    table: str
    cursor: str
    load: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    valid: Callable[[DataFrame], DataFrame] | None = None
    record: tuple[str, ...] = ()
    changed: tuple[str, ...] = ()


ENDPOINTS = [
    # Loaded as a stream, which keeps its own quarantine.
    Endpoint("opportunities", "crm", "opportunity_changes", "SystemModstamp", None, lambda rows: rows.filter(F.col("SystemModstamp").isNotNull()),
             record=("batch_id", "batch_ordinal"), changed=("batch_id", "Id")),
    Endpoint("accounts", "crm", "account_rows", "system_modified_at", lambda rows: (acc.land_accounts(rows), acc.cast_quarantine(rows)),
             record=("page_locator", "row_no")),
    Endpoint("users", "crm", "crm_users", "SystemModstamp", lambda rows: (rows, None)),
    Endpoint("companies", "marketing", "page_envelopes", "updated_at", pages.land_companies),
    Endpoint("customers", "erp", "page_envelopes", "updated_at", pages.land_customers),
    Endpoint("incidents", "itsm", "incident_rows", "updated_at", lambda rows: (itsm.stg_incidents(rows), None)),
    Endpoint("partners", "erp", "partner_rows", "updated_at", lambda rows: (itsm.stg_partners(rows), None)),
    Endpoint("jobs", "job_board", "job_postings", "updated_at", hr_jobs.land_postings, lambda rows: hr_jobs.valid_postings(rows)[0]),
    Endpoint("workers", "hr_report", "worker_rows", "updated_at", lambda rows: (hr_jobs.land_workers(rows), hr_jobs.worker_quarantine(rows))),
]
CRM_ENDPOINTS = ENDPOINTS[:3]


def sync_endpoint(spark: SparkSession, base: str, root: str, endpoint: Endpoint, run: Run) -> tuple[DataFrame, tuple]:
    """Load one endpoint; returns its published table and its row for the run's results."""
    rows = read_landed(spark, base, endpoint.table)
    quarantined = 0
    if endpoint.load is None:
        stored = load_opportunities(spark, base, mode="scd1", state_dir=f"{root}/{endpoint.name}")
    else:
        current, refused = endpoint.load(rows)
        table = VersionedTable(spark, f"{root}/{endpoint.name}")
        table.publish_changes(current)
        stored = table.read()
        if refused is not None:
            quarantine = VersionedTable(spark, f"{root}/quarantine/{endpoint.name}")
            quarantine.publish_changes(refused)
            quarantined = quarantine.read().count()
    loaded = stored.count()
    valid = endpoint.valid(rows) if endpoint.valid else stored
    seen = valid.agg(F.date_format(F.max(endpoint.cursor), CURSOR_TEXT)).first()[0]
    watermarks = Watermarks(spark, f"{root}/watermarks")
    before = watermarks.get(endpoint.source, endpoint.name)
    if seen is not None and (before is None or seen > before):
        watermarks.commit(endpoint.source, endpoint.name, before, seen)
    run.counters["endpoints"] += 1
    run.counters["extracted"] += rows.select(*endpoint.record).distinct().count() if endpoint.record else rows.count()
    run.counters["affected"] += valid.select(*endpoint.changed).distinct().count() if endpoint.changed else loaded
    return stored, (run.run_id, endpoint.name, loaded, quarantined, watermarks.get(endpoint.source, endpoint.name))


def land(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """A recorded run over one endpoint; returns its table."""
    endpoint = next(e for e in ENDPOINTS if e.name == name)
    with recorded_run(spark, root, uuid.uuid4().hex) as run:
        stored, result = sync_endpoint(spark, base, root, endpoint, run)
        AppendLog(spark, f"{root}/endpoint_results", ENDPOINT_RESULT).append(spark.createDataFrame([result], ENDPOINT_RESULT))
    return stored


def build_models(spark: SparkSession, root: str, run: Run, opportunities: DataFrame, accounts: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The transform stage of a run. Failed data tests end the run as failed; the models are there all the same."""
    run.enter("transform")
    models, tests = crm.build_and_check(spark, root, opportunities, accounts, users)
    passed = [r["passed"] for r in tests.select("passed").collect()]
    run.counters.update(models=len(models), assertions=len(passed))
    if not all(passed):
        run.record("failed", "test_failed")
    return models


def sync(spark: SparkSession, base: str, root: str, run: Run, endpoints: list[Endpoint]) -> DataFrame:
    """Land ``endpoints``, then build and test the CRM models. Returns one result per endpoint."""
    tables, results = {}, []
    for endpoint in endpoints:
        tables[endpoint.name], result = sync_endpoint(spark, base, root, endpoint, run)
        results.append(result)
    log = AppendLog(spark, f"{root}/endpoint_results", ENDPOINT_RESULT)
    log.append(spark.createDataFrame(results, ENDPOINT_RESULT))
    build_models(spark, f"{root}/models/{run.run_id}", run, tables["opportunities"], tables["accounts"], tables["users"])
    return log.read().filter(F.col("run_id") == run.run_id)


def sync_all(spark: SparkSession, base: str, root: str, run_id: str) -> DataFrame:
    """A run over all nine endpoints; ``(endpoint, loaded_rows, committed_cursor)``."""
    with recorded_run(spark, root, run_id) as run:
        results = sync(spark, base, root, run, ENDPOINTS)
    return results.select("endpoint", "loaded_rows", F.col("committed_cursor").cast("timestamp").alias("committed_cursor"))


def run_crm_sync(spark: SparkSession, base: str, root: str, run_id: str) -> DataFrame:
    """A run over the CRM's endpoints; returns its final record."""
    with recorded_run(spark, root, run_id) as run:
        sync(spark, base, root, run, CRM_ENDPOINTS)
    return run.last_record().select(*COUNTERS, "status", "failure_code", "failure_stage")
