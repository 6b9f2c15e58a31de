"""Landing jobs that read landed files as a stream: current states and change histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.hr_jobs import JOB_COLUMNS, valid_postings
from sluice.session import new_run_dir
from sluice.sinks.history import HistoryTable
from sluice.sinks.versioned import AppendLog
from sluice.sources.tables import JOB_POSTINGS, OPPORTUNITY_CHANGES, OPPORTUNITY_COLUMNS, table_path
from sluice.streaming.loader import LoadSpec, StreamingLoad


def opportunity_load_spec(source: str, mode: str = "scd1") -> LoadSpec:
    return LoadSpec(
        source=source,
        schema=OPPORTUNITY_CHANGES,
        key="Id",
        cursor="SystemModstamp",
        arrival=["extracted_at", "batch_id", "batch_ordinal"],
        record_columns=OPPORTUNITY_COLUMNS,
        dedupe_columns=["batch_id", "batch_ordinal"],
        source_name="crm",
        entity="opportunities",
        mode=mode,
    )


def load_opportunities(spark: SparkSession, source_dir: str, mode: str = "scd1", state_dir: str | None = None) -> DataFrame:
    """Run the opportunity landing stream to completion; returns the published current state."""
    state = state_dir or new_run_dir(spark, f"opportunities_{mode}")
    return StreamingLoad(spark, opportunity_load_spec(table_path(source_dir, "opportunity_changes"), mode), state).run()


def opportunity_history(spark: SparkSession, root: str) -> HistoryTable:
    """Opportunity versions: per batch and Id the row with the greatest ordinal counts."""
    columns = [*OPPORTUNITY_COLUMNS, "batch_id", "extracted_at", "batch_ordinal"]
    return HistoryTable(
        spark, root, "Id", T.StructType([OPPORTUNITY_CHANGES[c] for c in columns]),
        order=["extracted_at", "batch_id"], ties=["batch_ordinal"], compare=[c for c in OPPORTUNITY_COLUMNS if c != "Id"])


def load_opportunity_history(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    found = opportunity_history(spark, root).load(table_path(source_dir, "opportunity_changes"), OPPORTUNITY_CHANGES)
    return found.select(*OPPORTUNITY_COLUMNS, "batch_id", "valid_from", "valid_to", "is_current")


def posting_history(spark: SparkSession, root: str) -> HistoryTable:
    """Versions of job postings. Metadata is canonical JSON text, so the order of its keys is no change."""
    return HistoryTable(
        spark, root, "id", T.StructType([JOB_POSTINGS[c] for c in [*JOB_COLUMNS, "fetched_at"]]),
        order=["fetched_at"], ties=["updated_at"], compare=[c for c in JOB_COLUMNS if c != "id"])


def load_posting_history(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Add landed postings to the history under ``root``. Invalid ones go to its quarantine, which names
    the fields at fault; a delivery that was interrupted may be there twice."""
    quarantine = AppendLog(spark, f"{root}/quarantine", T.StructType.fromDDL("delivery long, id long, fetched_at timestamp, failed_fields array<string>"))

    def prepare(rows: DataFrame, delivery: int) -> DataFrame:
        good, bad = valid_postings(rows)
        quarantine.append(bad.withColumn("delivery", F.lit(delivery).cast("long")))
        return good

    found = posting_history(spark, root).load(table_path(source_dir, "job_postings"), JOB_POSTINGS, prepare)
    return found.drop("fetched_at")
