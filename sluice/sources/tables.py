"""Declared schemas of the landed tables and the readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()
NUMERIC = T.DecimalType(38, 9)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 17 columns of an opportunity record as the CRM returns it.
OPPORTUNITY_RECORD = [
    ("Id", S), ("AccountId", S), ("OwnerId", S), ("Name", S), ("StageName", S),
    ("Amount", NUMERIC), ("Probability", NUMERIC), ("CloseDate", D), ("Type", S),
    ("LeadSource", S), ("ForecastCategoryName", S), ("IsClosed", B), ("IsWon", B),
    ("IsDeleted", B), ("CreatedDate", TS), ("LastModifiedDate", TS), ("SystemModstamp", TS),
]
OPPORTUNITY_COLUMNS = [n for n, _ in OPPORTUNITY_RECORD]
# Landing metadata: batch, position in the batch, batch time.
BATCH_COLUMNS = ["batch_id", "batch_ordinal", "extracted_at"]
OPPORTUNITY_CHANGES = _schema(*OPPORTUNITY_RECORD, ("batch_id", S), ("batch_ordinal", L), ("extracted_at", TS))

ACCOUNT_TEXT_COLUMNS = [
    "Id", "Name", "OwnerId", "ParentId", "Type", "Industry", "AnnualRevenue", "NumberOfEmployees",
    "Website", "Phone", "BillingCity", "BillingState", "BillingPostalCode", "BillingCountry",
    "CreatedDate", "LastModifiedDate", "SystemModstamp", "IsDeleted",
]
ACCOUNT_ROWS = _schema(
    *[(n, S) for n in ACCOUNT_TEXT_COLUMNS],
    ("page_locator", S), ("next_locator", S), ("page_record_count", I), ("row_no", I),
)

CRM_USERS = _schema(
    ("Id", S), ("Name", S), ("Alias", S), ("UserType", S), ("ProfileId", S), ("IsActive", B),
    ("CreatedDate", TS), ("LastModifiedDate", TS), ("SystemModstamp", TS),
)

PAGE_ENVELOPES = _schema(
    ("page_key", S), ("feed", S), ("pagination", S), ("extraction_id", S), ("page_no", I),
    ("request_offset", L), ("response_offset", L), ("response_count", L), ("total_results", L),
    ("has_more", B), ("locator", S), ("next_locator", S), ("status_code", I), ("fetched_at", TS),
    ("body", S),
)

INCIDENT_ROWS = _schema(
    *[(n, S) for n in [
        "sys_id", "number", "short_description", "description", "state", "priority", "active",
        "opened_at", "resolved_at", "closed_at", "sys_created_on", "sys_updated_on", "sys_updated_by",
    ]],
    ("read_at", TS),
)

PARTNER_ROWS = _schema(
    ("id", L), ("name", S), ("email", S), ("phone", S), ("city", S), ("country_code", S),
    ("is_company", B), ("active", B), ("create_date", S), ("write_date", S),
)

RUN_EVENTS = _schema(
    ("event_id", L), ("run_id", S), ("pipeline_id", S), ("source_name", S), ("status", S),
    ("stage", S), ("event_at", TS), ("started_at", TS), ("finished_at", TS), ("endpoints", L),
    ("extracted", L), ("affected", L), ("models", L), ("assertions", L), ("assets", L),
    ("bytes_written", L), ("retries", L), ("failure_stage", S),
    ("exception_chain", T.ArrayType(S, True)), ("http_status", I), ("error_text", S),
)

CURSOR_COMMITS = _schema(
    ("commit_id", L), ("source_name", S), ("entity", S), ("expected_cursor", S), ("cursor", S),
    ("run_id", S), ("committed_at", TS),
)

BENCH_FACTS = _schema(("id", L), ("dimension_id", L), ("amount", NUMERIC), ("updated_at", L))
BENCH_DIMENSIONS = _schema(("dimension_id", L), ("category", S))

COMPLIANCE_ITEM = T.StructType([
    T.StructField("type", S), T.StructField("requires_consent", B),
    T.StructField("requires_processing_consent", B), T.StructField("requires_retention_consent", B),
    T.StructField("retention_period", L), T.StructField("demographic_data_consent_applies", B),
])
JOB_POSTINGS = _schema(
    ("id", L), ("internal_job_id", L), ("title", S), ("company_name", S),
    ("location", T.StructType([T.StructField("name", S)])), ("absolute_url", S), ("language", S),
    ("requisition_id", S), ("metadata", S), ("data_compliance", T.ArrayType(COMPLIANCE_ITEM, True)),
    ("first_published", TS), ("updated_at", TS), ("application_deadline", TS), ("fetched_at", TS),
)

WORKER_ROWS = _schema(
    *[(n, S) for n in [
        "worker_id", "employee_number", "preferred_name", "business_title", "organization_id",
        "active", "base_pay", "hire_date", "updated_at", "report_run",
    ]],
    ("row_no", I),
)

DECLARED = {
    "opportunity_changes": OPPORTUNITY_CHANGES,
    "account_rows": ACCOUNT_ROWS,
    "crm_users": CRM_USERS,
    "page_envelopes": PAGE_ENVELOPES,
    "incident_rows": INCIDENT_ROWS,
    "partner_rows": PARTNER_ROWS,
    "run_events": RUN_EVENTS,
    "cursor_commits": CURSOR_COMMITS,
    "bench_facts": BENCH_FACTS,
    "bench_dimensions": BENCH_DIMENSIONS,
    "job_postings": JOB_POSTINGS,
    "worker_rows": WORKER_ROWS,
}


class SchemaMismatch(ValueError):
    """A landed table holds undeclared fields or lacks declared ones."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path that streams read alike for one file and for a folder of files.

    A stream takes a plain path for a folder only. A pattern that matches nothing but the path
    itself is read either way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def check_declared(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail on undeclared or missing fields and on type differences; names fields only."""
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    extra = sorted(set(have) - set(want))
    missing = sorted(set(want) - set(have))
    wrong = sorted(n for n in set(have) & set(want) if have[n] != want[n])
    if extra or missing or wrong:
        raise SchemaMismatch(
            f"{table}: undeclared fields {extra}, missing fields {missing}, type differs {wrong}"
        )


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table and check it against its declared schema (columns in declared order)."""
    df = spark.read.parquet(table_path(base, name))
    declared = DECLARED.get(name)
    if declared is None:
        return df
    check_declared(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])
