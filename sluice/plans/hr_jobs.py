"""Job-board postings (nested records with JSON metadata) and HR report rows (all text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import casts
from sluice.functions.jsontext import canonical_json
from sluice.functions.text import nfc, trim_whitespace
from sluice.operators import checks, graph
from sluice.operators.latest import latest_by
from sluice.operators.metrics import Metric
from sluice.operators.ordered import last_known, ordered_scan
from sluice.sinks.bucketed import BucketedTable
from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import COMPLIANCE_ITEM

JOB_COLUMNS = [
    "id", "internal_job_id", "title", "company_name", "location", "absolute_url", "language",
    "requisition_id", "metadata", "data_compliance", "first_published", "updated_at", "application_deadline",
]


def conform_postings(postings: DataFrame) -> DataFrame:
    """Distinct postings with canonical metadata and the field paths that break the schema."""
    distinct = postings.dropDuplicates().withColumn("_canon", canonical_json(F.col("metadata")))
    null_item = F.coalesce(F.exists("data_compliance", lambda x: x.isNull()), F.lit(False))
    bad_json = F.col("metadata").isNotNull() & F.col("_canon").isNull()
    failed = F.array_compact(F.array(
        F.when(null_item, F.lit("data_compliance[]")), F.when(bad_json, F.lit("metadata")),
    ))
    return distinct.withColumn("failed_fields", failed).withColumn("metadata", F.col("_canon")).drop("_canon")


def valid_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All valid postings, and the quarantine."""
    conformed = conform_postings(postings)
    bad = conformed.filter(F.size("failed_fields") > 0).select("id", "fetched_at", "failed_fields")
    good = conformed.filter(F.size("failed_fields") == 0).withColumn(
        "data_compliance", F.coalesce(F.col("data_compliance"), F.array().cast(f"array<{COMPLIANCE_ITEM.simpleString()}>"))
    )
    return good, bad


def land_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid postings, latest per id by fetched_at then updated_at; and the quarantine."""
    good, bad = valid_postings(postings)
    return latest_by(good, ["id"], ["fetched_at", "updated_at"], JOB_COLUMNS).select(*JOB_COLUMNS), bad


def stg_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        F.col("id").cast("string").alias("job_id"), F.col("internal_job_id").cast("string").alias("internal_job_id"),
        "title", "company_name", F.col("location.name").alias("location_name"), "absolute_url", "language",
        "first_published", "updated_at",
    )


def stg_jobs_checks(spark, staged: DataFrame) -> DataFrame:
    tests = [checks.not_null("stg_jobs", "job_id"), checks.unique("stg_jobs", "job_id"), checks.not_null("stg_jobs", "title")]
    return checks.run_checks(spark, {"stg_jobs": staged}, tests)


PUBLISHED_JOB_COUNT = Metric("published_job_count", "count_distinct", "job_id")


def job_board_metrics(staged: DataFrame) -> DataFrame:
    """Published job count, postings with a location and latest update, per company and total."""
    with_loc = staged.withColumn("_loc", F.col("location_name").isNotNull())
    out = with_loc.rollup("company_name").agg(
        F.count_distinct("job_id").alias("published_job_count"),
        F.count_if("_loc").alias("with_location"),
        F.max("updated_at").alias("latest_update"),
        F.grouping_id().alias("_g"),
    )
    return out.filter((F.col("_g") == 0) | (F.col("_g") == 1)).drop("_g")


# The shipped job graph: four declared source fields copied one to one.
JOB_GRAPH_FIELDS = ["id", "title", "company_name", "updated_at"]
JOB_GRAPH_MAPPINGS = [graph.direct(f, f) for f in JOB_GRAPH_FIELDS]


def job_graph_target(jobs: DataFrame) -> DataFrame:
    graph.check_wiring(JOB_GRAPH_FIELDS, JOB_GRAPH_FIELDS, JOB_GRAPH_MAPPINGS)
    src = graph.project_source(jobs, JOB_GRAPH_FIELDS)
    return graph.map_fields(src, JOB_GRAPH_MAPPINGS, JOB_GRAPH_FIELDS)


def compliance_flatten(jobs: DataFrame) -> DataFrame:
    items = jobs.select("id", F.posexplode("data_compliance").alias("position", "c"))
    return items.select(
        "id", F.col("position").cast("int"), "c.type", "c.requires_consent", "c.requires_processing_consent",
        "c.requires_retention_consent", "c.retention_period", "c.demographic_data_consent_applies",
    )


WORKER_TEXT = ["worker_id", "employee_number", "preferred_name", "business_title", "organization_id"]
GROUPED_DIGITS = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\s*$"
WORKER_COLUMNS = [*WORKER_TEXT, "active", "base_pay", "hire_date", "updated_at"]


def typed_workers(rows: DataFrame) -> DataFrame:
    active, active_bad = casts.boolean_text(F.col("active"))
    pay, pay_bad = casts.decimal_text(F.col("base_pay"), strip=True)
    hired, hired_bad = casts.date_text(F.col("hire_date"))
    updated, updated_bad = casts.zoned_timestamp_text(F.col("updated_at"))
    failed = casts.sorted_failures({"active": active_bad, "base_pay": pay_bad, "hire_date": hired_bad, "updated_at": updated_bad})
    return rows.select(
        "report_run", "row_no", *WORKER_TEXT, active.alias("active"), pay.alias("base_pay"), hired.alias("hire_date"),
        updated.alias("updated_at"), failed.alias("failed_fields"),
    )


def worker_quarantine(rows: DataFrame) -> DataFrame:
    return typed_workers(rows).filter(F.size("failed_fields") > 0).select("report_run", "row_no", "worker_id", "failed_fields")


def land_workers(rows: DataFrame) -> DataFrame:
    valid = typed_workers(rows).filter(F.size("failed_fields") == 0)
    return latest_by(valid, ["worker_id"], ["updated_at", "report_run", "row_no"], WORKER_COLUMNS).select(*WORKER_COLUMNS)


def repaired_text(rows: DataFrame) -> DataFrame:
    """``rows`` with values in a known other notation rewritten as declared; all others stay as they are.

    Empty text means no value, 1 and 0 are booleans, commas group digits by three, dates can be
    MM/DD/YYYY, and a time without a zone is in UTC.
    """
    active, pay, hired, updated = (F.nullif(F.col(c), F.lit("")) for c in ("active", "base_pay", "hire_date", "updated_at"))
    unzoned = casts.zoned_timestamp_text(F.col("updated_at"))[1]
    return rows.withColumns({
        "active": F.when(active == "1", "true").when(active == "0", "false").otherwise(active),
        "base_pay": F.when(pay.rlike(GROUPED_DIGITS), F.replace(pay, F.lit(","), F.lit(""))).otherwise(pay),
        "hire_date": F.regexp_replace(hired, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2"),
        "updated_at": F.when(unzoned & updated.isNotNull(), F.concat(updated, F.lit("Z"))).otherwise(F.col("updated_at")),
    })


def reland_quarantine(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Land valid rows, then repair those in quarantine and upsert them into the same table.

    A row replaces a worker's stored one only if it is newer. What cannot be repaired stays in quarantine
    under ``root``. Running it again changes neither table.
    """
    place = ["updated_at", "report_run", "row_no"]
    columns = [*WORKER_COLUMNS, "was_repaired", "report_run", "row_no"]

    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return latest_by(batch if stored is None else stored.unionByName(batch), ["worker_id"], place, columns)

    first, again = typed_workers(rows), typed_workers(repaired_text(rows))
    failed = first.filter(F.size("failed_fields") > 0).select("report_run", "row_no")
    repaired = again.join(failed, ["report_run", "row_no"], "left_semi")
    valid = F.size("failed_fields") == 0
    landed = first.filter(valid).withColumn("was_repaired", F.lit(False)).select(*columns)
    table = BucketedTable(spark, f"{root}/workers", "worker_id", landed.schema)
    table.upsert(landed, merge)
    table.upsert(repaired.filter(valid).withColumn("was_repaired", F.lit(True)).select(*columns), merge)
    VersionedTable(spark, f"{root}/quarantine").publish_changes(repaired.filter(~valid).select("report_run", "row_no", "worker_id", "failed_fields"))
    found = table.read()
    return (landed if found is None else found).select(*WORKER_COLUMNS, "was_repaired")


def pay_changes(rows: DataFrame) -> DataFrame:
    """Every change of a worker's base pay, in the order of the reports.

    A report that leaves a value out changes nothing: the last one known still holds. A worker's first
    known pay is no change.
    """
    order = ["updated_at", "report_run", "row_no"]
    valid = typed_workers(rows).filter(F.size("failed_fields") == 0)
    known = last_known(valid, ["worker_id"], order, ["business_title", "organization_id"])
    paid = ordered_scan(known.filter(F.col("base_pay").isNotNull()), ["worker_id"], order, lag=["base_pay"])
    before, now = F.col("prev_base_pay"), F.col("base_pay")
    percent = F.lit(100.0) * (now - before).cast("double") / F.nullif(before.cast("double"), F.lit(0.0))
    return paid.filter(F.col("has_prev") & (before != now)).select(
        "report_run", "row_no", "worker_id", F.col("updated_at").alias("changed_at"), before.alias("previous_pay"), now.alias("new_pay"),
        percent.alias("change_percent"), F.col("last_business_title").alias("business_title"), F.col("last_organization_id").alias("organization_id"))


def worker_name_groups(workers: DataFrame) -> DataFrame:
    named = workers.filter(F.col("preferred_name").isNotNull())
    key = trim_whitespace(nfc(F.col("preferred_name")))
    return named.groupBy(key.alias("name_key")).agg(
        F.count(F.lit(1)).alias("workers"), F.count_distinct("preferred_name").alias("spellings")
    )


# Reference SQL (DuckDB) over worker_rows and job_postings.
_ZONED = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)"

TYPED_WORKERS_SQL = rf"""
WITH t AS (SELECT *,
  CASE WHEN lower(active) IN ('true', 'false') THEN lower(active) = 'true' END AS active_v,
  CASE WHEN regexp_full_match(trim(base_pay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(base_pay) AS DECIMAL(38,9)) END AS pay_v,
  CASE WHEN regexp_full_match(hire_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(hire_date AS DATE) END AS hire_v,
  CASE WHEN regexp_full_match(updated_at, '{_ZONED}') THEN TRY_CAST(updated_at AS TIMESTAMPTZ) END AS upd_v
  FROM worker_rows)
SELECT report_run, row_no, worker_id, employee_number, preferred_name, business_title, organization_id,
  active_v AS active, pay_v AS base_pay, hire_v AS hire_date, upd_v AS updated_at,
  list_sort(list_filter([
    CASE WHEN active IS NOT NULL AND active_v IS NULL THEN 'active' END,
    CASE WHEN base_pay IS NOT NULL AND pay_v IS NULL THEN 'base_pay' END,
    CASE WHEN hire_date IS NOT NULL AND hire_v IS NULL THEN 'hire_date' END,
    CASE WHEN updated_at IS NOT NULL AND upd_v IS NULL THEN 'updated_at' END], lambda x: x IS NOT NULL)) AS failed_fields
FROM t
"""

WORKER_QUARANTINE_SQL = f"""
SELECT report_run, row_no, worker_id, failed_fields FROM ({TYPED_WORKERS_SQL}) WHERE len(failed_fields) > 0
"""

LANDED_WORKERS_SQL = f"""
SELECT worker_id, employee_number, preferred_name, business_title, organization_id, active, base_pay, hire_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY updated_at DESC, report_run DESC, row_no DESC) AS rn
      FROM ({TYPED_WORKERS_SQL}) WHERE len(failed_fields) = 0) WHERE rn = 1
"""

_VALID_POSTINGS = """
WITH d AS (SELECT DISTINCT * FROM job_postings),
v AS (SELECT * FROM d
      WHERE NOT coalesce(list_contains(list_transform(data_compliance, lambda x: x IS NULL), true), false)
        AND (metadata IS NULL OR (coalesce(json_valid(metadata), false)
             AND NOT regexp_matches(metadata, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,\\]}]'))))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, updated_at DESC) AS rn FROM v) WHERE rn = 1
"""

STG_JOBS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS job_id, CAST(internal_job_id AS VARCHAR) AS internal_job_id, title, company_name,
  location.name AS location_name, absolute_url, language, first_published, updated_at
FROM ({_VALID_POSTINGS})
"""

JOB_BOARD_METRICS_SQL = f"""
SELECT company_name, count(DISTINCT job_id) AS published_job_count, count(location_name) AS with_location,
  max(updated_at) AS latest_update
FROM ({STG_JOBS_SQL}) GROUP BY GROUPING SETS ((company_name), ())
"""

JOB_GRAPH_TARGET_SQL = f"SELECT id, title, company_name, updated_at FROM ({_VALID_POSTINGS})"

COMPLIANCE_FLAT_SQL = f"""
WITH p AS (SELECT id, coalesce(data_compliance, []) AS dc FROM ({_VALID_POSTINGS})),
x AS (SELECT id, dc, unnest(range(CAST(len(dc) AS BIGINT))) AS i FROM p)
SELECT id, CAST(i AS INTEGER) AS position, dc[i + 1].type AS type, dc[i + 1].requires_consent AS requires_consent,
  dc[i + 1].requires_processing_consent AS requires_processing_consent,
  dc[i + 1].requires_retention_consent AS requires_retention_consent,
  dc[i + 1].retention_period AS retention_period,
  dc[i + 1].demographic_data_consent_applies AS demographic_data_consent_applies
FROM x
"""

WORKER_NAME_GROUPS_SQL = f"""
SELECT regexp_replace(nfc_normalize(preferred_name), '^\\s+|\\s+$', '', 'g') AS name_key, count(*) AS workers,
  count(DISTINCT preferred_name) AS spellings
FROM ({LANDED_WORKERS_SQL}) WHERE preferred_name IS NOT NULL GROUP BY 1
"""

PAY_CHANGES_SQL = f"""
WITH w AS (
  SELECT *, last_value(business_title IGNORE NULLS) OVER so_far AS title, last_value(organization_id IGNORE NULLS) OVER so_far AS organization,
         last_value(base_pay IGNORE NULLS) OVER (PARTITION BY worker_id ORDER BY updated_at, report_run, row_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_pay
  FROM ({TYPED_WORKERS_SQL}) WHERE len(failed_fields) = 0
  WINDOW so_far AS (PARTITION BY worker_id ORDER BY updated_at, report_run, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT report_run, row_no, worker_id, updated_at AS changed_at, previous_pay, base_pay AS new_pay,
       100.0 * (base_pay - previous_pay)::DOUBLE / nullif(previous_pay::DOUBLE, 0) AS change_percent,
       title AS business_title, organization AS organization_id
FROM w WHERE base_pay <> previous_pay
"""

RELANDED_WORKERS_SQL = rf"""
WITH repaired_rows AS (
  SELECT worker_id, employee_number, preferred_name, business_title, organization_id, report_run, row_no,
    CASE active WHEN '1' THEN 'true' WHEN '0' THEN 'false' WHEN '' THEN NULL ELSE active END AS active,
    CASE WHEN regexp_full_match(trim(base_pay), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\.[0-9]*)?') THEN replace(base_pay, ',', '') ELSE nullif(base_pay, '') END AS base_pay,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN hire_date[7:10] || '-' || hire_date[1:2] || '-' || hire_date[4:5] ELSE nullif(hire_date, '') END AS hire_date,
    CASE WHEN updated_at <> '' AND NOT regexp_matches(updated_at, '(Z|z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN updated_at || 'Z' ELSE updated_at END AS updated_at
  FROM worker_rows),
t AS ({TYPED_WORKERS_SQL.replace("worker_rows", "repaired_rows")}), q AS ({WORKER_QUARANTINE_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT worker_id, employee_number, preferred_name, business_title, organization_id, active, base_pay, hire_date, updated_at,
         EXISTS (SELECT 1 FROM q WHERE q.report_run = t.report_run AND q.row_no = t.row_no) AS was_repaired,
         row_number() OVER (PARTITION BY worker_id ORDER BY updated_at DESC, report_run DESC, row_no DESC) AS rn
  FROM t WHERE len(failed_fields) = 0) WHERE rn = 1
"""
