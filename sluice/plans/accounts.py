"""CSV account pages: landing with declared casts and quarantine, page-chain checks,
tombstones, logical row sizes, and the account graph target.

Every cell of the CSV export is text ('' is an empty cell). Landing turns empty cells into
nulls, casts the declared columns, sends rows with a failing cell to quarantine (naming the
fields, never the values) and keeps the newest valid version per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import casts
from sluice.functions.size import logical_row_size
from sluice.functions.text import empty_to_null
from sluice.operators import graph
from sluice.operators.chains import chain_depth, chain_terminates, resolve_edges
from sluice.operators.latest import latest_by
from sluice.operators.ordered import ordered_scan
from sluice.sources.tables import ACCOUNT_ROWS

# Output names of the landed account columns, in output order.
ACCOUNT_RENAMES = [
    ("Id", "account_id"), ("Name", "account_name"), ("OwnerId", "owner_id"),
    ("ParentId", "parent_account_id"), ("Type", "account_type"), ("Industry", "industry"),
    ("AnnualRevenue", "annual_revenue"), ("NumberOfEmployees", "number_of_employees"),
    ("Website", "website"), ("Phone", "phone"), ("BillingCity", "billing_city"),
    ("BillingState", "billing_state"), ("BillingPostalCode", "billing_postal_code"),
    ("BillingCountry", "billing_country"), ("CreatedDate", "created_at"),
    ("LastModifiedDate", "last_modified_at"), ("SystemModstamp", "system_modified_at"),
    ("IsDeleted", "is_deleted"),
]
TIMESTAMP_COLUMNS = ["CreatedDate", "LastModifiedDate", "SystemModstamp"]
PAGE_SIZE_LIMIT_BYTES = 4 * 1024 * 1024


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Replayed CSV rows share ``(page_locator, row_no)``."""
    return rows.dropDuplicates(["page_locator", "row_no"])


def _export_timestamp(c: Column) -> Column:
    """The CRM export writes a second fractional group before the zone
    ('...:46.244091.000+0000'); the first group holds the microseconds."""
    return F.regexp_replace(c, r"(\.[0-9]+)\.[0-9]+([Zz+-])", "$1$2")


def typed_accounts(rows: DataFrame) -> DataFrame:
    """Cast every declared cell; add ``failed_fields`` (sorted names of failing cells)."""
    cells = {name: empty_to_null(F.col(name)) for name in [n for n, _ in ACCOUNT_RENAMES]}
    revenue, revenue_bad = casts.decimal_text(cells["AnnualRevenue"])
    employees, employees_bad = casts.integer_text(cells["NumberOfEmployees"])
    deleted, deleted_bad = casts.boolean_text(cells["IsDeleted"])
    typed = dict(cells)
    failed = {"AnnualRevenue": revenue_bad, "NumberOfEmployees": employees_bad, "IsDeleted": deleted_bad}
    typed.update({"AnnualRevenue": revenue, "NumberOfEmployees": employees, "IsDeleted": deleted})
    for name in TIMESTAMP_COLUMNS:
        value, bad = casts.zoned_timestamp_text(_export_timestamp(cells[name]))
        typed[name] = value
        failed[name] = bad
    return rows.select(
        "page_locator", "row_no", F.col("Id").alias("raw_id"),
        *[typed[src].alias(dst) for src, dst in ACCOUNT_RENAMES],
        casts.sorted_failures(failed).alias("failed_fields"),
    )


def cast_quarantine(rows: DataFrame) -> DataFrame:
    """Landed rows with at least one failing cell: locator, row, Id and failing field names."""
    typed = typed_accounts(distinct_rows(rows))
    return typed.filter(F.size("failed_fields") > 0).select(
        "page_locator", "row_no", F.col("raw_id").alias("Id"), "failed_fields"
    )


def land_accounts(rows: DataFrame) -> DataFrame:
    """Newest valid version per account: greatest system time, then page locator, then row."""
    typed = typed_accounts(distinct_rows(rows))
    valid = typed.filter((F.size("failed_fields") == 0) & F.col("system_modified_at").isNotNull())
    cols = [dst for _, dst in ACCOUNT_RENAMES]
    return latest_by(valid, ["account_id"], ["system_modified_at", "page_locator", "row_no"], cols).select(*cols)


def tombstones(accounts: DataFrame) -> DataFrame:
    """Deleted-key feed: accounts whose newest valid version is a tombstone."""
    return accounts.filter(F.col("is_deleted")).select("account_id", F.col("system_modified_at").alias("deleted_at"))


def apply_deletes(current: DataFrame, deleted: DataFrame, key: str = "account_id") -> DataFrame:
    """Remove the keys of a deleted-key feed from a current-state table."""
    return current.join(deleted.select(key), on=key, how="left_anti")


def hierarchy_depth(accounts: DataFrame) -> DataFrame:
    """Depth of each current account under its ParentId links: 0 for a top-level account
    (no parent, or a parent that is not a current account), null inside a parent cycle."""
    edges = resolve_edges(accounts.select("account_id", "parent_account_id"), [], "account_id", "parent_account_id")
    depth = chain_depth(edges, [])
    return depth.select(F.col("node").alias("account_id"), F.col("depth").cast("int").alias("depth"))


def row_sizes(rows: DataFrame) -> DataFrame:
    """Deterministic logical byte size of each landed row and whether it passes 4 MB."""
    distinct = distinct_rows(rows)
    size = logical_row_size(ACCOUNT_ROWS)
    return distinct.select(
        "page_locator", "row_no", size.alias("logical_bytes"),
        (size > F.lit(PAGE_SIZE_LIMIT_BYTES)).alias("over_limit"),
    )


def page_chain_violations(rows: DataFrame) -> DataFrame:
    """Locator-chain problems of the landed CSV pages, one row per (page, violation)."""
    distinct = distinct_rows(rows)
    pages = distinct.groupBy("page_locator").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("next_locator", "page_record_count").alias("headers"),
        F.min("next_locator").alias("next_locator"),
        F.min("page_record_count").alias("declared"),
        F.max("page_record_count").alias("declared_max"),
    )
    known = pages.select(F.col("page_locator").alias("_known"))
    linked = pages.join(known, F.col("next_locator") == F.col("_known"), "left")
    v_header = linked.filter(F.col("headers") > 1).select("page_locator", F.lit("inconsistent_header").alias("violation"))
    v_count = linked.filter(
        (F.col("declared") != F.col("rows_read")) | (F.col("declared_max") != F.col("rows_read"))
    ).select("page_locator", F.lit("count_mismatch").alias("violation"))
    v_unknown = linked.filter((F.col("next_locator") != "") & F.col("_known").isNull()).select(
        "page_locator", F.lit("unknown_next").alias("violation")
    )
    shared = pages.filter(F.col("next_locator") != "").groupBy("next_locator").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    v_repeat = pages.join(shared.select("next_locator"), "next_locator").select(
        "page_locator", F.lit("repeated_locator").alias("violation")
    )
    edges = resolve_edges(pages.select("page_locator", "next_locator"), [], "page_locator", "next_locator")
    ends = chain_terminates(edges, [])
    v_cycle = ends.filter(~F.col("terminates")).select(F.col("node").alias("page_locator"), F.lit("no_terminal").alias("violation"))
    return v_header.unionByName(v_count).unionByName(v_unknown).unionByName(v_repeat).unionByName(v_cycle).distinct()


# The account graph target: declared source fields, mappings, operations ------------------------
GRAPH_SOURCE_FIELDS = ["Id", "Name", "Phone", "Industry", "BillingCountry", "IsDeleted"]
GRAPH_TARGET_FIELDS = [
    "account_id", "source_system", "account_name", "phone_digits", "industry", "country_upper", "is_deleted_text",
]
GRAPH_MAPPINGS = [
    graph.direct("account_id", "Id"),
    graph.constant("source_system", "crm"),
    graph.direct("account_name", "Name"),
    graph.function("phone_digits", "transforms.normalize_phone", "Phone"),
    graph.expression("industry", "nullif(Industry, '')", ["Industry"]),
    graph.function("country_upper", "transforms.upper", "BillingCountry"),
    graph.function("is_deleted_text", "transforms.lower", "IsDeleted"),
]
# Countries the curated account target keeps.
GRAPH_COUNTRIES = ["US", "CA", "DE", "GB"]
GRAPH_OPERATIONS = [
    graph.trim("account_name"),
    graph.truncate("account_name", 24),
    graph.default("industry", "Unknown"),
    graph.filter_rows(
        [graph.Condition("is_deleted_text", "ne", "true"), graph.Condition("country_upper", "in", GRAPH_COUNTRIES)],
        logic="all",
    ),
]


def account_graph_target(rows: DataFrame) -> DataFrame:
    """Compile the account graph target into one plan over every landed row."""
    graph.check_wiring(GRAPH_SOURCE_FIELDS, GRAPH_TARGET_FIELDS, GRAPH_MAPPINGS)
    src = graph.project_source(rows, GRAPH_SOURCE_FIELDS)
    mapped = graph.map_fields(src, GRAPH_MAPPINGS, GRAPH_TARGET_FIELDS)
    return graph.apply_operations(mapped, GRAPH_OPERATIONS)


# Reference SQL (DuckDB) over the landed table account_rows.
def account_versions(rows: DataFrame) -> DataFrame:
    """Every valid version of every account with the time until which it held (null: it still does).
    Of versions with one system time, that of the last page and row counts."""
    typed = typed_accounts(distinct_rows(rows))
    valid = typed.filter((F.size("failed_fields") == 0) & F.col("system_modified_at").isNotNull())
    cols = [dst for _, dst in ACCOUNT_RENAMES]
    versions = latest_by(valid, ["account_id", "system_modified_at"], ["page_locator", "row_no"], cols)
    newest_first = ordered_scan(versions, ["account_id"], [F.col("system_modified_at").desc()], lag=["system_modified_at"])
    return newest_first.select(*cols, F.col("prev_system_modified_at").alias("valid_to"))


def revenue_by_industry(versions: DataFrame) -> DataFrame:
    """Accounts and their revenue per industry at the end of each month.

    Each version adds to the month it begins in and takes away in the month it ends in. Summed per industry
    and month, these steps are few; running totals over them give every month without repeating accounts.
    """
    last = versions.agg(F.trunc(F.max("system_modified_at"), "month").alias("m")).first()["m"]
    begins = F.trunc("system_modified_at", "month")
    ends = F.coalesce(F.trunc("valid_to", "month"), F.add_months(F.lit(last).cast("date"), 1))
    held = versions.filter(~F.coalesce("is_deleted", F.lit(False)) & (begins < ends))
    steps = held.select(
        "industry", "annual_revenue",
        F.explode(F.array(F.struct(begins.alias("month"), F.lit(1).alias("step")), F.struct(ends.alias("month"), F.lit(-1).alias("step")))).alias("s"),
    ).select("industry", "annual_revenue", "s.*")
    signed = F.when(F.col("step") > 0, F.col("annual_revenue")).otherwise(-F.col("annual_revenue"))
    monthly = steps.groupBy("industry", "month").agg(
        F.sum("step").alias("accounts"), F.sum(signed).alias("revenue"),
        F.sum(F.when(F.col("annual_revenue").isNotNull(), F.col("step"))).alias("known"),
    )
    months = Window.partitionBy("industry").orderBy("month")
    totals = monthly.select(
        "industry", "month", F.lead("month").over(months).alias("until"),
        *[F.sum(c).over(months).alias(c) for c in ["accounts", "revenue", "known"]],
    ).filter(F.col("accounts") > 0)
    each = F.explode(F.sequence("month", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH")))
    return totals.select(
        each.alias("month"), "industry", "accounts",
        F.when(F.col("known") > 0, F.col("revenue")).cast("decimal(38,9)").alias("annual_revenue"),
    )


TYPED_ACCOUNT_ROWS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (page_locator, row_no) * FROM account_rows),
c AS (SELECT *,
    nullif(AnnualRevenue, '') AS rev, nullif(NumberOfEmployees, '') AS emp, nullif(IsDeleted, '') AS del,
    regexp_replace(nullif(CreatedDate, ''), '(\.[0-9]+)\.[0-9]+([Zz+-])', '\1\2') AS cre,
    regexp_replace(nullif(LastModifiedDate, ''), '(\.[0-9]+)\.[0-9]+([Zz+-])', '\1\2') AS lmd,
    regexp_replace(nullif(SystemModstamp, ''), '(\.[0-9]+)\.[0-9]+([Zz+-])', '\1\2') AS sms
  FROM d),
t AS (SELECT *,
    CASE WHEN regexp_full_match(rev, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rev AS DECIMAL(38,9)) END AS rev_v,
    CASE WHEN regexp_full_match(trim(emp, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(emp, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS emp_v,
    CASE WHEN lower(del) IN ('true', 'false') THEN lower(del) = 'true' END AS del_v,
    CASE WHEN regexp_full_match(cre, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN TRY_CAST(cre AS TIMESTAMPTZ) END AS cre_v,
    CASE WHEN regexp_full_match(lmd, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN TRY_CAST(lmd AS TIMESTAMPTZ) END AS lmd_v,
    CASE WHEN regexp_full_match(sms, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN TRY_CAST(sms AS TIMESTAMPTZ) END AS sms_v
  FROM c),
f AS (SELECT *, list_sort(list_filter([
    CASE WHEN rev IS NOT NULL AND rev_v IS NULL THEN 'AnnualRevenue' END,
    CASE WHEN emp IS NOT NULL AND emp_v IS NULL THEN 'NumberOfEmployees' END,
    CASE WHEN del IS NOT NULL AND del_v IS NULL THEN 'IsDeleted' END,
    CASE WHEN cre IS NOT NULL AND cre_v IS NULL THEN 'CreatedDate' END,
    CASE WHEN lmd IS NOT NULL AND lmd_v IS NULL THEN 'LastModifiedDate' END,
    CASE WHEN sms IS NOT NULL AND sms_v IS NULL THEN 'SystemModstamp' END], lambda x: x IS NOT NULL)) AS failed_fields
  FROM t)
SELECT page_locator, row_no, failed_fields, Id AS raw_id,
  nullif(Id, '') AS account_id, nullif(Name, '') AS account_name, nullif(OwnerId, '') AS owner_id,
  nullif(ParentId, '') AS parent_account_id, nullif(Type, '') AS account_type, nullif(Industry, '') AS industry,
  rev_v AS annual_revenue, emp_v AS number_of_employees, nullif(Website, '') AS website, nullif(Phone, '') AS phone,
  nullif(BillingCity, '') AS billing_city, nullif(BillingState, '') AS billing_state,
  nullif(BillingPostalCode, '') AS billing_postal_code, nullif(BillingCountry, '') AS billing_country,
  cre_v AS created_at, lmd_v AS last_modified_at, sms_v AS system_modified_at, del_v AS is_deleted
FROM f
"""

ACCOUNT_QUARANTINE_SQL = f"""
SELECT page_locator, row_no, raw_id AS Id, failed_fields FROM ({TYPED_ACCOUNT_ROWS_SQL}) WHERE len(failed_fields) > 0
"""

LANDED_ACCOUNTS_SQL = f"""
SELECT * EXCLUDE (rn, page_locator, row_no, failed_fields, raw_id) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY system_modified_at DESC, page_locator DESC, row_no DESC) AS rn
  FROM ({TYPED_ACCOUNT_ROWS_SQL}) WHERE len(failed_fields) = 0 AND system_modified_at IS NOT NULL) WHERE rn = 1
"""

ACCOUNT_TOMBSTONES_SQL = f"""
SELECT account_id, system_modified_at AS deleted_at FROM ({LANDED_ACCOUNTS_SQL}) WHERE is_deleted
"""

ACCOUNT_ROW_SIZES_SQL = """
WITH d AS (SELECT DISTINCT ON (page_locator, row_no) * FROM account_rows)
SELECT page_locator, row_no, logical_bytes, logical_bytes > 4194304 AS over_limit FROM (
  SELECT page_locator, row_no,
    """ + " + ".join(
    [f"{len(n)} + coalesce(octet_length(encode({n})), 1)" for n in ACCOUNT_ROWS.fieldNames() if n not in ("page_record_count", "row_no")]
    + [f"{len(n)} + CASE WHEN {n} IS NULL THEN 1 ELSE 8 END" for n in ("page_record_count", "row_no")]
) + """ AS logical_bytes
  FROM d)
"""

ACCOUNT_GRAPH_TARGET_SQL = r"""
WITH m AS (SELECT Id AS account_id, 'crm' AS source_system, Name AS account_name,
    regexp_replace(Phone, '[^0-9+]', '', 'g') AS phone_digits, nullif(Industry, '') AS industry,
    upper(BillingCountry) AS country_upper, lower(IsDeleted) AS is_deleted_text FROM account_rows),
o AS (SELECT account_id, source_system,
    left(regexp_replace(account_name, '^\s+|\s+$', '', 'g'), 24) AS account_name,
    phone_digits, coalesce(industry, 'Unknown') AS industry, country_upper, is_deleted_text FROM m)
SELECT * FROM o WHERE is_deleted_text <> 'true' AND country_upper IN ('US', 'CA', 'DE', 'GB')
"""

ACCOUNT_PAGE_CHAIN_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT ON (page_locator, row_no) * FROM account_rows),
pages AS (SELECT page_locator, min(next_locator) AS next_locator, min(page_record_count) AS declared,
                 max(page_record_count) AS declared_max, count(*) AS rows_read,
                 count(DISTINCT (next_locator, page_record_count)) AS headers
          FROM d GROUP BY page_locator),
n AS (SELECT count(*) AS n FROM pages),
walk(start, cur, step) AS (
  SELECT page_locator, page_locator, 0 FROM pages
  UNION ALL
  SELECT w.start, p.next_locator, w.step + 1 FROM walk w JOIN pages p ON p.page_locator = w.cur
  WHERE w.step <= (SELECT n FROM n) AND p.next_locator IN (SELECT page_locator FROM pages))
SELECT page_locator, 'inconsistent_header' AS violation FROM pages WHERE headers > 1
UNION SELECT page_locator, 'count_mismatch' FROM pages WHERE declared <> rows_read OR declared_max <> rows_read
UNION SELECT page_locator, 'unknown_next' FROM pages WHERE next_locator <> '' AND next_locator NOT IN (SELECT page_locator FROM pages)
UNION SELECT page_locator, 'repeated_locator' FROM pages p WHERE next_locator <> ''
      AND (SELECT count(*) FROM pages q WHERE q.next_locator = p.next_locator) > 1
UNION SELECT start, 'no_terminal' FROM walk GROUP BY start HAVING max(step) > (SELECT n FROM n)
"""

ACCOUNTS_AFTER_TOMBSTONES_SQL = f"""
SELECT * FROM ({LANDED_ACCOUNTS_SQL}) WHERE is_deleted IS DISTINCT FROM true
"""

ACCOUNT_HIERARCHY_DEPTH_SQL = f"""
WITH RECURSIVE a AS (SELECT account_id, parent_account_id FROM ({LANDED_ACCOUNTS_SQL})),
n AS (SELECT count(*) AS n FROM a),
walk(account_id, cur, steps) AS (
  SELECT account_id, account_id, 0 FROM a
  UNION ALL
  SELECT w.account_id, p.parent_account_id, w.steps + 1 FROM walk w JOIN a p ON p.account_id = w.cur
  WHERE p.parent_account_id IN (SELECT account_id FROM a) AND w.steps <= (SELECT n FROM n))
SELECT account_id, CAST(CASE WHEN max(steps) > (SELECT n FROM n) THEN NULL ELSE max(steps) END AS INTEGER) AS depth
FROM walk GROUP BY account_id
"""

INDUSTRY_REVENUE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, system_modified_at ORDER BY page_locator DESC, row_no DESC) AS rn
  FROM ({TYPED_ACCOUNT_ROWS_SQL}) WHERE len(failed_fields) = 0 AND system_modified_at IS NOT NULL) WHERE rn = 1),
b AS (SELECT date_trunc('month', min(system_modified_at)) AS lo, date_trunc('month', max(system_modified_at)) AS hi FROM v),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM b),
s AS (SELECT month, v.*, row_number() OVER (PARTITION BY month, account_id ORDER BY system_modified_at DESC) AS age
  FROM m JOIN v ON v.system_modified_at < month + INTERVAL 1 MONTH)
SELECT CAST(month AS DATE) AS month, industry, count(*) AS accounts, CAST(sum(annual_revenue) AS DECIMAL(38,9)) AS annual_revenue
FROM s WHERE age = 1 AND is_deleted IS DISTINCT FROM true GROUP BY 1, 2
"""
