"""CRM transform job: staged users, accounts and opportunities, the opportunity fact mart,
its data tests and governed metrics, and the reports built on the mart.

The mart keeps non-deleted opportunities, left-joins non-deleted accounts and users, and drops
an opportunity whose account reference matches no live account (a null reference stays).
Users are a fixed-size dimension; accounts grow with the data, so the join strategy is left to
adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import checks
from sluice.operators.metrics import Metric, evaluate_metrics
from sluice.operators.ordered import ordered_scan
from sluice.plans.accounts import LANDED_ACCOUNTS_SQL
from sluice.plans.models import Model, ModelRunner
from sluice.plans.opportunities import SCD1_CURRENT_OPPORTUNITIES_SQL
from sluice.sinks.versioned import VersionedTable

STG_USERS_SQL = """
SELECT Id AS user_id, Name AS user_name, Alias AS user_alias, UserType AS user_type, IsActive AS is_active
FROM raw_crm_users
"""

STG_ACCOUNTS_SQL = "SELECT * FROM raw_accounts"

STG_OPPORTUNITIES_SQL = "SELECT * FROM raw_opportunities"

FCT_OPPORTUNITIES_SQL = """
SELECT
  o.Id AS opportunity_id, o.Name AS opportunity_name, o.AccountId AS account_id,
  a.account_name, a.account_type, a.industry,
  o.OwnerId AS owner_id, u.user_name AS owner_name, u.user_alias AS owner_alias,
  u.user_type AS owner_type, u.is_active AS owner_is_active,
  o.StageName AS stage_name, o.Amount AS amount, o.Probability AS probability,
  o.CloseDate AS close_date, o.Type AS opportunity_type, o.LeadSource AS lead_source,
  o.ForecastCategoryName AS forecast_category, o.IsClosed AS is_closed, o.IsWon AS is_won,
  o.CreatedDate AS created_at, o.LastModifiedDate AS last_modified_at,
  o.SystemModstamp AS system_modified_at
FROM stg_opportunities o
LEFT JOIN (SELECT * FROM stg_accounts WHERE is_deleted = false) a ON o.AccountId = a.account_id
LEFT JOIN stg_users u ON o.OwnerId = u.user_id
WHERE o.IsDeleted = false AND (o.AccountId IS NULL OR a.account_id IS NOT NULL)
"""

CRM_MODELS = [
    Model("stg_users", STG_USERS_SQL, "view", ["raw_crm_users"]),
    Model("stg_accounts", STG_ACCOUNTS_SQL, "view", ["raw_accounts"]),
    Model("stg_opportunities", STG_OPPORTUNITIES_SQL, "view", ["raw_opportunities"]),
    Model("fct_opportunities", FCT_OPPORTUNITIES_SQL, "table", ["stg_opportunities", "stg_accounts", "stg_users"]),
]

MART_METRICS = [
    Metric("active_opportunity_count", "count_distinct", "opportunity_id"),
    Metric("active_opportunity_amount", "sum", "amount"),
]


def build_crm(spark: SparkSession, root: str, opportunities: DataFrame, accounts: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Build the four CRM models in dependency order; the mart is published as a table."""
    runner = ModelRunner(spark, root)
    runner.register_source("raw_opportunities", opportunities)
    runner.register_source("raw_accounts", accounts)
    runner.register_source("raw_crm_users", users)
    return runner.build(CRM_MODELS)


def build_and_check(spark: SparkSession, root: str, opportunities: DataFrame, accounts: DataFrame, users: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build the models, then run all data tests and evaluate the governed metrics.

    Test results and metrics are published under ``root``. Returns the models and the test results.
    """
    built = build_crm(spark, root, opportunities, accounts, users)
    mart = built["fct_opportunities"]
    tests, metrics = VersionedTable(spark, f"{root}/test_results"), VersionedTable(spark, f"{root}/metrics")
    tests.publish(mart_test_results(spark, mart, accounts, users))
    metrics.publish(governed_metrics(mart))
    return built, tests.read()


def mart_checks(mart: DataFrame, accounts: DataFrame, users: DataFrame) -> list[checks.Check]:
    """The eight declared tests of the opportunity mart."""
    m = "fct_opportunities"
    return [
        checks.not_null(m, "opportunity_id"),
        checks.unique(m, "opportunity_id"),
        checks.relationships(m, "account_id", accounts, "account_id"),
        checks.relationships(m, "owner_id", users, "Id"),
        checks.not_null(m, "is_closed"),
        checks.not_null(m, "is_won"),
        checks.accepted_values(m, "is_closed", [True, False]),
        checks.accepted_values(m, "is_won", [True, False]),
    ]


def mart_test_results(spark: SparkSession, mart: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    return checks.run_checks(spark, {"fct_opportunities": mart}, mart_checks(mart, accounts, users))


def governed_metrics(mart: DataFrame) -> DataFrame:
    """Active opportunity count and amount per exact stage name, plus a total row."""
    out = evaluate_metrics(mart, MART_METRICS, by=["stage_name"])
    return out.select(
        "stage_name",
        F.col("active_opportunity_count").cast("long"),
        F.col("active_opportunity_amount").cast("decimal(38,9)"),
    )


def owner_open_amount_rank(mart: DataFrame) -> DataFrame:
    """Owners ranked by open amount: rank and dense rank share ties.

    Ranks come from an ordered scan over the distinct amounts (count of owners per amount and
    a running sum), so no single task ever holds all owners.
    """
    owners = (
        mart.filter((F.col("is_closed") == F.lit(False)) & F.col("owner_id").isNotNull())
        .groupBy("owner_id").agg(F.sum("amount").alias("open_amount"))
        .filter(F.col("open_amount").isNotNull())
    )
    levels = owners.groupBy("open_amount").agg(F.count(F.lit(1)).alias("owners"))
    scanned = ordered_scan(levels, [], [F.col("open_amount").desc()], running_sum=["owners"], position="dense")
    ranks = scanned.select(
        "open_amount",
        (F.col("run_sum_owners") - F.col("owners") + 1).cast("int").alias("amount_rank"),
        F.col("dense").cast("int").alias("amount_dense_rank"),
    )
    return owners.join(ranks, "open_amount").select(
        "owner_id", F.col("open_amount").cast("decimal(38,9)"), "amount_rank", "amount_dense_rank"
    )


def account_running_amount(mart: DataFrame) -> DataFrame:
    """Running amount per account in (close_date, opportunity_id) order, row based."""
    rows = mart.filter(F.col("account_id").isNotNull()).select("opportunity_id", "account_id", "close_date", "amount")
    scanned = ordered_scan(rows, ["account_id"], ["close_date", "opportunity_id"], running_sum=["amount"])
    return scanned.select(
        "opportunity_id", "account_id", "close_date", "amount",
        F.col("run_sum_amount").cast("decimal(38,9)").alias("running_amount"),
    )


def top_open_opportunities(mart: DataFrame, offset: int = 10, limit: int = 100) -> DataFrame:
    """Second page of the largest open opportunities (top-k: no full sort of the mart)."""
    order = [F.col("amount").desc_nulls_last(), F.col("opportunity_id").asc()]
    page = mart.filter(F.col("is_closed") == F.lit(False)).orderBy(*order).offset(offset).limit(limit)
    page = page.select("opportunity_id", "owner_id", "amount")
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + offset).cast("int").alias("position"), "opportunity_id", "owner_id", "amount")


def owners_with_many_deals(mart: DataFrame, min_deals: int = 10) -> DataFrame:
    return (
        mart.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count_if(F.col("is_won") == F.lit(True)).alias("won_deals"),
            F.sum("amount").cast("decimal(38,9)").alias("total_amount"),
        )
        .filter(F.col("deals") >= min_deals)
    )


def stage_forecast_grid(mart: DataFrame) -> DataFrame:
    """Every pair of a stage and a forecast category that occur, with its opportunity count, zeros included."""
    stages = mart.select("stage_name").dropna().distinct()
    categories = mart.select("forecast_category").dropna().distinct()
    counts = mart.groupBy("stage_name", "forecast_category").agg(F.count(F.lit(1)).alias("n"))
    grid = stages.crossJoin(categories).join(counts, ["stage_name", "forecast_category"], "left")
    return grid.select("stage_name", "forecast_category", F.coalesce("n", F.lit(0)).cast("long").alias("opportunities"))


def owner_month_rollup(mart: DataFrame) -> DataFrame:
    """Per owner and close month: opportunities, open amount (not closed) and won amount,
    with a subtotal per owner over all months (month null)."""
    rows = mart.filter(F.col("owner_id").isNotNull()).withColumn("close_month", F.trunc("close_date", "month"))
    out = rows.rollup("owner_id", "close_month").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum(F.when(F.col("is_closed") == F.lit(False), F.col("amount"))).cast("decimal(38,9)").alias("open_amount"),
        F.sum(F.when(F.col("is_won") == F.lit(True), F.col("amount"))).cast("decimal(38,9)").alias("won_amount"),
        F.grouping_id().alias("_g"),
    )
    return out.filter(F.col("_g") < 3).drop("_g")


def account_owner_pairs(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("account_id").isNotNull() & F.col("owner_id").isNotNull()).select("account_id", "owner_id").distinct()


def conditional_counts(mart: DataFrame) -> DataFrame:
    return mart.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(F.col("is_won") == F.lit(True)).alias("won"),
        F.count_if(F.col("lead_source") == F.lit("Web")).alias("web_leads"),
    )


def join_type_counts(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Row and matched counts of the inner, left, right and full joins of opportunities to
    accounts on AccountId = account_id (null keys never match).

    Both sides are first counted per key (map-side combined, so a key holding many rows
    arrives as one row); one full outer join of the per-key counts then gives every join
    type: a key present on both sides yields left_count * right_count joined rows.
    """
    lk = opportunities.groupBy(F.col("AccountId").alias("k")).agg(F.count(F.lit(1)).alias("lc"))
    rk = accounts.groupBy(F.col("account_id").alias("k2")).agg(F.count(F.lit(1)).alias("rc"))
    full = lk.join(rk, F.col("k") == F.col("k2"), "full_outer")
    matched = F.col("lc").isNotNull() & F.col("rc").isNotNull()
    c = full.agg(
        F.coalesce(F.sum(F.when(matched, F.col("lc") * F.col("rc"))), F.lit(0)).alias("both"),
        F.coalesce(F.sum(F.when(~matched & F.col("lc").isNotNull(), F.col("lc"))), F.lit(0)).alias("left_only"),
        F.coalesce(F.sum(F.when(~matched & F.col("rc").isNotNull(), F.col("rc"))), F.lit(0)).alias("right_only"),
    )
    both, lo, ro = F.col("both"), F.col("left_only"), F.col("right_only")
    rows = F.array(
        F.struct(F.lit("inner").alias("join_type"), both.alias("rows"), both.alias("matched")),
        F.struct(F.lit("left").alias("join_type"), (both + lo).alias("rows"), both.alias("matched")),
        F.struct(F.lit("right").alias("join_type"), (both + ro).alias("rows"), both.alias("matched")),
        F.struct(F.lit("full").alias("join_type"), (both + lo + ro).alias("rows"), both.alias("matched")),
    )
    return c.select(F.explode(rows).alias("r")).select(
        "r.join_type", F.col("r.rows").cast("long").alias("rows"), F.col("r.matched").cast("long").alias("matched")
    )


def accounts_without_opportunities(accounts: DataFrame, opportunities: DataFrame) -> DataFrame:
    live = accounts.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    refs = opportunities.select(F.col("AccountId").alias("account_id")).filter(F.col("account_id").isNotNull()).distinct()
    return live.join(refs, "account_id", "left_anti").select("account_id", "account_name")


def users_with_open_opportunities(users: DataFrame, opportunities: DataFrame) -> DataFrame:
    open_owned = opportunities.filter(
        (F.col("IsClosed") == F.lit(False)) & (F.col("IsDeleted") == F.lit(False)) & F.col("OwnerId").isNotNull()
    ).select(F.col("OwnerId").alias("Id")).distinct()
    return users.join(open_owned, "Id", "left_semi").select(
        F.col("Id").alias("user_id"), F.col("Name").alias("user_name"), F.col("IsActive").alias("is_active")
    )


# Reference SQL (DuckDB) for the mart and its reports, over opportunity_changes, account_rows
# and crm_users.
def _mart_sql() -> str:
    return f"""
SELECT o.Id AS opportunity_id, o.Name AS opportunity_name, o.AccountId AS account_id,
  a.account_name, a.account_type, a.industry, o.OwnerId AS owner_id, u.Name AS owner_name,
  u.Alias AS owner_alias, u.UserType AS owner_type, u.IsActive AS owner_is_active,
  o.StageName AS stage_name, o.Amount AS amount, o.Probability AS probability, o.CloseDate AS close_date,
  o.Type AS opportunity_type, o.LeadSource AS lead_source, o.ForecastCategoryName AS forecast_category,
  o.IsClosed AS is_closed, o.IsWon AS is_won, o.CreatedDate AS created_at,
  o.LastModifiedDate AS last_modified_at, o.SystemModstamp AS system_modified_at
FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL}) o
LEFT JOIN (SELECT * FROM ({LANDED_ACCOUNTS_SQL}) WHERE is_deleted = false) a ON o.AccountId = a.account_id
LEFT JOIN crm_users u ON o.OwnerId = u.Id
WHERE o.IsDeleted = false AND (o.AccountId IS NULL OR a.account_id IS NOT NULL)
"""


OPPORTUNITY_MART_SQL = _mart_sql()

MART_TESTS_SQL = f"""
WITH m AS ({OPPORTUNITY_MART_SQL}),
a AS (SELECT account_id FROM ({LANDED_ACCOUNTS_SQL}))
SELECT 'fct_opportunities.opportunity_id.not_null' AS test_name, count(*) FILTER (WHERE opportunity_id IS NULL) AS failures FROM m
UNION ALL SELECT 'fct_opportunities.opportunity_id.unique', (SELECT count(*) FROM (SELECT opportunity_id FROM m WHERE opportunity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_opportunities.account_id.relationships', count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM a WHERE account_id IS NOT NULL)) FROM m
UNION ALL SELECT 'fct_opportunities.owner_id.relationships', count(*) FILTER (WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT Id FROM crm_users WHERE Id IS NOT NULL)) FROM m
UNION ALL SELECT 'fct_opportunities.is_closed.not_null', count(*) FILTER (WHERE is_closed IS NULL) FROM m
UNION ALL SELECT 'fct_opportunities.is_won.not_null', count(*) FILTER (WHERE is_won IS NULL) FROM m
UNION ALL SELECT 'fct_opportunities.is_closed.accepted_values', count(*) FILTER (WHERE is_closed IS NOT NULL AND is_closed NOT IN (true, false)) FROM m
UNION ALL SELECT 'fct_opportunities.is_won.accepted_values', count(*) FILTER (WHERE is_won IS NOT NULL AND is_won NOT IN (true, false)) FROM m
"""
MART_TESTS_SQL = f"SELECT test_name, failures, failures = 0 AS passed FROM ({MART_TESTS_SQL})"

GOVERNED_METRICS_SQL = f"""
SELECT stage_name, count(DISTINCT opportunity_id) AS active_opportunity_count,
       CAST(sum(amount) AS DECIMAL(38,9)) AS active_opportunity_amount
FROM ({OPPORTUNITY_MART_SQL}) GROUP BY GROUPING SETS ((stage_name), ())
"""

OWNER_RANK_SQL = f"""
WITH o AS (SELECT owner_id, sum(amount) AS open_amount FROM ({OPPORTUNITY_MART_SQL})
           WHERE is_closed = false AND owner_id IS NOT NULL GROUP BY owner_id HAVING sum(amount) IS NOT NULL)
SELECT owner_id, CAST(open_amount AS DECIMAL(38,9)) AS open_amount,
       CAST(rank() OVER (ORDER BY open_amount DESC) AS INTEGER) AS amount_rank,
       CAST(dense_rank() OVER (ORDER BY open_amount DESC) AS INTEGER) AS amount_dense_rank FROM o
"""

RUNNING_AMOUNT_SQL = f"""
SELECT opportunity_id, account_id, close_date, amount,
  CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY close_date, opportunity_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)) AS running_amount
FROM ({OPPORTUNITY_MART_SQL}) WHERE account_id IS NOT NULL
"""

TOP_OPEN_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, opportunity_id ASC) AS INTEGER) AS position,
         opportunity_id, owner_id, amount
  FROM ({OPPORTUNITY_MART_SQL}) WHERE is_closed = false) WHERE position BETWEEN 11 AND 110
"""

OWNERS_MANY_DEALS_SQL = f"""
SELECT owner_id, count(*) AS deals, count(*) FILTER (WHERE is_won) AS won_deals,
       CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount
FROM ({OPPORTUNITY_MART_SQL}) WHERE owner_id IS NOT NULL GROUP BY owner_id HAVING count(*) >= 10
"""

STAGE_FORECAST_GRID_SQL = f"""
WITH m AS ({OPPORTUNITY_MART_SQL}),
s AS (SELECT DISTINCT stage_name FROM m WHERE stage_name IS NOT NULL),
c AS (SELECT DISTINCT forecast_category FROM m WHERE forecast_category IS NOT NULL),
n AS (SELECT stage_name, forecast_category, count(*) AS k FROM m GROUP BY ALL)
SELECT s.stage_name, c.forecast_category, coalesce(n.k, 0) AS opportunities
FROM s CROSS JOIN c LEFT JOIN n ON n.stage_name = s.stage_name AND n.forecast_category = c.forecast_category
"""

ACCOUNT_OWNER_PAIRS_SQL = f"""
SELECT DISTINCT account_id, owner_id FROM ({OPPORTUNITY_MART_SQL}) WHERE account_id IS NOT NULL AND owner_id IS NOT NULL
"""

CONDITIONAL_COUNTS_SQL = f"""
SELECT stage_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS missing_amount,
       count(*) FILTER (WHERE is_won) AS won, count(*) FILTER (WHERE lead_source = 'Web') AS web_leads
FROM ({OPPORTUNITY_MART_SQL}) GROUP BY stage_name
"""


def _joins_sql() -> str:
    o = f"(SELECT Id, AccountId FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL}))"
    a = f"(SELECT account_id, account_name FROM ({LANDED_ACCOUNTS_SQL}))"
    parts = []
    for name, how in [("inner", "INNER"), ("left", "LEFT"), ("right", "RIGHT"), ("full", "FULL OUTER")]:
        parts.append(
            f"SELECT '{name}' AS join_type, count(*) AS rows, count(*) FILTER (WHERE o.Id IS NOT NULL AND a.account_id IS NOT NULL) AS matched "
            f"FROM {o} o {how} JOIN {a} a ON o.AccountId = a.account_id"
        )
    return "\nUNION ALL\n".join(parts)


JOIN_TYPE_COUNTS_SQL = _joins_sql()


def _anti_semi_sql() -> tuple[str, str]:
    anti = f"""
SELECT account_id, account_name FROM ({LANDED_ACCOUNTS_SQL}) a
WHERE is_deleted IS DISTINCT FROM true
  AND NOT EXISTS (SELECT 1 FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL}) o WHERE o.AccountId = a.account_id)
"""
    semi = f"""
SELECT Id AS user_id, Name AS user_name, IsActive AS is_active FROM crm_users u
WHERE EXISTS (SELECT 1 FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL}) o
              WHERE o.OwnerId = u.Id AND o.IsClosed = false AND o.IsDeleted = false)
"""
    return anti, semi


ACCOUNTS_WITHOUT_OPPORTUNITIES_SQL, USERS_WITH_OPEN_OPPORTUNITIES_SQL = _anti_semi_sql()


def _readback_sql() -> str:
    from sluice.plans.itsm import STG_INCIDENTS_SQL, STG_PARTNERS_SQL

    return f"""
SELECT entity, deleted, count(*) AS rows FROM (
  SELECT 'opportunity' AS entity, IsDeleted AS deleted FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL})
  UNION ALL SELECT 'account', is_deleted FROM ({LANDED_ACCOUNTS_SQL})
  UNION ALL SELECT 'incident', is_active = false FROM ({STG_INCIDENTS_SQL})
  UNION ALL SELECT 'partner', is_active = false FROM ({STG_PARTNERS_SQL})) GROUP BY entity, deleted
"""


READBACK_COUNTS_SQL = _readback_sql()

SYNC_RUN_SQL = f"""
WITH t AS ({MART_TESTS_SQL}),
ok AS (SELECT bool_and(passed) AS all_passed FROM t)
SELECT CAST(3 AS BIGINT) AS endpoints,
  (SELECT count(*) FROM (SELECT DISTINCT batch_id, batch_ordinal FROM opportunity_changes))
    + (SELECT count(*) FROM (SELECT DISTINCT page_locator, row_no FROM account_rows))
    + (SELECT count(*) FROM crm_users) AS extracted,
  (SELECT count(*) FROM (SELECT DISTINCT batch_id, Id FROM opportunity_changes WHERE SystemModstamp IS NOT NULL))
    + (SELECT count(*) FROM ({LANDED_ACCOUNTS_SQL}))
    + (SELECT count(*) FROM crm_users) AS affected,
  CAST(4 AS BIGINT) AS models, CAST(8 AS BIGINT) AS assertions,
  CASE WHEN all_passed THEN 'succeeded' ELSE 'failed' END AS status,
  CASE WHEN all_passed THEN NULL ELSE 'test_failed' END AS failure_code,
  CASE WHEN all_passed THEN NULL ELSE 'transform' END AS failure_stage
FROM ok
"""

OWNER_MONTH_ROLLUP_SQL = f"""
SELECT owner_id, date_trunc('month', close_date)::DATE AS close_month, count(*) AS opportunities,
  CAST(sum(amount) FILTER (WHERE is_closed = false) AS DECIMAL(38,9)) AS open_amount,
  CAST(sum(amount) FILTER (WHERE is_won) AS DECIMAL(38,9)) AS won_amount
FROM ({OPPORTUNITY_MART_SQL}) WHERE owner_id IS NOT NULL
GROUP BY GROUPING SETS ((owner_id, date_trunc('month', close_date)::DATE), (owner_id))
"""
