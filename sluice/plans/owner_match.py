"""Graph target that matches current deals to accounts held by the same owner, and its field tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import checks, graph
from sluice.plans.accounts import LANDED_ACCOUNTS_SQL
from sluice.plans.opportunities import SCD1_CURRENT_OPPORTUNITIES_SQL

DEAL_FIELDS = ["Id", "AccountId", "OwnerId", "Amount"]
ACCOUNT_FIELDS = ["account_id", "owner_id", "account_name"]
MAPPINGS = [
    graph.direct("opportunity_id", "Id"),
    graph.direct("deal_account_id", "AccountId"),
    graph.direct("deal_owner_id", "OwnerId"),
    graph.expression("amount_rounded", "round(Amount, 0)", ["Amount"], cast_to="decimal(38,9)"),
    graph.direct("account_id", "account_id"),
    graph.direct("account_owner_id", "owner_id"),
    graph.direct("account_name", "account_name"),
]
TARGET_FIELDS = [
    "opportunity_id", "deal_account_id", "deal_owner_id", "amount_rounded", "account_id", "account_owner_id", "account_name",
]
OPERATIONS = [graph.trim("account_name"), graph.default("account_name", "No account")]
FORECAST_CATEGORIES = ["Pipeline", "Best Case", "Commit", "Closed", "Omitted"]


def deal_owner_match(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every deal and every account, on one row where account and owner agree."""
    joined = graph.join_inputs(
        graph.project_source(deals, DEAL_FIELDS), graph.project_source(accounts, ACCOUNT_FIELDS),
        [("AccountId", "account_id"), ("OwnerId", "owner_id")], "full",
    )
    return graph.apply_operations(graph.map_fields(joined, MAPPINGS, TARGET_FIELDS), OPERATIONS)


def field_tests(spark: SparkSession, deals: DataFrame, accounts: DataFrame, target: DataFrame) -> DataFrame:
    """Results of the tests declared on the fields of the graph's two inputs and its target."""
    declared = [
        checks.not_null("deals", "Id"),
        checks.unique("deals", "Id"),
        checks.relationships("deals", "AccountId", accounts, "account_id"),
        checks.accepted_values("deals", "ForecastCategoryName", FORECAST_CATEGORIES),
        checks.not_null("accounts", "owner_id"),
        checks.relationships("accounts", "parent_account_id", accounts, "account_id"),
        checks.unique("target", "opportunity_id"),
        checks.not_null("target", "account_name"),
    ]
    return checks.run_checks(spark, {"deals": deals, "accounts": accounts, "target": target}, declared)


DEAL_OWNER_MATCH_SQL = f"""
SELECT d.Id AS opportunity_id, d.AccountId AS deal_account_id, d.OwnerId AS deal_owner_id,
  CAST(round(d.Amount, 0) AS DECIMAL(38,9)) AS amount_rounded, a.account_id, a.owner_id AS account_owner_id,
  coalesce(regexp_replace(a.account_name, '^\\s+|\\s+$', '', 'g'), 'No account') AS account_name
FROM ({SCD1_CURRENT_OPPORTUNITIES_SQL}) d FULL JOIN ({LANDED_ACCOUNTS_SQL}) a
  ON d.AccountId = a.account_id AND d.OwnerId = a.owner_id
"""

GRAPH_FIELD_TESTS_SQL = f"""
WITH d AS ({SCD1_CURRENT_OPPORTUNITIES_SQL}), a AS ({LANDED_ACCOUNTS_SQL}), t AS ({DEAL_OWNER_MATCH_SQL}),
r AS (
  SELECT 'deals.Id.not_null' AS test_name, count(*) FILTER (Id IS NULL) AS failures FROM d
  UNION ALL SELECT 'deals.Id.unique', count(*) FROM (SELECT Id FROM d WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1)
  UNION ALL SELECT 'deals.AccountId.relationships', count(*) FROM d
    WHERE AccountId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE account_id = AccountId)
  UNION ALL SELECT 'deals.ForecastCategoryName.accepted_values', count(*) FROM d
    WHERE ForecastCategoryName NOT IN ('Pipeline', 'Best Case', 'Commit', 'Closed', 'Omitted')
  UNION ALL SELECT 'accounts.owner_id.not_null', count(*) FROM a WHERE owner_id IS NULL
  UNION ALL SELECT 'accounts.parent_account_id.relationships', count(*) FROM a
    WHERE parent_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a b WHERE b.account_id = a.parent_account_id)
  UNION ALL SELECT 'target.opportunity_id.unique', count(*)
    FROM (SELECT opportunity_id FROM t WHERE opportunity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'target.account_name.not_null', count(*) FROM t WHERE account_name IS NULL)
SELECT *, failures = 0 AS passed FROM r
"""
