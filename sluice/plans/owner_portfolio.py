"""Graph target that lists every CRM user with their deals, the deals' accounts and the accounts' parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import graph
from sluice.plans.accounts import LANDED_ACCOUNTS_SQL
from sluice.plans.opportunities import SCD1_CURRENT_OPPORTUNITIES_SQL

DEALS = {"Id": "opportunity_id", "AccountId": "deal_account_id", "OwnerId": "owner_id", "IsWon": "is_won", "IsClosed": "is_closed"}
ACCOUNTS = {"account_id": "account_id", "account_name": "account_name", "parent_account_id": "parent_account_id"}
PARENTS = {"account_id": "parent_id", "account_name": "parent_name"}
USERS = {"Id": "user_id", "Name": "user_name"}
STATUS = "CASE WHEN opportunity_id IS NULL THEN NULL WHEN is_won THEN 'won' WHEN is_closed THEN 'lost' ELSE 'open' END"
MAPPINGS = [
    graph.direct("user_id", "user_id"),
    graph.direct("user_name", "user_name"),
    graph.direct("opportunity_id", "opportunity_id"),
    graph.direct("account_name", "account_name"),
    graph.expression("customer_name", "coalesce(parent_name, account_name)", ["parent_name", "account_name"]),
    graph.expression("deal_status", STATUS, ["opportunity_id", "is_won", "is_closed"]),
]
TARGET_FIELDS = ["user_id", "user_name", "opportunity_id", "account_name", "customer_name", "deal_status"]


def _named(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    return graph.project_source(rows, list(fields)).select(*[F.col(c).alias(name) for c, name in fields.items()])


def owner_portfolio(deals: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """One row per deal with a known account and owner, and one per user without such a deal."""
    joined_fields = [name for fields in (DEALS, ACCOUNTS, PARENTS, USERS) for name in fields.values()]
    graph.check_wiring(joined_fields, TARGET_FIELDS, MAPPINGS)
    known = graph.join_inputs(_named(deals, DEALS), _named(accounts, ACCOUNTS), [("deal_account_id", "account_id")], "inner")
    with_parents = graph.join_inputs(known, _named(accounts, PARENTS), [("parent_account_id", "parent_id")], "left")
    owned = graph.join_inputs(with_parents, _named(users, USERS), [("owner_id", "user_id")], "right")
    return graph.map_fields(owned, MAPPINGS, TARGET_FIELDS)


OWNER_PORTFOLIO_SQL = f"""
WITH d AS ({SCD1_CURRENT_OPPORTUNITIES_SQL}), a AS ({LANDED_ACCOUNTS_SQL}),
known AS (
  SELECT d.Id, d.OwnerId, a.account_name, coalesce(p.account_name, a.account_name) AS customer_name,
         if(d.IsWon, 'won', if(d.IsClosed, 'lost', 'open')) AS deal_status
  FROM d JOIN a ON d.AccountId = a.account_id LEFT JOIN a p ON a.parent_account_id = p.account_id)
SELECT u.Id AS user_id, u.Name AS user_name, k.Id AS opportunity_id, k.account_name, k.customer_name, k.deal_status
FROM crm_users u LEFT JOIN known k ON k.OwnerId = u.Id
"""
