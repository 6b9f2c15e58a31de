"""Sales forecasts: the weighted pipeline per quarter and owner, and how far forecasts were off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by
from sluice.plans.crm import OPPORTUNITY_MART_SQL
from sluice.plans.opportunities import ARRIVAL, CURSOR, KEY


def weighted_sales_forecast(mart: DataFrame) -> DataFrame:
    """Open deals per quarter of closing and owner, with their amount weighted by win probability.

    Null amounts and probabilities count as 0; probabilities are held within 0 to 100. The products keep
    all their digits (amounts below 10^16), so rounding to cents happens once, after summing.
    """
    amount = F.coalesce("amount", F.lit(0).cast("decimal(38,9)"))
    percent = F.greatest(F.lit(0), F.least(F.lit(100), F.coalesce("probability", F.lit(0)))).cast("decimal(12,9)")
    cents = F.round(F.sum(amount.cast("decimal(25,9)") * percent), 0).cast("decimal(30,0)")
    return (
        mart.filter(F.col("is_closed") == F.lit(False))
        .groupBy(F.trunc("close_date", "quarter").alias("quarter_start"), "owner_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.sum(amount).cast("decimal(38,9)").alias("amount"),
            (cents * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,9)").alias("weighted_amount"),
        )
    )


def won_deal_forecast_error(changes: DataFrame) -> DataFrame:
    """For each won deal, its last record against the latest earlier one in which it was still open.

    A last record that is itself marked open is no forecast. Such records are taken out by their place in
    their batch, which spreads evenly, so the deal with most edits never meets in one task.
    """
    valid = changes.filter(F.col(CURSOR).isNotNull())
    fields = ["OwnerId", "Amount", "CloseDate", "IsClosed", "IsWon", "IsDeleted", "batch_id", "batch_ordinal"]
    last = latest_by(valid, [KEY], ARRIVAL, fields)
    won = last.filter(F.col("IsWon") & ~F.col("IsDeleted"))
    place = ["batch_id", "batch_ordinal"]
    still_open = valid.filter(~F.col("IsClosed"))
    earlier = still_open.join(won.filter(~F.col("IsClosed")).select(*place), place, "left_anti")
    forecast = latest_by(earlier, [KEY], ARRIVAL, ["Amount", "CloseDate"]).select(
        KEY, F.col("Amount").alias("forecast_amount"), F.col("CloseDate").alias("forecast_date")
    )
    off = F.abs(F.col("won_amount").cast("decimal(37,9)") - F.col("forecast_amount").cast("decimal(37,9)"))
    size = F.abs("won_amount")
    return (
        won.withColumnRenamed("Amount", "won_amount").join(forecast, KEY)
        .withColumn("amount_error", off.cast("decimal(38,9)"))
        .select(
            F.col(KEY).alias("opportunity_id"), F.col("OwnerId").alias("owner_id"), "won_amount", "forecast_amount", "amount_error",
            F.when(size != 0, F.lit(100.0) * F.col("amount_error").cast("double") / size.cast("double")).alias("error_percent"),
            F.abs(F.date_diff("CloseDate", "forecast_date")).alias("days_off"),
        )
    )


WEIGHTED_FORECAST_SQL = f"""
SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, owner_id, count(*) AS deals,
  CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,9)) AS amount,
  CAST(CAST(round(sum(CAST(coalesce(amount, 0) AS DECIMAL(25,9))
    * CAST(greatest(0, least(100, coalesce(probability, 0))) AS DECIMAL(12,9))), 0) AS DECIMAL(30,0))
    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,9)) AS weighted_amount
FROM ({OPPORTUNITY_MART_SQL}) WHERE NOT is_closed GROUP BY 1, 2
"""

FORECAST_ERROR_SQL = """
WITH r AS (SELECT DISTINCT ON (batch_id, batch_ordinal) * FROM opportunity_changes WHERE SystemModstamp IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY extracted_at DESC, batch_id DESC, batch_ordinal DESC) AS age FROM r),
f AS (SELECT Id, arg_min({'a': Amount, 'd': CloseDate}, age) AS s FROM n WHERE age > 1 AND NOT IsClosed GROUP BY Id)
SELECT n.Id AS opportunity_id, OwnerId AS owner_id, Amount AS won_amount, s.a AS forecast_amount,
  abs(Amount - s.a) AS amount_error,
  CASE WHEN Amount <> 0 THEN 100.0 * CAST(abs(Amount - s.a) AS DOUBLE) / CAST(abs(Amount) AS DOUBLE) END AS error_percent,
  abs(CAST(date_diff('day', s.d, CloseDate) AS INTEGER)) AS days_off
FROM n JOIN f ON n.Id = f.Id WHERE age = 1 AND IsWon AND NOT IsDeleted
"""
