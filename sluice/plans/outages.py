"""Outages of pipelines: unbroken series of runs that did not succeed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by
from sluice.operators.ordered import ordered_scan
from sluice.plans.runs import FAILURE_CODES_SQL, RUN_STATE_SQL, failure_code, latest_events


def run_outages(events: DataFrame) -> DataFrame:
    """Each pipeline's outages in the order of its runs, their causes, and the time until a run succeeded.

    The newest run of a pipeline is left out while it is running; an older one that still is was interrupted.
    """
    failed = failure_code(F.col("exception_chain"), F.col("http_status"), F.coalesce("failure_stage", "stage"), F.lower("error_text"))
    columns = ["pipeline", "status", "started_at", "exception_chain", "http_status", "failure_stage", "stage", "error_text"]
    runs = latest_events(events, columns).select(
        "run_id", "pipeline", "started_at", "status", F.when(F.col("status") == "failed", failed).otherwise("interrupted_run").alias("code"))
    newest = latest_by(runs, ["pipeline"], ["started_at", "run_id"], ["run_id", "status"]).filter("status = 'running'").select("run_id")
    ended = runs.join(newest, "run_id", "left_anti").withColumn("success", (F.col("status") == "succeeded").cast("long"))
    # All runs since the same success share its number, and the success itself begins the next number.
    numbered = ordered_scan(ended, ["pipeline"], ["started_at", "run_id"], running_sum=["success"]).withColumnRenamed("run_sum_success", "since")
    outages = numbered.filter("success = 0").groupBy("pipeline", "since").agg(
        F.min(F.struct("started_at", "run_id")).alias("first"), F.count("*").alias("failed_runs"), F.array_sort(F.collect_set("code")).alias("failure_codes"))
    recovered = numbered.filter("success = 1").select("pipeline", (F.col("since") - 1).alias("since"), F.col("started_at").alias("recovered_at"))
    minutes = F.floor((F.unix_micros("recovered_at") - F.unix_micros("first.started_at")) / F.lit(60_000_000))
    return outages.join(recovered, ["pipeline", "since"], "left").select(
        "pipeline", F.col("first.run_id").alias("first_run_id"), F.col("first.started_at").alias("down_since"), "failed_runs", "failure_codes",
        "recovered_at", F.floor(minutes / 60).alias("hours_down"), F.call_function("mod", minutes, F.lit(60)).alias("minutes_down"))


RUN_OUTAGES_SQL = f"""
WITH s AS (
  SELECT r.run_id, r.pipeline, r.status, r.started_at, CASE WHEN r.status = 'failed' THEN c.failure_code ELSE 'interrupted_run' END AS code,
         row_number() OVER (PARTITION BY r.pipeline ORDER BY r.started_at DESC, r.run_id DESC) AS age
  FROM ({RUN_STATE_SQL}) r LEFT JOIN ({FAILURE_CODES_SQL}) c USING (run_id)),
e AS (SELECT * FROM s WHERE age > 1 OR status <> 'running'),
n AS (SELECT *, min(CASE WHEN status = 'succeeded' THEN started_at END) OVER later AS recovered_at,
             min(CASE WHEN status = 'succeeded' THEN -age END) OVER later AS recovery
      FROM e WINDOW later AS (PARTITION BY pipeline ORDER BY age DESC ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT pipeline, arg_max(run_id, age) AS first_run_id, min(started_at) AS down_since, count(*) AS failed_runs,
       list_sort(list(DISTINCT code)) AS failure_codes, any_value(recovered_at) AS recovered_at,
       (date_diff('microsecond', min(started_at), any_value(recovered_at)) // 3600000000)::BIGINT AS hours_down,
       (date_diff('microsecond', min(started_at), any_value(recovered_at)) // 60000000 % 60)::BIGINT AS minutes_down
FROM n WHERE status <> 'succeeded' GROUP BY pipeline, recovery
"""
