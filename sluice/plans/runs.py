"""Run history kept as an append-only event log, and the reports the run-history store
gives: current state per run, failure codes, retryable and interrupted runs, recent runs,
per-run totals, throughput per pipeline and stage steps.

The log holds one row per lifecycle event; events delivered twice share ``event_id``. The
current state of a run is its latest event (greatest ``event_at``, then ``event_id``),
computed as one map-side-combined aggregation per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by
from sluice.operators.ordered import ordered_scan

STATE_COLUMNS = [
    "pipeline", "source_name", "status", "stage", "started_at", "finished_at", "endpoints", "extracted",
    "affected", "models", "assertions", "assets", "failure_stage",
]
# Failure codes that allow a safe retry of the same run id.
RETRYABLE_CODES = ["catalog_failed", "destination_write_failed", "extraction_failed", "lease_failed", "rate_limited"]

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def latest_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest event of each run, with ``pipeline`` = pipeline_id or else source_name.
    Only ``columns`` are carried through the aggregation, so the scan reads only those."""
    ev = events.withColumn("pipeline", F.coalesce("pipeline_id", "source_name"))
    cols = columns or [c for c in ev.columns if c != "run_id"]
    return latest_by(ev, ["run_id"], ["event_at", "event_id"], cols)


def current_state(events: DataFrame) -> DataFrame:
    return latest_events(events, STATE_COLUMNS).select("run_id", *STATE_COLUMNS)


def _has(names: Column, *values: str) -> Column:
    return F.coalesce(F.arrays_overlap(names, F.array(*[F.lit(v) for v in values])), F.lit(False))


def failure_code(names: Column, status: Column, stage: Column, text: Column) -> Column:
    """Ordered rules from exception class names, HTTP status, stage and known phrases."""
    t = F.coalesce(text, F.lit(""))
    return (
        F.when(_has(names, "RuntimeCancelledError"), "interrupted_run")
        .when((status == 401) | _has(names, "FargateIdentityError", "NoCredentialsError", "PartialCredentialsError", "Unauthenticated", "Unauthorized"), "authentication_failed")
        .when((status == 403) | _has(names, "Forbidden", "PermissionDenied"), "permission_denied")
        .when((status == 429) | _has(names, "TooManyRequests", "ResourceExhausted"), "rate_limited")
        .when(_has(names, "LeaseLostError", "WatermarkConflictError"), "lease_failed")
        .when(_has(names, "RawSchemaError", "CursorValueError", "WarehouseSchemaSupportError"), "source_schema_failed")
        .when(_has(names, "BigQueryWriteError", "DestinationWriteError", "WarehouseWriteError"), "destination_write_failed")
        .when(_has(names, "TransformProjectError", "TransformRunError", "GraphRuntimeError"), "transform_failed")
        .when(_has(names, "CatalogPublishError", "SemanticRegistryError"), "catalog_failed")
        .when((stage == "transform") & t.contains("data tests failed"), "test_failed")
        .when(stage == "transform", "transform_failed")
        .when(stage == "metadata", "catalog_failed")
        .when(_has(names, "EnterpriseSourceError") & t.contains("authentication failed"), "authentication_failed")
        .when(_has(names, "EnterpriseSourceError") & t.contains("permission denied"), "permission_denied")
        .when(_has(names, "EnterpriseSourceError"), "extraction_failed")
        .otherwise("unexpected_error")
    )


def classify_failures(events: DataFrame) -> DataFrame:
    failed = latest_events(
        events, ["pipeline", "status", "exception_chain", "http_status", "failure_stage", "stage", "error_text"]
    ).filter(F.col("status") == "failed")
    code = failure_code(
        F.col("exception_chain"), F.col("http_status"), F.coalesce("failure_stage", "stage"), F.lower("error_text")
    )
    return failed.select("run_id", "pipeline", code.alias("failure_code"))


def retryable_runs(events: DataFrame) -> DataFrame:
    return classify_failures(events).filter(F.col("failure_code").isin(*RETRYABLE_CODES))


def interrupted_runs(events: DataFrame) -> DataFrame:
    """Runs still 'running' that are not the newest run of their pipeline become failed."""
    state = current_state(events)
    newest = latest_by(state, ["pipeline"], ["started_at", "run_id"], ["run_id"]).select("pipeline", F.col("run_id").alias("_newest"))
    stale = state.filter(F.col("status") == "running").join(newest, "pipeline", "left").filter(
        F.col("_newest").isNull() | (F.col("run_id") != F.col("_newest"))
    )
    return stale.select(
        "run_id", "pipeline", "stage", F.lit("failed").alias("status"),
        F.lit("interrupted_run").alias("failure_code"), F.col("stage").alias("failure_stage"),
    )


def recent_runs(events: DataFrame, n: int = 20) -> DataFrame:
    """Newest ``n`` runs per pipeline. The rank filter is pushed below the shuffle as a
    partial per-partition limit, so a busy pipeline sends at most ``n`` rows per partition."""
    if not 1 <= n <= 1000:
        raise ValueError("n must be within 1..1000")
    state = current_state(events)
    w = Window.partitionBy("pipeline").orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
    ranked = state.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("pipeline", F.col("position").cast("int"), "run_id", "status", "stage", "started_at", "finished_at")


def run_totals(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    cols = ["pipeline", "extracted", "affected", "bytes_written", "started_at", "finished_at"]
    latest = latest_events(ev, cols).select("run_id", *cols)
    retries = ev.groupBy("run_id").agg(F.sum("retries").alias("retries"))
    dur = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return latest.join(retries, "run_id").select(
        "run_id", "pipeline", "extracted", "affected", "bytes_written", F.col("retries").cast("long"),
        F.when(F.col("finished_at").isNotNull(), dur).alias("duration_seconds"),
    )


def run_throughput(events: DataFrame) -> DataFrame:
    totals = run_totals(events)
    status = current_state(events).select("run_id", "status")
    ok = totals.join(status, "run_id").filter((F.col("status") == "succeeded") & F.col("duration_seconds").isNotNull())
    agg = ok.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("affected").cast("long").alias("rows"), F.sum("duration_seconds").alias("seconds")
    )
    return agg.withColumn("rows_per_second", F.when(F.col("seconds") != 0, F.col("rows") / F.col("seconds")))


def stage_steps(events: DataFrame) -> DataFrame:
    """Each event with the previous event's stage and the seconds since it, per run."""
    ev = distinct_events(events).select("event_id", "run_id", "stage", "status", "event_at")
    scanned = ordered_scan(ev, ["run_id"], ["event_at", "event_id"], lag=["stage", "event_at"])
    secs = (F.unix_micros("event_at") - F.unix_micros("prev_event_at")) / F.lit(1_000_000.0)
    return scanned.select("event_id", "run_id", "stage", "status", F.col("prev_stage"), secs.alias("seconds_since_prev"))


# Reference SQL (DuckDB) over run_events.
def volume_watch(events: DataFrame) -> DataFrame:
    """Each succeeded run's volume against its pipeline's succeeded runs of the seven days before it.

    Runs are grouped by pipeline and week, and each run is also put into the week after its own: the seven
    days before a run then lie in its own group, and no group holds more than two weeks of one pipeline.
    """
    state = current_state(events).filter(F.col("status").isin("succeeded", "failed"))
    at = F.unix_micros("started_at")
    timed = state.select("run_id", "pipeline", "status", "started_at", "affected", at.alias("at"), F.floor(at / F.lit(WEEK_MICROS)).alias("own_week"))
    spread = timed.withColumn("week", F.explode(F.array(F.col("own_week"), F.col("own_week") + 1)))
    group = Window.partitionBy("pipeline", "week").orderBy("at")
    recent = group.rangeBetween(-WEEK_MICROS, -1)
    affected = F.when(F.col("status") == "succeeded", F.col("affected"))
    failed_at = F.when(F.col("status") == "failed", F.col("started_at"))
    watched = spread.select(
        "*",
        F.count_if(F.col("status") == "succeeded").over(recent).alias("reference_runs"),
        F.avg(affected).over(recent).alias("average_affected"),
        F.min(affected).over(recent).alias("lowest_affected"),
        F.max(failed_at).over(group.rangeBetween(Window.unboundedPreceding, -1)).alias("recent_failure"),
    ).filter((F.col("week") == F.col("own_week")) & (F.col("status") == "succeeded"))
    weeks = spread.groupBy("pipeline", "week").agg(F.max(F.when(F.col("week") == F.col("own_week"), failed_at)).alias("failure"))
    earlier = Window.partitionBy("pipeline").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    past = weeks.select("pipeline", "week", F.max("failure").over(earlier).alias("past_failure"))
    return watched.join(past, ["pipeline", "week"]).select(
        "run_id", "pipeline", "started_at", "affected", "reference_runs", "average_affected", "lowest_affected",
        F.when(F.col("average_affected") != 0, F.col("affected") / F.col("average_affected")).alias("volume_ratio"),
        F.greatest("recent_failure", "past_failure").alias("last_failure_at"),
    )


def success_objective(events: DataFrame) -> DataFrame:
    """Share of succeeded runs per pipeline against the objective of 99 in 100.

    Runs hit by a revoked credential or a source outage do not count, nor does the newest run of a
    pipeline while it is still running.
    """
    latest = latest_events(
        events,
        ["pipeline", "status", "started_at", "exception_chain", "http_status", "failure_stage", "stage", "error_text"],
    )
    code = failure_code(
        F.col("exception_chain"), F.col("http_status"), F.coalesce("failure_stage", "stage"), F.lower("error_text")
    )
    excused = (F.col("status") == "failed") & code.isin("authentication_failed", "extraction_failed")
    counted = latest.groupBy("pipeline").agg(
        F.count_if(~excused).alias("counted"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded_runs"),
        F.max(F.struct("started_at", "run_id", "status")).alias("newest"),
    )
    runs = counted.withColumn("qualifying_runs", F.col("counted") - (F.col("newest.status") == "running").cast("long"))
    return runs.filter(F.col("qualifying_runs") > 0).select(
        "pipeline", "qualifying_runs", "succeeded_runs",
        (F.col("succeeded_runs") / F.col("qualifying_runs")).alias("success_rate"),
        (F.col("succeeded_runs") * 100 >= F.col("qualifying_runs") * 99).alias("meets_objective"),
        (F.col("qualifying_runs") < 100).alias("is_sample"),
    )


LATEST_EVENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, coalesce(pipeline_id, source_name) AS pipeline,
         row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) AS rn
  FROM run_events) WHERE rn = 1
"""

RUN_STATE_SQL = f"""
SELECT run_id, pipeline, source_name, status, stage, started_at, finished_at, endpoints, extracted, affected,
       models, assertions, assets, failure_stage FROM ({LATEST_EVENT_SQL})
"""


def _has_sql(*names: str) -> str:
    return "len(list_intersect(coalesce(exception_chain, []), [" + ", ".join(f"'{n}'" for n in names) + "])) > 0"


FAILURE_CODES_SQL = f"""
WITH f AS (SELECT *, coalesce(failure_stage, stage) AS st, coalesce(lower(error_text), '') AS txt
           FROM ({LATEST_EVENT_SQL}) WHERE status = 'failed')
SELECT run_id, pipeline, CASE
  WHEN {_has_sql('RuntimeCancelledError')} THEN 'interrupted_run'
  WHEN http_status = 401 OR {_has_sql('FargateIdentityError', 'NoCredentialsError', 'PartialCredentialsError', 'Unauthenticated', 'Unauthorized')} THEN 'authentication_failed'
  WHEN http_status = 403 OR {_has_sql('Forbidden', 'PermissionDenied')} THEN 'permission_denied'
  WHEN http_status = 429 OR {_has_sql('TooManyRequests', 'ResourceExhausted')} THEN 'rate_limited'
  WHEN {_has_sql('LeaseLostError', 'WatermarkConflictError')} THEN 'lease_failed'
  WHEN {_has_sql('RawSchemaError', 'CursorValueError', 'WarehouseSchemaSupportError')} THEN 'source_schema_failed'
  WHEN {_has_sql('BigQueryWriteError', 'DestinationWriteError', 'WarehouseWriteError')} THEN 'destination_write_failed'
  WHEN {_has_sql('TransformProjectError', 'TransformRunError', 'GraphRuntimeError')} THEN 'transform_failed'
  WHEN {_has_sql('CatalogPublishError', 'SemanticRegistryError')} THEN 'catalog_failed'
  WHEN st = 'transform' AND contains(txt, 'data tests failed') THEN 'test_failed'
  WHEN st = 'transform' THEN 'transform_failed'
  WHEN st = 'metadata' THEN 'catalog_failed'
  WHEN {_has_sql('EnterpriseSourceError')} AND contains(txt, 'authentication failed') THEN 'authentication_failed'
  WHEN {_has_sql('EnterpriseSourceError')} AND contains(txt, 'permission denied') THEN 'permission_denied'
  WHEN {_has_sql('EnterpriseSourceError')} THEN 'extraction_failed'
  ELSE 'unexpected_error' END AS failure_code
FROM f
"""

RETRYABLE_RUNS_SQL = f"""
SELECT * FROM ({FAILURE_CODES_SQL}) WHERE failure_code IN ({', '.join(f"'{c}'" for c in RETRYABLE_CODES)})
"""

INTERRUPTED_RUNS_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
n AS (SELECT pipeline, run_id AS newest FROM (
  SELECT pipeline, run_id, row_number() OVER (PARTITION BY pipeline ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn FROM s) WHERE rn = 1)
SELECT s.run_id, s.pipeline, s.stage, 'failed' AS status, 'interrupted_run' AS failure_code, s.stage AS failure_stage
FROM s LEFT JOIN n ON s.pipeline IS NOT DISTINCT FROM n.pipeline
WHERE s.status = 'running' AND s.run_id IS DISTINCT FROM n.newest
"""

RECENT_RUNS_SQL = f"""
SELECT pipeline, CAST(position AS INTEGER) AS position, run_id, status, stage, started_at, finished_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY started_at DESC NULLS LAST, run_id DESC) AS position
  FROM ({RUN_STATE_SQL})) WHERE position <= 20
"""

RUN_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (event_id) * FROM run_events),
r AS (SELECT run_id, sum(retries) AS retries FROM d GROUP BY run_id)
SELECT l.run_id, l.pipeline, l.extracted, l.affected, l.bytes_written, CAST(r.retries AS BIGINT) AS retries,
  CASE WHEN l.finished_at IS NOT NULL THEN (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1e6 END AS duration_seconds
FROM ({LATEST_EVENT_SQL}) l JOIN r USING (run_id)
"""

RUN_THROUGHPUT_SQL = f"""
WITH t AS ({RUN_TOTALS_SQL}), s AS ({RUN_STATE_SQL}),
ok AS (SELECT t.* FROM t JOIN s USING (run_id) WHERE s.status = 'succeeded' AND t.duration_seconds IS NOT NULL)
SELECT pipeline, count(*) AS runs, CAST(sum(affected) AS BIGINT) AS rows, sum(duration_seconds) AS seconds,
  CASE WHEN sum(duration_seconds) <> 0 THEN sum(affected) / sum(duration_seconds) END AS rows_per_second
FROM ok GROUP BY pipeline
"""

STAGE_STEPS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM run_events)
SELECT event_id, run_id, stage, status,
  lag(stage) OVER w AS prev_stage,
  (epoch_us(event_at) - epoch_us(lag(event_at) OVER w)) / 1e6 AS seconds_since_prev
FROM d WINDOW w AS (PARTITION BY run_id ORDER BY event_at, event_id)
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(DISTINCT event_id) AS events
FROM run_events GROUP BY ALL
"""

VOLUME_WATCH_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT r.run_id, r.pipeline, r.started_at, r.affected, count(p.run_id) AS reference_runs,
  avg(p.affected) AS average_affected, min(p.affected) AS lowest_affected,
  CASE WHEN avg(p.affected) <> 0 THEN r.affected / avg(p.affected) END AS volume_ratio,
  (SELECT max(f.started_at) FROM s f WHERE f.status = 'failed' AND f.pipeline = r.pipeline AND f.started_at < r.started_at) AS last_failure_at
FROM s r LEFT JOIN s p ON p.status = 'succeeded' AND p.pipeline = r.pipeline
  AND p.started_at < r.started_at AND p.started_at >= r.started_at - INTERVAL 168 HOUR
WHERE r.status = 'succeeded' GROUP BY r.run_id, r.pipeline, r.started_at, r.affected
"""

SUCCESS_OBJECTIVE_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), c AS ({FAILURE_CODES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY started_at DESC, run_id DESC) AS age FROM s),
q AS (SELECT n.pipeline, n.status FROM n LEFT JOIN c USING (run_id)
  WHERE coalesce(c.failure_code, '') NOT IN ('authentication_failed', 'extraction_failed') AND NOT (age = 1 AND n.status = 'running'))
SELECT pipeline, count(*) AS qualifying_runs, count(*) FILTER (status = 'succeeded') AS succeeded_runs,
  count(*) FILTER (status = 'succeeded') / count(*) AS success_rate,
  count(*) FILTER (status = 'succeeded') * 100 >= count(*) * 99 AS meets_objective, count(*) < 100 AS is_sample
FROM q GROUP BY pipeline
"""
