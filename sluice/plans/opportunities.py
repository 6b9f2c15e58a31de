"""Opportunity change feed: current state under each write mode, history, and batch reports.

The landed feed holds one row per opportunity edit, in batches of up to 1,000 rows. Arrival
order is ``(extracted_at, batch_id, batch_ordinal)``; rows equal in ``(batch_id,
batch_ordinal)`` are replays of one record. Applying the write modes batch after batch in
arrival order has a closed form for every mode, so the bulk of the work is one aggregation
per key instead of one merge per landed batch:

  * SCD1 (last arrival wins) and replace: greatest arrival tuple per Id.
  * guarded incremental: greatest ``(cursor, arrival)`` per Id.
  * SCD2: a new version wherever a batch's row differs from the previous batch's row.
  * high-water model: a run takes rows at or above the running maximum cursor of all earlier
    runs, which is a prefix maximum over batches.

The streaming loaders in ``sluice.streaming`` apply the same plans per micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import trim_whitespace
from sluice.operators.latest import latest_by
from sluice.operators.ordered import ordered_scan
from sluice.sinks.versioned import AppendLog
from sluice.sources.tables import BATCH_COLUMNS, OPPORTUNITY_CHANGES, OPPORTUNITY_COLUMNS

KEY = "Id"
CURSOR = "SystemModstamp"
ARRIVAL = ["extracted_at", "batch_id", "batch_ordinal"]
LANDED_COLUMNS = [f.name for f in OPPORTUNITY_CHANGES.fields]
NON_KEY = [c for c in OPPORTUNITY_COLUMNS if c != KEY]
# What users look opportunities up by; the published changes are clustered by these.
LOOKUP_COLUMNS = [KEY, "AccountId", "OwnerId", "CloseDate"]
# Default business key for the point lookup report (the feed's hot opportunity).
DEFAULT_LOOKUP_KEY = "006ZZ00000001HOT"


def distinct_landed(changes: DataFrame) -> DataFrame:
    """One row per landed record: replays share ``(batch_id, batch_ordinal)``."""
    return changes.dropDuplicates(["batch_id", "batch_ordinal"])


def _valid(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col(CURSOR).isNotNull())


def keep_latest(changes: DataFrame) -> DataFrame:
    """Latest row per Id by cursor (nulls lowest), then arrival; all landed columns kept."""
    return latest_by(changes, [KEY], [CURSOR, *ARRIVAL], LANDED_COLUMNS).select(*LANDED_COLUMNS)


def scd1_current(changes: DataFrame) -> DataFrame:
    """Current state after SCD1 upserts of every valid record in arrival order."""
    return latest_by(_valid(changes), [KEY], ARRIVAL, OPPORTUNITY_COLUMNS).select(*OPPORTUNITY_COLUMNS)


def incremental_current(changes: DataFrame) -> DataFrame:
    """Current state after cursor-guarded upserts: greatest cursor, ties by latest arrival."""
    return latest_by(_valid(changes), [KEY], [CURSOR, *ARRIVAL], OPPORTUNITY_COLUMNS).select(*OPPORTUNITY_COLUMNS)


def replace_current(changes: DataFrame) -> DataFrame:
    """Full-refresh current state: greatest cursor (nulls lowest), ties by latest arrival."""
    return latest_by(changes, [KEY], [CURSOR, *ARRIVAL], OPPORTUNITY_COLUMNS).select(*OPPORTUNITY_COLUMNS)


def point_lookup(changes: DataFrame, key: str = DEFAULT_LOOKUP_KEY) -> DataFrame:
    """Current state of one opportunity, or no row; the key filter reaches the Parquet scan."""
    return replace_current(changes.filter(F.col(KEY) == F.lit(key)))


def _model_order(cols: list[str]) -> list[Column]:
    """Cursor first (nulls last when descending), then the other columns by name, greater first."""
    rest = sorted(c for c in cols if c not in (KEY, CURSOR))
    return [F.col(CURSOR), *[F.col(c) for c in rest]]


def batch_table(changes: DataFrame) -> DataFrame:
    """One row per batch: its time (least ``extracted_at``) and its maximum non-null cursor."""
    return changes.groupBy("batch_id").agg(
        F.min("extracted_at").alias("batch_at"),
        F.max(CURSOR).alias("batch_max_cursor"),
    )


def batch_high_water(changes: DataFrame) -> DataFrame:
    """Per batch, the greatest cursor over all strictly earlier batches (null for the first)."""
    batches = batch_table(changes)
    scanned = ordered_scan(batches, [], ["batch_at", "batch_id"], running_max=["batch_max_cursor"])
    shifted = ordered_scan(scanned, [], ["batch_at", "batch_id"], lag=["run_max_batch_max_cursor"], position="batch_rank")
    return shifted.select(
        "batch_id", "batch_at", "batch_max_cursor", "batch_rank",
        F.col("prev_run_max_batch_max_cursor").alias("high_water"),
    )


def late_rows(changes: DataFrame) -> DataFrame:
    """Rows whose cursor is below the high-water mark of all earlier batches."""
    rows = distinct_landed(changes).filter(F.col(CURSOR).isNotNull())
    marks = batch_high_water(changes).select("batch_id", "high_water")
    late = rows.join(marks, "batch_id").filter(F.col(CURSOR) < F.col("high_water"))
    lag_us = F.unix_micros(F.col("high_water")) - F.unix_micros(F.col(CURSOR))
    return late.select(
        "batch_id", "batch_ordinal", KEY, CURSOR, "high_water",
        (lag_us / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def model_highwater(changes: DataFrame) -> DataFrame:
    """Incremental model, high-water form, with one run per batch in batch order.

    The first run loads all its rows. Every later run takes rows whose cursor is at or above
    the target's maximum cursor, which after each run equals the running maximum of the batch
    maxima so far (a run can only add rows at or above that mark). If the first run stores only
    null cursors, the target maximum stays null and later runs take nothing.
    """
    rows = distinct_landed(changes)
    marks = batch_high_water(changes)
    # Scalar subquery: the first run's maximum cursor (null blocks every later run).
    first_max = marks.agg(F.min(F.struct("batch_rank", "batch_max_cursor")).alias("m")).select("m.batch_max_cursor").scalar()
    joined = rows.join(marks.select("batch_id", "batch_at", "batch_rank", "high_water"), "batch_id")
    taken = joined.filter(
        (F.col("batch_rank") == 1)
        | (first_max.isNotNull() & F.col(CURSOR).isNotNull() & (F.col(CURSOR) >= F.col("high_water")))
    )
    order = [F.col("batch_at"), F.col("batch_id"), *_model_order(OPPORTUNITY_COLUMNS)]
    return latest_by(taken, [KEY], order, OPPORTUNITY_COLUMNS).select(*OPPORTUNITY_COLUMNS)


def model_perkey(changes: DataFrame) -> DataFrame:
    """Incremental model, per-key form: no high-water filter, a guard per stored row.

    Per run the greatest ``(cursor, other columns)`` row per Id is taken. A stored row is
    replaced when its cursor is null or the incoming cursor is at least it; an incoming null
    cursor never replaces a non-null one. Across all runs this keeps, per Id, the greatest
    non-null cursor, ties by the latest run and then by the other columns; an Id whose rows all
    have null cursors keeps its latest run's row.
    """
    rows = distinct_landed(changes)
    batches = batch_table(changes).select("batch_id", "batch_at")
    per_run = latest_by(
        rows.join(batches, "batch_id"), [KEY, "batch_id"], _model_order(OPPORTUNITY_COLUMNS),
        [*OPPORTUNITY_COLUMNS, "batch_at"],
    )
    order = [F.col(CURSOR).isNotNull(), F.col(CURSOR), F.col("batch_at"), F.col("batch_id")]
    return latest_by(per_run, [KEY], order, OPPORTUNITY_COLUMNS).select(*OPPORTUNITY_COLUMNS)


def scd2_history(changes: DataFrame) -> DataFrame:
    """SCD2 versions from batch-wise application in ``(extracted_at, batch_id)`` order.

    Per (Id, batch) the row with the greatest ordinal counts. A version opens at the first
    batch of an Id and wherever a batch's row differs (null-safe) from the previous batch's row
    of that Id; it closes at the next version's batch time.
    """
    per_batch = latest_by(changes, [KEY, "batch_id"], ["batch_ordinal"], [*NON_KEY, "extracted_at"])
    scanned = ordered_scan(per_batch, [KEY], ["extracted_at", "batch_id"], lag=NON_KEY)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in NON_KEY])
    versions = scanned.filter(~F.col("has_prev") | ~same).select(KEY, *NON_KEY, "batch_id", "extracted_at")
    closed = ordered_scan(
        versions, [KEY], [F.col("extracted_at").desc(), F.col("batch_id").desc()], lag=["extracted_at"]
    )
    return closed.select(
        *OPPORTUNITY_COLUMNS, "batch_id",
        F.col("extracted_at").alias("valid_from"),
        F.col("prev_extracted_at").alias("valid_to"),
        (~F.col("has_prev")).alias("is_current"),
    )


def snapshot_append_rows(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of a landed batch (with ``snapshot_date``) not already stored exactly; only the
    stored partitions of the days the batch touches are compared."""
    from sluice.operators.writes import snapshot_append

    return snapshot_append(stored, batch, "extracted_at", "snapshot_date")


def append_snapshots(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Append what is new in ``changes`` to the snapshots under ``root``; returns all of them."""
    if changes.filter(F.col("extracted_at").isNull()).limit(1).count():
        raise ValueError("snapshot column extracted_at is null in the batch")
    batch = changes.withColumn("snapshot_date", F.to_date("extracted_at"))
    table = AppendLog(spark, f"{root}/snapshots", batch.schema)
    fresh = snapshot_append_rows(table.read(), batch)
    # Each task writes a run of days, so files stay near one a day, and a day with many rows is split.
    dealt = fresh.repartitionByRange("snapshot_date", "batch_id", "batch_ordinal")
    dealt.write.mode("append").partitionBy("snapshot_date").parquet(table.root)
    return table.read()


def monthly_content(published: DataFrame) -> DataFrame:
    """Rows, distinct opportunities, accounts and owners, and the extraction times of each month."""
    return published.groupBy("month").agg(
        F.count("*").alias("rows"), *[F.count_distinct(c).alias(n) for c, n in (("Id", "opportunities"), ("AccountId", "accounts"), ("OwnerId", "owners"))],
        F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at"))


MONTHLY_CONTENT_SQL = """
SELECT date_trunc('month', extracted_at)::DATE AS month, count(*) AS rows, count(DISTINCT Id) AS opportunities,
       count(DISTINCT AccountId) AS accounts, count(DISTINCT OwnerId) AS owners,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM opportunity_changes GROUP BY 1
"""


def stage_transitions(changes: DataFrame) -> DataFrame:
    """Count stage-to-stage changes per Id in arrival order (stage trimmed and lower-cased)."""
    rows = distinct_landed(changes).select(KEY, *ARRIVAL, F.lower(trim_whitespace(F.col("StageName"))).alias("stage"))
    scanned = ordered_scan(rows, [KEY], ARRIVAL, lag=["stage"])
    moves = scanned.filter(F.col("has_prev") & ~F.col("stage").eqNullSafe(F.col("prev_stage")))
    return moves.groupBy(F.col("prev_stage").alias("from_stage"), F.col("stage").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def batch_observation(changes: DataFrame) -> DataFrame:
    """Per batch: rows, distinct Ids, max and null cursors, and SCD1 inserts versus updates."""
    rows = distinct_landed(changes)
    batches = batch_table(changes)
    first_seen = (
        rows.join(batches.select("batch_id", "batch_at"), "batch_id")
        .groupBy(KEY).agg(F.min(F.struct("batch_at", "batch_id")).alias("_first"))
        .select(F.col("_first.batch_id").alias("batch_id"), KEY)
    )
    inserted = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    stats = rows.groupBy("batch_id").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(KEY).alias("distinct_ids"),
        F.max(CURSOR).alias("max_cursor"),
        F.count_if(F.col(CURSOR).isNull()).alias("null_cursors"),
    )
    out = stats.join(inserted, "batch_id", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long"))
    return out.select(
        "batch_id", "extracted_at", "row_count", "distinct_ids", "max_cursor", "null_cursors",
        "inserted", (F.col("distinct_ids") - F.col("inserted")).alias("updated"),
    )


def endpoint_count_estimate(changes: DataFrame, since: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Row counts of the landed endpoint, in full and since a cursor, as landed (replays kept).

    The full count reads no column data (Parquet row-group metadata answers it); the since
    count reads only the cursor column and skips row groups whose statistics exclude it.
    """
    since_ts = F.lit(since).try_cast("timestamp")
    full = changes.select().agg(F.count(F.lit(1)).cast("double").alias("estimated_rows")).select(
        F.lit("all").alias("scope"), "estimated_rows"
    )
    recent = changes.filter(F.col(CURSOR) >= since_ts).select().agg(
        F.count(F.lit(1)).cast("double").alias("estimated_rows")
    ).select(F.lit("since").alias("scope"), "estimated_rows")
    return full.unionByName(recent)


def filter_counts(changes: DataFrame) -> DataFrame:
    """Rows kept by the graph filter operation for 'all', 'any' and a not-in list, every
    landed row counted (replays included), under SQL three-valued logic."""
    from sluice.operators.graph import Condition, combined

    conds = [Condition("Amount", "gt", 50000), Condition("LeadSource", "ne", "Web"), Condition("Type", "is_not_null")]
    not_in = combined([Condition("LeadSource", "not_in", ["Web", "Other"])], "all")
    c = changes.agg(
        F.count_if(combined(conds, "all")).alias("all"),
        F.count_if(combined(conds, "any")).alias("any"),
        F.count_if(not_in).alias("not_in"),
    )
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("logic"), F.col(n).cast("long").alias("rows")) for n in ("all", "any", "not_in")
    ])).alias("r")).select("r.*")


# Reference SQL (DuckDB) for the reports above, over the landed table named opportunity_changes.
_REC = (
    "Id, AccountId, OwnerId, Name, StageName, Amount, Probability, CloseDate, Type, LeadSource, "
    "ForecastCategoryName, IsClosed, IsWon, IsDeleted, CreatedDate, LastModifiedDate, SystemModstamp"
)

LATEST_OPPORTUNITY_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC NULLS LAST,
         extracted_at DESC, batch_id DESC, batch_ordinal DESC) AS rn
  FROM opportunity_changes) WHERE rn = 1
"""

SCD1_CURRENT_OPPORTUNITIES_SQL = f"""
SELECT {_REC} FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY extracted_at DESC, batch_id DESC, batch_ordinal DESC) AS rn
  FROM opportunity_changes WHERE SystemModstamp IS NOT NULL) WHERE rn = 1
"""

GUARDED_CURRENT_OPPORTUNITIES_SQL = f"""
SELECT {_REC} FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, extracted_at DESC,
         batch_id DESC, batch_ordinal DESC) AS rn
  FROM opportunity_changes WHERE SystemModstamp IS NOT NULL) WHERE rn = 1
"""

REPLACED_OPPORTUNITIES_SQL = f"SELECT {_REC} FROM ({LATEST_OPPORTUNITY_ROWS_SQL})"

OPPORTUNITY_LOOKUP_SQL = f"SELECT {_REC} FROM ({LATEST_OPPORTUNITY_ROWS_SQL}) WHERE Id = '{DEFAULT_LOOKUP_KEY}'"

LATE_OPPORTUNITY_ROWS_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, batch_ordinal) * FROM opportunity_changes),
b AS (SELECT batch_id, min(extracted_at) AS batch_at, max(SystemModstamp) AS mx FROM opportunity_changes GROUP BY batch_id),
hw AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM b)
SELECT d.batch_id, d.batch_ordinal, d.Id, d.SystemModstamp, hw.high_water,
       (epoch_us(hw.high_water) - epoch_us(d.SystemModstamp)) / 1e6 AS lag_seconds
FROM d JOIN hw USING (batch_id) WHERE d.SystemModstamp < hw.high_water
"""

BATCH_OBSERVATION_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, batch_ordinal) * FROM opportunity_changes),
b AS (SELECT batch_id, min(extracted_at) AS extracted_at, count(*) AS row_count, count(DISTINCT Id) AS distinct_ids,
             max(SystemModstamp) AS max_cursor, count(*) FILTER (WHERE SystemModstamp IS NULL) AS null_cursors
      FROM d GROUP BY batch_id),
f AS (SELECT Id, batch_id FROM (
        SELECT d.Id, d.batch_id, row_number() OVER (PARTITION BY d.Id ORDER BY b.extracted_at, d.batch_id) AS rn
        FROM d JOIN b USING (batch_id)) WHERE rn = 1),
i AS (SELECT batch_id, count(*) AS inserted FROM f GROUP BY batch_id)
SELECT b.batch_id, b.extracted_at, b.row_count, b.distinct_ids, b.max_cursor, b.null_cursors,
       coalesce(i.inserted, 0) AS inserted, b.distinct_ids - coalesce(i.inserted, 0) AS updated
FROM b LEFT JOIN i USING (batch_id)
"""

_NON_KEY = [c for c in OPPORTUNITY_COLUMNS if c != "Id"]

SCD2_HISTORY_SQL = (
    "WITH pb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id, batch_id "
    "ORDER BY batch_ordinal DESC) AS rn FROM opportunity_changes) WHERE rn = 1),\n"
    "l AS (SELECT *, row_number() OVER w AS pos, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _NON_KEY)
    + " FROM pb WINDOW w AS (PARTITION BY Id ORDER BY extracted_at, batch_id)),\n"
    "v AS (SELECT * FROM l WHERE pos = 1 OR "
    + " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _NON_KEY)
    + ")\n"
    f"SELECT {_REC}, batch_id, extracted_at AS valid_from, "
    "lead(extracted_at) OVER (PARTITION BY Id ORDER BY extracted_at, batch_id) AS valid_to, "
    "lead(extracted_at) OVER (PARTITION BY Id ORDER BY extracted_at, batch_id) IS NULL AS is_current FROM v"
)

SNAPSHOT_ROWS_SQL = """
SELECT DISTINCT *, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date FROM opportunity_changes
"""

STAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, batch_ordinal) * FROM opportunity_changes),
s AS (SELECT Id, lower(regexp_replace(StageName, '^\\s+|\\s+$', '', 'g')) AS stage, extracted_at, batch_id, batch_ordinal FROM d),
l AS (SELECT stage, lag(stage) OVER (PARTITION BY Id ORDER BY extracted_at, batch_id, batch_ordinal) AS prev,
             row_number() OVER (PARTITION BY Id ORDER BY extracted_at, batch_id, batch_ordinal) AS pos FROM s)
SELECT prev AS from_stage, stage AS to_stage, count(*) AS transitions FROM l
WHERE pos > 1 AND stage IS DISTINCT FROM prev GROUP BY prev, stage
"""

FILTER_COUNTS_SQL = """
SELECT 'all' AS logic, count(*) FILTER (WHERE Amount > 50000 AND LeadSource <> 'Web' AND Type IS NOT NULL) AS rows FROM opportunity_changes
UNION ALL
SELECT 'any', count(*) FILTER (WHERE Amount > 50000 OR LeadSource <> 'Web' OR Type IS NOT NULL) FROM opportunity_changes
UNION ALL
SELECT 'not_in', count(*) FILTER (WHERE LeadSource NOT IN ('Web', 'Other')) FROM opportunity_changes
"""

ENDPOINT_COUNTS_SQL = """
SELECT 'all' AS scope, CAST(count(*) AS DOUBLE) AS estimated_rows FROM opportunity_changes
UNION ALL
SELECT 'since', CAST(count(*) FILTER (WHERE SystemModstamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS DOUBLE) FROM opportunity_changes
"""

_BATCH_ORDER = """
d AS (SELECT DISTINCT ON (batch_id, batch_ordinal) * FROM opportunity_changes),
b AS (SELECT batch_id, min(extracted_at) AS batch_at, max(SystemModstamp) AS mx FROM opportunity_changes GROUP BY batch_id),
br AS (SELECT *, row_number() OVER (ORDER BY batch_at, batch_id) AS rk,
              max(mx) OVER (ORDER BY batch_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM b)
"""
_REST_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in sorted(c for c in OPPORTUNITY_COLUMNS if c not in ("Id", "SystemModstamp")))

MODEL_HIGHWATER_SQL = f"""
WITH {_BATCH_ORDER},
first AS (SELECT mx AS first_max FROM br WHERE rk = 1),
taken AS (SELECT d.*, br.batch_at FROM d JOIN br USING (batch_id), first
          WHERE br.rk = 1 OR (first.first_max IS NOT NULL AND d.SystemModstamp >= br.hw))
SELECT {_REC} FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY batch_at DESC, batch_id DESC, SystemModstamp DESC NULLS LAST, {_REST_DESC}) AS rn
  FROM taken) WHERE rn = 1
"""

MODEL_PERKEY_SQL = f"""
WITH {_BATCH_ORDER},
per_run AS (SELECT * EXCLUDE (rn) FROM (
  SELECT d.*, br.batch_at, row_number() OVER (PARTITION BY d.Id, d.batch_id ORDER BY d.SystemModstamp DESC NULLS LAST, {_REST_DESC}) AS rn
  FROM d JOIN br USING (batch_id)) WHERE rn = 1)
SELECT {_REC} FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp IS NOT NULL DESC, SystemModstamp DESC, batch_at DESC, batch_id DESC) AS rn
  FROM per_run) WHERE rn = 1
"""

TABLE_COMPARE_SQL = f"""
WITH a AS ({GUARDED_CURRENT_OPPORTUNITIES_SQL}), b AS ({MODEL_PERKEY_SQL}),
s AS (SELECT *, 1 AS na, 0 AS nb FROM a UNION ALL SELECT *, 0, 1 FROM b),
g AS (SELECT sum(na) AS na, sum(nb) AS nb FROM s GROUP BY {_REC})
SELECT CAST(sum(na) AS BIGINT) AS rows_a, CAST(sum(nb) AS BIGINT) AS rows_b,
  CAST(sum(greatest(na - nb, 0)) AS BIGINT) AS only_in_a, CAST(sum(greatest(nb - na, 0)) AS BIGINT) AS only_in_b,
  sum(greatest(na - nb, 0)) = 0 AND sum(greatest(nb - na, 0)) = 0 AS equal
FROM g
"""
