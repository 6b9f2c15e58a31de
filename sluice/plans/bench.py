"""Star-schema transform workload over the benchmark facts and dimensions.

Facts land in SCD1 mode keyed by id, in one wave for each updated_at. Four models follow:
``scan_records`` (the landed facts), ``joined_records`` (facts with a dimension, a table that the others read),
``aggregate_records`` (sum and count per category, a table) and ``incremental_records`` (an
incremental copy of the joined facts, high-water form on updated_at). Models and their data
tests run after each wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import checks
from sluice.operators.fingerprint import table_fingerprint
from sluice.operators.writes import scd1_upsert
from sluice.plans.models import Model, ModelRunner
from sluice.sinks.versioned import VersionedTable

TEST_RESULTS = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("test_name", T.StringType()), T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
FACT_COLUMNS = ["id", "dimension_id", "amount", "updated_at"]
# The ten benchmark categories as the landed dimension table names them.
BENCH_CATEGORIES = [f"category_{i:02d}" for i in range(10)]

BENCH_MODELS = [
    Model("scan_records", "SELECT id, dimension_id, amount, updated_at FROM raw_facts", "view", ["raw_facts"]),
    Model(
        "joined_records",
        """SELECT f.id, d.category, f.amount, f.updated_at
           FROM scan_records f JOIN raw_dimensions d ON f.dimension_id = d.dimension_id""",
        "table", ["scan_records", "raw_dimensions"],
    ),
    Model(
        "aggregate_records",
        """SELECT category, CAST(SUM(amount) AS DECIMAL(38,9)) AS total_amount, COUNT(*) AS row_count
           FROM joined_records GROUP BY category""",
        "table", ["joined_records"],
    ),
    Model("incremental_records", "SELECT id, category, amount, updated_at FROM joined_records", "incremental",
          ["joined_records"], unique_key="id", cursor="updated_at"),
]


def waves(facts: DataFrame) -> list[DataFrame]:
    """The deliveries of the facts, one for each ``updated_at``, in order."""
    times = [r[0] for r in facts.select("updated_at").distinct().orderBy("updated_at").collect()]
    return [facts.filter(F.col("updated_at").eqNullSafe(F.lit(t))) for t in times]


def land_wave(table: VersionedTable, wave: DataFrame) -> DataFrame:
    """SCD1 write of one wave keyed by id (rows equal in id and updated_at are copies)."""
    stored = table.read()
    merged = scd1_upsert(stored, wave.select(*FACT_COLUMNS), ["id"], ["updated_at", "amount", "dimension_id"])
    table.publish(merged.select(*FACT_COLUMNS))
    return table.read()


def model_checks(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    tests = [
        checks.not_null("scan_records", "id"), checks.unique("scan_records", "id"),
        checks.accepted_values("joined_records", "category", BENCH_CATEGORIES),
        checks.not_null("aggregate_records", "category"), checks.unique("aggregate_records", "category"),
        checks.not_null("aggregate_records", "row_count"),
        checks.not_null("incremental_records", "id"), checks.unique("incremental_records", "id"),
    ]
    return checks.run_checks(spark, built, tests)


def run_workload(spark: SparkSession, root: str, facts: DataFrame, dimensions: DataFrame) -> dict[str, DataFrame]:
    """Land each wave, then build and test the models. Returns the final models plus ``raw_facts`` and
    ``tests``, the published results of every round."""
    raw = VersionedTable(spark, f"{root}/raw_facts")
    runner = ModelRunner(spark, f"{root}/models")
    runner.register_source("raw_dimensions", dimensions)
    built: dict[str, DataFrame] = {}
    tests, found = VersionedTable(spark, f"{root}/tests"), []
    for number, wave in enumerate(waves(facts), 1):
        landed = land_wave(raw, wave)
        runner.register_source("raw_facts", landed)
        built = runner.build(BENCH_MODELS)
        found += [(number, *r) for r in model_checks(spark, built).collect()]
    results = spark.createDataFrame(found, TEST_RESULTS)
    tests.publish(results.coalesce(1))
    checks.raise_on_failures(results)
    built["tests"] = tests.read()
    built["raw_facts"] = raw.read()
    return built


def raw_fact_tests(spark: SparkSession, raw_facts: DataFrame, dimensions: DataFrame) -> DataFrame:
    tests = [
        checks.not_null("raw_facts", "id"), checks.unique("raw_facts", "id"),
        checks.relationships("raw_facts", "dimension_id", dimensions, "dimension_id"),
    ]
    return checks.run_checks(spark, {"raw_facts": raw_facts}, tests)


def shape_check(model: DataFrame) -> DataFrame:
    """Row count, distinct ids, id range and amount sum in one aggregation pass."""
    return model.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.sum("amount").cast("decimal(38,9)").alias("amount_sum"),
    )


class ReplayMismatch(AssertionError):
    """Replaying a published wave changed the table."""


def scd1_replay(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """All SCD1 waves, then the last one again; the replay must leave the table identical."""
    table = VersionedTable(spark, f"{root}/facts")
    deliveries = waves(facts)
    for wave in deliveries:
        land_wave(table, wave)
    before = table.read()
    fp_before = table_fingerprint(before).collect()[0]
    after = land_wave(table, deliveries[-1])
    fp_after = table_fingerprint(after).collect()[0]
    if fp_before != fp_after:
        raise ReplayMismatch("replaying the last wave changed the table")
    return after


# Reference SQL (DuckDB) over bench_facts and bench_dimensions.
RAW_FACTS_SQL = """
SELECT DISTINCT ON (id) id, dimension_id, amount, updated_at FROM bench_facts ORDER BY id, updated_at DESC
"""

JOINED_FACTS_SQL = f"""
SELECT f.id, d.category, f.amount, f.updated_at FROM ({RAW_FACTS_SQL}) f JOIN bench_dimensions d ON f.dimension_id = d.dimension_id
"""

CATEGORY_TOTALS_SQL = f"""
SELECT category, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount, count(*) AS row_count FROM ({JOINED_FACTS_SQL}) GROUP BY category
"""

SHAPE_CHECK_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
       CAST(sum(amount) AS DECIMAL(38,9)) AS amount_sum FROM ({JOINED_FACTS_SQL})
"""

RAW_FACT_TESTS_SQL = f"""
WITH r AS ({RAW_FACTS_SQL})
SELECT 'raw_facts.id.not_null' AS test_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM r
UNION ALL SELECT 'raw_facts.id.unique', (SELECT count(*) FROM (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'raw_facts.dimension_id.relationships',
  count(*) FILTER (WHERE dimension_id IS NOT NULL AND dimension_id NOT IN (SELECT dimension_id FROM bench_dimensions WHERE dimension_id IS NOT NULL)) FROM r
"""
RAW_FACT_TESTS_SQL = f"SELECT test_name, failures, failures = 0 AS passed FROM ({RAW_FACT_TESTS_SQL})"
