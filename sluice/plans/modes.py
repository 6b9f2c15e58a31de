"""Qualification of the write modes: the same deliveries, written to one stored table per mode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import writes
from sluice.plans.bench import FACT_COLUMNS
from sluice.sinks.versioned import VersionedTable

MODES = ["scd1", "incremental", "snapshot", "scd2", "replace"]


def written(mode: str, stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The table after ``delivery`` is written to it in ``mode``, keyed by id."""
    if mode == "scd1":
        return writes.scd1_upsert(stored, delivery, ["id"], ["updated_at"])
    if mode == "incremental":
        return writes.guarded_upsert(stored, delivery, ["id"], "updated_at", [])
    if mode == "snapshot":
        fresh = writes.snapshot_append(stored, delivery, "updated_at")
        return fresh if stored is None else stored.unionByName(fresh)
    if mode == "scd2":
        since = F.timestamp_seconds("updated_at")
        return writes.scd2_apply(stored, delivery, ["id"], ["updated_at"], since, ["dimension_id", "amount", "updated_at"])
    return delivery


def qualify_modes(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """Rows and summed amount of each mode's table after all waves, an exact replay of the last wave, and a
    late redelivery of the first. The rows of one ``updated_at`` form a wave."""
    facts = facts.select(*FACT_COLUMNS)
    waves = [r[0] for r in facts.select("updated_at").distinct().orderBy("updated_at").collect()]
    phases = {"waves": waves, "replay": waves[-1:], "late": waves[:1]}
    report = []
    for mode in MODES:
        table = VersionedTable(spark, f"{root}/{mode}")
        for phase, delivered in phases.items():
            for wave in delivered:
                table.publish(written(mode, table.read(), facts.filter(F.col("updated_at") == wave)))
            stored = table.read() if waves else facts
            report.append(stored.agg(
                F.lit(mode).alias("mode"), F.lit(phase).alias("phase"), F.count(F.lit(1)).alias("stored_rows"),
                F.sum("amount").cast("decimal(38,9)").alias("stored_amount"),
            ))
    return reduce(DataFrame.unionByName, report)
