"""Upserts into a stored table whose declared schema grows over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by
from sluice.plans.staging import evolve_schema
from sluice.sinks.versioned import VersionedTable


class EvolvingTable:
    """A current-state table that takes new nullable columns when a batch brings them.

    The last record by ``arrival`` wins per key. Under the policy ``strict`` a batch with new columns is
    refused, under ``additive`` they are added and rows stored before read null there. A batch that lacks a
    stored column or changes its type is refused under both. A refused batch writes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, arrival: Sequence[str]):
        self.table = VersionedTable(spark, root)
        self.key = key
        self.arrival = list(arrival)

    def upsert(self, batch: DataFrame, policy: str = "strict") -> DataFrame:
        stored = self.table.read()
        rows = batch
        if stored is not None:
            schema = evolve_schema(stored.schema, batch.schema, policy)
            added = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in stored.columns]
            rows = stored.select("*", *added).unionByName(batch)
        self.table.publish(latest_by(rows, [self.key], self.arrival, rows.columns).select(*rows.columns))
        return self.table.read()
