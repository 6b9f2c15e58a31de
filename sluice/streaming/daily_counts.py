"""Streaming count of run lifecycle events per UTC day and status.

Events delivered twice share ``event_id`` and may arrive far apart, so the stream keeps a
deduplication state keyed by ``event_id`` (RocksDB-backed, so it spills to disk instead of
living on the heap) and aggregates the surviving events per (day of ``event_at``, status).
Late events simply update their own day's count. Progress and state live in the checkpoint
folder, so a restarted query continues without counting anything twice. Each trigger's full
result table is published atomically as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import RUN_EVENTS, stream_path, table_path
from sluice.streaming.loader import FILES_PER_TRIGGER

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_daily_event_counts(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    events = spark.readStream.schema(RUN_EVENTS).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(
        stream_path(table_path(source_dir, "run_events")))
    counts = (
        events.select("event_id", "event_at", "status")
        .dropDuplicates(["event_id"])
        .groupBy(F.to_date("event_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    table = VersionedTable(spark, f"{state_dir}/daily_counts")
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _bid: table.publish(df))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "day date, status string, events bigint")
    return out.select("day", "status", F.col("events").cast("long"))
