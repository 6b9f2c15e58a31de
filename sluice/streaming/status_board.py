"""A live status of every pipeline, kept from the stream of run events.

The latest event of each run is kept in a table bucketed by run. A micro-batch merges its events there, which
neither repeats nor their order can change, and then rebuilds the board, one row per pipeline, from one row per
run. The board does not depend on which micro-batch was last applied, so a restarted stream only has to go on.
A run can name another pipeline, or none, in a later event; it then moves on the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.latest import latest_by
from sluice.sinks.bucketed import BucketedTable
from sluice.sinks.versioned import VersionedTable, empty_frame
from sluice.sources.tables import RUN_EVENTS, stream_path, table_path
from sluice.streaming.loader import FILES_PER_TRIGGER

RUNS = T.StructType([T.StructField("pipeline", T.StringType())] + [
    RUN_EVENTS[c] for c in ("run_id", "status", "stage", "started_at", "event_at", "event_id")])
BOARD = T.StructType([T.StructField(c, T.StringType()) for c in (
    "pipeline", "latest_run_id", "latest_status", "latest_stage", "last_success_run_id")] + [
    T.StructField(c, T.LongType()) for c in ("failed_since", "interrupted_runs")])


def board_of(runs: DataFrame) -> DataFrame:
    """The status of each pipeline from the current state of its runs.

    A run that is still running although its pipeline has a newer one was interrupted, and counts as failed.
    """
    place = F.struct("started_at", "run_id")
    newest = runs.groupBy("pipeline").agg(
        F.max(F.struct("started_at", "run_id", "status", "stage")).alias("newest"),
        F.max(F.when(F.col("status") == "succeeded", place)).alias("success"))
    interrupted = (F.col("status") == "running") & (F.col("run_id") != F.col("newest.run_id"))
    since = F.col("success").isNull() | (place > F.col("success"))
    return runs.join(newest, "pipeline").groupBy("pipeline").agg(
        F.first("newest").alias("newest"), F.first("success").alias("success"),
        F.count_if(since & ((F.col("status") == "failed") | interrupted)).alias("failed_since"),
        F.count_if(interrupted).alias("interrupted_runs"),
    ).select(
        "pipeline", F.col("newest.run_id").alias("latest_run_id"), F.col("newest.status").alias("latest_status"),
        F.col("newest.stage").alias("latest_stage"), F.col("success.run_id").alias("last_success_run_id"), "failed_since", "interrupted_runs")


class StatusBoard:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")
        self.runs = BucketedTable(spark, f"{self.state_dir}/runs", "run_id", RUNS)
        self.board = VersionedTable(spark, f"{self.state_dir}/board")

    def update(self, events: DataFrame) -> None:
        columns = RUNS.fieldNames()
        fresh = events.withColumn("pipeline", F.coalesce("pipeline_id", "source_name")).select(*columns)

        def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
            return latest_by(batch if stored is None else stored.unionByName(batch), ["run_id"], ["event_at", "event_id"], columns)

        self.runs.upsert(latest_by(fresh, ["run_id"], ["event_at", "event_id"], columns), merge)
        runs = self.runs.read()
        if runs is not None:
            self.board.publish(board_of(runs))

    def run(self, source: str, files: int = FILES_PER_TRIGGER) -> DataFrame:
        """Process all events in ``source`` that were not processed yet; returns the board."""
        events = self.spark.readStream.schema(RUN_EVENTS).option("maxFilesPerTrigger", files).parquet(stream_path(source))
        writer = events.writeStream.foreachBatch(lambda batch, _: self.update(batch)).option("checkpointLocation", f"{self.state_dir}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        return self.board.read() if self.board.exists() else empty_frame(self.spark, BOARD)


def run_status_board(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    return StatusBoard(spark, state_dir).run(table_path(source_dir, "run_events"))
