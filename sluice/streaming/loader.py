"""Available-now streaming loader: landed files in, one published table out.

The loader reads landed Parquet files as a stream with the declared schema, processes all
available input in micro-batches and stops (``trigger(availableNow=True)``). Each micro-batch:

1. is skipped when the replay ledger already records its batch id (a restart re-delivers the
   last uncommitted micro-batch; a published one must not be applied twice);
2. sends rows with a null cursor to quarantine (locators and field names, never values);
3. merges the valid rows into the stored table with the chosen write mode (SCD1: last arrival
   wins; incremental: greatest cursor, then last arrival). The stored table keeps the arrival
   tuple, so a merge is idempotent and independent of how landed batches were grouped into
   micro-batches. The table is split into hash buckets of the key and only the buckets the
   micro-batch touches are read and rewritten;
4. publishes the new version atomically (a manifest switch), then appends one commit record that is at once the
   replay-ledger entry, the cursor watermark commit (compare-and-set against the previous
   record, never moving back) and the run-log row with the batch's counters. One record per
   micro-batch keeps the three consistent: either all of them exist or none does.

Progress lives in the streaming checkpoint under the state folder, so a stopped job started
again with the same folder resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.latest import latest_by
from sluice.sinks.bucketed import CAPACITY, BucketedTable
from sluice.sinks.versioned import AppendLog
from sluice.sources.tables import stream_path

COMMIT_SCHEMA = T.StructType([
    T.StructField("micro_batch", T.LongType()), T.StructField("version", T.LongType()),
    T.StructField("source_name", T.StringType()), T.StructField("entity", T.StringType()),
    T.StructField("rows_in", T.LongType()), T.StructField("quarantined", T.LongType()),
    T.StructField("affected", T.LongType()), T.StructField("max_cursor", T.TimestampType()),
    T.StructField("expected_cursor", T.TimestampType()), T.StructField("cursor", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("micro_batch", T.LongType()), T.StructField("locator", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("failed_fields", T.ArrayType(T.StringType())),
])


FILES_PER_TRIGGER = 1000  # bounds a micro-batch, so a backlog is loaded in steps


class StopRequested(RuntimeError):
    """Raised by a batch hook to stop the job between publication and commit."""


@dataclass
class LoadSpec:
    source: str  # a Parquet file or a folder of them
    schema: T.StructType
    key: str
    cursor: str
    arrival: Sequence[str]
    record_columns: Sequence[str]
    dedupe_columns: Sequence[str]
    source_name: str
    entity: str
    mode: str = "scd1"  # scd1 | incremental
    bucket_rows: int = CAPACITY  # rows of the target in one of its files, which an upsert rewrites whole


class StreamingLoad:
    def __init__(self, spark: SparkSession, spec: LoadSpec, state_dir: str):
        self.spark = spark
        self.spec = spec
        self.state_dir = state_dir.rstrip("/")
        stored_schema = T.StructType([spec.schema[c] for c in self._stored_columns_of(spec)])
        self.target = BucketedTable(spark, f"{self.state_dir}/target", spec.key, stored_schema, spec.bucket_rows)
        self.commits = AppendLog(spark, f"{self.state_dir}/commits", COMMIT_SCHEMA)
        self.quarantine = AppendLog(spark, f"{self.state_dir}/quarantine", QUARANTINE_SCHEMA)
        self.batch_hook: Callable[[int], None] | None = None
        self._published: set[int] | None = None
        self._watermark = None

    # ---------------------------------------------------------------------------------------
    @staticmethod
    def _stored_columns_of(spec: LoadSpec) -> list[str]:
        return [*spec.record_columns, *[a for a in spec.arrival if a not in spec.record_columns]]

    def _stored_columns(self) -> list[str]:
        return self._stored_columns_of(self.spec)

    def _order(self) -> list[str]:
        if self.spec.mode == "incremental":
            return [self.spec.cursor, *self.spec.arrival]
        return list(self.spec.arrival)

    def _load_commits(self) -> None:
        """Published micro-batches and the committed watermark, read once per run."""
        rows = self.commits.read().select("micro_batch", "cursor", "committed_at").collect()
        self._published = {r["micro_batch"] for r in rows}
        cursors = [r["cursor"] for r in rows if r["cursor"] is not None]
        self._watermark = max(cursors) if cursors else None

    def apply_batch(self, batch: DataFrame, micro_batch: int) -> None:
        spec = self.spec
        if self._published is None:
            self._load_commits()
        if micro_batch in self._published:
            return
        # Replays of a record are identical rows, so the merge needs no dedupe; the counts
        # below count each record once.
        record = F.struct(*[F.col(c) for c in spec.dedupe_columns])
        valid_cursor = F.col(spec.cursor).isNotNull()
        stats = batch.agg(
            F.count_distinct(record).alias("rows_in"),
            F.count_distinct(F.when(~valid_cursor, record)).alias("null_cursors"),
            F.max(spec.cursor).alias("max_cursor"),
            F.count_distinct(F.when(valid_cursor, F.col(spec.key))).alias("affected"),
        ).collect()[0]
        if stats["null_cursors"]:
            bad = batch.filter(~valid_cursor).dropDuplicates(list(spec.dedupe_columns))
            self.quarantine.append(bad.select(
                F.lit(micro_batch).cast("long").alias("micro_batch"),
                F.concat_ws("/", *[F.col(c).cast("string") for c in spec.dedupe_columns]).alias("locator"),
                F.col(spec.key).cast("string").alias("key"),
                F.array(F.lit(spec.cursor)).alias("failed_fields"),
            ))
        valid = batch.filter(valid_cursor).select(*self._stored_columns())
        cols = self._stored_columns()

        def merge(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
            rows = incoming if stored is None else stored.select(*cols).unionByName(incoming)
            return latest_by(rows, [spec.key], self._order(), cols).select(*cols)

        version = self.target.upsert(valid, merge)
        if self.batch_hook is not None:
            self.batch_hook(micro_batch)
        previous = self._watermark
        seen = stats["max_cursor"]
        new = max([c for c in (previous, seen) if c is not None], default=None)
        self.commits.append(self.spark.createDataFrame(
            [(micro_batch, version, spec.source_name, spec.entity, stats["rows_in"], stats["null_cursors"],
              stats["affected"], seen, previous, new)],
            "micro_batch long, version long, source_name string, entity string, rows_in long, quarantined long, "
            "affected long, max_cursor timestamp, expected_cursor timestamp, cursor timestamp",
        ).withColumn("committed_at", F.current_timestamp()))
        self._published.add(micro_batch)
        self._watermark = new

    def run(self, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
        """Process all available landed input, then return the published table."""
        spec = self.spec
        stream = self.spark.readStream.schema(spec.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(spec.source))
        query = (
            stream.writeStream.foreachBatch(lambda df, bid: self.apply_batch(df, bid))
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        table = self.target.read()
        if table is None:
            return self.spark.createDataFrame([], T.StructType([f for f in self.spec.schema.fields if f.name in self.spec.record_columns]))
        return table.select(*self.spec.record_columns)
