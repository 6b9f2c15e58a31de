"""Change history that grows by deliveries: current rows in key buckets, closed versions only appended.

A delivery reads and rewrites the current rows of the buckets it touches and nothing else. It may hold many
landed batches: their rows apply in order, a row that differs from the one before it opens a version, and an
equal one changes nothing. Each current row remembers the last row seen of its key, so rows that are
delivered again, or later than newer ones, are passed over and a rerun leaves the table as it is.

Rows are dealt once, in order of key and time, so that a key with many rows is spread over tasks. Each task
finds the versions in its own run of rows; what the ends of neighbouring runs have to tell each other is
settled from the first and last row of every run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.writes import WriteModeError, null_key_rows
from sluice.session import RunFolder
from sluice.sinks.bucketed import CAPACITY, BucketedTable
from sluice.sources.tables import stream_path

VALIDITY = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType())]


class HistoryTable:
    """Versions of the rows of ``schema`` by ``key``.

    Rows apply by ``order``, whose first column is the time at which a version begins. Of rows equal in key
    and order, the one greatest in ``ties`` counts. ``compare`` names the columns whose changes open a version.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, schema: T.StructType, *,
        order: Sequence[str], compare: Sequence[str], ties: Sequence[str] = (), bucket_rows: int = CAPACITY,
    ):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.order, self.compare, self.ties = list(order), list(compare), list(ties)
        self.columns = schema.fieldNames()
        seen = T.StructField("_seen", T.StructType([schema[c] for c in self.order]))
        self.schema = T.StructType([*schema.fields, *VALIDITY, seen])
        self.table = BucketedTable(spark, f"{self.root}/versions", key, self.schema, bucket_rows, closed=~F.col("is_current"))

    def apply(self, rows: DataFrame, delivery: int | None = None) -> int:
        """Add a delivery; one whose number was applied before is skipped. Returns the table's version."""
        now = self.table.manifest()
        if delivery is not None and now["notes"].get("delivery", -1) >= delivery:
            return now["version"]
        if rows.filter(null_key_rows(rows, [self.key, self.order[0]])).limit(1).count():
            raise WriteModeError(f"null in {self.key} or {self.order[0]}")
        own = rows.select(
            *self.columns, F.col(self.order[0]).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(False).alias("is_current"), F.struct(*self.order).alias("_seen"))
        folder = RunFolder(self.spark, "history")
        version = self.table.upsert(
            own, lambda stored, fresh: self._merged(stored, fresh, folder), **({} if delivery is None else {"delivery": delivery}))
        folder.close()
        return version

    def _merged(self, stored: DataFrame | None, fresh: DataFrame, folder: RunFolder) -> DataFrame:
        """The versions of all keys of the touched buckets: closed ones, and one current one a key."""
        if stored is not None:
            known = stored.select(self.key, F.col("_seen").alias("_known"))
            later = fresh.join(known, self.key, "left").filter(F.col("_known").isNull() | (F.col("_seen") > F.col("_known")))
            fresh = stored.unionByName(later.drop("_known"))
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ties = [c for c in [*self.ties, *self.columns] if c not in (self.key, *self.order)]
        dealt = fresh.repartitionByRange(parts, self.key, "_seen").sortWithinPartitions(
            *[F.col(c).desc() for c in dict.fromkeys([self.key, "_seen", *ties])]).withColumn("_run", F.spark_partition_id())
        marks = [T.StructField(c, T.BooleanType()) for c in ("_opened", "_first", "_last")]
        schema = T.StructType([*dealt.schema.fields, T.StructField("_newest", self.schema["_seen"].dataType), *marks])
        found = folder.keep(dealt.mapInArrow(_version_finder(self.key, self.compare), schema))
        ends = F.broadcast(self.spark.createDataFrame(self._ends(found)))
        goes_on = F.col(self.key) == F.col("_key")
        valid_to = F.coalesce("valid_to", F.when(goes_on, F.col("_next")))
        return found.join(ends, "_run").filter(F.when(F.col("_last"), F.col("_last_opened")).otherwise(F.col("_opened"))).select(
            *self.columns, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
            F.when(goes_on, F.col("_top")).otherwise(F.col("_newest")).alias("_seen"))

    def _ends(self, found: DataFrame) -> pa.Table:
        """For each run of rows: the key that goes on in later runs, when its next version there begins, the
        last row seen of it, and whether the run's oldest row opens a version."""
        rows = found.filter("_first or _last").toArrow()  # two of each run at most
        kinds = {new: rows.schema.field(old).type for new, old in (("_run", "_run"), ("_key", self.key), ("_next", "valid_to"), ("_top", "_seen"), ("_last_opened", "_last"))}
        rows = rows.to_pylist()
        first, last = ({r["_run"]: r for r in rows if r[mark]} for mark in ("_first", "_last"))
        runs, ends = sorted(first, reverse=True), []
        key, begins, newest = None, None, None
        for run, older in zip(runs, [*runs[1:], None]):
            top, low = first[run], last[run]
            key, begins, newest = (key, begins, newest) if top[self.key] == key else (None, None, None)
            before = first.get(older)
            opened = low["is_current"] or before is None or before[self.key] != low[self.key] or any(before[c] != low[c] for c in self.compare)
            ends.append(dict(zip(kinds, (run, key, begins, newest, opened))))
            same = key is not None and low[self.key] == key
            after = low["valid_to"] or (begins if same else None)
            key, begins, newest = low[self.key], low["valid_from"] if opened else after, newest if same else low["_newest"]
        return pa.Table.from_pylist(ends, pa.schema(list(kinds.items())))

    def load(self, source: str, schema: T.StructType, prepare: Callable[[DataFrame, int], DataFrame] = lambda rows, _: rows) -> DataFrame:
        """Apply all landed files of ``source`` that were not applied yet, each micro-batch as one delivery."""
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(stream_path(source))
        writer = stream.writeStream.foreachBatch(lambda rows, number: self.apply(prepare(rows, number), number) and None)
        writer.option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        found = self.table.read()
        found = self.spark.createDataFrame([], self.schema) if found is None else found
        return found.drop("_seen")


def _repeats(column: pa.Array) -> np.ndarray:
    """Whether each value equals the one before it, null equal to null; from the second value on."""
    null = pc.is_null(column).to_numpy(zero_copy_only=False)
    if pa.types.is_struct(column.type):
        return np.logical_and.reduce([null[1:] == null[:-1], *map(_repeats, column.flatten())])
    if pa.types.is_nested(column.type):
        values = column.to_pylist()
        return np.array([a == b for a, b in zip(values[1:], values)], bool)
    equal = pc.fill_null(pc.equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
    if pa.types.is_floating(column.type):
        nan = pc.fill_null(pc.is_nan(column), False).to_numpy(zero_copy_only=False)
        equal = equal | (nan[1:] & nan[:-1])
    return equal | (null[1:] & null[:-1])


def _version_finder(key: str, compare: Sequence[str]):
    """Reads a run of rows, newest first within a key. Yields the rows that open a version, with the begin of
    the next one and the newest row seen of their key, and always the first and the last row of the run."""

    def find(batches):
        held = None  # the last row, which the next one decides on
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held.select(rows.column_names), rows])
            rows = rows.combine_chunks()
            column = lambda name: rows.column(name).combine_chunks() if rows.column(name).num_chunks != 1 else rows.column(name).chunk(0)
            # Of rows equal in key and order the first counts.
            rows = rows.filter(pa.array(np.append(True, ~(_repeats(column(key)) & _repeats(column("_seen"))))))
            rows = rows.combine_chunks()
            n = len(rows)
            same_key = _repeats(column(key))
            same = same_key.copy()
            for name in compare:
                same &= _repeats(column(name))
            opened = np.append(column("is_current").to_numpy(zero_copy_only=False)[:-1] | ~same, False)
            at = np.arange(n)
            start = np.maximum.accumulate(np.where(np.append(True, ~same_key), at, 0))
            later = np.append(-1, np.maximum.accumulate(np.where(opened, at, -1))[:-1])
            # Place 0 is what the held row knows from rows before it.
            begins = pa.concat_arrays([column("valid_to")[:1] if held is None else held.column("valid_to").combine_chunks(), column("valid_from")])
            seen = pa.concat_arrays([column("_seen")[:1] if held is None else held.column("_newest").combine_chunks(), column("_seen")])
            place = np.where(later >= start, later + 1, 0)
            rows = rows.set_column(rows.column_names.index("valid_to"), "valid_to", begins.take(pa.array(place, mask=(later < start) & (start > 0))))
            marked = rows.append_column("_newest", seen.take(pa.array(np.where(start > 0, start + 1, 0))))
            first = (at == 0) & (held is None or held.column("_first")[0].as_py())
            for name, values in (("_opened", opened), ("_first", first), ("_last", np.zeros(n, bool))):
                marked = marked.append_column(name, pa.array(values))
            held = marked.slice(n - 1)
            yield from marked.slice(0, n - 1).filter(pa.array((opened | first)[:-1])).to_batches()
        if held is not None:
            yield from held.set_column(held.column_names.index("_last"), "_last", pa.array([True])).to_batches()

    return find
