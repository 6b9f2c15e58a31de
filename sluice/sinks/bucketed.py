"""A table stored in hash buckets of its key, so an upsert rewrites only the buckets its batch touches.

Buckets grow with the table by extendible hashing. A bucket is named by its depth and as many low bits
of the key's hash; when it holds more than ``capacity`` rows it splits into buckets of a greater depth,
while all others keep their files. However large the table becomes, an upsert reads and writes files of
bounded size for each key range it touches. A bucket is written by several tasks, so their work is bounded too.

Rows that no later upsert may change, such as closed versions of a history, can be kept apart: they are
appended, and upserts never read them.

Batches that each touch most buckets would rewrite the table again and again. ``add`` stores the rows of a batch
beside the buckets and merges them in once they are as many as the buckets hold.

A version is a small manifest that names the folder of every bucket. An upsert writes its rows into a data
folder of its own and publishes the next manifest in one atomic step, so readers see the old or the new
table, never a mix, and what a stopped upsert leaves behind is never read.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.versioned import VersionMarkers

CAPACITY = 1_000_000
FILL = 0.7  # share of the capacity that new buckets are meant to hold
TASK_ROWS = 100_000  # rows of a bucket that one task writes, into a file of their own
CLOSED = "closed"
NO_TABLE = {"version": 0, "buckets": {}, "rows": {}, "closed": [], "recent": {}, "notes": {}}

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]  # from stored rows and a batch to their new rows


def depth_for(rows: int, capacity: int) -> int:
    return max(0, math.ceil(math.log2(max(rows, 1) / (capacity * FILL))))


class Directory:
    """Which bucket a key belongs to: every combination of low hash bits names one bucket's depth."""

    def __init__(self, buckets):
        self.depths = {int(name.split("-")[1]): int(name.split("-")[0]) for name in buckets} or {0: 0}
        self.bits = max(self.depths.values())

    def split(self, name: str, extra: int) -> list[str]:
        """Replace a bucket by the ``2 ** extra`` ones it splits into."""
        depth, low = map(int, name.split("-"))
        parts = {low | k << depth: depth + extra for k in range(1 << extra)}
        self.depths.update(parts)
        self.bits = max(self.bits, depth + extra)
        return [f"{d}-{b}" for b, d in parts.items()]

    def bucket(self, key: str) -> Column:
        slots = bytearray(1 << self.bits)
        for low, depth in self.depths.items():
            for slot in range(low, len(slots), 1 << depth):
                slots[slot] = depth + 1
        code = F.xxhash64(F.col(key))
        slot = code.bitwiseAND(F.lit(len(slots) - 1)).cast("int")
        depth = F.ascii(F.substring(F.lit(slots), slot + 1, F.lit(1)).cast("string")) - 1
        own = code.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), depth) - 1)
        return F.concat_ws("-", depth, own)


class BucketedTable:
    """``closed``, if given, tells which of the merged rows are kept apart and never merged again."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, capacity: int = CAPACITY, closed: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.capacity = capacity
        self.closed = closed
        self._markers = VersionMarkers(spark, self.root)

    # manifest ---------------------------------------------------------------------------------
    def manifest(self) -> dict:
        version = self._markers.latest()
        return NO_TABLE if version is None else NO_TABLE | json.loads(self._markers.content(version))

    def bucket(self) -> Column:
        return Directory(self.manifest()["buckets"]).bucket(self.key)

    # reads -------------------------------------------------------------------------------------
    def _read_paths(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self, merge: Merge | None = None) -> DataFrame | None:
        """The whole table, closed rows included. Rows that were added since the last merge need ``merge``."""
        now = self.manifest()
        stored = self._read_paths(sorted({*now["buckets"].values(), *now["closed"]}))
        if not now["recent"]:
            return stored
        if merge is None:
            raise ValueError(f"{self.root} holds added rows, so reading it needs their merge")
        return merge(stored, self._read_paths(sorted(now["recent"])))

    # writes ------------------------------------------------------------------------------------
    def add(self, batch: DataFrame, merge: Merge) -> int:
        """An upsert whose work is in proportion to the rows added, however many batches they come in.

        For a ``merge`` that gives the same rows in whatever order and grouping it gets them.
        """
        number = self._markers.next()
        now = self.manifest()
        folder = f"data-{uuid.uuid4().hex}"
        merge(None, batch).select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        added = self._read_paths([folder])
        recent = now["recent"] | {folder: added.count()}
        if sum(recent.values()) >= sum(now["rows"].values()):
            return self.upsert(added, merge)
        self._markers.create(number, json.dumps(now | {"version": now["version"] + 1, "recent": recent}, sort_keys=True))
        return now["version"] + 1

    def upsert(self, batch: DataFrame, merge: Merge, **notes) -> int:
        """Merge ``batch`` into the buckets it touches (``merge(stored_rows, batch)`` returns their new
        rows) and publish the result as the next version, with ``notes`` in its manifest."""
        number = self._markers.next()  # taken before the manifest is read, so a version in between makes this one fail
        now = self.manifest()
        directory = Directory(now["buckets"])
        if now["recent"]:
            batch = self._read_paths(sorted(now["recent"])).unionByName(batch)
        if now["buckets"]:
            incoming = dict(batch.groupBy(directory.bucket(self.key)).agg(F.approx_count_distinct(self.key)).collect())
            touched = set(incoming)
            if not touched:
                return now["version"]
            fullest = max(now["rows"].get(b, 0) + rows for b, rows in incoming.items())
        else:
            touched = set()
            keys = batch.agg(F.approx_count_distinct(self.key)).first()[0]
            fullest = keys / len(directory.split("0-0", depth_for(keys, self.capacity)))
        stored = self._read_paths(sorted(now["buckets"][b] for b in touched if b in now["buckets"]))
        merged = merge(stored, batch).select(*[f.name for f in self.schema.fields])
        written = self._write(merged, directory, fullest)
        closed = now["closed"] + [folder for name, (folder, _) in written.items() if name == CLOSED]
        buckets = {name: at for name, at in written.items() if name != CLOSED}
        while full := {name: at for name, at in buckets.items() if at[1] > self.capacity}:
            for name, (_, rows) in full.items():
                directory.split(name, max(1, depth_for(rows, self.capacity)))
                del buckets[name]
            buckets |= self._write(self._read_paths([folder for folder, _ in full.values()]), directory, self.capacity)
        kept = {name: folder for name, folder in now["buckets"].items() if name not in touched}
        self._markers.create(number, json.dumps({
            "version": now["version"] + 1, "buckets": kept | {name: folder for name, (folder, _) in buckets.items()},
            "rows": {name: now["rows"][name] for name in kept} | {name: rows for name, (_, rows) in buckets.items()},
            "closed": closed, "recent": {}, "notes": now["notes"] | notes,
        }, sort_keys=True))
        return now["version"] + 1

    def _write(self, rows: DataFrame, directory: Directory, fullest: float) -> dict[str, tuple[str, int]]:
        """Write ``rows`` by bucket, the fullest of about ``fullest`` rows; the folder and the number of rows of each."""
        folder = f"data-{uuid.uuid4().hex}"
        bucket, spread = directory.bucket(self.key), F.pmod(F.xxhash64(F.lit(1), self.key), F.lit(math.ceil(max(fullest, 1) / TASK_ROWS)))
        if self.closed is not None:  # closed rows go to one folder, but not to one task
            bucket = F.when(self.closed, CLOSED).otherwise(bucket)
            spread = F.when(self.closed, F.xxhash64(*[F.col(f.name) for f in self.schema.fields]) % 64).otherwise(spread)
        dealt = rows.withColumn("_bucket", bucket).repartition("_bucket", spread)
        dealt.write.partitionBy("_bucket").mode("errorifexists").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(f"{self.schema_text()}, _bucket string").parquet(f"{self.root}/{folder}")
        counts = written.groupBy("_bucket").count().collect()  # from the files' footers
        return {r["_bucket"]: (f"{folder}/_bucket={r['_bucket']}", r["count"]) for r in counts}

    def schema_text(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
