"""Parquet staging parts with a manifest, schema checks against target limits, and batch
content digests for the replay ledger."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.size import logical_row_size, plain_decimal_text
from sluice.operators.fingerprint import normalized_text
from sluice.sinks.versioned import VersionedTable

MAX_PART_ROWS = 100_000
MAX_PART_BYTES = 128 * 1024 * 1024


def schema_fingerprint(schema: T.StructType) -> str:
    """SHA-256 of the schema's JSON text."""
    return hashlib.sha256(schema.json().encode("utf-8")).hexdigest()


def with_part(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Add ``staged_part``: no part has more than ``max_rows`` rows or ``max_bytes`` logical bytes, but for
    a single larger row.

    Rows are numbered and summed within the splits they are read in. A part takes the rows that start within
    one half of ``max_bytes``; rows above that half are parts of their own.
    """
    half = max_bytes // 2
    sized = df.withColumns({
        "_split": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_size": logical_row_size(df.schema, plain_decimal_text),
    })
    small = F.col("_size") <= half
    before = Window.partitionBy("_split", small).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    started = F.floor(F.coalesce(F.sum("_size").over(before), F.lit(0)) / half)
    counted = F.floor(F.count(F.lit(1)).over(before) / max_rows)
    part = F.when(small, F.concat_ws("-", "_split", started, counted)).otherwise(F.concat_ws("-", F.lit("row"), "_row"))
    return sized.withColumn("staged_part", part).drop("_split", "_row", "_size")


def stage_parts(
    spark: SparkSession, df: DataFrame, run_dir: str, max_rows: int = MAX_PART_ROWS, max_bytes: int | None = None
) -> DataFrame:
    """Write ``df`` as Parquet parts of at most ``max_rows`` rows, and ``max_bytes`` logical bytes if given,
    under this run's folder and return the manifest (part path, rows, logical bytes, compressed bytes, SHA-256).

    Parts are written with zstd; rows and logical bytes per part come from the written data
    itself (``_metadata.file_path``), sizes and checksums from the files' bytes, so the
    manifest describes exactly what a loader will read. The manifest is published as a small
    table in the run folder together with the schema fingerprint.
    """
    parts_dir = f"{run_dir}/parts"
    writer = df.write
    if max_bytes is not None:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = with_part(df, max_rows, max_bytes).repartition(tasks, "staged_part").write.partitionBy("staged_part")
    writer.option("maxRecordsPerFile", max_rows).option("compression", "zstd").mode("errorifexists").parquet(parts_dir)
    staged = spark.read.schema(df.schema).parquet(parts_dir)
    size = logical_row_size(df.schema, plain_decimal_text)
    per_part = staged.select(F.col("_metadata.file_path").alias("part_path"), size.alias("_size")).groupBy("part_path").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_size").cast("long").alias("logical_bytes")
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(parts_dir).select(
        F.col("path").alias("part_path"), F.col("length").alias("compressed_bytes"), F.sha2(F.col("content"), 256).alias("sha256")
    )
    manifest = per_part.join(files, "part_path").select("part_path", "rows", "logical_bytes", "compressed_bytes", "sha256")
    table = VersionedTable(spark, f"{run_dir}/manifest")
    table.publish(manifest.withColumn("schema_fingerprint", F.lit(schema_fingerprint(df.schema))))
    return table.read().select("part_path", "rows", "logical_bytes", "compressed_bytes", "sha256")


def manifest_digest(manifest: DataFrame) -> str:
    """SHA-256 over the parts' row counts, logical bytes and checksums, independent of file
    names and listing order (one small row per part)."""
    rows = sorted((r["rows"], r["logical_bytes"], r["sha256"]) for r in manifest.select("rows", "logical_bytes", "sha256").collect())
    return hashlib.sha256(json.dumps(rows).encode("utf-8")).hexdigest()


def remove_parts(spark: SparkSession, run_dir: str) -> None:
    """Remove this run's parts folder (only the folder this run created)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_dir}/parts")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


# Target limits: max decimal precision, max temporal fractional digits, nested arrays allowed.
TARGET_LIMITS = {
    "spark": {"max_decimal": 38, "max_temporal_digits": 6, "nested_arrays": True},
    "bigquery": {"max_decimal": 38, "max_temporal_digits": 6, "nested_arrays": False},
    "postgresql": {"max_decimal": 1000, "max_temporal_digits": 6, "nested_arrays": True},
    "redshift": {"max_decimal": 38, "max_temporal_digits": 6, "nested_arrays": False},
    "snowflake": {"max_decimal": 38, "max_temporal_digits": 9, "nested_arrays": False},
}


def _walk(dtype: T.DataType, path: str, in_array: bool = False):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _walk(f.dataType, f"{path}.{f.name}" if path else f.name, in_array)
    elif isinstance(dtype, T.ArrayType):
        if in_array:
            yield path, "nested_array", dtype
        yield from _walk(dtype.elementType, path + "[]", True)
    else:
        yield path, "scalar", dtype


def support_findings(table: str, schema: T.StructType, target: str) -> list[tuple]:
    """Rows (table, target, field_path, check, ok) for one schema against one target."""
    limits = TARGET_LIMITS[target]
    out = []
    for path, kind, dtype in _walk(schema, ""):
        if kind == "nested_array":
            out.append((table, target, path, "nested_array", bool(limits["nested_arrays"])))
        elif isinstance(dtype, T.DecimalType):
            out.append((table, target, path, "decimal_precision", dtype.precision <= limits["max_decimal"]))
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            out.append((table, target, path, "temporal_digits", 6 <= limits["max_temporal_digits"]))
        elif isinstance(dtype, (T.MapType, T.CalendarIntervalType, T.DayTimeIntervalType, T.YearMonthIntervalType)):
            out.append((table, target, path, "unsupported_kind", False))
        else:
            out.append((table, target, path, "kind", True))
    return out


class SchemaEvolutionError(ValueError):
    """A deployed schema cannot take the incoming one under the chosen policy."""


def evolve_schema(deployed: T.StructType, incoming: T.StructType, policy: str = "strict") -> T.StructType:
    """Strict: schemas must match. Additive: only new top-level nullable columns may be added."""
    have = {f.name: f for f in deployed.fields}
    want = {f.name: f for f in incoming.fields}
    missing = sorted(set(have) - set(want))
    added = [want[n] for n in want if n not in have]
    changed = sorted(n for n in set(have) & set(want) if have[n].dataType != want[n].dataType)
    if missing or changed:
        raise SchemaEvolutionError(f"missing columns {missing}, changed columns {changed}")
    if added and policy == "strict":
        raise SchemaEvolutionError(f"undeclared columns {[f.name for f in added]}")
    if any(not f.nullable for f in added):
        raise SchemaEvolutionError("added columns must be nullable")
    return T.StructType(list(deployed.fields) + [T.StructField(f.name, f.dataType, True) for f in added])


def batch_digests(changes: DataFrame, key_cols: list[str], batch_col: str = "batch_id", order_col: str = "batch_ordinal") -> DataFrame:
    """Typed, order-sensitive SHA-256 of each landed batch (schema, then rows in ordinal order).

    A landed batch holds at most 1,000 rows, so one group's row texts fit in one task.
    """
    distinct = changes.dropDuplicates(key_cols)
    schema_text = json.dumps([[f.name, f.dataType.simpleString()] for f in changes.schema.fields], separators=(",", ":"))
    cells = [F.concat(F.lit(f.name + "="), F.coalesce(F.concat(F.lit("v:"), normalized_text(F.col(f.name), f.dataType)), F.lit("null")))
             for f in changes.schema.fields]
    row_text = F.concat_ws("\u001f", *cells)
    grouped = distinct.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), row_text.alias("t")))).alias("_rows"),
    )
    digest = F.sha2(F.concat_ws("\n", F.lit(schema_text), F.concat_ws("\n", F.transform("_rows", lambda r: r["t"]))), 256)
    return grouped.select(batch_col, "rows", digest.alias("digest"))
