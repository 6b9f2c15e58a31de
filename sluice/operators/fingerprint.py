"""Order-free table fingerprints and multiset table comparison.

Each row is rendered as normalized text (decimals at their declared scale, binary as base64,
strings in Unicode NFC, -0.0 as 0.0, timestamps as UTC ISO text with 'Z', microseconds), hashed
with SHA-256, and the table fingerprint combines the row hashes with an order-free sum (as
decimal(38,0), which cannot overflow for any realistic row count) plus the row count. Copies
of a table on different stores, or written in a different order, get the same fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import nfc


def normalized_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return nfc(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def row_hash(df: DataFrame) -> Column:
    """SHA-256 of the normalized row text (column name, then value; null marked)."""
    parts = []
    for f in df.schema.fields:
        v = normalized_text(F.col(f"`{f.name}`"), f.dataType)
        parts.append(F.concat(F.lit(f.name + "="), F.coalesce(F.concat(F.lit("v:"), v), F.lit("null"))))
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and an order-free fingerprint of the whole table."""
    h = row_hash(df)
    part = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    return df.select(part.alias("_p"), h.alias("_h")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_p").cast("decimal(38,0)").alias("hash_sum"),
        F.bit_xor(F.xxhash64("_h")).alias("hash_xor"),
    ).select(
        "rows",
        F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.col("hash_sum").cast("string"), F.col("hash_xor").cast("string")), 256).alias("fingerprint"),
    )


def compare_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row counts and multiset differences of two tables over all columns (nulls equal).

    Both sides are stacked with a side marker and grouped by every column once; per distinct
    row the surplus on either side is what a one-for-one removal leaves over.
    """
    cols = a.columns
    stacked = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = stacked.groupBy(*cols).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))
    out = per_row.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("rows_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("long").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("long").alias("only_in_b"),
    )
    return out.withColumn("equal", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))
