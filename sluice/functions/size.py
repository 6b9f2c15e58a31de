"""Deterministic logical row size, used to bound staging parts and reject oversized rows.

Size of a value: null 1; text its UTF-8 byte length; boolean 1; integer or float 8; decimal
the length of its plain text; date, time or timestamp the length of its ISO text; arrays the
sum of their items; structs the sum over fields of name bytes plus value size. A row is the sum
over its columns of the column name's UTF-8 length plus the value's size. The expression is
generated from the schema and evaluated by Spark, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_bytes(name: str) -> int:
    return len(name.encode("utf-8"))


def plain_decimal_text(c: Column, dtype: T.DecimalType) -> Column:
    """Plain decimal text at the declared scale ('12.500000000'); a zero with more than six
    fractional digits reads '0E-<scale>', as decimal text renders it."""
    text = c.cast("string")
    if dtype.scale > 6:
        return F.when(c == F.lit(0), F.lit(f"0E-{dtype.scale}")).otherwise(text)
    return text


def iso_timestamp_text(c: Column) -> Column:
    """ISO text with '+00:00' offset; microseconds only when non-zero."""
    micros = F.unix_micros(c) % 1_000_000
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def value_size(c: Column, dtype: T.DataType, decimal_text_fn=None) -> Column:
    """Logical size of one value of type ``dtype``."""
    if isinstance(dtype, T.StringType):
        inner = F.octet_length(c)
    elif isinstance(dtype, T.BinaryType):
        inner = F.length(c)
    elif isinstance(dtype, T.BooleanType):
        inner = F.lit(1)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        inner = F.lit(8)
    elif isinstance(dtype, T.DecimalType):
        text = decimal_text_fn(c, dtype) if decimal_text_fn else c.cast("string")
        inner = F.length(text)
    elif isinstance(dtype, T.DateType):
        inner = F.length(F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        inner = F.length(iso_timestamp_text(c))
    elif isinstance(dtype, T.ArrayType):
        inner = F.aggregate(
            F.transform(c, lambda x: value_size(x, dtype.elementType, decimal_text_fn)), F.lit(0).cast("long"), lambda a, b: a + b
        )
    elif isinstance(dtype, T.StructType):
        parts = [F.lit(_name_bytes(f.name)) + value_size(c[f.name], f.dataType, decimal_text_fn) for f in dtype.fields]
        inner = sum(parts[1:], parts[0]) if parts else F.lit(0)
    else:
        inner = F.octet_length(c.cast("string"))
    return F.when(c.isNull(), F.lit(1).cast("long")).otherwise(inner.cast("long"))


def logical_row_size(schema: T.StructType, decimal_text_fn=None) -> Column:
    """Sum over the columns of ``schema`` of name bytes plus value size."""
    parts = [F.lit(_name_bytes(f.name)).cast("long") + value_size(F.col(f"`{f.name}`"), f.dataType, decimal_text_fn) for f in schema.fields]
    return sum(parts[1:], parts[0])
