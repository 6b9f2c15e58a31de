"""Reading landed CSV pages with a declared header.

Every cell is read as text and an empty cell as null. The header must name only declared columns and every required
one; a byte-order mark is stripped by the reader; rows with a different number of cells than
the header fail the read (FAILFAST) instead of being padded or cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CsvHeaderError(ValueError):
    """The CSV header is empty, repeats a name, names an undeclared column or lacks a required one."""


def check_header(header: Sequence[str], declared: Sequence[str], required: Sequence[str] = ()) -> None:
    names = [h.lstrip("﻿").strip() for h in header]
    if not names or any(not n for n in names):
        raise CsvHeaderError("header is missing or has an empty name")
    if len(set(names)) != len(names):
        raise CsvHeaderError("header repeats a column name")
    undeclared = sorted(set(names) - set(declared))
    missing = sorted(set(required) - set(names))
    if undeclared or missing:
        raise CsvHeaderError(f"undeclared columns {undeclared}, missing required columns {missing}")


def read_csv_pages(spark: SparkSession, path: str, declared: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Read CSV pages as text cells (an empty cell reads as null), after checking the header.

    The header names are taken from the pages and checked against the declaration; the read
    then runs with that header as its schema and ``enforceSchema`` off, so Spark verifies the
    header of every file against it, and FAILFAST rejects ragged rows.
    """
    names = [n.lstrip("\ufeff").strip() for n in spark.read.option("header", True).csv(path).columns]
    check_header(names, declared, required)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
        .option("enforceSchema", False).csv(path)
    )
