"""Layouts that let filters skip most of a table: partitions by period, and within them rows clustered by
several columns at once.

Each clustering column is cut into up to 64 ranges of about equally many rows. The bits of the range numbers
are interleaved, so rows that are near each other in any of the columns lie in few files, and each file covers
a narrow range of every column. Parquet's statistics then rule out the other files for a filter on any of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sinks.versioned import VersionedTable

BITS = 6  # of each column's range number
SAMPLE_ROWS = 20_000  # rows that the ranges are drawn from; they shape the layout, not the content
FILE_ROWS = 1_000_000
PERIODS = ("hour", "day", "month", "year")


def period(column: str, unit: str) -> Column:
    """The start of the period that a time falls in, as a value to partition by: a timestamp for hours, else a date."""
    if unit not in PERIODS:
        raise ValueError(f"partition by one of {PERIODS}")
    start = F.date_trunc(unit, F.col(column))
    return start if unit == "hour" else start.cast("date")


def range_number(column: Column, bounds: Sequence[Any]) -> Column:
    """How many of the ascending ``bounds`` are at most the column's value, by binary search; null is 0."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))
    return search(0, len(bounds)).cast("long")


def cluster_key(rows: DataFrame, columns: Sequence[str], total: int) -> Column:
    """One number for each row that orders it by all ``columns`` alike."""
    if not 1 <= len(columns) <= 4 or len(set(columns)) != len(columns):
        raise ValueError("cluster by one to four distinct columns")
    sample = rows.select(*columns).sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=1).toArrow()
    numbers = []
    for name in columns:
        values = sorted(v for v in sample[name].to_pylist() if v is not None)
        bounds = sorted({values[len(values) * k >> BITS] for k in range(1, 1 << BITS)}) if values else []
        numbers.append(range_number(F.col(name), bounds))
    bit = lambda number, k: F.shiftright(number, k).bitwiseAND(F.lit(1))
    bits = [bit(number, k) for k in reversed(range(BITS)) for number in numbers]
    return reduce(lambda key, b: F.shiftleft(key, 1).bitwiseOR(b), bits)


def publish_clustered(
    table: VersionedTable, rows: DataFrame, cluster_by: Sequence[str], *, time_column: str, unit: str = "month",
    partition: str = "period", file_rows: int = FILE_ROWS,
) -> int:
    """Replace ``table`` by ``rows``, partitioned by the ``unit`` of ``time_column`` and clustered within it.

    The partition's value is an additional column. Files hold about ``file_rows`` rows. Rows that agree in all
    clustering columns, however many, are spread over several files.
    """
    if partition in rows.columns:
        raise ValueError(f"the rows have a column {partition!r} already")
    total = rows.count()
    placed = rows.withColumns({partition: period(time_column, unit), "_cluster": cluster_key(rows, cluster_by, total)})
    order = [partition, "_cluster", *cluster_by]
    dealt = placed.repartitionByRange(max(1, math.ceil(total / file_rows)), *order, F.xxhash64(*rows.columns)).sortWithinPartitions(*order)
    return table.publish(dealt.drop("_cluster"), partition_by=[partition])
