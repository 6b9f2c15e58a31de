"""Reading vector columns inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame


def dense_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components of a list column in double precision, the start of each row in them (plus the
    total), and whether the row takes part: not null or empty, all components finite, not all zero."""
    lists = column.cast(pa.list_(pa.float64()))
    sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    filled = np.concatenate([[0], np.cumsum(flat != 0)])
    usable = (bad[starts[1:]] == bad[starts[:-1]]) & (filled[starts[1:]] > filled[starts[:-1]])
    return flat, starts, usable


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of doubles from a binary column without nulls."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    data = b"".join(b"".join(c.to_pylist()) for c in chunks)
    return np.frombuffer(data, np.float64).reshape(-1, size)


def halved(rows: DataFrame, size: int) -> DataFrame:
    """``(id, vector)`` in half precision, each vector divided by a power of two of its own, which
    stands before its components. So no vector's digits depend on how long the others are."""

    def shorten(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed_halves(matrix(batch.column("vector"), size)), pa.binary())], ["id", "vector"])

    return rows.select("id", "vector").mapInArrow(shorten, "id long, vector binary")


def packed_halves(full: np.ndarray) -> list[bytes]:
    power = np.frexp(np.abs(full).max(axis=1, initial=0.0))[1].astype(np.int16)
    short = np.ldexp(full, -power[:, None].astype(np.int32)).astype(np.float16)
    return [row.tobytes() for row in np.hstack([power[:, None], short.view(np.int16)])]


def half_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of doubles from a binary column of half precision. Products of halves fit a double, so a
    pair's inner product is the same in whatever task it is computed."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    data = np.frombuffer(b"".join(b"".join(c.to_pylist()) for c in chunks), np.int16).reshape(-1, size + 1)
    return np.ldexp(data[:, 1:].copy().view(np.float16).astype(np.float64), data[:, :1].astype(np.int32))
