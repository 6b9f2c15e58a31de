"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a 63-bit key whose upper 39 bits hash the text and whose lower 24 bits hash the
id. The key range is cut into cells, and each round counts the exact rows and bytes of every cell.
Cells that hold a shard boundary too coarsely, or too many rows for one task, are cut further; all
others are settled. When every boundary meets the tolerance, each row knows its shard, and one
exchange puts the rows of each cell in order.

Equal texts have neighbouring keys, so they share a shard unless a boundary falls into a group that is
larger than the tolerance. Such a group, however large, is split by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.session import RunFolder

KEY_BITS = 63
ID_BITS = 24
STEP_BITS = 8  # how much finer the cells of each further round are
CELL_ROWS = 1_000_000


def text_key(text: Column, row_id: Column) -> Column:
    own = F.coalesce(F.pmod(F.xxhash64(row_id), F.lit(1 << ID_BITS)), F.lit(0))
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - (KEY_BITS - ID_BITS)), ID_BITS).bitwiseOR(own)


def settled_cells(measured: DataFrame, shards: int, *, tolerance: float = 0.01, cell_rows: int = CELL_ROWS) -> np.ndarray:
    """Cells in key order as rows of (first key, rows, bytes).

    ``measured`` has columns ``key`` and ``size``. Each boundary of a shard lies in a cell of at
    most ``tolerance`` of a shard's bytes, or in one that a single key fills.
    """
    totals = measured.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    wanted = [totals["bytes"] * k / shards for k in range(1, shards)]
    width = KEY_BITS - int(np.clip(np.ceil(np.log2(max(totals["n"], 1) / cell_rows)) + 3, 10, 20))
    done, rows, before = [], measured, {None: 0}
    outer = None
    while True:
        cell = F.shiftright("key", width)
        parent = F.shiftright("key", outer) if outer is not None else F.lit(None).cast("long")
        counted = rows.groupBy(parent.alias("parent"), cell.alias("cell")).agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
        below, open_cells = dict(before), {}
        for r in sorted(counted, key=lambda r: r["cell"]):
            start = below[r["parent"]]
            below[r["parent"]] = start + r["bytes"]
            coarse = r["bytes"] > tolerance * totals["bytes"] / shards and any(start < w < start + r["bytes"] for w in wanted)
            if width and (coarse or r["n"] > cell_rows):
                open_cells[r["cell"]] = start
            else:
                done.append((r["cell"] << width, r["n"], r["bytes"]))
        if not open_cells:
            return np.array(sorted(done), dtype=np.int64).reshape(-1, 3)
        # At most one open cell per boundary and per cell_rows rows.
        finer = rows.sparkSession.createDataFrame([(c,) for c in open_cells], "open long")
        rows = measured.join(F.broadcast(finer), F.shiftright("key", width) == F.col("open"), "left_semi")
        before, outer, width = open_cells, width, max(0, width - STEP_BITS)


def place_cells(cells: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each cell and the rows before it in that shard; boundaries go to the nearest cell edge."""
    ends = np.cumsum(cells[:, 2])
    starts = ends - cells[:, 2]
    total = ends[-1] if len(ends) else 0
    shard = np.minimum((starts + ends) / 2 * shards // max(total, 1), shards - 1).astype(np.int64)
    seen = np.cumsum(cells[:, 1]) - cells[:, 1]
    first = np.searchsorted(shard, shard)
    return shard, seen - seen[first] if len(seen) else seen


def sharded(docs: DataFrame, shards: int = 8, *, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.01, run: RunFolder | None = None) -> DataFrame:
    """``docs`` with its ``size`` in bytes, its ``shard`` from 0 and its ``slot`` there, without gaps.

    A row's size is its text's UTF-8 length (null: none) plus 1. Rows with null or repeated ids are
    placed like others. Columns of ``docs`` named ``size``, ``shard`` or ``slot`` are replaced.
    """
    run = run or RunFolder(docs.sparkSession, "sharding")
    text = F.col(text_col)
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    key = text_key(text, F.col(id_col))
    cells = settled_cells(run.keep(docs.select(key.alias("key"), size.alias("size"))), shards, tolerance=tolerance)
    shard, seen = place_cells(cells, shards)
    plan = docs.sparkSession.sparkContext.broadcast((cells[:, 0], shard, seen))

    @F.arrow_udf("cell long, shard int, seen long")
    def place(keys: pa.Array) -> pa.Array:
        starts, shard, seen = plan.value
        at = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        return pa.StructArray.from_arrays([pa.array(at), pa.array(shard[at].astype(np.int32)), pa.array(seen[at])], ["cell", "shard", "seen"])

    kept = [c for c in docs.columns if c.lower() not in {"size", "shard", "slot"}]
    placed = docs.select(*kept, size.alias("size"), key.alias("_key")).withColumn("_place", place("_key"))
    within = Window.partitionBy("_place.cell").orderBy("_key", id_col)
    slot = F.col("_place.seen") + F.row_number().over(within) - 1
    return placed.select(*kept, "size", F.col("_place.shard").alias("shard"), slot.alias("slot"))


def shard_digests(docs: DataFrame, shards: int = 8, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, law, shard, slot, grown_shard)``: shards of nearly equal bytes."""
    checksum = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    slim = docs.select(id_col, text_col, checksum.alias("text_crc32"))
    return sharded(slim, shards, id_col=id_col, text_col=text_col).select(
        id_col, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
