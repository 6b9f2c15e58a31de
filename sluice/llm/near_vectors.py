"""Near-duplicate vectors by an exact metric range join.

Vectors are linked when their cosine reaches a threshold, that is, when the angle between them is at
most some angle t. Angles are a metric, which the join uses twice:

* All vectors within t / 2 of a centre are linked with each other. Such a core is counted without
  comparing its members, so a crowd of near copies costs no more than its size.
* Vectors are stored in blocks of bounded size, near ones together. Two blocks whose distances to any
  centre differ by more than t hold no link and never meet.

The blocks are written once. A task reads the two blocks that it compares from there, so neither shuffles
nor disk grow with the number of comparisons. It returns link counts and local components, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.components import connected_components
from sluice.llm.vectors import dense_rows
from sluice.llm.warc import open_folder
from sluice.session import RunFolder

CENTRES = 256  # vectors tried as centres of cores; distances to them tell which blocks meet
CORE_LEAST = 64  # smaller cores are joined like other vectors
BLOCK = 8192
ROWS = 1024  # of a block that are compared at once
SLACK = 1e-6  # against rounding when bounds decide which vectors meet


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, run: RunFolder | None = None) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``cosine`` (above 0) or more, in double
    precision. ``component_id`` is the smallest id reachable by links. A vector that is null, empty
    or zero, or has a null or non-finite component, is linked with nothing, and so are vectors of
    different length. Rows with a null id are linked with nothing and kept.
    """
    run = run or RunFolder(vectors.sparkSession, "near_vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    # Vectors of single precision are stored as such; their cosines are computed in double precision.
    kind = "<f4" if isinstance(rows.schema["v"].dataType.elementType, T.FloatType) else "<f8"
    parsed = rows.mapInArrow(_parser(kind), "id long, size int, vector binary").withColumns(
        {"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")})
    usable = parsed.filter("vector is not null and id is not null")
    distinct = run.keep(usable.groupBy("size", "a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    copies = distinct.drop("vector")

    found = None
    for size in [r["size"] for r in distinct.select("size").distinct().collect()]:
        part = _links(distinct.filter(F.col("size") == size), size, kind, cosine, run)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    found = run.keep(found)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), run)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))

    heads = copies.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "size", "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    merged = parsed.drop("vector").join(heads, ["size", "a", "b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return merged.select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _parser(kind: str):
    def parse(batches):
        for batch in batches:
            flat, starts, usable = dense_rows(batch.column("v"))
            flat = flat.astype(kind)
            found = [flat[a:b].tobytes() if ok else None for a, b, ok in zip(starts[:-1], starts[1:], usable)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(starts).astype(np.int32)), pa.array(found, pa.binary())], ["id", "size", "vector"])
    return parse


def _units(column: pa.Array | pa.ChunkedArray, size: int, kind: str) -> np.ndarray:
    """Directions of stored vectors in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size).astype(np.float64)
    # Scaled by the largest component first, so that neither squares nor sums overflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0.0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(distinct: DataFrame, size: int, kind: str, cosine: float, run: RunFolder) -> DataFrame:
    """``(id, links, root)``: link counts to add up, and edges that connect what the links connect."""
    spark = distinct.sparkSession
    centres = _units(distinct.orderBy(F.xxhash64("id"), "id").limit(CENTRES).select("vector").toArrow().column("vector"), size, kind)
    angle = np.arccos(cosine)
    in_core = np.cos(angle / 2) + SLACK

    def home_of(units):
        near = units @ centres.T
        home = near.argmax(axis=1)
        return home, near[np.arange(len(units)), home] >= in_core

    def homes(batches):
        for batch in batches:
            home, inside = home_of(_units(batch.column("vector"), size, kind))
            yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(inside), batch.column("copies"), batch.column("id")], ["home", "inside", "copies", "id"])

    cells = distinct.select("id", "copies", "vector").mapInArrow(homes, "home long, inside boolean, copies long, id long").groupBy("home", "inside").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies"), F.min("id").alias("head")).collect()
    cores = {r["home"]: r for r in cells if r["inside"] and r["n"] >= CORE_LEAST}
    # Cores come first, then the other vectors by their nearest centre; blocks are runs of this order.
    sizes = np.zeros(2 * len(centres), np.int64)
    for r in cells:
        sizes[r["home"] + (0 if r["inside"] and r["home"] in cores else len(centres))] += r["n"]
    starts = np.cumsum(sizes) - sizes
    is_core = np.isin(np.arange(len(centres)), list(cores))

    def deal(batches):
        for batch in batches:
            home, inside = home_of(_units(batch.column("vector"), size, kind))
            inside &= is_core[home]
            cell = np.where(inside, home, home + len(centres))
            place = (batch.column("a").to_numpy().view(np.uint64) >> np.uint64(11)) / 2.0**53
            block = ((starts[cell] + place * sizes[cell]) // BLOCK).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), pa.array(np.where(inside, home, -1)), *(batch.column(c) for c in ("id", "copies", "vector"))],
                ["block", "core", "id", "copies", "vector"])

    count = int(-(-sizes.sum() // BLOCK))
    folder = run.folder()
    dealt = distinct.select("a", "id", "copies", "vector").mapInArrow(deal, "block long, core long, id long, copies long, vector binary")
    dealt.repartition(count, "block").write.partitionBy("block").parquet(folder)
    stored = spark.read.schema("core long, id long, copies long, vector binary, block long").parquet(folder)

    def spans(batches):
        for batch in batches:
            far = np.arccos(np.clip(_units(batch.column("vector"), size, kind) @ centres.T, -1, 1)).astype(np.float32)
            block, core = batch.column("block").to_numpy(), batch.column("core").to_numpy()
            found = [(b, far[block == b].min(axis=0).tobytes(), far[block == b].max(axis=0).tobytes(), core[block == b].min(), core[block == b].max()) for b in np.unique(block)]
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*found)] if found else [pa.array([], t) for t in _SPAN_TYPES], ["block", "near", "far", "least", "most"])

    near, far = np.full((count, len(centres)), np.inf, np.float32), np.zeros((count, len(centres)), np.float32)
    least, most = np.full(count, len(centres)), np.full(count, -1)
    for r in stored.select("block", "core", "vector").mapInArrow(spans, "block long, near binary, far binary, least long, most long").toLocalIterator():
        b = r["block"]
        near[b], far[b] = np.minimum(near[b], np.frombuffer(r["near"], np.float32)), np.maximum(far[b], np.frombuffer(r["far"], np.float32))
        least[b], most[b] = min(least[b], r["least"]), max(most[b], r["most"])
    pairs = []
    for x in range(count):
        gap = np.maximum(near[x] - far[x:], near[x:] - far[x]).max(axis=1)
        one_core = (least[x] >= 0) & (least[x] == most[x:]) & (most[x] == least[x:])
        pairs += [(x, int(y)) for y in x + np.flatnonzero((gap <= angle + 1e-3) & ~one_core)]

    def read(block: int):
        files, path = open_folder(f"{folder}/block={block}")
        table = pq.read_table(path, filesystem=files, columns=["core", "id", "copies", "vector"], partitioning=None)
        return *(table.column(c).to_numpy() for c in ("core", "id", "copies")), _units(table.column("vector"), size, kind)

    def join(batches):
        at, ours = None, None
        for batch in batches:
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                at, ours = x, ours if at == x else read(x)
                for found in _block_links(ours, ours if x == y else read(y), cosine, x == y):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "links", "root"])

    if pairs:
        meeting = spark.createDataFrame(pairs, "x long, y long").repartitionByRange(min(len(pairs), 2000), "x", "y").sortWithinPartitions("x", "y")
    else:
        meeting = spark.createDataFrame([], "x long, y long")
    joined = meeting.mapInArrow(join, "id long, links long, root long")
    if not cores:
        return joined
    known = F.broadcast(spark.createDataFrame([(c, r["copies"], r["head"]) for c, r in cores.items()], "core long, every long, root long"))
    crowded = stored.select("core", "id", "copies").join(known, "core")
    return joined.unionByName(crowded.select("id", (F.col("every") - F.col("copies")).alias("links"), "root"))


_SPAN_TYPES = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]


def _block_links(ours: tuple, theirs: tuple, cosine: float, same: bool):
    """Link counts and local roots of two blocks ``(core, id, copies, unit)``. Members of one core are not compared."""
    core, ids, copies, units = ours
    their_core, their_ids, their_copies, their_units = theirs
    short, their_short = units.astype(np.float32), their_units.astype(np.float32).T
    doubt = (units.shape[1] + 8) * 2.0**-23  # of a product in single precision
    links, roots = np.zeros(len(their_ids), np.int64), their_ids.copy()
    for start in range(0, len(ids), ROWS):
        end = min(start + ROWS, len(ids))
        products = short[start:end] @ their_short
        r, c = np.nonzero(products >= cosine - doubt)
        unsure = np.flatnonzero(products[r, c] < cosine + doubt)
        keep = (ids[start + r] != their_ids[c]) & ((core[start + r] < 0) | (core[start + r] != their_core[c]))
        keep[unsure] &= np.einsum("ij,ij->i", units[start + r[unsure]], their_units[c[unsure]]) >= cosine
        if same:
            keep &= start + r < c
        r, c = r[keep], c[keep]
        if not len(r):
            continue
        own = np.bincount(r, their_copies[c], end - start).astype(np.int64)
        links += np.bincount(c, copies[start + r], len(their_ids)).astype(np.int64)
        left, right = _local_roots(r, c, ids[start:end], roots)
        seen, moved = own > 0, right != roots
        roots = right
        yield ids[start:end][seen], own[seen], left[seen]
        yield their_ids[moved], np.zeros(moved.sum(), np.int64), right[moved]
    seen = links > 0
    yield their_ids[seen], links[seen], roots[seen]


def _local_roots(r: np.ndarray, c: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest label that each row and column reaches through the links ``(r, c)``."""
    while True:
        rows, columns = left.copy(), right.copy()
        np.minimum.at(rows, r, right[c])
        np.minimum.at(columns, c, rows[r])
        if (rows == left).all() and (columns == right).all():
            return left, right
        left, right = rows, columns
