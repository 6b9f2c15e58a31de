"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search on it.

The graph links every distinct vector to its nearest ones known so far. Random cells
give the start: every vector finds its exact neighbours among the members of the cells nearest to it. In each round every vector introduces its neighbours, forward and
backward, to each other, and all keep the nearest they have met: neighbours of neighbours are
likely neighbours. Two that were both there in the round before have met and do not meet again. Rounds end
when hardly any list changes. A query starts at its own place in the graph, looks at the neighbours of the best
vectors found so far, and repeats this until it has looked from all of the best.

Both work on vectors of half precision, each scaled into its range, which are a quarter as large. The best
of each query are then compared again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.vectors import dense_rows, half_matrix, halved, matrix
from sluice.session import RunFolder

DEGREE = 40
SETTLED = 0.002  # share of new neighbours in a round below which the graph is done
CELL = 4000
VISITS = 12  # cells in which a vector looks for its first neighbours
HOSTS = 2048  # vectors whose neighbours meet in one group
SPREAD = 24  # least number of cells and groups, so that every core has work
MEETINGS = 2_000_000  # held in memory before only the best of them are kept
BEAM = 200
NEAR = "array<struct<score:double,other:long>>"


def nearest_vectors(vectors: DataFrame, *, query_every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", run: RunFolder | None = None) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` nearest other rows found for each query.

    Queries are the rows whose id is divisible by ``query_every``. Nearness is the inner product in
    double precision; equal scores go by the smaller id. Vectors that are null, empty or zero, or have
    a null or non-finite component, and rows with a null id, take no part; vectors of different
    length are never neighbours.
    """
    run = run or RunFolder(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).filter("id is not null")
    parsed = run.keep(rows.mapInArrow(_parse, "id long, size int, vector binary").filter("vector is not null").withColumns(
        {"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")}))
    # Of equal vectors no query can return more than the k + 1 smallest ids, its own among them.
    same = Window.partitionBy("size", "a", "b").orderBy("id")
    named = parsed.select("id", "size", "a", "b").distinct().withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
    named = run.keep(named.withColumn("node", F.min("id").over(Window.partitionBy("size", "a", "b"))))
    nodes = run.keep(parsed.join(named.filter("id = node").select("id", "size", "a", "b"), ["id", "size", "a", "b"], "left_semi").dropDuplicates(["size", "a", "b"]).select("id", "size", "vector"))

    found = None
    for size in [r["size"] for r in nodes.select("size").distinct().collect()]:
        full = nodes.filter(F.col("size") == size).drop("size")
        part = run.keep(halved(full, size))
        graph = neighbour_graph(part, size, run)
        asked = parsed.filter((F.col("size") == size) & (F.col("id") % query_every == 0)).select("id", "a", "b").distinct()
        queries = run.keep(asked.join(named.filter(F.col("size") == size).select("a", "b", "node").distinct(), ["a", "b"]).select(F.col("id").alias("query"), "node"))
        best = _exact(search(queries.select("node").distinct(), part, graph, size, k, run), full, size)
        best = queries.join(best, "node").select("query", "other", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = nodes.select(F.col("id").alias("query"), F.col("id").alias("other"), F.lit(0.0).alias("score"))
    members = named.select(F.col("node").alias("other"), "id")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.join(members, "other").filter("query <> id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")


def _parse(batches):
    for batch in batches:
        flat, starts, usable = dense_rows(batch.column("v"))
        found = [flat[a:b].tobytes() if ok else None for a, b, ok in zip(starts[:-1], starts[1:], usable)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(starts).astype(np.int32)), pa.array(found, pa.binary())], ["id", "size", "vector"])


def neighbour_graph(nodes: DataFrame, size: int, run: RunFolder, *, degree: int = DEGREE) -> DataFrame:
    """``(id, near)``: for each node its nearest known others, nearest first."""
    # Cells share no members, so these lists hold nobody twice.
    first = _first_neighbours(nodes, size, degree).groupBy("id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, degree).alias("near"))
    graph = run.keep(first.withColumn("fresh", F.col("near.other")))
    while True:
        before, guests = graph, run.keep(_guests(graph, degree))
        known = before.select("id", F.col("near.other").alias("known"))
        merged = _merged(before.select("id", "near").unionByName(_introductions(nodes, before, guests, size, degree)), degree).join(known, "id", "left")
        graph = run.keep(merged.select("id", "near", F.array_except("near.other", F.coalesce("known", F.array().cast("array<long>"))).alias("fresh")))
        new, every = graph.agg(F.sum(F.size("fresh")), F.sum(F.size("near"))).first()
        run.drop(before, guests)
        _release_shuffles(run)
        if (new or 0) <= SETTLED * (every or 0):
            return graph


def _parts(total: int, most: int) -> int:
    """How many parts of about ``most`` rows or fewer to deal ``total`` rows into."""
    return max(1, total // most, min(SPREAD, total // 256))


def _release_shuffles(run: RunFolder) -> None:
    """Spark deletes the shuffle files of finished rounds once the JVM has collected their plans."""
    run.spark.sparkContext._jvm.System.gc()


def _first_neighbours(nodes: DataFrame, size: int, degree: int) -> DataFrame:
    """``(id, near)``: for each node its nearest members of each of the cells whose pivots are nearest in direction.

    A node is a member of the nearest one. Members of crowded cells have parts, and where very many visit, they
    are dealt into slices that each see all members.
    """
    pivots = half_matrix(nodes.orderBy(F.xxhash64("id"), "id").limit(min(_parts(nodes.count(), CELL), 1024)).select("vector").toArrow().column("vector"), size)
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    visits = min(VISITS, len(pivots))

    def assign(batches):
        for batch in batches:
            cells = np.argsort(-(half_matrix(batch.column("vector"), size) @ pivots.T), axis=1, kind="stable")[:, :visits]
            for k in range(visits):
                yield pa.RecordBatch.from_arrays([pa.array(cells[:, k]), pa.array(np.full(len(cells), k == 0)), *batch.columns], ["cell", "member", *batch.schema.names])

    dealt = nodes.select("id", "vector").mapInArrow(assign, "cell long, member boolean, id long, vector binary")
    crowds = dealt.groupBy("cell").agg(
        F.ceil(F.count_if("member") / (2 * CELL)).alias("parts"), F.ceil(F.count("*") / (2 * CELL * VISITS)).alias("slices")).filter("parts > 0")
    placed = dealt.join(F.broadcast(crowds), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    visitors = placed.select("cell", "part", F.pmod(F.xxhash64("id", F.lit(1)), "slices").alias("slice"), "id", "vector")
    members = placed.filter("member").select(
        F.col("cell").alias("c"), F.col("part").alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("s"), F.col("id").alias("member"), F.col("vector").alias("theirs"))
    return visitors.groupBy("cell", "part", "slice").cogroup(members.groupBy("c", "p", "s")).applyInArrow(_nearest_members(size, degree), f"id long, near {NEAR}")


def _near_lists(ids: np.ndarray, scores: np.ndarray, others: np.ndarray, counts: np.ndarray) -> pa.Table:
    pairs = pa.StructArray.from_arrays([pa.array(scores.astype(np.float64)), pa.array(others.astype(np.int64))], ["score", "other"])
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.table([pa.array(ids.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pairs)], ["id", "near"])


def _nearest_members(size: int, degree: int):
    def run(visitors: pa.Table, members: pa.Table) -> pa.Table:
        ids, vectors = visitors.column("id").to_numpy(), half_matrix(visitors.column("vector"), size)
        others, theirs = members.column("member").to_numpy(), half_matrix(members.column("theirs"), size)
        k = min(degree, len(others))
        best, scores = np.empty((len(ids), k), np.int64), np.empty((len(ids), k))
        for at in range(0, len(ids) if k else 0, 1024):
            near = vectors[at: at + 1024] @ theirs.T
            near[ids[at: at + 1024, None] == others] = -np.inf
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            best[at: at + 1024], scores[at: at + 1024] = others[top], np.take_along_axis(near, top, axis=1)
        found = scores > -np.inf
        return _near_lists(ids, scores[found], best[found], found.sum(axis=1))
    return run


def _merged(lists: DataFrame, degree: int) -> DataFrame:
    """The nearest distinct neighbours over all lists of a node."""
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    return lists.groupBy("id").agg(F.slice(F.sort_array(every, asc=False), 1, degree).alias("near"))


def _guests(graph: DataFrame, degree: int) -> DataFrame:
    """``(host, id, new)``: the neighbours of each node, forward and backward, where any of them is new."""
    edges = graph.select(F.col("id").alias("host"), "fresh", F.explode("near").alias("e")).select(
        "host", F.col("e.other").alias("id"), F.col("e.score").alias("score"), F.array_contains("fresh", F.col("e.other")).alias("new"))
    # A vector near to very many others hosts only the nearest of them.
    back = Window.partitionBy("host").orderBy(F.desc("score"), "id")
    backward = edges.select(F.col("id").alias("host"), F.col("host").alias("id"), "score", "new").withColumn("n", F.row_number().over(back)).filter(F.col("n") <= degree)
    every = edges.select("host", "id", "new").union(backward.select("host", "id", "new"))
    busy = every.withColumn("busy", F.max("new").over(Window.partitionBy("host"))).filter("busy")
    return busy.groupBy("host", "id").agg(F.min("new").alias("new"))


def _introductions(nodes: DataFrame, graph: DataFrame, guests: DataFrame, size: int, degree: int) -> DataFrame:
    """Let the guests of each host meet; each list holds those that beat a node's worst neighbour.

    Hosts are dealt into few groups. A group gets each vector once and returns one list for it, however
    many of its hosts the vector visits.
    """
    worst = F.when(F.size("near") < degree, F.lit(float("-inf"))).otherwise(F.element_at("near", -1)["score"])
    known = nodes.join(graph, "id", "left").select(F.col("id").alias("node"), "vector", F.coalesce(worst, F.lit(float("-inf"))).alias("worst"))
    dealt = guests.withColumn("bucket", F.pmod(F.xxhash64("host"), F.lit(_parts(nodes.count(), HOSTS))))
    present = dealt.select(F.col("bucket").alias("group"), F.col("id").alias("node")).distinct().join(known, "node")

    def meet(guests: pa.Table, present: pa.Table) -> pa.Table:
        ids, worst, vectors = present.column("node").to_numpy(), present.column("worst").to_numpy().copy(), half_matrix(present.column("vector"), size)
        order = np.argsort(guests.column("host").to_numpy(), kind="stable")
        host, guest, new = (guests.column(c).to_numpy()[order] for c in ("host", "id", "new"))
        by_id = np.argsort(ids)
        place = by_id[np.searchsorted(ids, guest, sorter=by_id)]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(host)) + 1, [len(host)]])
        found, held = [], 0
        for a, b in zip(edges[:-1], edges[1:]):
            here, fresh = place[a:b], new[a:b]
            near = vectors[here] @ vectors[here].T
            np.fill_diagonal(near, -np.inf)
            x, y = np.nonzero((near > worst[here, None]) & (fresh[:, None] | fresh))
            found.append((here[x], near[x, y], here[y]))
            held += len(x)
            if held > MEETINGS:
                found, held = [_best_meetings(found, ids, degree, worst)], 0
        one, score, other = _best_meetings(found, ids, degree, worst)
        starts = np.flatnonzero(np.append(True, one[1:] != one[:-1])[: len(one)])
        return _near_lists(ids[one[starts]], score, ids[other], np.diff(np.append(starts, len(one))))

    return dealt.groupBy("bucket").cogroup(present.groupBy("group")).applyInArrow(meet, f"id long, near {NEAR}")


def _best_meetings(found: list[tuple], ids: np.ndarray, degree: int, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best meetings once, best first; ``worst`` rises to what a later meeting has to beat."""
    one, score, other = (np.concatenate([f[k] for f in found]) for k in range(3))
    _, once = np.unique(one * len(ids) + other, return_index=True)
    once = once[np.lexsort((ids[other[once]], -score[once], one[once]))]
    one, score, other = one[once], score[once], other[once]
    starts = np.flatnonzero(np.append(True, one[1:] != one[:-1])[: len(one)])
    rank = np.arange(len(one)) - np.repeat(starts, np.diff(np.append(starts, len(one))))
    last = rank == degree - 1
    worst[one[last]] = np.maximum(worst[one[last]], score[last])
    return one[rank < degree], score[rank < degree], other[rank < degree]


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, size: int, k: int, run: RunFolder, *, beam: int = BEAM) -> DataFrame:
    """``(node, other, score)``: greedy graph search from each query's own node, itself included."""
    links = graph.select(F.col("id").alias("via"), F.col("near.other").alias("next"))
    vectors = nodes.select(F.col("id").alias("other"), F.col("vector").alias("theirs"))
    own = queries.join(nodes.withColumnRenamed("id", "node"), "node").withColumnRenamed("vector", "ours")

    def scored(pairs):
        # Joined in this order, only one of the two vectors travels with each pair.
        found = pairs.join(vectors, "other").join(own, "node").select("node", "other", "ours", "theirs")
        return found.mapInArrow(_products(size, half_matrix), "node long, other long, score double")

    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    found = scored(queries.select("node", F.col("node").alias("other"))).withColumn("looked", F.lit(False))
    while True:
        found = run.keep(found)
        if found.filter("not looked").isEmpty():
            break
        places = found.filter("not looked").join(links, F.col("other") == F.col("via")).select("node", F.explode("next").alias("other")).distinct()
        fresh = scored(places.join(found.select("node", "other"), ["node", "other"], "left_anti")).withColumn("looked", F.lit(False))
        every = found.withColumn("looked", F.lit(True)).unionByName(fresh)
        found = every.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= max(beam, k + 1)).drop("n")
    # Twice as many as asked for, so that rounding cannot push a true neighbour out.
    return found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= 2 * k + 1).select("node", "other", "score")


def _exact(found: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The same pairs with their scores in double precision."""
    theirs = nodes.select(F.col("id").alias("other"), F.col("vector").alias("theirs"))
    ours = nodes.select(F.col("id").alias("node"), F.col("vector").alias("ours"))
    pairs = found.select("node", "other").join(theirs, "other").join(ours, "node").select("node", "other", "ours", "theirs")
    return pairs.mapInArrow(_products(size, matrix), "node long, other long, score double")


def _products(size: int, read):
    def run(batches):
        for batch in batches:
            ours, theirs = read(batch.column("ours"), size), read(batch.column("theirs"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("other"), pa.array(np.einsum("ij,ij->i", ours, theirs).astype(np.float64))], ["node", "other", "score"])
    return run
