"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's sketch has 128 buckets. Each bucket hashes the whole shingle set with its own
function, keeps the smallest value, and stores of it the number of leading zeros and the next ten
bits (16 bits in all). Every bucket has its own function, rather than its own share of one
function's values, so that no bucket of a short text is empty.

1. Documents with equal shingle sets collapse to one representative.
2. Bands of four buckets give groups of candidates. Every member is compared only with the
   smallest member of its group: sketches first, after taking off the bucket matches expected by
   chance, then the full sets.
3. A group that still holds several components may hide links between members other than its
   smallest. Its members are dealt into blocks of bounded size, and each pair of blocks is compared
   in one task, which returns only what the full sets then confirm.
4. Links give connected components.

No group is gathered in one task and no step lists all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.words import bound_batches, mix, shingle_hashes, slices, span_hashes, text_bytes, word_spans
from sluice.session import RunFolder

BUCKETS = 128
BAND = 4
MANTISSA_BITS = 10
BLOCK = 1024  # members of a group compared in one task are at most twice as many, about
_draw = np.random.default_rng(20240229)
_XOR = _draw.integers(0, 1 << 63, BUCKETS, dtype=np.uint64)[:, None]
_ODD = (_draw.integers(0, 1 << 63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


def near_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 5, percent: int = 80, run: RunFolder | None = None,
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word shingles overlap in at least
    ``percent`` of their union. A text of fewer words is one shingle; a null text or one without
    words has none and is linked with nothing. ``component_id`` is the smallest id reachable by
    links and ``kept`` marks that document. Rows with a null id are never linked: their component
    is null and they are kept. Rows that repeat an id count as one document with several texts.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    run = run or RunFolder(spark, "near_copies")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    sketches = run.keep(texts.mapInArrow(_sketcher(shingle_words), "id long, n long, set_a long, set_b long, sketch binary"))
    own = sketches.filter("n > 0 and id is not null")
    # min_by would carry the sketch through a sort; the smallest id is enough to find it again.
    heads = run.keep(own.groupBy("set_a", "set_b").agg(F.min("id").alias("id")))
    distinct = own.join(heads, ["set_a", "set_b", "id"], "left_semi").dropDuplicates(["set_a", "set_b"])
    distinct = run.keep(distinct.select("id", "set_a", "set_b", "n", "sketch"))

    members = run.keep(_shared_bands(distinct))
    involved = members.select("id").distinct()
    sets = run.keep(
        texts.join(involved, "id", "left_semi").mapInArrow(_set_maker(shingle_words), "id long, set_a long, set_b long, shingles binary")
        .dropDuplicates(["set_a", "set_b"])
    )
    # An id can carry several texts, so a set is named by its fingerprint from here on.
    pairs = members.filter("set_a <> hub.set_a or set_b <> hub.set_b").select(
        F.struct("set_a", "set_b").alias("x"), F.struct("hub.set_a", "hub.set_b").alias("y")).distinct()
    links = run.keep(_confirmed(_likely(pairs, distinct, percent), sets, percent))
    first = connected_components(_as_ids(links, distinct), run)

    links = links.unionByName(_confirmed(_hidden_pairs(_undecided(members, first), distinct, sets, percent), sets, percent))
    found = connected_components(_as_ids(links, distinct), run)

    groups = heads.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    merged = sketches.join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return merged.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _sketcher(words: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts, first, second, sketches = part.column("id"), [], [], [], []
                for shingles in _row_sets(part, words):
                    counts.append(len(shingles))
                    a, b = fingerprint(shingles)
                    first.append(a)
                    second.append(b)
                    sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(sketches, pa.binary())],
                    ["id", "n", "set_a", "set_b", "sketch"])
    return run


def _set_maker(words: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets = list(_row_sets(part, words))
                prints = [fingerprint(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([p[0] for p in prints], pa.int64()), pa.array([p[1] for p in prints], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "set_a", "set_b", "shingles"])
    return run


def _row_sets(part: pa.RecordBatch, words: int):
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    for i in range(part.num_rows):
        yield shingle_hashes(hashes[first[i]: first[i + 1]], words)


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set of shingles whatever its order."""
    if not len(shingles):
        return 0, 0
    return int(shingles.sum().astype(np.int64)), int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Per bucket: leading zeros of the smallest hash (6 bits) and the ten bits after its first one."""
    least = np.full(BUCKETS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[None, i: i + 4096] ^ _XOR) * _ODD).min(axis=1), out=least)
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((53 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def _shared_bands(distinct: DataFrame) -> DataFrame:
    """Members of every band group of two or more sets, each with the group's smallest member."""
    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", 1 + b * width, width)) for b in range(BUCKETS // BAND)])
    rows = distinct.select("id", "set_a", "set_b", F.posexplode(bands).alias("place", "band"))
    hubs = rows.groupBy("band").agg(F.min(F.struct("id", "set_a", "set_b")).alias("hub"), F.count("*").alias("size"))
    return rows.join(hubs.filter("size > 1").select("band", "hub"), "band")


def _likely(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow the wanted similarity: six standard errors below it or more."""
    side = lambda name: distinct.select(F.struct("set_a", "set_b").alias(name), F.struct("n", "sketch").alias(f"{name}_sketch"))
    least = percent / 100
    least -= 6 * (least * (1 - least) / BUCKETS) ** 0.5

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = batch.column("x_sketch").flatten(), batch.column("y_sketch").flatten()
            nx, ny = x[0].to_numpy().astype(float), y[0].to_numpy().astype(float)
            a, b = (np.frombuffer(b"".join(s[1].to_pylist()), np.uint16).reshape(-1, BUCKETS) for s in (x, y))
            yield batch.select(["x", "y"]).filter(pa.array(similarity(a, b, nx, ny) >= least))

    schema = "x struct<set_a:long,set_b:long>, y struct<set_a:long,set_b:long>"
    return pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", "x_sketch", "y_sketch").mapInArrow(run, schema)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate: the share of equal buckets, less those that are equal by chance.

    Two unrelated minima of n and m values fall into one cell of relative width 2**-bits with a
    probability of about 0.72 * n * m / (n + m)**2 * 2**-bits.
    """
    equal = (a == b).mean(axis=1)
    chance = 0.72 * size_a * size_b / (size_a + size_b) ** 2 / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity: 100 * intersection >= percent * union."""
    side = lambda name: sets.select(F.struct("set_a", "set_b").alias(name), F.col("shingles").alias(f"{name}_set"))

    def run(batches):
        for batch in batches:
            xs, ys = batch.column("x_set"), batch.column("y_set")
            keep = [_overlap(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in zip(xs, ys)]
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    schema = "x struct<set_a:long,set_b:long>, y struct<set_a:long,set_b:long>"
    return pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", "x_set", "y_set").mapInArrow(run, schema)


def _as_ids(links: DataFrame, distinct: DataFrame) -> DataFrame:
    side = lambda name, to: distinct.select(F.struct("set_a", "set_b").alias(name), F.col("id").alias(to))
    return links.join(side("x", "a"), "x").join(side("y", "b"), "y").select("a", "b")


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the band groups that still hold more than one component, dealt into pairs of blocks."""
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "place", "band", "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("lo <> hi")
    own = F.pmod(F.xxhash64("set_a", "set_b"), F.col("blocks")).cast("int")
    dealt = placed.join(mixed.select("band", "blocks"), "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("place", "band", "set_a", "set_b", "component", "own", "blocks", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _slotted(rows: DataFrame, sets: int) -> DataFrame:
    """Each pair of blocks of a large group in a slot of its own. Groups of one block share slots, whose
    number follows that of the sets: a set is in no more of these groups than there are bands."""
    shared = F.pmod(F.xxhash64("band"), F.lit(max(16, sets // 512)))
    return rows.withColumn("slot", F.when(F.col("blocks") > 1, F.xxhash64("band", "i", "j")).otherwise(shared)).drop("blocks")


def _hidden_pairs(rows: DataFrame, distinct: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components of a band group that are similar enough by half of each hash.

    Halved hashes can only add to an intersection, so no link is lost. A pair that shares several bands
    is compared in the first of them.
    """
    least = percent / 100
    least -= 6 * (least * (1 - least) / BUCKETS) ** 0.5

    def halve(batches):
        for batch in batches:
            halves = [np.sort(np.frombuffer(v.as_buffer(), np.uint64).astype(np.uint32)).tobytes() for v in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("set_a"), batch.column("set_b"), pa.array(halves, pa.binary())], ["set_a", "set_b", "halves"])

    def compare(table: pa.Table) -> pa.Table:
        keys = ["band", "i", "j"]
        table = table.sort_by([(k, "ascending") for k in keys]).combine_chunks()
        group = np.column_stack([table.column(k).to_numpy() for k in keys])
        edges = np.concatenate([[0], np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1, [len(group)]])
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
        place, own, component = (table.column(c).to_numpy().copy() for c in ("place", "own", "component"))
        halves = [np.frombuffer(v.as_buffer(), np.uint32) for v in table.column("halves")]
        sizes = np.array([len(h) for h in halves])
        one, two = [], []
        for begin, end in zip(edges[:-1], edges[1:]):
            same_block = group[begin, 1] == group[begin, 2]
            for x in range(begin, end):
                ys = np.arange(x + 1, end)
                ys = ys[(component[ys] != component[x]) & (same_block | (own[ys] != own[x]))]
                ys = ys[100 * np.minimum(sizes[ys], sizes[x]) >= percent * np.maximum(sizes[ys], sizes[x])]
                if not len(ys):
                    continue
                equal = sketches[ys] == sketches[x]
                first = equal.reshape(len(ys), -1, BAND).all(axis=2).argmax(axis=1) == place[x]
                for y in ys[first & (equal.mean(axis=1) >= least)]:
                    if component[x] != component[y] and _overlap(halves[x], halves[y], percent):
                        one.append(x)
                        two.append(y)
                        members = slice(begin, end)
                        component[members][component[members] == component[y]] = component[x]
        side = lambda at: pa.StructArray.from_arrays([table.column(c).combine_chunks().take(pa.array(at, pa.int64())) for c in ("set_a", "set_b")], ["set_a", "set_b"])
        return pa.table([side(one), side(two)], ["x", "y"])

    short = sets.mapInArrow(halve, "set_a long, set_b long, halves binary").join(distinct.select("set_a", "set_b", "sketch"), ["set_a", "set_b"])
    return _slotted(rows, sets.count()).join(short, ["set_a", "set_b"]).groupBy("slot").applyInArrow(
        compare, "x struct<set_a:long,set_b:long>, y struct<set_a:long,set_b:long>").distinct()


def _overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    at = np.searchsorted(a, b)
    both = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def without_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80, run: RunFolder | None = None) -> DataFrame:
    """One document of each group of near copies, and all that have none, with all their columns.

    Of several rows with the same id one stays. Rows with a null id stay.
    """
    run = run or RunFolder(docs.sparkSession, "near_copies")
    found = run.keep(near_copies(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, percent=percent, run=run))
    copies = found.filter(~F.col("kept")).select(id_col).distinct()
    repeated = found.filter(F.col("kept") & F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col)
    single = docs.join(copies.unionByName(repeated), id_col, "left_anti").select(docs.columns)
    return single.unionByName(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns))
