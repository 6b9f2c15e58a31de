"""Phrases of two to four words that occur together more often than their parts alone would explain.

Every task counts the phrases of its texts in a trie over word ids. Its leaves are containers, tables in
the order of a hash; one that grows too large bursts into children by the phrase's next word. When the
trie holds too many phrases, its largest subtrees leave it whole as sorted runs. Runs of all tasks are
dealt by ranges of (language, phrase), so each partition merges the runs of its own prefixes, and a common
first word is split over several of them.

Counting goes by size: words, then pairs of frequent words, then longer phrases of frequent pairs. A phrase
is never more frequent than its parts, so this loses none. Tasks know the frequent parts by a bit map of
bounded size, which lets some rare ones pass; the counts remove them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.words import WHITE, bound_batches, gather, mix, slices, span_hashes, text_bytes, word_spans
from sluice.session import RunFolder

LONGEST = 4
BREAKS = np.zeros(256, dtype=bool)  # end a piece of text: no phrase reaches over them
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
CONTAINER = 1 << 17  # phrases in a container before it bursts
TRIE = 1 << 21  # phrases in a task's trie before subtrees are spilled
WORDS = 1 << 20  # words a task knows before it spills everything and starts anew
FAN_BITS = 4
MAP_BITS = 27  # at most 16 MB for a bit map of frequent parts
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUN_SCHEMA = "lang string, phrase string, n long"


class Container:
    """Counted phrases below one node: a table in hash order, or child nodes after it burst.

    A phrase is up to four word ids (from 1; 0 is none) in two 64-bit numbers.
    """

    def __init__(self, depth: int = 0):
        self.depth, self.children = depth, None
        self.table = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.fresh, self.waiting = [], 0

    def add(self, head: np.ndarray, tail: np.ndarray, n: np.ndarray) -> None:
        if self.children is not None:
            ids = (head, head, tail, tail)[self.depth] >> np.uint64(0 if self.depth % 2 else 32)
            child = (ids & np.uint64((1 << FAN_BITS) - 1)).astype(np.uint8)
            order = np.argsort(child, kind="stable")
            edges = np.searchsorted(child[order], np.arange((1 << FAN_BITS) + 1))
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if a < b:
                    own = order[a:b]
                    self.children[k].add(head[own], tail[own], n[own])
            return
        self.fresh.append((head, tail, n))
        self.waiting += len(head)
        if self.waiting > max(len(self.table[0]), CONTAINER // 4):
            self.settle()

    def settle(self) -> None:
        """Merge what was added into the table; burst if it is too large."""
        if not self.fresh:
            return
        self.table = summed(*(np.concatenate(parts) for parts in zip(self.table, *self.fresh)))
        self.fresh, self.waiting = [], 0
        if len(self.table[0]) > CONTAINER and self.depth < LONGEST:
            rows, self.table = self.table, tuple(part[:0] for part in self.table)
            self.children = [Container(self.depth + 1) for _ in range(1 << FAN_BITS)]
            self.add(*rows)

    def __len__(self) -> int:
        return sum(map(len, self.children)) if self.children else len(self.table[0]) + self.waiting

    def leaves(self):
        if self.children is not None:
            for child in self.children:
                yield from child.leaves()
        else:
            self.settle()
            if self.children is not None:
                yield from self.leaves()
            else:
                yield self.table


def summed(head: np.ndarray, tail: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal phrases. Phrases that share a hash may keep several rows, which a
    later merge adds up."""
    if not len(head):
        return head, tail, n
    order = np.argsort(mix(head + mix(tail) * _STEP))
    head, tail = head[order], tail[order]
    first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
    return head[first], tail[first], np.add.reduceat(n[order], first)


class PhraseCounter:
    """One task's trie and the words it knows; ``add`` and ``spill`` give the runs to write."""

    def __init__(self):
        self.ids, self.words, self.langs, self.root = {}, [], [], Container()

    def add(self, text: "Words", begins: np.ndarray, size: np.ndarray):
        """Count the phrases of ``size`` words from the positions ``begins``."""
        used = np.zeros(len(text.hashes), dtype=bool)
        used[gather(begins, size)] = True
        at = np.flatnonzero(used)
        found, first, back = np.unique(text.hashes[at], return_index=True, return_inverse=True)
        own = np.empty(len(found), dtype=np.uint64)
        for k, (h, where) in enumerate(zip(found.tolist(), at[first].tolist())):
            known = self.ids.get(h)
            if known is None:
                known = self.ids[h] = len(self.words) + 1
                self.words.append(text.word(where))
                self.langs.append(text.lang(where))
            own[k] = known
        ids = np.zeros(len(text.hashes) + LONGEST, dtype=np.uint64)
        ids[at] = own[back]
        part = [np.where(size > k, ids[begins + k], np.uint64(0)) for k in range(LONGEST)]
        high = np.uint64(32)
        self.root.add(*summed(part[0] << high | part[1], part[2] << high | part[3], np.ones(len(begins), np.int64)))
        if len(self.words) > WORDS:
            yield from self.spill(0)
            self.__init__()
        elif len(self.root) > TRIE:
            yield from self.spill(TRIE // 2)

    def spill(self, keep: int):
        """Write the largest subtrees below the root whole, each as a sorted run, until ``keep`` phrases stay."""
        self.root.settle()
        if self.root.children is None:
            trees, self.root = [self.root], Container()
        else:
            trees, left = [], len(self.root)
            for k in sorted(range(1 << FAN_BITS), key=lambda k: -len(self.root.children[k])):
                if left <= keep:
                    break
                left -= len(self.root.children[k])
                trees.append(self.root.children[k])
                self.root.children[k] = Container(1)
        if not self.words:
            return
        words, langs = pa.array(self.words, pa.string()), pa.array(self.langs, pa.string())
        rank = np.zeros(len(words) + 1, dtype=np.uint64)  # alphabetical, from 1
        rank[np.asarray(pc.array_sort_indices(words)) + 1] = np.arange(1, len(words) + 1, dtype=np.uint64)
        low, high = np.uint64(0xFFFFFFFF), np.uint64(32)
        for tree in trees:
            head, tail, n = (np.concatenate(parts) for parts in zip(*tree.leaves()))
            order = np.lexsort([rank[x >> high] << high | rank[x & low] for x in (tail, head)])
            for a in range(0, len(order), 1 << 16):
                own = order[a: a + (1 << 16)]
                ids = [x[own] for x in (head >> high, head & low, tail >> high, tail & low)]
                parts = [words.take(pa.array(np.maximum(x, 1) - 1, mask=x == 0)) for x in ids if x.any()]
                phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(ids[0] - 1)), phrase, pa.array(n[own])], ["lang", "phrase", "n"])


class Words:
    """The words of a batch with columns ``lang`` and ``text``, hashed together with their language."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        self.starts, self.ends, rows = word_spans(self.data, offsets, WHITE | BREAKS)
        langs = batch.column("lang").dictionary_encode()
        self._langs = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self._langs], np.uint64)
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        self.row_lang = np.asarray(langs.indices)
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) ^ salts[self.row_lang[self.row]]) if len(self.starts) else np.zeros(0, np.uint64)
        breaks = np.append(0, np.cumsum(BREAKS[self.data], dtype=np.int64))
        # Whether each word but the last stands in one piece with the next.
        self.joined = (self.row[1:] == self.row[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])

    def word(self, at: int) -> str:
        return self.data[self.starts[at]: self.ends[at]].tobytes().decode()

    def lang(self, at: int) -> str:
        return self._langs[self.row_lang[self.row[at]]]

    def pairs(self) -> np.ndarray:
        return mix(self.hashes[:-1] * _STEP + self.hashes[1:])


class BitMap:
    """A set of hashes in bounded memory, which may hold a few more than were put in."""

    def __init__(self, bits: int, slots: np.ndarray, masks: np.ndarray):
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << (bits - 6), dtype=np.uint64)
        self.table[slots] = masks.astype(np.int64).view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _counted(sizes: tuple[int, ...], words=None, pairs=None):
    """A task that counts the phrases of the given sizes whose words and pairs of words are frequent."""
    def run(batches):
        counter = PhraseCounter()
        for batch in batches:
            for part in slices(batch, "text"):
                text = Words(part)
                if not len(text.hashes):
                    continue
                if words is None:
                    yield from counter.add(text, np.arange(len(text.hashes)), np.ones(len(text.hashes), np.int64))
                    continue
                often = words.value.holds(text.hashes)
                follows = text.joined & often[1:] & often[:-1]
                if pairs is not None:
                    follows &= pairs.value.holds(text.pairs())
                begins, size, whole = [], [], follows
                for k in range(2, max(sizes) + 1):
                    if k in sizes:
                        begins.append(np.flatnonzero(whole))
                        size.append(np.full(len(begins[-1]), k))
                    whole = whole[:-1] & follows[k - 1:]
                if sum(map(len, begins)):
                    yield from counter.add(text, np.concatenate(begins), np.concatenate(size))
        yield from counter.spill(0)
    return run


def _bit_map(frequent: DataFrame, of_pairs: bool):
    """Broadcast which words, or pairs of words, are in ``frequent``."""
    spark = frequent.sparkSession
    bits = int(np.clip(np.ceil(np.log2(frequent.count() * 16 + 1)), 10, MAP_BITS))

    def marks(batches):
        for batch in batches:
            text = Words(batch)
            at = (text.pairs()[::2] if of_pairs else text.hashes) >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["slot", "mask"])

    found = frequent.select("lang", F.col("phrase").alias("text")).mapInArrow(marks, "slot long, mask long")
    table = found.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    return spark.sparkContext.broadcast(BitMap(bits, np.asarray(table["slot"]), np.asarray(table["mask"])))


def phrase_counts(texts: DataFrame, least: int, run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with ``least`` occurrences or more, and the words of each language.

    ``texts`` has columns ``lang`` and ``text``, neither null.
    """
    def merged(runs: DataFrame) -> DataFrame:
        dealt = runs.repartitionByRange("lang", "phrase")
        found = run.keep(dealt.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
        run.drop(runs)
        return found

    runs = run.keep(texts.mapInArrow(_counted((1,)), RUN_SCHEMA))
    totals = run.keep(runs.groupBy("lang").agg(F.sum("n").alias("total")))
    words = merged(runs)
    often = _bit_map(words, False)
    pairs = merged(run.keep(texts.mapInArrow(_counted((2,), often), RUN_SCHEMA)))
    longer = merged(run.keep(texts.mapInArrow(_counted((3, 4), often, _bit_map(pairs, True)), RUN_SCHEMA)))
    return words.unionByName(pairs).unionByName(longer), totals


def _whole(value: Column) -> Column:
    return value.cast("decimal(30,0)")


def phrases(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
    least: int = 30, contained_percent: int = 80, most: int | None = 2000, run: RunFolder | None = None,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases, the best first.

    A-Z count as a-z. Words are separated by spaces and tabs; ``.,;:!?`` and line breaks end a piece of
    text, and phrases lie within one. A phrase occurs ``a`` times, ``least`` or more. Cut in two, its
    parts occur ``l`` and ``r`` times; of all cuts the one with the lowest score 2,000,000 * a / (l + r),
    rounded down, counts, the earliest among equals. Phrases inside a longer one that makes up
    ``contained_percent`` of their occurrences are left out. ``n`` is the number of words in the
    language, and ``most`` the length of each language's list (None: whole).

    Null texts are empty and a null language is ``und``. Repeated rows count as often as they are there.
    Other columns are ignored. A table without phrases gives an empty result.
    """
    bound_batches(docs.sparkSession)
    run = run or RunFolder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts, totals = phrase_counts(texts, least, run)
    counts = counts.withColumn("words", F.split("phrase", " "))
    found = counts.filter(F.size("words") > 1).withColumnRenamed("n", "a")

    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    part = lambda column, n: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("2000000BD * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda start: F.array_join(F.slice("words", start, k), " "))))
    around = found.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    around = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    own = lowest.join(around, ["lang", "phrase"], "left").filter(
        F.col("outer").isNull() | (_whole(F.col("outer")) * 100 < _whole(F.col("a")) * contained_percent))

    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    if most is not None:  # a first choice within shares of a language keeps the last one small
        share = F.pmod(F.xxhash64("phrase"), F.lit(64))
        own = own.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).filter(F.col("place") <= most)
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    if most is not None:
        ranked = ranked.filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").alias("score"))
