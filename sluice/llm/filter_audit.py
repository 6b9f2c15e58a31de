"""How a corpus's filters overlap: what each removes on its own, in every order of applying them.

1. Every document gets a mask with one bit for each filter that it fails.
2. Repeated texts are found in two steps. Counters of text hashes, merged over all tasks, clear the texts
   that occur once for certain. Only the others are shuffled, and grouped by their full text to find the
   smallest id of each.
3. Documents are counted by mask. Everything asked about an order of filters is a sum of those counts, so
   no order reads the documents again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import RunFolder

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
WHITE = "\t\n\x0b\f\r "
BLOCK_BITS = 10  # 64-bit words of counters in a block
SKETCH_BITS = 23  # words at most, 64 MB; beyond some 30 million texts, more of them are compared in full

# The counting with masks, stated again from the filters' definitions. For small tables.
FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(string_split_regex(coalesce(text, ''), '[\x09-\x0D\x20]+'), lambda w: w <> '') AS words
  FROM documents
), firsts AS (
  SELECT text, min(doc_id) AS first_id FROM docs GROUP BY text
), failing AS (
  SELECT part,
    [len(words) < 50,
     100 * len(list_distinct(words)) < 65 * len(words),
     100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
     regexp_matches(text, '[#$%&*|]'),
     coalesce(doc_id > first_id, false)] AS fails,
    coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS good,
    coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false) AS toxic
  FROM docs JOIN firsts USING (text)
), letters AS (
  SELECT unnest([1, 2, 3, 4, 5]) AS i
), orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS filters
  FROM letters a JOIN letters b ON b.i <> a.i JOIN letters c ON c.i NOT IN (a.i, b.i)
  JOIN letters d ON d.i NOT IN (a.i, b.i, c.i) JOIN letters e ON e.i NOT IN (a.i, b.i, c.i, d.i)
), steps AS (
  SELECT array_to_string(list_transform(filters, lambda i: substr('ABCDE', i, 1)), '') AS filter_order,
         s.i AS step, filters[s.i] AS own, filters[1:s.i - 1] AS earlier
  FROM orders, letters s
), distinct_rows AS (
  SELECT part, fails, good, toxic, count(*) AS n FROM failing GROUP BY ALL
), judged AS (
  SELECT part, filter_order, step, own, n, good, toxic, fails[own] AS fails_own,
         len(list_filter(earlier, lambda i: fails[i])) > 0 AS gone, len(list_filter(fails, lambda f: f)) AS failures
  FROM distinct_rows, steps
), summed AS (
  SELECT part, filter_order, step, own,
    sum(CASE WHEN NOT gone AND NOT fails_own THEN n ELSE 0 END) AS kept,
    sum(CASE WHEN NOT gone AND fails_own THEN n ELSE 0 END) AS removed,
    sum(CASE WHEN gone AND fails_own THEN n ELSE 0 END) AS redundant,
    sum(CASE WHEN fails_own AND failures = 1 THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN NOT gone AND fails_own AND good THEN n ELSE 0 END) AS good_lost,
    sum(CASE WHEN NOT gone AND fails_own AND toxic THEN n ELSE 0 END) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed,
       redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost,
       toxic_lost::BIGINT AS toxic_lost, (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM summed
"""


def with_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mask``, the bits of the filters A to D that ``text`` fails.

    A: under 50 words. B: under 65% distinct words. C: over 5% capitals. D: any of ``#$%&*|``.
    """
    text, words = F.col("text"), F.col("_words")
    body = F.btrim(text, F.lit(WHITE))
    split = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[ \\t-\\r]+"))
    failures = [
        F.size(words) < 50,
        F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 65,
        F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") * 100 > F.length(text).cast("long") * 5,
        text.rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures)), F.lit(0))
    return docs.withColumn("_words", split).withColumn("mask", mask).drop("_words")


class RepeatSketch:
    """Counters of text hashes that tell which texts occur once.

    A hash adds to two of the 64 counters of one word, sometimes to one. Tasks add up their own counters
    and the merge keeps, as ``(block, twice)``, one bit for each counter that reached two. A text with one
    of its bits missing occurs once; of the others a few do too.
    """

    def __init__(self, hashes: DataFrame, texts: int):
        self.words = 1 << min(SKETCH_BITS, max(BLOCK_BITS, (texts // 2).bit_length()))
        counters = F.array_distinct(F.array(*self._counters()))
        counted = hashes.select(self._word().alias("word"), F.explode(counters).alias("counter")).groupBy("word", "counter").count()
        reached = counted.filter("count > 1").groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, counter)")).alias("bits"))
        # A block collects 1,024 words at most.
        inside = F.map_from_entries(F.collect_list(F.struct(F.expr(f"word % {1 << BLOCK_BITS}"), "bits")))
        blocks = reached.groupBy(F.shiftright("word", BLOCK_BITS).alias("block")).agg(inside.alias("inside"))
        every = F.transform(F.expr(f"sequence(0L, {(1 << BLOCK_BITS) - 1}L)"), lambda k: F.coalesce(F.try_element_at("inside", k), F.lit(0)))
        self.blocks = blocks.select("block", every.alias("twice"))

    def _word(self) -> Column:
        return F.expr(f"shiftrightunsigned(hash, 12) % {self.words}")

    def _counters(self) -> list[Column]:
        return [F.expr("cast(hash & 63 as int)"), F.expr("cast(shiftright(hash, 6) & 63 as int)")]

    def marked(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``maybe``: whether their ``hash`` may occur more than once."""
        first, second = self._counters()
        bits = F.element_at("twice", (self._word() % (1 << BLOCK_BITS) + 1).cast("int"))
        maybe = F.coalesce((F.getbit(bits, first) == 1) & (F.getbit(bits, second) == 1), F.lit(False))
        found = rows.join(F.broadcast(self.blocks), F.shiftright(self._word(), BLOCK_BITS) == F.col("block"), "left")
        return found.select(*rows.columns, maybe.alias("maybe"))


def filter_masks(docs: DataFrame, run: RunFolder) -> DataFrame:
    """``(doc_id, part, mask)`` for every row of ``docs(doc_id, part, text)``, with all five filters."""
    docs = docs.withColumn("hash", F.xxhash64("text"))
    measured = run.keep(with_failures(docs).drop("text"))
    sketch = RepeatSketch(measured, measured.count())
    texts = sketch.marked(docs).filter("maybe").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    firsts = texts.select("doc_id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first"))
    # Joined by id and text: rows that share one text do not gather in one task.
    joined = sketch.marked(measured).join(firsts, ["doc_id", "hash"], "left")
    repeat = F.col("maybe") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return joined.select("doc_id", "part", (F.col("mask") + F.when(repeat, REPEATED).otherwise(0)).alias("mask"))


def filter_audit(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", run: RunFolder | None = None,
) -> DataFrame:
    """What each filter removes at each step of each order of the five filters, for every part of ``docs``.

    Filters: A under 50 words; B under 65% distinct words; C over 5% capitals A-Z; D any of ``#$%&*|``;
    E a text that a row with a smaller id has too. One row per ``part`` (null: empty), ``filter_order``
    (all 120) and ``step`` (from 1), with counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were gone before), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` or ``toxic`` 1 in ``labels``) and
    ``shapley``, what the filter removes summed over all orders.

    A null text is empty. A row without an id never repeats another, nor does one that repeats an id
    together with its text. Labels that repeat an id count if any row says 1. An empty table gives an
    empty result, and other columns are ignored.
    """
    run = run or RunFolder(docs.sparkSession, "filter_audit")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    judged = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    count = lambda condition: F.sum(F.when(condition, F.lit(1)).otherwise(0))
    groups = filter_masks(texts, run).join(judged, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), count(F.col("quality") == 1).alias("good"), count(F.col("toxic") == 1).alias("toxic"))
    return ordered_counts(groups)


def ordered_counts(groups: DataFrame) -> DataFrame:
    """The audit from the documents counted by mask, ``groups(part, mask, n, good, toxic)``."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(FILTERS[i] for i in order), step, 1 << k, before))
            before |= 1 << k
    # Many orders share the filters before a step, so each such set is summed once.
    sets = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({s[2:] for s in steps})])
    mask, own = F.col("mask"), F.col("own")
    here, fails = mask.bitwiseAND(F.col("before")) == 0, mask.bitwiseAND(own) > 0
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(F.lit(0)))
    summed = groups.select("*", F.explode(sets).alias("at")).select("*", "at.own", "at.before").groupBy("part", "own", "before").agg(
        total(here & ~fails).alias("kept"), total(here & fails).alias("removed"), total(~here & fails).alias("redundant"),
        total(mask == own).alias("unique_fails"), total(here & fails, "good").alias("good_lost"), total(here & fails, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same share of the orders.
        F.sum(F.when(fails, F.expr("n * 120 div bit_count(mask)")).otherwise(F.lit(0))).alias("shapley"))
    orders = groups.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return summed.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
