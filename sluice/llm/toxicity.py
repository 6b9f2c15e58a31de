"""Toxic text by a chain of linear classifiers over words and word beginnings.

The chain predicts labelled categories one after the other. The probability of each earlier
category is an input of every later model. While training, those inputs are out-of-fold: a text's
probability comes from a model that has not seen it, as it will be for new texts.

A feature is the presence of a word, or of its first 4, 5 or 6 bytes, so an insult counts in
forms that never occurred in training. Only features that tell a category apart are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.language import follow_the_leader
from sluice.llm.words import NOT_ALNUM, bound_batches, distinct, span_hashes, text_bytes, text_offsets, word_spans

SAMPLE_PER_CLASS = 2000  # texts with and without the last category that the chain is fitted on, about
BEGINNINGS = (4, 5, 6)
FOLDS = 5
SLICE_BYTES = 4 << 20


@dataclass
class Link:
    """One category's model: sorted feature hashes, their weights, and one weight per earlier category."""

    features: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    bias: float


@dataclass
class Chain:
    categories: list[str]
    links: list[Link]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, texts x categories. Without anything learned they are 0."""
        found = np.zeros((len(texts), len(self.categories)))
        if not self.links:
            return found
        rows, hashes = text_features(texts)
        for k, link in enumerate(self.links):
            raw = found[:, :k] @ link.chained + link.bias
            if len(link.features):
                at = np.minimum(np.searchsorted(link.features, hashes), len(link.features) - 1)
                hit = link.features[at] == hashes
                once = np.unique(rows[hit] * len(link.features) + at[hit])
                raw += np.bincount(once // len(link.features), link.weights[once % len(link.features)], len(texts))
            found[:, k] = 1 / (1 + np.exp(-np.clip(raw, -500, 500)))
        return found


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every word and word beginning of whole texts, repeats included."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, NOT_ALNUM)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    parts, kept = [span_hashes(data, starts, ends)], [rows]
    for size in BEGINNINGS:
        longer = ends - starts > size
        parts.append(span_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size))
        kept.append(rows[longer])
    return np.concatenate(kept), np.concatenate(parts)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], *, id_col: str = "doc_id", text_col: str = "text", per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Fit the chain on about ``per_class`` texts with and as many without the last category.

    ``labels`` holds 0 or 1 per category; rows with a null label are not used, and of several rows
    for one id the larger label counts. When a category has only one label value, its model says
    how frequent it is.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    target = categories[-1]
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    known = known.groupBy("id").agg(*[F.max(c).alias(c) for c in categories])
    sizes = {r[target]: r["n"] for r in known.groupBy(target).agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("id", F.lit("label sample")), F.lit(1 << 20))
    share = F.lit(0)
    for value, n in sizes.items():
        share = F.when(F.col(target) == value, F.lit(int(min(1.0, per_class / n) * (1 << 20)))).otherwise(share)

    def features(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                rows, hashes = text_features(part.column("text"))
                sets = [distinct(hashes[rows == k]).tobytes() for k in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([*part.select(categories).columns, pa.array(sets, pa.binary())], [*categories, "features"])

    # The sample's size is bounded by per_class, so its ids can be sent to every executor.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(
        F.broadcast(known.filter(draw < share)), "id").select(*categories, "text")
    found = sample.mapInArrow(features, ", ".join(f"{c} int" for c in categories) + ", features binary").toPandas()
    found = found.sort_values(list(found.columns), ignore_index=True)
    if not len(found):
        return Chain(categories, [])
    sets = [np.frombuffer(f, np.uint64) for f in found["features"]]
    names, slots = np.unique(np.concatenate(sets), return_inverse=True)
    texts = np.split(slots, np.cumsum([len(s) for s in sets])[:-1])
    folds = np.random.default_rng(3).permutation(len(texts)) % FOLDS
    earlier, links = np.zeros((len(texts), 0)), []
    for k, category in enumerate(categories):
        marked = found[category].to_numpy().astype(int)
        everyone = np.ones(len(texts), bool)
        links.append(_fit_link(texts, names, marked, earlier, everyone)[0])
        if k + 1 < len(categories):
            outside = np.zeros(len(texts))
            for fold in range(FOLDS):
                unseen = folds == fold
                predict = _fit_link(texts, names, marked, earlier, ~unseen)[1]
                outside[unseen] = [predict(texts[i], earlier[i]) for i in np.flatnonzero(unseen)]
            earlier = np.column_stack([earlier, outside])
    return Chain(categories, links)


def _fit_link(texts, names, marked, earlier, used):
    """One logistic model on the texts in ``used``: the link, and a function that predicts one text."""
    chosen = np.flatnonzero(used)
    count = lambda label: np.bincount(np.concatenate([texts[i] for i in chosen if marked[i] == label] or [np.zeros(0, int)]), minlength=len(names))
    with_it, without = count(1), count(0)
    n1, n0 = max((marked[chosen] == 1).sum(), 1), max((marked[chosen] == 0).sum(), 1)
    lift = np.log((with_it + 0.5) / (n1 + 1)) - np.log((without + 0.5) / (n0 + 1))
    sure = np.abs(lift) / np.sqrt(1 / (with_it + 0.5) + 1 / (without + 0.5))
    picked = np.flatnonzero((np.abs(lift) > np.log(3)) & (sure > 2))
    place = np.full(len(names), -1)
    place[picked] = np.arange(len(picked))
    width = len(picked) + earlier.shape[1]

    def example(slots, before):
        own = place[slots]
        own = own[own >= 0]
        return np.concatenate([own, np.arange(len(picked), width)]), np.concatenate([np.ones(len(own)), before])

    examples = [(*example(texts[i], earlier[i]), marked[i]) for i in chosen]
    if len(np.unique(marked[chosen])) < 2:
        rate = (marked[chosen].sum() + 0.5) / (len(chosen) + 1)
        weights, bias = np.zeros(width), float(np.log(rate / (1 - rate)))
    else:
        both, base = follow_the_leader(examples, 2, width, passes=5, rate=0.3)
        weights, bias = both[1] - both[0], float(base[1] - base[0])
    link = Link(names[picked], weights[: len(picked)], weights[len(picked):], bias)

    def predict(slots, before):
        own, values = example(slots, before)
        return 1 / (1 + np.exp(-np.clip(weights[own] @ values + bias, -500, 500)))

    return link, predict


def toxicity_column(chain: Chain, text: Column) -> Column:
    """A struct with one probability per category for each whole text."""

    @F.arrow_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        sizes = text_offsets(texts)
        parts, begin = [np.zeros((0, len(chain.categories)))], 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + SLICE_BYTES, side="right")) - 1)
            parts.append(chain.predict(texts.slice(begin, end - begin)))
            begin = end
        found = np.concatenate(parts)
        return pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(found.shape[1])], list(chain.categories))

    return predict(text)


def toxic_documents(
    docs: DataFrame, labels: DataFrame, *, categories: tuple[str, ...] = ("quality", "toxic"), id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5,
) -> DataFrame:
    """``(id_col, <category>_score..., toxic, kept)``, one row per row of ``docs``.

    ``toxic`` tells whether the last category's probability reaches ``threshold``; ``kept`` is its
    opposite. A null or empty text has no features and gets the probability of a text in which
    nothing was found. Without labels every score is 0 and every text is kept.
    """
    chain = fit_chain(docs, labels, list(categories), id_col=id_col, text_col=text_col)
    found = docs.select(F.col(id_col), toxicity_column(chain, F.col(text_col)).alias("found"))
    toxic = F.col("found")[categories[-1]] >= threshold
    return found.select(id_col, *[F.col("found")[c].alias(f"{c}_score") for c in categories], toxic.alias("toxic"), (~toxic).alias("kept"))


def without_toxic(docs: DataFrame, labels: DataFrame, *, categories: tuple[str, ...] = ("quality", "toxic"), id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns."""
    chain = fit_chain(docs, labels, list(categories), id_col=id_col, text_col=text_col)
    return docs.filter(toxicity_column(chain, F.col(text_col))[categories[-1]] < threshold)
