"""Language identification with a sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 3-grams of lower-cased letters (any other character is a gap), weighted
by tf-idf and scaled to unit length. Inverse document frequencies come from all labelled texts;
the weights are fitted on a bounded sample of them with follow-the-regularised-leader and elastic-net
penalties, so most stay zero. A temperature fitted on texts left out of the training makes the
scores probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import bound_batches

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 1500  # labelled texts per language that the weights are fitted on, about
RARITY_MARGIN = 1.3  # over the 99th percentile of labelled texts
UNDETERMINED = "und"
WINDOW = 1 << 20  # characters turned into n-grams at once
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_LETTERS: list[np.ndarray] = []


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x features
    bias: np.ndarray
    idf: np.ndarray
    temperature: float
    rarest: float = np.inf  # how rare a text's n-grams may be on average before its language is unknown

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is in a learned language at all;
        ``und`` with score 0 for a text without letters."""
        slots, counts = ngrams(text)
        if not self.languages or not len(slots):
            return UNDETERMINED, 0.0, False
        scores = self.weights[:, slots] @ weighted(slots, counts, self.idf) + self.bias
        chances = softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), rarity(slots, counts, self.idf) <= self.rarest


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a whole text and their counts; both are empty for a text without letters."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    total, seen = np.zeros(FEATURES, np.int64), False
    for at in range(0, len(text or ""), WINDOW):
        # Windows overlap by two characters, so that no n-gram is lost between them.
        part = text[max(0, at - 2): at + WINDOW].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        letters = _LETTERS[0][codes]
        if not letters.any():
            continue
        seen = True
        codes = np.where(letters, codes, 0).astype(np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for size in (1, 2, 3):
            gram = (gram[: len(codes) - size + 1] ^ codes[size - 1:]) * _FACTORS[size - 1]
            skip = min(len(gram), 3 - size) if at else 0
            total += np.bincount(gram[skip:] >> np.uint32(17), minlength=FEATURES)
    slots = np.flatnonzero(total) if seen else np.zeros(0, np.int64)
    return slots, total[slots]


def weighted(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[slots]
    return values / max(np.linalg.norm(values), 1e-12)


def rarity(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> float:
    """Mean inverse document frequency of a text's n-grams: high in a language that the corpus hardly has."""
    return float((idf[slots] * counts).sum() / counts.sum())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from all rows whose text and language are not null.

    Document frequencies count every row. The weights see about ``per_language`` texts of each
    language, drawn by a hash of the text.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def frequencies(batches):
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for value in batch.column("text"):
                seen[ngrams(value.as_py())[0]] += 1
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([*range(FEATURES), -1]), pa.array([*seen.tolist(), n])], ["slot", "n"])

    counted = rows.select("text").mapInArrow(frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(FEATURES + 1)
    found[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1

    def features(batches):
        for batch in batches:
            grams = [ngrams(v.as_py()) for v in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([s.astype(np.uint16).tobytes() for s, _ in grams]),
                 pa.array([np.minimum(c, 65535).astype(np.uint16).tobytes() for _, c in grams])], ["lang", "slots", "counts"])

    draw = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1 << 20))
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(int(min(1.0, per_language / n) * (1 << 20)))).otherwise(share)
    sample = rows.filter(draw < share).mapInArrow(features, "lang string, slots binary, counts binary").toPandas()
    sample = sample.sort_values(["lang", "slots", "counts"], ignore_index=True)
    languages = sorted(sizes)
    examples, rarities = [], []
    for lang, slots, counts in sample.itertuples(index=False):
        slots, counts = np.frombuffer(slots, np.uint16).astype(np.int64), np.frombuffer(counts, np.uint16)
        if len(slots):
            examples.append((slots, weighted(slots, counts, idf), languages.index(lang)))
            rarities.append(rarity(slots, counts, idf))
    model = _fit(examples, languages, idf)
    if rarities:
        model.rarest = RARITY_MARGIN * float(np.quantile(rarities, 0.99))
    return model


def _fit(examples: list, languages: list[str], idf: np.ndarray) -> LanguageModel:
    order = np.random.default_rng(7).permutation(len(examples))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    weights, bias = follow_the_leader([examples[i] for i in used], len(languages), len(idf))
    model = LanguageModel(languages, weights, bias, idf, 1.0)
    if len(held):
        scores = np.array([weights[:, s] @ x + bias for s, x, _ in (examples[i] for i in held)])
        labels = np.array([examples[i][2] for i in held])
        grid = np.geomspace(0.05, 20, 61)
        loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def follow_the_leader(
    examples: list, classes: int, features: int, *, passes: int = 3, rate: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 11,
) -> tuple[np.ndarray, np.ndarray]:
    """Per-coordinate FTRL-proximal for the multinomial log loss; ``l1`` and ``l2`` are the elastic net."""
    z, n = np.zeros((classes, features)), np.zeros((classes, features))
    bias = np.zeros(classes)

    def leader(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / rate + l2))

    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(examples)):
            slots, values, label = examples[i]
            zi, ni = z[:, slots], n[:, slots]
            w = leader(zi, ni)
            error = softmax(w @ values + bias)
            error[label] -= 1
            g = error[:, None] * values
            grown = ni + g * g
            z[:, slots] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / rate * w
            n[:, slots] = grown
            bias -= 0.05 * error
    return leader(z, n), bias


def language_column(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``known`` for each text."""

    @F.arrow_udf("lang_pred string, score double, known boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))] if found else
            [pa.array([], kind) for kind in (pa.string(), pa.float64(), pa.bool_())], ["lang_pred", "score", "known"])

    return predict(text)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row stays out of training: by its id only, so every copy of the table agrees.
    Rows with a null id stay out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))


def identify_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(id_col, held_out, lang_pred, score)``, one row per row of ``docs``.

    A fifth of the ids is held out; the model learns from the text and language of the others. The
    prediction reads the whole text and nothing else. A text that is null or has no letter gets
    ``und`` and score 0, and so do all texts when no row has a language to learn from.
    """
    out = held_out(id_col, 5, 0)
    model = fit_language_model(docs.filter(~out), text_col, lang_col)
    found = docs.select(F.col(id_col), out.alias("held_out"), language_column(model, F.col(text_col)).alias("found"))
    return found.select(id_col, "held_out", "found.lang_pred", "found.score")


def with_known_language(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in one of its languages with a score of ``least`` or more.

    Texts without letters go, and so do those whose n-grams are much rarer in the labelled texts than these
    texts' own: their language was not learned. A close relative of a learned language can pass as that one.
    When no row has a language to learn from, nothing can be told and
    every row with letters stays.
    """
    model = fit_language_model(docs.filter(~held_out(id_col, 5, 0)), text_col, lang_col)
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    found = language_column(model, F.col(text_col))
    return docs.withColumn("_language", found).filter(F.col("_language.known") & (F.col("_language.score") >= least)).drop("_language")
