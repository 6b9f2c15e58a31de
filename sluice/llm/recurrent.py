"""Log-likelihood of whole documents under a gated recurrent language model.

A token is a white-space separated word (A-Z lower-cased) or the end of a text. The output is
factored by class: the network predicts a token's class, then the token within it. Frequent words
share classes of neighbouring frequency and are predicted by the network; the words beyond them are
in classes by their last byte, and within those their training counts decide. Counts and weights come
from all training texts. The weights are learned in rounds: every task continues from the common
weights on its own texts by truncated backpropagation, then the weights of all tasks are averaged.

Documents are scored in step, longest first. The recurrent state is carried from window to window, so
a document of any length is scored as one sequence.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.language import held_out
from sluice.llm.words import bound_batches, slices, span_hashes, text_bytes, word_spans
from sluice.session import RunFolder

END = np.uint64(0x5EED)  # the hash that stands for the end of a text
PREDICTED = 4096  # words whose probability the network gives
WORDS_PER_CLASS = 64
RARE_CLASSES = 16
COUNTED = 400_000  # words whose counts every task holds; the counts of rarer ones are joined
STATE = 16
WINDOW = 64
BLOCK = 1024
REACH = 4  # largest weight of an output
ROUNDS = 4  # parts of the training texts after each of which the tasks' weights are averaged
ENOUGH = 1_000_000  # training tokens to learn from at least; a smaller corpus is read several times
MOST_PASSES = 4
STREAM_TOKENS = 4096  # tokens that each parallel stream of a training task has at least
MOST_STREAMS = 512
SLICE = 8 << 20
PIECES = 16  # in which the weights are averaged
SCORED = ["row", "id", "held_out", "n_tokens", "n_known", "base"]


@dataclass
class Vocabulary:
    """Counts of the training texts: ``tokens`` in all, ``distinct`` of them, and the frequent words."""

    tokens: int
    distinct: int
    hashes: np.ndarray  # sorted
    counts: np.ndarray
    ids: np.ndarray  # place among the predicted words, or -1
    rare_room: np.ndarray  # per rare class: tokens + distinct words + 1

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (-1: not held here) and predicted ids (-1: none)."""
        if not len(self.hashes):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.ids[at], -1)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of whole texts with their end tokens, rare classes, and the bounds of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    place = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))
    hashes, kinds = np.full(len(starts) + len(texts), END), np.zeros(len(starts) + len(texts), np.int64)
    hashes[place] = span_hashes(data, starts, ends)
    kinds[place] = data[ends - 1] % RARE_CLASSES if len(ends) else 0
    return hashes, kinds, first + np.arange(len(first))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(hash, kind, n)`` of every token of the column ``text``."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, kinds, _ = text_tokens(part.column("text"))
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(kinds[order][first].astype(np.int32)), pa.array(np.diff(np.append(first, len(hashes))))],
                    ["hash", "kind", "n"])

    return texts.select("text").mapInArrow(count, "hash long, kind int, n long").groupBy("hash", "kind").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    totals = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fitting = by_count["n"][by_count["words"].cumsum() <= COUNTED]
    least = int(fitting.min()) if len(fitting) else np.iinfo(np.int64).max
    top = counts.filter(F.col("n") >= least).toPandas()
    top["hash"] = top["hash"].to_numpy().view(np.uint64)
    top = top.sort_values(["n", "hash"], ascending=[False, True], ignore_index=True)
    top["id"] = np.where(top.index < PREDICTED, top.index, -1)
    room = np.ones(RARE_CLASSES)
    room[totals["kind"].to_numpy()] += (totals["n"] + totals["words"]).to_numpy()
    predicted = top[top["id"] >= 0]
    np.subtract.at(room, predicted["kind"].to_numpy(), (predicted["n"] + 1).to_numpy())
    top = top.sort_values("hash", ignore_index=True)
    return Vocabulary(int(totals["n"].sum()), int(totals["words"].sum()), top["hash"].to_numpy(), top["n"].to_numpy(), top["id"].to_numpy(), room)


def _softmax(h: np.ndarray, own: np.ndarray, weights: np.ndarray, bias: np.ndarray, grads: tuple | None, back: np.ndarray | None) -> np.ndarray:
    """Natural log-probability of the entry ``own`` for each column of ``h``; adds to ``grads`` and ``back`` when given.

    The last row of ``h`` holds ones for the bias. States lie within 1 and weights within REACH, so no exponential overflows.
    """
    out, every = np.empty(len(own), np.float32), np.vstack([weights, bias - bias.max()])
    ones = np.ones(len(bias), np.float32)
    for at in range(0, len(own), BLOCK):  # blocks stay inside the CPU caches
        part, mine = h[:, at: at + BLOCK], own[at: at + BLOCK]
        columns = np.arange(len(mine))
        e = every.T @ part
        found = e[mine, columns]
        np.exp(e, out=e)
        total = ones @ e
        out[at: at + BLOCK] = found - np.log(total)
        if grads:
            e[mine, columns] -= total
            change = (part / total) @ e.T
            grads[0][...] += change[:-1]
            grads[1][...] += change[-1]
            back[:, at: at + BLOCK] += (weights @ e) / total
    return out


class Network:
    """A gated recurrent unit with a class-factored softmax; symbols are predicted words, then rare classes."""

    def __init__(self, word_counts: np.ndarray, rare_counts: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        words = len(word_counts)
        self.words, self.grouped = words, -(-words // WORDS_PER_CLASS)
        classes = self.grouped + RARE_CLASSES
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        padded = np.zeros(self.grouped * WORDS_PER_CLASS)
        padded[:words] = word_counts + 1.0
        grouped = padded.reshape(self.grouped, WORDS_PER_CLASS)
        share = np.concatenate([grouped.sum(axis=1), rare_counts + 1.0])
        within = np.where(grouped > 0, np.log(np.maximum(grouped, 1e-9)), -1e9)
        self.p = {
            "input": small(3 * STATE, words + RARE_CLASSES), "state": small(STATE, 3 * STATE), "bias": np.zeros(3 * STATE, np.float32),
            "class": small(STATE, classes), "class_bias": np.log(share / share.sum()).astype(np.float32),
            "word": small(self.grouped, STATE, WORDS_PER_CLASS), "word_bias": within.astype(np.float32),
        }

    def step(self, h: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state of each text (a row) after its next symbol, and the gates."""
        return tuple(part.T for part in self._advance(h.T, self._inputs(symbols)))

    def _inputs(self, symbols: np.ndarray) -> np.ndarray:
        return np.take(self.p["input"], symbols, axis=1) + self.p["bias"][:, None]

    def _advance(self, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        u = self.p["state"].T @ h
        gates = x[: 2 * STATE] + u[: 2 * STATE]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates[:STATE], gates[STATE:]
        fresh = np.tanh(x[2 * STATE:] + reset * u[2 * STATE:])
        return fresh + keep * (h - fresh), keep, reset, fresh, u[2 * STATE:]

    def log_chances(self, h: np.ndarray, symbols: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each symbol after the state in its row of ``h``; fills ``grads`` when given."""
        p = self.p
        classes = np.where(symbols < self.words, symbols // WORDS_PER_CLASS, symbols - self.words + self.grouped).astype(np.int16)
        order = np.argsort(classes, kind="stable")  # a radix sort, since classes are short integers
        h, own, classes = np.vstack([np.take(h.T, order, axis=1), np.ones((1, len(order)), np.float32)]), symbols[order] % WORDS_PER_CLASS, classes[order]
        back = np.zeros((STATE, len(order)), np.float32) if grads else None
        chances = _softmax(h, classes, p["class"], p["class_bias"], grads and (grads["class"], grads["class_bias"]), back)
        edges = np.searchsorted(classes, np.arange(self.grouped + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = slice(edges[c], edges[c + 1])
            chances[at] += _softmax(h[:, at], own[at], p["word"][c], p["word_bias"][c], grads and (grads["word"][c], grads["word_bias"][c]), back[:, at] if grads else None)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return chances[place], np.take(back, place, axis=1).T if grads else None

    def fit(self, symbols: np.ndarray, moments: dict, *, window: int = 24) -> None:
        """Truncated backpropagation, with Adam, over texts laid end to end in parallel streams."""
        streams = int(np.clip(len(symbols) // STREAM_TOKENS, 1, MOST_STREAMS))
        length = len(symbols) // streams
        lanes, rest = symbols[: length * streams].reshape(streams, length), symbols[length * streams - 1:]
        for part in (lanes, rest[None, :]):
            h = np.zeros((STATE, len(part)), np.float32)
            for at in range(0, part.shape[1] - 1, window):
                h = self._learn(h, np.ascontiguousarray(part[:, at: at + window + 1].T), moments)

    def _learn(self, h: np.ndarray, part: np.ndarray, moments: dict, rate: float = 0.01) -> np.ndarray:
        """One step of Adam on a window, whose rows are points in time; returns the state after it."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps, streams = len(part) - 1, part.shape[1]
        x = self._inputs(part[:-1].ravel()).reshape(-1, steps, streams)
        states, trace = np.empty((STATE, steps + 1, streams), np.float32), []
        states[:, 0] = h
        for t in range(steps):
            h, *inner = self._advance(h, x[:, t])
            states[:, t + 1] = h
            trace.append(inner)
        _, back = self.log_chances(states[:, 1:].reshape(STATE, -1).T, part[1:].ravel(), grads)
        self._through_time(part[:-1].ravel(), states[:, :-1], trace, back.T.reshape(STATE, steps, streams), grads)
        moments["steps"] = step = moments.get("steps", 0) + 1
        pace, scale = np.float32(rate / (1 - 0.9**step)), np.float32(1 / (1 - 0.999**step))
        for k, g in grads.items():
            g /= steps * streams
            m, v = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.001) * (g * g - v)
            self.p[k] -= pace * m / (np.sqrt(v * scale) + np.float32(1e-8))
        for k in ("class", "word"):
            np.clip(self.p[k], -REACH, REACH, out=self.p[k])
        return h

    def _through_time(self, symbols, before, trace, back, grads) -> None:
        later = np.zeros_like(back[:, 0])
        to_x, to_u = (np.empty((3 * STATE, *back.shape[1:]), np.float32) for _ in range(2))
        for t in range(len(trace) - 1, -1, -1):
            keep, reset, fresh, u = trace[t]
            g = back[:, t] + later
            inner = g * (1 - keep) * (1 - fresh * fresh)
            to_x[:STATE, t] = to_u[:STATE, t] = g * (before[:, t] - fresh) * keep * (1 - keep)
            to_x[STATE: 2 * STATE, t] = to_u[STATE: 2 * STATE, t] = inner * u * reset * (1 - reset)
            to_x[2 * STATE:, t] = inner
            to_u[2 * STATE:, t] = inner * reset
            later = g * keep + self.p["state"] @ to_u[:, t]
        to_x = to_x.reshape(3 * STATE, -1)
        for own, change in zip(grads["input"], to_x):
            own += np.bincount(symbols, change, len(own))
        grads["bias"] += to_x.sum(axis=1)
        grads["state"] += before.reshape(STATE, -1) @ to_u.reshape(3 * STATE, -1).T

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, weights: np.ndarray) -> None:
        ends = np.cumsum([v.size for v in self.p.values()])
        self.p = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(weights, ends[:-1]))}

    def score(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole text, ``symbols[bounds[i]:bounds[i + 1]]``."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = bounds[:-1][order], lengths[order]
        out = np.zeros(len(order))
        h = np.zeros((STATE, len(order)), np.float32)
        for start in range(0, int(lengths[0]) if len(lengths) else 0, WINDOW):
            states, seen, rows = [], [], []
            for t in range(start, min(start + WINDOW, int(lengths[0]))):
                running = int(np.searchsorted(-lengths, -t, side="left"))
                now = symbols[begins[:running] + t]
                h = h[:, :running]
                states.append(h)
                seen.append(now)
                rows.append(running)
                h = self._advance(h, self._inputs(now))[0]
            chances, _ = self.log_chances(np.concatenate(states, axis=1).T, np.concatenate(seen))
            out[: rows[0]] += np.bincount(np.concatenate([np.arange(r) for r in rows]), chances, rows[0])
        found = np.empty(len(order))
        found[order] = out
        return found


def document_scores(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, fold: int = 2, run: RunFolder | None = None) -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)``, one row per row of ``docs``.

    ``score`` is the model's log10 probability of the whole text with its end; ``base_score`` is that of
    single tokens with add-one smoothing. The model learns from the rows that are not held out. A
    null text is an empty one: only its end is scored. Without training rows every token is unknown.
    """
    run = run or RunFolder(docs.sparkSession, "language_model")
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), held_out(id_col, folds, fold).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    training = texts.filter(~F.col("held_out"))
    counts = run.keep(count_tokens(training))
    words = vocabulary(counts)
    encoded = run.keep(_encoded(texts, words).withColumn("row", F.monotonically_increasing_id()))
    network = _trained(encoded.filter("not held_out"), words)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            symbols, bounds = _symbols(batch.column("symbols"))
            own = pa.array(model.value.score(symbols, bounds) / np.log(10) + batch.column("rare_score").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ["row", "id", "held_out", "n_tokens", "n_known", "base"]), own], [*SCORED, "own"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = run.keep(encoded.select(*SCORED, "rare_score", "symbols").mapInArrow(
        score, f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, base double, own double"))
    # Every token that no task held the count of: one row per text and word, joined with the counts.
    rare = encoded.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count("*").alias("times"))
    more = rare.join(counts.select("hash", "n"), "hash").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_count"))
    extra = F.coalesce("log_count", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base") + extra).alias("base_score"), (F.col("own") + extra).alias("score"))


def _encoded(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """Each text as symbols of the network, with what the counts say of its tokens and the hashes of those without one here."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def encode(batches):
        words = shared.value
        unit, predicted = np.log10(words.tokens + words.distinct + 1), int((words.ids >= 0).sum())
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, kinds, bounds = text_tokens(part.column("text"))
                found, ids = words.look_up(hashes)
                joined = found < 0
                log_count = np.log10(np.where(joined, 0, found) + 1.0)
                add = lambda values: np.add.reduceat(values, bounds[:-1])
                rare_score = add(np.where(ids >= 0, 0, log_count - np.log10(words.rare_room[kinds])))
                symbols = np.where(ids >= 0, ids, predicted + kinds).astype("<u2")
                at = np.flatnonzero(joined)
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), pa.array(hashes[at].view(np.int64)))
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(symbols)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("held_out"), pa.array(np.diff(bounds)), pa.array(add((~joined).astype(np.int64))), pa.array(add(log_count - unit)), pa.array(rare_score), rare, packed],
                    ["id", "held_out", "n_tokens", "n_known", "base", "rare_score", "rare", "symbols"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, rare_score double, rare array<long>, symbols binary")


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts of a batch, end to end, and the bounds of each text."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), "<u2").astype(np.int64), np.cumsum([0, *(len(t) // 2 for t in texts)])


def _trained(texts: DataFrame, words: Vocabulary) -> Network:
    """A network that has learned from every row of ``texts``."""
    order = np.argsort(np.where(words.ids >= 0, words.ids, np.iinfo(np.int64).max), kind="stable")[: int((words.ids >= 0).sum())]
    network = Network(words.counts[order], words.rare_room - 1)
    if not words.tokens:
        return network
    passes = int(np.clip(-(-ENOUGH // words.tokens), 1, MOST_PASSES))
    part = F.pmod(F.xxhash64("row"), F.lit(ROUNDS))
    for turn in range(passes * ROUNDS):
        learned = _round(texts.filter(part == turn % ROUNDS).select("symbols"), network)
        if learned is not None:
            network.load(learned)
    return network


def _round(texts: DataFrame, network: Network) -> np.ndarray | None:
    """Weights after each task learned from its texts, averaged by the tokens it saw."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def learn(batches):
        own, moments, seen = copy.deepcopy(shared.value), {}, 0
        for batch in batches:
            symbols, _ = _symbols(batch.column("symbols"))
            if len(symbols):
                own.fit(symbols, moments)
                seen += len(symbols)
        if seen:
            pieces = np.array_split(own.weights().astype(np.float64) * seen, PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES)), pa.array([seen] * PIECES), pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        # In a fixed order, since sums of doubles depend on it.
        total = sum(np.frombuffer(w, np.float64) for w in sorted(table.column("weights").to_pylist()))
        return pa.table({"piece": table.column("piece")[:1], "weights": pa.array([(total / sum(table.column("seen").to_pylist())).tobytes()], pa.binary())})

    learned = texts.mapInArrow(learn, "piece long, seen long, weights binary").groupBy("piece").applyInArrow(average, "piece long, weights binary")
    found = sorted((r["piece"], bytes(r["weights"])) for r in learned.collect())
    shared.unpersist()
    return np.concatenate([np.frombuffer(w, np.float64) for _, w in found]) if found else None
