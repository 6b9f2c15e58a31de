"""Scanning and hashing the words of whole Arrow batches of text with numpy.

A word is a run of bytes that are not ASCII white space (space, \\t, \\n, \\v, \\f, \\r), after
A-Z became a-z. Its hash is a polynomial over its bytes modulo 2**64 followed by a mixer, so all
words of a batch are hashed with a few array operations instead of a Python loop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# White space and ASCII punctuation: what remains are runs of letters, digits and non-ASCII bytes.
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

SPAN = 1 << 18  # bytes hashed at once; keeps the temporary arrays inside the CPU caches
LONG_WORD = 4096  # longer words are hashed one by one
BATCH_BYTES = 16 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small in bytes, whatever the length of the texts in them."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over all 64 bits (a splitmix64 finish)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting 64-bit numbers is faster than numpy's hashing ``unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def gather(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the runs ``begins[i] .. begins[i] + counts[i]``, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(SPAN + LONG_WORD + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, A-Z lower-cased if asked, and its row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return LOWER[raw] if lower else raw, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (plus the total)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = breaks[data]
    opens = ~gap
    opens[1:] &= gap[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens[edges] = ~gap[edges]
    closes = ~gap
    closes[:-1] &= gap[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = ~gap[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order of their starts."""
    up, down = _powers()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + SPAN)))
        top = min(int(ends[i:j].max()), int(base) + SPAN + LONG_WORD)
        sums = np.zeros(top - base + 1, dtype=np.uint64)
        np.cumsum((data[base:top].astype(np.uint64) + np.uint64(1)) * up[: top - base], out=sums[1:])
        a, b = starts[i:j] - base, np.minimum(ends[i:j], top) - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(data[starts[k]: ends[k]].tobytes(), digest_size=8).digest()
        out[k] = np.frombuffer(digest, dtype=np.uint64)[0]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``most`` bytes (always one row at least)."""
    offsets = text_offsets(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def text_offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    return offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    if len(words) < size:
        size = len(words)
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = (runs + words[k: k + len(runs)]) * np.uint64(_BASE)
    return distinct(mix(runs + np.uint64(size)))
