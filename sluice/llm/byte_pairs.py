"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

Encoded texts form a monoid: two neighbours join into the encoding of their concatenation. A text
is halved until its parts are small, the parts are encoded, and neighbours are joined. Only tokens
near the seam can change, so a join re-encodes a window around it that grows on both sides until it
ends where the split pattern must start a new match whatever surrounds it; tokens outside are final.
Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import WHITE, bound_batches, gather, span_hashes, text_bytes, text_offsets

# The public split pattern of byte-level BPE, written so that it never backtracks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Places where that pattern starts a new match in any context: no match goes on after a letter
# with another kind of character, nor after a number, nor from a symbol into white space or a number.
SEAM = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")
LEAF = 4096  # characters encoded at once
WINDOW = 32
SLICE = 8 << 20
_LOADED: dict[str, Codec] = {}  # by rank file, in each worker process


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` file or from the ``.json`` file of a byte-level BPE."""
    with open(path, "rb") as f:
        data = f.read()
    if not path.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
    model = json.loads(data)["model"]
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"]["".join(m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    tokens = [t for t in model["vocab"] if len(t) == 1] + ["".join(m) for m in merges]
    return {bytes(to_byte[c] for c in token): model["vocab"][token] for token in tokens}


class Codec:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, by tree reduction."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, lo: int, hi: int) -> list[int]:
        if hi - lo <= LEAF:
            return self.bpe.encode_ordinary(text[lo:hi])
        middle = (lo + hi) // 2
        return self.join(text, lo, middle, hi, self._encode(text, lo, middle), self._encode(text, middle, hi))

    def join(self, text: str, lo: int, middle: int, hi: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text[lo:hi]`` from those of its two parts."""
        begin, end = _seam_before(text, lo, middle), _seam_after(text, middle, hi)
        if begin == end:
            return left + right
        lost = len(self.bpe.encode_ordinary(text[begin:middle]))
        skipped = len(self.bpe.encode_ordinary(text[middle:end]))
        return left[: len(left) - lost] + self.bpe.encode_ordinary(text[begin:end]) + right[skipped:]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, encoding every distinct word of a few megabytes of text only once.

        The texts are cut where white space follows another character, which always starts a new
        match. The distinct parts are encoded as one text, and the token sizes tell where each ends.
        """
        texts = texts.fill_null("")
        sizes, begin = text_offsets(texts), 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + SLICE, side="right")) - 1)
            yield from self._encode_slice(texts.slice(begin, end - begin))
            begin = end

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_bytes(texts, lower=False)
        heads = offsets[:-1][np.diff(offsets) > 0]
        if not len(heads):
            yield from (np.zeros(0, np.uint32) for _ in range(len(texts)))
            return
        white = WHITE[data]
        cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        # White space beyond ASCII may stand before the cut: its bytes start with C2, E1, E2 or E3.
        wide = (data[cuts - 1] >= 0x80) & ((data[np.maximum(cuts - 2, 0)] == 0xC2) | np.isin(data[np.maximum(cuts - 3, 0)], [0xE1, 0xE2, 0xE3]))
        opens = np.zeros(len(data), bool)
        opens[heads] = opens[cuts[~wide]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        # The first part of a text lacks its white space and the last may end in some: these stand alone.
        tails = np.searchsorted(ends, np.append(heads[1:], len(data)))
        alone = np.zeros(len(starts), bool)
        alone[np.searchsorted(starts, heads)] = alone[tails] = True
        single, common = np.flatnonzero(alone), np.flatnonzero(~alone)
        _, first, which = np.unique(span_hashes(data, starts[common], ends[common]), return_index=True, return_inverse=True)
        first = common[first]
        widths = ends[first] - starts[first]
        ids = [np.array(self.bpe.encode_ordinary(data[gather(starts[first], widths)].tobytes().decode()), dtype=np.uint32)]
        token_ends = np.cumsum(self.sizes[ids[0]])
        part_ends = np.searchsorted(token_ends, np.cumsum(widths)) + 1
        bounds = [np.concatenate([[0], part_ends]).astype(np.int64)]
        for k in single:
            ids.append(np.array(self.bpe.encode_ordinary(data[starts[k]: ends[k]].tobytes().decode()), dtype=np.uint32))
        lengths = np.array([len(i) for i in ids], np.int64)
        flat, placed = np.concatenate(ids), np.cumsum(lengths)
        begins, counts = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        begins[common], counts[common] = bounds[0][which], np.diff(bounds[0])[which]
        begins[single], counts[single] = placed[:-1], lengths[1:]
        out_ends = np.cumsum(counts)
        every = flat[gather(begins, counts)]
        edges = np.concatenate([[0], out_ends])[np.searchsorted(starts, offsets)]
        for a, b in zip(edges[:-1], edges[1:]):
            yield every[a:b]


def _seam_before(text: str, lo: int, middle: int) -> int:
    size = WINDOW
    while True:
        begin = max(lo, middle - size)
        places = [m.start() for m in SEAM.finditer(text, max(begin, lo + 1), middle)]
        if SEAM.match(text, middle):
            return middle
        if places or begin == lo:
            return places[-1] if places else lo
        size *= 2


def _seam_after(text: str, middle: int, hi: int) -> int:
    size = WINDOW
    while True:
        end = min(hi, middle + size)
        found = SEAM.search(text, middle, min(hi, end + 1))
        if found and found.start() < hi:
            return found.start()
        if end == hi:
            return hi
        size *= 2


def shared_codec(spark: SparkSession, path: str) -> Callable[[], Codec]:
    """A function that gives tasks the codec of a rank file; only this program reads the file."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    def codec() -> Codec:
        if path not in _LOADED:
            _LOADED[path] = Codec(ranks.value)
        return _LOADED[path]

    return codec


def encoded_documents(docs: DataFrame, rank_file: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the bytes the
    ids stand for). A null text is encoded as an empty one. Columns of these names are replaced."""
    bound_batches(docs.sparkSession)
    codec = shared_codec(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([np.array(codec().encode(t.as_py() or ""), dtype="<u4").tobytes() for t in texts], pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([codec().decode(np.frombuffer(i.as_py(), "<u4")) for i in ids], pa.binary())

    return docs.withColumn("ids", encode(F.col(text_col))).withColumn("decoded", decode(F.col("ids")))


def encoding_digests(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, ids_sha256, decoded_sha256)``, one row per row of ``docs``."""
    found = encoded_documents(docs.select(id_col, text_col), rank_file, text_col=text_col)
    hashed: Callable[[str], Column] = lambda c: F.sha2(F.col(c), 256)
    return found.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), hashed("ids").alias("ids_sha256"), hashed("decoded").alias("decoded_sha256"))
