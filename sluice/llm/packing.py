"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces come longest first. Each goes to the open sequence that has room in all three and
whose remaining room, weighted per capacity, is smallest in norm once the piece is in; a new
sequence opens only when none has room.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.byte_pairs import shared_codec
from sluice.llm.words import bound_batches
from sluice.session import RunFolder

GROUP = 20_000  # pieces packed together by one task


@dataclass(frozen=True)
class Capacity:
    """Room of one sequence. By default the number of tokens alone decides, as ``tokens`` pieces and
    a cost of ``tokens`` squared can never be exceeded; lower the others to bound them too."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def limits(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], dtype=np.float64)


def token_pieces(docs: DataFrame, tokenizer_file: str, *, text_col: str = "text", end_id: int = 2, most: int = 1024) -> DataFrame:
    """``docs`` without its text, one row per piece: ``piece``, ``start``, ``length`` and ``ids``.

    A document's ids are its text's (null: none) and then ``end_id``. Only a document of more than
    ``most`` ids is cut: all its pieces but the first are full. ``ids`` holds them as little-endian
    unsigned 32-bit integers. Columns of ``docs`` with the names of these are replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    codec = shared_codec(spark, tokenizer_file)

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows, place, starts, ids = [0], [], [], []
        for encoded in codec().encode_all(texts):
            every = np.append(encoded, np.uint32(end_id)).astype("<u4")
            edges = [0, *range(len(every) % most or most, len(every) + 1, most)]
            for k in range(len(edges) - 1):
                place.append(k)
                starts.append(edges[k])
                ids.append(every[edges[k]: edges[k + 1]].tobytes())
            rows.append(len(ids))
        pieces = pa.StructArray.from_arrays(
            [pa.array(place, pa.int32()), pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pieces)

    kept = [c for c in docs.columns if c.lower() not in {text_col.lower(), "piece", "start", "length", "ids"}]
    return docs.select(*kept, F.inline(cut(F.col(text_col))))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    order = np.argsort(-lengths, kind="stable")
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2])
    if len(lengths) and (needs > limits).any():
        raise ValueError("a piece is larger than an empty sequence")
    scale = (weights / limits)[:, None]
    room = np.empty((3, 1024))
    names = np.empty(1024, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    is_open, made = 0, 0
    shortest = lengths.min() if len(lengths) else 0
    for i in order:
        need = needs[i]
        left = room[:, :is_open] - need[:, None]
        norm = np.where((left >= 0).all(axis=0), ((left * scale) ** 2).sum(axis=0), np.inf)
        best = int(norm.argmin()) if is_open else -1
        if best < 0 or norm[best] == np.inf:
            if is_open == room.shape[1]:
                room, names = np.concatenate([room, room], axis=1), np.concatenate([names, names])
            best = is_open
            room[:, best], names[best] = limits, made
            is_open, made = is_open + 1, made + 1
        sequence[i], offset[i] = names[best], int(limits[0] - room[0, best])
        room[:, best] -= need
        if room[0, best] < shortest or room[1, best] < 1:
            is_open -= 1
            room[:, best], names[best] = room[:, is_open], names[is_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), *, group: int = GROUP) -> DataFrame:
    """Every row of ``pieces`` with the ``sequence_id`` it went to and its ``offset`` there.

    ``pieces`` has a ``length`` of 1 or more; it is read twice, so pass a stored table. Pieces are
    dealt evenly over groups of about ``group`` rows, whatever document or source they come from,
    and each group is packed for itself; at most one sequence a group stays far from full. Columns
    named ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, round(pieces.count() / group))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields) + ", sequence_id long, offset long"

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows.pop("_group").iloc[0])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + number, offset=offset)

    # A hash of the whole row deals equal rows to one group; their position tells them apart.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInPandas(fill, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(), *, id_col: str = "doc_id", text_col: str = "text", run: RunFolder | None = None) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every row.

    The token ids themselves are in ``token_pieces``; here their checksum stands for them.
    """
    run = run or RunFolder(docs.sparkSession, "packing")
    pieces = token_pieces(docs.select(id_col, text_col), tokenizer_file, text_col=text_col, most=capacity.tokens)
    stored = run.keep(pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(stored, capacity)
