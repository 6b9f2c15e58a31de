"""Encoding, packing and sharding: exact round trips and laws on texts made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from sluice.llm import byte_pairs
from sluice.llm.packing import Capacity, best_fit, packed_documents
from sluice.llm.sharding import shard_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", "é", "'", "'s", "'ll", "re", " ", "  ", "\n", " ", "　", "1", "२", "!", "…", "漢", "́", "😀", "\x1c", "\x85", "the", " The"]


def ranks_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("leaf", [3, 9, 4096])
def test_joined_encodings_equal_the_encoding_of_the_whole(leaf, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    monkeypatch.setattr(byte_pairs, "WINDOW", 2)
    ranks = byte_pairs.read_ranks(ranks_file("byte_bpe_multi_50k.tiktoken"))
    codec, whole = byte_pairs.Codec(ranks), tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(leaf)
    texts = ["", "x" * 5000, " " * 300 + "y", *("".join(draw.choices(PARTS, k=draw.randrange(80))) for _ in range(3000))]
    expected = [whole.encode_ordinary(t) for t in texts]
    assert [codec.encode(t) for t in texts] == expected
    assert [ids.tolist() for ids in codec.encode_all(pa.array(texts))] == expected
    assert all(codec.decode(np.array(ids, "<u4")) == t.encode() for ids, t in zip(expected, texts))


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    capacity = Capacity(tokens=100, documents=3, attention=6000 + 100**2 // 2)
    sequence, offset = best_fit(np.minimum(lengths, 90), capacity)
    for s in set(sequence):
        own = np.minimum(lengths, 90)[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own.astype(float) ** 2).sum() <= capacity.attention
        assert sorted(offset[sequence == s]) == sorted(np.cumsum(own[np.argsort(offset[sequence == s])]) - own[np.argsort(offset[sequence == s])])


def test_packed_documents_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "word", "some words here " * 900, *(f"text {i} " * (i % 40) for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed_documents(docs, ranks_file("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_file(ranks_file("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[r["start"]: r["start"] + r["length"]].tobytes()) for r in own]
    used = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 1024 and len(used) <= sum(used.values()) / 1024 + 2
    assert packed_documents(docs.limit(0), ranks_file("byte_bpe_50k.json")).count() == 0


def test_shards_are_even_and_gapless_with_a_hot_text(spark):
    texts = [None, "", *["the same text"] * 3000, *(f"text {i} " * (i % 9) for i in range(6000))]
    rows = shard_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    for s in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 and r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert len(rows) == len(texts)
    assert shard_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
