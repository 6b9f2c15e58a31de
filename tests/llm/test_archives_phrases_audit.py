"""Web archives, phrases and filter overlaps against plain versions, on texts made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import filter_audit as audit
from sluice.llm import phrases as mining
from sluice.llm import warc
from tests.conftest import data_dir
from tests.helpers import compare

PAGES = [(1, "http://a/é b", "<p>one</p>"), (2, None, None), (3, "u", "x" * 300_000), (4, "u", "<p>one</p>"), (4, "u", "<p>one</p>"), (5, "u", ""),
         (None, "u", "<p>one</p>"), (6, "u", "\x1f WARC/1.1\r\n\r\n"), *((i, f"http://a/{i}", f"<p>{'text ' * (i % 50)}{i // 3}</p>") for i in range(10, 400))]


def page_rows(pages):
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html in pages:
        payload, original = (html or "").encode(), first[html or ""]
        kind = ("response", None) if i == original else ("revisit", original)
        yield i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind


def test_archived_pages_come_back_as_written(spark):
    pages = spark.createDataFrame([(*p, 7) for p in PAGES], "page_id long, url string, html string, size int")
    assert sorted(map(tuple, warc.archived_pages(pages).collect()), key=repr) == sorted(page_rows(PAGES), key=repr)
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_archives_read_alike_however_they_are_cut(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    written = warc.write_archives(pages, str(tmp_path))
    assert sum(r["records"] for r in written.collect()) == len(PAGES)
    files = warc.archives_in(spark, str(tmp_path))
    whole = sorted(map(tuple, warc.read_records(files).drop("path").collect()), key=repr)
    assert {r[-1].decode() for r in whole if r[2] == "response"} == {html or "" for _, _, html in PAGES}
    for split in (97, 1000):
        assert sorted(map(tuple, warc.read_records(files, split=split).drop("path").collect()), key=repr) == whole


def test_a_damaged_archive_is_an_error(tmp_path):
    good = warc.record_of("1", "u", "now", warc.base32_sha1(b"text"), 4, "text", None)
    path = tmp_path / "a"
    path.write_bytes(good + good[:-30])
    with open(path, "rb") as file, pytest.raises(ValueError, match="ends early"):
        list(warc.members(file, 0, 2 * len(good)))
    with pytest.raises(ValueError, match="digest"):
        warc.parsed(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\nx")


def plain_phrases(rows, least, most):
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    for lang, c in f.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * c[p[i:j]]}
        own = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(own)[:most], 1)]
    return sorted(out)


TEXTS = [(None, None), ("en", ""), ("en", "."), ("en", "\tA a  a A,a\x0ba"), ("en", "é É é É " * 9), ("fr", "a b\x00c d " * 4000)]
TEXTS += [("en" if i % 3 else None, " ".join(f"W{(i * k * k) % 7}{'.' * (k % 11 == 0)}" for k in range(i % 60))) for i in range(500)]


def test_phrases_equal_plain_counts(spark):
    table = spark.createDataFrame([(*d, i) for i, d in enumerate(TEXTS)], "lang string, text string, n int")
    assert sorted(map(tuple, mining.phrases(table, least=5, most=40).collect())) == plain_phrases(TEXTS, 5, 40)
    assert mining.phrases(table.limit(0)).count() == 0


def test_spilled_runs_add_up(monkeypatch):
    for limit, value in (("CONTAINER", 4), ("TRIE", 20), ("WORDS", 5)):
        monkeypatch.setattr(mining, limit, value)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in TEXTS], "text": [text or "" for _, text in TEXTS]})
    runs = list(mining._counted((1,))(batch.slice(i, 50) for i in range(0, len(TEXTS), 50)))
    total = Counter()
    for row in pa.Table.from_batches(runs).to_pylist():
        total[row["lang"]] += row["n"]
    assert len(runs) > 10 and total == {p[0]: p[6] for p in plain_phrases(TEXTS, 1, None)}


def test_bursting_keeps_every_count(monkeypatch):
    monkeypatch.setattr(mining, "CONTAINER", 8)
    draw = np.random.default_rng(1)
    root, plain = mining.Container(), Counter()
    for _ in range(20):
        head, tail = draw.integers(0, 40, 300, dtype=np.uint64) << np.uint64(32), draw.integers(0, 3, 300, dtype=np.uint64)
        root.add(head, tail, np.ones(300, np.int64))
        plain.update(zip(head.tolist(), tail.tolist()))
    found = Counter()
    for head, tail, n in root.leaves():
        for h, t, k in zip(head.tolist(), tail.tolist(), n.tolist()):
            found[h, t] += k
    assert root.children is not None and found == plain


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_filter_audit_equals_reference_sql(spark, folder):
    base = data_dir(folder)
    found = audit.filter_audit(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
    assert compare(found, audit.FILTER_AUDIT_SQL, base) == ([], [])


def test_filter_audit_of_odd_rows(spark):
    text = "Fine words " * 5
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", None), (None, text, "a"), (3, text, "a"), (3, text, "a"), (4, text, "b"), (5, "w " * 100_000 + "$", "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    rows = {(r["part"], r["step"]): r for r in audit.filter_audit(docs.withColumn("mask", docs.doc_id), labels).filter("filter_order = 'EABCD'").collect()}
    assert {part for part, _ in rows} == {"", "a", "b"}
    assert (rows["", 1]["removed"], rows["a", 1]["removed"], rows["b", 1]["removed"]) == (1, 0, 1)
    assert (rows["b", 1]["good_lost"], rows["b", 1]["toxic_lost"], rows["b", 3]["removed"], rows["b", 5]["kept"]) == (1, 1, 1, 0)
    assert audit.filter_audit(docs.limit(0), labels).count() == 0
