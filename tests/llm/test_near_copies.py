"""Near copies of texts and vectors against brute force over small rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from sluice.llm import near_vectors as near_vectors_module
from sluice.llm import neighbours
from sluice.llm.near_copies import BLOCK, _slotted, _undecided, near_copies, sketch, similarity, without_near_copies
from sluice.llm.near_vectors import near_vectors
from sluice.llm.neighbours import nearest_vectors
from sluice.session import RunFolder


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def made_up_texts():
    """Families of edited copies, exact copies, short and odd texts."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = [None, "", "  \t", "one", "One", "one two", "x" * 20_000]
    for edits in (0, 1, 2, 3, 4, 6):
        base = [word() for _ in range(120)]
        for _ in range(12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(120)] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_near_copies_match_brute_force(spark):
    rows = made_up_texts()
    sets = {i: shingles(t, 4) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, n int")
    found = {r["doc_id"]: r for r in near_copies(docs, shingle_words=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == root[i]) for i, r in found.items())


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other words here"), (None, text), (4, None)], "doc_id long, text string")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "4", "None"]
    assert near_copies(docs.limit(0)).count() == 0


def test_tasks_stay_small_when_a_family_grows(spark):
    sets = 30_000
    members = spark.range(sets).selectExpr("id", "0 as place", "7L as band", "id as set_a", "id as set_b")
    found = spark.range(1, sets).selectExpr("id as node", "1L as component")
    rows = _slotted(_undecided(members, found), sets)
    slots = rows.groupBy("slot").count().collect()
    assert sum(r["count"] for r in slots) == sets * -(-sets // BLOCK)
    assert max(r["count"] for r in slots) <= 3 * BLOCK


def test_sketch_estimates_the_overlap():
    draw = np.random.default_rng(1)
    both, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    one, two = sketch(np.concatenate([both, a])), sketch(np.concatenate([both, b]))
    assert abs(similarity(one[None], two[None], np.array([900.0]), np.array([900.0]))[0] - 0.8) < 0.15


def made_up_vectors():
    draw = np.random.default_rng(2)
    rows = [draw.normal(size=16) for _ in range(150)]
    centre = draw.normal(size=16)
    rows += [centre + draw.normal(size=16) * s for s in (0.02, 0.1, 0.2, 0.3) for _ in range(60)]
    rows += [centre * 3.0] * 5
    vectors = [[float(x) for x in r] for r in rows]
    return vectors + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]


def usable(vectors):
    return [i for i, v in enumerate(vectors) if v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v)]


def test_near_vectors_match_brute_force(spark):
    vectors = made_up_vectors()
    good = usable(vectors)
    x = np.array([vectors[i] for i in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    links = [(good[a], good[b]) for a, b in zip(*np.nonzero(near)) if a < b]
    root = components(range(len(vectors)), links)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_links"] for i, r in found.items()} == {**dict.fromkeys(range(len(vectors)), 0), **dict(zip(good, (near.sum(axis=1) - 1).tolist()))}
    assert near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "BLOCK", 60)
    monkeypatch.setattr(near_vectors_module, "ROWS", 16)
    test_near_vectors_match_brute_force(spark)


def test_vectors_do_not_travel_to_be_compared(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "BLOCK", 20)
    rows = np.random.default_rng(4).normal(size=(400, 8)).astype("<f4")
    table = spark.createDataFrame([(i, 1, i * 2**53, row.tobytes()) for i, row in enumerate(rows)], "id long, copies long, a long, vector binary")
    found = near_vectors_module._links(table, 8, "<f4", 0.95, RunFolder(spark, "near_vectors_test"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "vector" not in plan
    x = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    assert found.agg({"links": "sum"}).first()[0] == (x @ x.T >= 0.95).sum() - 400


def test_neighbour_search_recall(spark):
    vectors = made_up_vectors()
    good = usable(vectors)
    x = np.array([vectors[i] for i in good])
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, query_every=20, k=10).collect()
    hits = total = 0
    for q in (i for i in good if i % 20 == 0):
        scores = x @ np.array(vectors[q])
        best = [good[i] for i in np.lexsort((good, -scores)) if good[i] != q][:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert np.allclose([r[2] for r in mine], [np.dot(vectors[q], vectors[r[1]]) for r in mine])
        hits, total = hits + len({r[1] for r in mine} & set(best)), total + 10
    assert hits / total >= 0.9
    assert nearest_vectors(table.limit(0)).count() == 0


def test_one_huge_vector_does_not_spoil_the_others(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 16))
    x[7] *= 1e9
    rows = nearest_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"), k=10).collect()
    for q in range(0, 400, 20):
        best = [i for i in np.argsort(-(x @ x[q])) if i != q][:10]
        assert {r["vec_id"] for r in rows if r["query_id"] == q} == set(best)


def test_neighbour_search_recall_over_several_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 150)
    x = np.random.default_rng(5).normal(size=(3000, 32))
    rows = nearest_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"), k=20).collect()
    hits = 0
    for q in range(0, 3000, 20):
        best = [i for i in np.argsort(-(x @ x[q])) if i != q][:20]
        hits += len({r["vec_id"] for r in rows if r["query_id"] == q} & set(best))
    assert hits >= 0.95 * 3000
