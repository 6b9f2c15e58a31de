"""Learned operators and page extraction: held-out accuracy and base scores."""

from __future__ import annotations

import collections
import math
import zlib

import numpy as np

from sluice.llm import recurrent
from sluice.llm.language import identify_languages, with_known_language
from sluice.llm.main_text import main_text
from sluice.llm.recurrent import Network, document_scores
from sluice.llm.toxicity import toxic_documents, without_toxic
from tests.conftest import data_dir


def read(spark, size, table):
    return spark.read.parquet(f"{data_dir(size)}/{table}.parquet")


def test_held_out_languages(spark):
    docs = read(spark, "sf0.01", "documents")
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None, None, 1), (2, "", "en", 2), (3, "12 !", "en", 3), (4, "words", None, 4)], "doc_id long, text string, lang string, score int")
    assert {r["lang_pred"] for r in identify_languages(odd).filter("doc_id < 4").collect()} == {"und"}
    assert with_known_language(odd.limit(0)).count() == 0


def test_toxic_texts_outside_the_sample(spark):
    docs, labels = read(spark, "sf0.1", "documents"), read(spark, "sf0.1", "labels")
    seen = labels.filter("doc_id % 3 <> 0")
    rows = toxic_documents(docs, seen).join(labels.withColumnRenamed("toxic", "truth").select("doc_id", "truth"), "doc_id").filter("doc_id % 3 = 0").collect()
    toxic, clean = [r for r in rows if r["truth"] == 1], [r for r in rows if r["truth"] == 0]
    # Some 300 toxic texts in four languages are labelled here; with 2,000 the recall passes 0.99.
    assert sum(r["toxic"] for r in toxic) >= 0.85 * len(toxic)
    assert sum(r["toxic"] for r in clean) <= 0.01 * len(clean)
    assert without_toxic(docs.limit(5), labels.limit(0)).count() == 5


def test_base_scores_and_model(spark):
    docs = read(spark, "sf0.01", "documents")
    rows = document_scores(docs).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = collections.Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in own)
    room = sum(counts.values()) + len(counts) + 1
    for r in rows:
        own = tokens[r["doc_id"]]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[t] > 0 for t in own)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / room) for t in own), rel_tol=1e-9)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_the_network_learns_from_every_training_text(spark, monkeypatch):
    texts = [(i, f"a{i} b{i} " * 30) for i in range(60)]  # words made up for the test
    seen, learn = [], recurrent._round

    def counted(part, network):
        seen.append(part.selectExpr("sum(octet_length(symbols)) div 2").first()[0] or 0)
        return learn(part, network)

    monkeypatch.setattr(recurrent, "_round", counted)
    monkeypatch.setattr(recurrent, "ENOUGH", 1)
    first = document_scores(spark.createDataFrame(texts, "doc_id long, text string")).first()
    assert sum(seen) == first["train_tokens"] == sum(61 for i, _ in texts if zlib.crc32(str(i).encode()) % 7 != 2)


def test_network_gives_a_distribution_and_carries_its_state():
    network = Network(np.arange(100, 30, -1), np.full(16, 5.0))
    every = np.arange(70 + 16)
    state = np.random.default_rng(0).normal(size=(1, 16)).astype(np.float32)
    chances, _ = network.log_chances(np.repeat(state, len(every), axis=0), every)
    assert abs(np.exp(chances).sum() - 1) < 1e-4
    text = np.random.default_rng(1).integers(0, 86, 500)
    h, total = np.zeros((1, 16), np.float32), 0.0
    for symbol in text:
        total += network.log_chances(h, np.array([symbol]))[0][0]
        h = network.step(h, np.array([symbol]))[0]
    short = np.array([3, 4])
    scores = network.score(np.concatenate([short, text]), np.array([0, 2, 502]))
    assert abs(scores[1] - total) < 1e-2


def test_main_text_of_a_page_made_up_for_the_test():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="site-header">Site</div><nav><a href=x>Home</a></nav>
    <h1>Heading</h1><div><p>It was the end of the day &amp; the cat sat by the door of the old house on the hill.<p>Short<br>one.</p></div>
    <script>var t = "</p>";</script><div class="comments"><p>It is what I said to him and that was the end of it for all of us here.</p></div>
    <footer>Imprint</footer></body></html>"""
    assert main_text(page) == "Heading\n\nIt was the end of the day & the cat sat by the door of the old house on the hill.\n\nShort one."
    assert main_text(None) == main_text("") == ""


# Sentences for the pages made up for the tests below.
TEXT = ["It was the end of the day and the cat sat by the door of the old house on the hill.", "We looked for the way to the river, and it was not on any of the maps that we had."]


def test_names_around_and_inside_an_article_do_not_hide_it():
    page = f"""<body><div class="container has-sidebar"><nav><a href=x>Home</a></nav><article><div class="entry-header"><h1>Headline</h1></div>
    <section id="related-work"><h2>Related work</h2><p>{TEXT[0]}</p></section><section id="search"><h2>Search</h2><p>{TEXT[1]}</p></section></article>
    <div class="sidebar"><p>Popular now</p></div><div class="comments"><article><p>{TEXT[0]} I said so.</p></article></div></div></body>"""
    expected = ["Headline", "Related work", TEXT[0], "Search", TEXT[1]]
    assert main_text(page).split("\n\n") == expected
    assert main_text(page.replace("article>", "div>")).split("\n\n") == expected
    assert main_text(f"<form><aside><main><p>{TEXT[0]}</p></main></aside></form>") == TEXT[0]


def test_rules_hold_inside_main_and_without_it():
    page = f"""<body><main><p>Sign in</p><h1>Headline</h1><p>By Ann Example</p><p>3 May 2024</p><p>{TEXT[0]}</p><p>It was late.</p><p>{TEXT[1]}</p>
    <ul><li>Bread</li><li>Milk</li></ul><p>Share now</p></main></body>"""
    expected = ["Headline", TEXT[0], "It was late.", TEXT[1], "Bread", "Milk"]
    assert main_text(page).split("\n\n") == expected
    assert main_text(page.replace("main>", "div>")).split("\n\n") == expected
    russian = "\u041a\u043e\u0448\u043a\u0430 \u0441\u0438\u0434\u0435\u043b\u0430 \u0443 \u0434\u0432\u0435\u0440\u0438 \u0441\u0442\u0430\u0440\u043e\u0433\u043e \u0434\u043e\u043c\u0430. " * 4
    assert main_text(f"<nav>Menu</nav><article><p>{russian}</p></article>") == russian.strip()


def test_texts_in_languages_not_learned_go(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    foreign = spark.createDataFrame([(-k, text, "en") for k, text in enumerate([
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Az emberek egymással szemben testvéri szellemben kell hogy viseltessenek.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
    ], 1)], docs.schema)
    kept = with_known_language(docs.unionByName(foreign))
    assert kept.columns == docs.columns and kept.filter("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * docs.filter("text rlike '[A-Za-z]'").count()


def test_letters_beyond_the_first_plane_count(spark):
    docs = spark.createDataFrame([(k, "some plain words", "en") for k in range(1, 20)] + [(20, "\U00010330\U00010331", None), (21, "12 !", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs).collect()}
    assert (found[20], found[21]) == ("en", "und")
