"""Secrets, source mixing, language, page text, vector search, and the pipeline that joins stages."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punctual.llm import language_id
from punctual.llm.html_text import _place_features, _text_features, extract_main_text, fit_field, leaf_blocks
from punctual.llm.labelled_pages import labelled_pages
from punctual.llm.mixing import mix_sources, source_targets
from punctual.llm.secrets import find_secrets, joined_spans
from punctual.llm.vector_search import VantagePointTree, cells_to_search, nearest_neighbours
from tests.llm.rows import documents, odd_documents, odd_rows, prose, values

# All credentials here are made up for the test.
KEY = "AKIA" + "ABCDEFGHIJKLMNOP"
HEX = "0123456789abcdef" * 2
ISSUED = "ghp_" + "a1B2c3D4e5F6" * 3


def spans_of(found) -> dict:
    return {r["doc_id"]: r["spans"] for r in found.select("doc_id", joined_spans(F.col("spans")).alias("spans")).collect()}


def test_secrets_and_their_places(spark):
    texts = {1: f"é password = 'hunter2x' and {KEY}", 2: f"🙂 Token: {HEX}.", 3: "secret=short token = abc", 4: f"use {ISSUED} here",
             5: 'secret: token" : abcdefgh', 6: f"API_KEY={KEY} API_KEY={KEY}", 7: "AKIASHORT deadbeef"}
    found = spans_of(find_secrets(documents(spark, list(texts.items()))))
    patterns = [("assign", r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for doc, text in texts.items():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, group, least) in enumerate(patterns)
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        if doc == 4:
            spans = [(0, 0, f"issued:4:{4 + len(ISSUED)}")]
        assert found[doc] == ",".join(s for _, _, s in spans)


def test_widely_copied_examples_are_told_apart(spark):
    rows = [(i, f"key {ISSUED} and {HEX}", "en", f"owner{i}") for i in range(5)] + [(9, f"key {ISSUED[:-1]}9 end", "en", "owner1")]
    found = find_secrets(documents(spark, rows))
    assert spans_of(found)[0] == f"hex:{9 + len(ISSUED)}:{9 + len(ISSUED) + len(HEX)}"
    assert spans_of(found)[9].startswith("issued:4:")
    assert {s["owners"] for s in found.filter("doc_id = 0").first()["spans"]} == {5}


def test_secrets_of_odd_rows(spark):
    assert sorted(map(str, spans_of(find_secrets(odd_documents(spark))))) == sorted({str(r[0]) for r in odd_rows()})
    assert find_secrets(odd_documents(spark)).count() == len(odd_rows())
    assert find_secrets(documents(spark, [])).count() == 0


def targets_by_hand(sizes: dict, share: float = 1.5) -> dict:
    """Deals out the total by weight, and what exceeds a cap again, until none does."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    capped: dict = {}
    while True:
        rest, free = share * sum(sizes.values()) - sum(capped.values()), [n for n in names if n not in capped]
        dealt = {n: rest * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if dealt[n] > 2 * sizes[n] + 1e-9]
        if not over:
            return capped | dealt
        capped |= {n: 2 * sizes[n] for n in over}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i}": draw.choice([1, 10, 100, 1000]) * draw.randint(1, 9) for i in range(11)} | {None: 70}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(targets_by_hand(sizes))


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 1 + i * 31 % 400), "en", f"s{i % 4}" if i % 9 else None) for i in range(600)]
    found = mix_sources(documents(spark, rows)).cache()
    assert values(found, "doc_id", "size") == [(r[0], len(r[1].split())) for r in rows]
    sources = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    assert {r["source"]: r["target"] for r in sources} == pytest.approx(targets_by_hand({r["source"]: r["size"] for r in sources}))
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] for r in sources)
    assert found.filter("taken > 2 * size OR taken <> copies * size").count() == 0
    again = mix_sources(documents(spark, rows[::-1]).repartition(5))
    assert values(again, "doc_id", "copies") == values(found, "doc_id", "copies")


def test_mix_takes_the_first_by_pareto_ratio(spark):
    rows = [(i, prose(i, 1 + i * 31 % 1500), "en", f"s{i % 3}") for i in range(500)]
    docs = documents(spark, rows)
    hashes = {r["doc_id"]: r["h"] for r in docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text").alias("h")).collect()}
    found = {r["doc_id"]: r for r in mix_sources(docs).collect()}

    def ratio(i: int) -> float:
        u = ((hashes[i] % (1 << 64) >> 11) + 0.5) / (1 << 53)
        return u / (1 - u) / min(found[i]["size"], 1000)

    sizes = []
    for source in ("s0", "s1", "s2"):
        own = sorted((i for i, *_, s in rows if s == source), key=ratio)
        whole = int(found[own[0]]["target"] // found[own[0]]["source_size"])
        wanted, before, expected = found[own[0]]["target"] - whole * found[own[0]]["source_size"], 0, set()
        for i in own:
            if before + found[i]["size"] / 2 < wanted:
                expected.add(i)
            before += found[i]["size"]
        taken = {i for i in own if found[i]["copies"] > whole}
        # One document may change sides to meet the target.
        assert len(taken ^ expected) <= 1
        sizes += [(found[i]["size"], i in taken) for i in own if 0 < len(taken) < len(own)]
    mean = lambda side: np.mean([size for size, taken in sizes if taken == side])
    assert mean(True) > mean(False)


def test_mix_of_odd_rows(spark):
    found = mix_sources(odd_documents(spark))
    assert sorted(r["size"] for r in found.collect()) == sorted(len(re.findall("[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows())
    assert mix_sources(documents(spark, [])).count() == 0
    assert mix_sources(documents(spark, [(1, None)])).first()["taken"] == 0


LETTERS = {"de": "enrstußäüg", "en": "thewandyio", "es": "aosñcióldr", "fr": "eéèçaulqtx"}


def speech(language: str, seed: object, words: int = 40) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(LETTERS[language], range(10, 0, -1), k=draw.randint(2, 8))) for _ in range(words))


def test_language_of_held_out_documents(spark):
    # A tenth is declared wrongly, and the text has to win.
    rows = [(i, speech(k, i), k if i % 10 else "en", f"www.{k}{i % 5}.example.{k if i % 2 else 'com'}") for k in LETTERS for i in range(150)]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    found = {r["doc_id"]: r for r in language_id.identify_languages(documents(spark, rows), per_language=50).collect()}
    right = [found[n]["language"] == list(LETTERS)[n // 150] for n in found]
    assert sum(right) >= 0.98 * len(rows) and all(r["accepted"] for r in found.values())


def test_texts_in_other_languages_are_rejected(spark):
    rows = [(i, speech(k, i), k, "s1") for i, k in enumerate([*LETTERS] * 300)]
    draw = random.Random(3)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрсту", "aąbcćdeęiklłmńosśwyzż", "今朝市場行新鮮野菜買雨降", "äaikltnsöeuyvm"]
    others = [" ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(60)) for letters in alphabets * 10]
    others.append("Сегодня утром мы пошли на рынок и купили свежие овощи, хлеб и молоко. Потом пошёл дождь.")
    others.append("Dzisiaj rano poszliśmy na targ i kupiliśmy świeże warzywa, chleb oraz mleko. Potem padał deszcz.")
    # A few are declared wrongly.
    rows += [(-1 - i, text, None if i % 11 else "en", "s1") for i, text in enumerate(others)]
    found = language_id.identify_languages(documents(spark, rows)).select("doc_id", "language", "accepted").collect()
    assert {r["doc_id"] >= 0 for r in found if r["accepted"]} == {True}
    assert sum(r["accepted"] for r in found) == 1200 and {r["language"] for r in found if not r["accepted"]} == {None}


def test_host_priors_lean_on_their_suffix(spark):
    likelihoods = lambda best: [0.0 if i == best else -5.0 for i in range(4)] + [9.0]
    rows = [("big.de", "de", likelihoods(0))] * 200 + [("new.de", "de", likelihoods(1))] + [("big.com", "com", likelihoods(1))] * 200
    priors = {r["host"]: r["prior"] for r in language_id.host_priors(
        spark.createDataFrame(rows, "host string, suffix string, likelihoods array<double>")).collect()}
    assert all(sum(p) == pytest.approx(1) for p in priors.values())
    assert priors["new.de"][0] > 0.8 and priors["big.com"][1] > 0.9


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = language_id.identify_languages(docs)
    assert values(found, "doc_id", "declared", "address") == values(docs, "doc_id", "lang", "source")
    # Null, empty and white texts have no language.
    assert {(r["language"], r["accepted"]) for r in found.filter("doc_id IN (3, 4, 5)").collect()} == {(None, False)}
    assert language_id.identify_languages(documents(spark, [])).count() == 0


def test_language_probability_by_hand(spark):
    rows = [(i, speech(k, i, 3), k if i % 3 else None, f"{k}{i % 2}.example.{'de' if i % 5 else 'com'}") for i, k in enumerate([*LETTERS] * 30)]
    docs = documents(spark, rows)
    model, names = language_id.fit_text_model(docs), language_id.LANGUAGES
    heard = {i: [*(sum(model[:, s] for s in language_id._slots(text.encode())) / 4), len(text)] for i, text, *_ in rows}
    strange = {i: math.exp(h[4]) * 1e-3 / (1 - 1e-3) for i, h in heard.items()}
    counts: dict[tuple, list] = {}
    for i, _, _, host in rows:
        if strange[i] < 1:
            for level in ((), (host.split(".")[-1],), (host.split(".")[-1], host)):
                counts.setdefault(level, [0] * 4)[int(np.argmax(heard[i][:4]))] += 1
    found = {r["doc_id"]: r["probability"] for r in language_id.identify_languages(docs).collect()}
    for i, _, declared, host in rows:
        prior, suffix = [1 / 4] * 4, host.split(".")[-1]
        for level in ((), (suffix,), (suffix, host)):
            n = counts.get(level, [0] * 4)
            prior = [(a + 20 * p) / (sum(n) + 20) for a, p in zip(n, prior)]
        chance = [math.exp(h - max(heard[i][:4])) * p * math.prod(
            (0.9 if said == k else 0.1 / 3) if said in names else 1 for said in (declared, {"de": "de"}.get(suffix)))
            for h, p, k in zip(heard[i], prior, names)]
        assert found[i] == pytest.approx(max(chance) / sum(chance) / (1 + strange[i]), rel=1e-3)


@pytest.fixture(scope="module")
def field():
    return fit_field(labelled_pages(400, seed=1))


def test_main_text_of_held_out_pages(field):
    right = total = 0
    for page, text in labelled_pages(150, seed=2):
        blocks = leaf_blocks(page)
        main, chosen = set(text.split("\n\n")), set(field.main_blocks(blocks))
        for block in blocks:
            right += (block.text in main) == (block in chosen)
            total += 1
    assert right / total > 0.98


@pytest.mark.parametrize("container", ["", "div", "section", "center", "div class=prose", "div class=blog", "div itemprop=articleBody",
                                       "div class=markdown-body", "div id=mw-content-text", "div id=story"])
def test_articles_in_containers_that_say_little(field, container):
    paragraphs = ["The council met on Tuesday to talk about a new bridge. Several members spoke against it.",
                  "A vote was put off until the spring, when the costs will be known."]
    article = "<h1>New bridge put off</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    article = f"<{container}>{article}</{container.split(' ')[0]}>" if container else article
    page = f"""<body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>{article}
      <div class=comments><h3>Comments</h3><p>I think this is wrong. They should build it.</p></div><footer><p>&copy; The Paper</p></footer></body>"""
    assert field.main_text(page) == "\n\n".join(["New bridge put off", *paragraphs])


def test_labelling_is_the_best_of_all(field):
    for page, _ in labelled_pages(60, seed=3):
        blocks = leaf_blocks(page)[:9]
        alone = []
        for block in blocks:
            features = [*_place_features(block.within), *_text_features(block)]
            alone.append(sum(field.weights.get(f, 0.0) for f in features))
        score = lambda labels: (sum(a for a, label in zip(alone, labels) if label)
                                + sum(field.pairs[pair] for pair in zip(labels, labels[1:])))
        best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
        assert field.main_blocks(blocks) == [b for b, label in zip(blocks, best) if label]


def test_very_deep_pages(field):
    assert len(leaf_blocks("<div><span>x" * 50_000 + "</b></i>" * 50_000)) == 50_000
    field.main_text("<div class=a>x" * 50_000)


@pytest.mark.parametrize("markup, text", [
    ("<svg-icon name=x></svg-icon>", ""), ("<video-player src=a></video-player>", ""), ("<title-bar>new</title-bar>", "new"),
    ("<video src=a>", ""), ("<object data=a><canvas>", ""), ("<audio src=a> or <audio src=b>no sound</audio>", "or"),
    ("<svg><title>no</title><svg></svg><text>no</text></svg>", ""), ("<video><!-- </video> -->no</video>", ""), ("<SVG/>", ""),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding=tex>no</annotation></math>", "x=1"),
    ("<script>'<p>no</p>'</script >", ""), ("<template><p>no</p></template>", "")])
def test_only_hidden_elements_are_left_out(markup, text):
    blocks = [b.text for b in leaf_blocks(f"<p>One {markup} two</p><p>Three</p>")]
    assert blocks == [" ".join(f"One {text} two".split()), "Three"]
    assert [b.text for b in leaf_blocks("<p>One</p><script>no <p>no</p>")] == ["One"]


def test_main_text_of_a_page(spark, field):
    page = """<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style><script>if (a < b) "</p>"</script></head><body>
      <div class="cookie-banner"><p>We use cookies. Accept all of them?</p></div>
      <nav><ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul></nav>
      <article><h1>Caf&eacute; &amp; cake</h1><p>The first  paragraph,<br>with a break.<p>A second one &lt;tagged&gt;, longer than the first.
      <aside class="related"><a href="/x">Read this too</a></aside><p>And the <b>last</b> one, which ends the story.</p></article>
      <section id="comments"><h3>Comments</h3><p>I liked this story a lot, thank you for writing it.</p></section>
      <form><label>Name</label><button>Send</button></form><footer>&copy; Shop</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<script>x"), (1, page)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 AS text"), field).collect()
    expected = "\n\n".join(["Café & cake", "The first paragraph, with a break.", "A second one <tagged>, longer than the first.",
                            "And the last one, which ends the story."])
    assert [r["text"] for r in found][::5] == [expected] * 2 and found[0]["n_chars"] == len(expected)
    assert {r["text"] for r in found[1:5]} == {""}
    # A table without rows, and columns named like those that are added.
    empty = spark.createDataFrame([], "page_id long, url string, html string, text string, n_chars long")
    assert extract_main_text(empty, field).columns == empty.columns and extract_main_text(empty, field).count() == 0


def vectors(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def nearest_by_hand(ids: np.ndarray, points: np.ndarray, at: int, k: int) -> list[int]:
    scores = (points * points[at]).sum(axis=1)
    return [int(ids[i]) for i in np.lexsort([ids, -scores]) if i != at][:k]


@pytest.mark.parametrize("shard", [8_192, 60])
def test_search_is_exact_at_factor_one(spark, shard):
    draw = np.random.default_rng(5)
    points = (draw.normal(size=(900, 12)) * draw.uniform(0.2, 3, (900, 1))).astype(np.float32)
    points[100:160] = points[7]  # many equal vectors, so ties abound
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = vectors(spark, rows + rows[:5])
    found: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=20, shard=shard).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {i: nearest_by_hand(np.arange(900), points.astype(float), i, 20) for i in range(0, 900, 20)}


def test_relaxed_search_keeps_nine_of_ten():
    draw = np.random.default_rng(6)
    points = draw.normal(size=(40, 32)).repeat(100, axis=0) + draw.normal(size=(4000, 32)) * 0.7
    tree = VantagePointTree(points)
    exact, relaxed = (tree.search(points[::40], 20, factor)[1] for factor in (1.0, 1.3))
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(exact, relaxed)]) >= 0.9


def test_queries_search_few_cells_of_grouped_vectors():
    draw = np.random.default_rng(8)
    points = draw.normal(size=(64, 32)).repeat(100, axis=0) + draw.normal(size=(6400, 32)) * 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pivots = points[draw.choice(len(points), 32, replace=False)]
    places, products = (points @ pivots.T).argmax(axis=1), points[::50] @ points.T
    last = np.sort(products, axis=1)[:, -20]
    worth = cells_to_search(pivots, np.ones(32), points[::50], last)
    assert len(set(places)) > 24 and worth.mean() < 0.2
    # No cell with one of the nearest is left out.
    assert all(worth[i, places[products[i] >= last[i]]].all() for i in range(len(worth)))


@pytest.mark.parametrize("lengths", ["one long", "one tiny", "varied"])
def test_relaxed_search_of_unequal_lengths(spark, lengths):
    draw = np.random.default_rng(7)
    points = draw.normal(size=(40, 32)).repeat(50, axis=0) + draw.normal(size=(2000, 32)) * 0.7
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points *= draw.lognormal(sigma=0.7, size=(2000, 1)) if lengths == "varied" else 1
    points[77] *= {"one long": 1e4, "one tiny": 1e-4}.get(lengths, 1)
    points = points.astype(np.float32)
    table = vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, table.filter("vec_id % 20 = 17"), factor=1.3).collect()}
    wanted = {(i, j) for i in range(17, 2000, 20) for j in nearest_by_hand(np.arange(2000), points.astype(float), i, 20)}
    assert len(found & wanted) >= 0.95 * len(wanted)


def test_search_leaves_out_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (8, [2.0]), (9, [])]
    table = vectors(spark, rows)
    assert values(nearest_neighbours(table, table), "query_id", "rank", "vec_id", "score") == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert values(nearest_neighbours(table, table, shard=1), "query_id", "rank", "vec_id", "score") == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_on_odd_rows(spark):
    docs = documents(spark, odd_rows() + [(100 + i, speech("en", i, 60)) for i in range(30)])
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > 30
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_pipeline_keeps_columns_of_any_name_and_takes_empty_tables(spark):
    docs = odd_documents(spark)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() == 0
