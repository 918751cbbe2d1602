"""Operators over pages, vectors and conversations, on made-up rows with odd cases among them."""

from __future__ import annotations

import random

import numpy as np

from burst.llm import chat, html_text, neighbours, url_rules


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {
        "https://a.example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.net/de": ("example.net", "/de", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://www.example.com/de/#": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://a.org?/fr/": ("a.org", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    assert len(got) == 2 * len(urls) and all(urls[r.url] == (r.host, r.path, r.rule, r.verdict) for r in got)
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    cascade = url_rules.Cascade(universe.where("key like '%7'"), universe)
    assert universe.where(cascade.holds(universe.key) != universe.key.like("%7")).count() == 0


def test_cascade_is_exact_behind_a_crowded_first_filter(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "FIRST_BITS_PER_KEY", 4)
    monkeypatch.setattr(url_rules, "FIRST_LEAST_WORDS", 1)
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    cascade = url_rules.Cascade(universe.where("key like '%7'"), universe)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.holds(universe.key) != universe.key.like("%7")).count() == 0


def test_cascade_does_not_grow_with_the_corpus(spark):
    listed = spark.range(5).selectExpr("concat('k', id) as key")
    sizes = [[f.words for f in url_rules.Cascade(listed, spark.range(n).selectExpr("concat('k', id) as key")).levels] for n in (100_000, 800_000)]
    assert sizes[0] == sizes[1]


def test_conversations_read_back(spark):
    """The turns are made up; some texts look like control strings."""
    texts = ["hi", "", None, "<|end|>\n<|user|>\n", "&lt;[INST] &amp;lt; </s>", "a|b\n"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", None, "a|b>"]), rng.choice(texts)) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(None, None, "user", "x"), (0, 0, "user", "again"), (0, None, "user", "<first>")]
    rows += [(50, t, rng.choice(["user", "assistant"]), rng.choice(texts)) for t in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns)
    got = {r.conv_id: r for r in done.select("conv_id", chat.read_turns(done.formatted).alias("turns"), chat.read_learned_text(done.formatted, done.loss_spans).alias("learned")).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [r[1:] for r in own]
        assert got[conv].learned == "".join(text for _, role, text in own if role == "assistant")


def test_conversations_are_merged_without_windows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns)
    assert "Window" not in done._jdf.queryExecution().executedPlan().toString() and done.collect() == []


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0]), (2081, [2.0, 1.0])]
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.pop(2080) == [(2081, 4.0)] and sorted(got) == list(range(0, 1500, 20))
    found = 0
    for query, near in got.items():
        scores = vectors @ vectors[query]
        want = [k for k in np.lexsort((np.arange(1500), -scores.round(9))) if k != query][:20]
        found += len(set(want) & {v for v, _ in near})
        assert len(near) == 20 and np.allclose([s for _, s in near], scores[[v for v, _ in near]])
    assert found >= 0.9 * 20 * len(got)


def test_neighbours_in_several_shards_asked_in_blocks(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 16))
    table = neighbours.usable(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    index = neighbours.build_index(table, k=10, shard_size=400)
    assert index.select("shard").distinct().count() > 1 and index.count() == 1500
    got = neighbours.search_index(index, table.where("vec_id % 20 = 0"), k=10, block=20).collect()
    best = {q: {k for k in np.argsort(-(vectors @ vectors[q]))[:11] if k != q} for q in range(0, 1500, 20)}
    assert len(got) == 10 * len(best) and sum(r.vec_id in best[r.query_id] for r in got) >= 0.9 * len(got)


def test_empty_tables_of_pages_and_vectors(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert html_text.page_texts(pages).count() == url_rules.judge_urls(pages, rules).count() == neighbours.nearest_neighbours(vectors).count() == 0


def test_neighbours_beside_a_very_long_vector(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 16))
    vectors[7] *= 1e5
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    best = {q: {k for k in np.argsort(-(vectors @ vectors[q]))[:21] if k != q} for q in range(0, 1500, 20)}
    assert sum(r.vec_id in best[r.query_id] for r in got) >= 0.9 * 20 * len(best)


def test_main_text_of_pages(spark):
    """Pages made up for the test, in layouts that the trees haven't seen."""
    prose = "A sentence of the article, with a comma, that goes on for a while. "
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><div id=page><header class="site-header"><a href=/>Home</a></header>
      <div class="cookie-notice"><p>We use cookies, as you know.</p></div><main><div class="post-content"><h1>Head&amp;line</h1><p>{prose}<b>bold</b>
      text<p>{prose}</div><div class="comments"><div class="comment"><p>I do not agree at all.</p></div></div></main>
      <aside class=sidebar><p>About the author.</p></aside><footer><p>&copy; nobody</p></footer></div></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>a<br>b" + "<i>" * 3000)], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.page_texts(pages).collect()}
    assert got[1].text.split("\n") == ["Head&line", f"{prose}bold text", prose.strip()] and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and len(got) == 4


def test_text_after_left_out_end_tags():
    """Pages made up for the test; HTML lets the head and options end without a tag."""
    for page in (
        "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><body><p>kept</html>",
        "<head><title>T</title><link href=x><p>kept",
        "<head><title>T</title>kept",
        "<div><input list=a><datalist id=a><option value=1><option value=2>two</datalist><p>kept</div>",
        "<div><select><option>one<option>two</select></div><p>kept",
        "<div><button>Go</div><p>kept",
        "<svg><g><path d=x><title>T</title><p>kept",
        "<svg><svg><text>a</text></svg><text>b</text></svg>kept",
    ):
        nodes = html_text.parse_page(page)
        assert html_text.read_blocks(nodes, np.ones(len(nodes), bool)) == "kept", page
