"""Embeddings against brute force, and the main text of small pages."""

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import extraction, vectors
from clickpulse.llm.components import connected_components


def made_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = [(n, (centres[n % 12] + rng.normal(size=8) * 0.25).tolist(), n % 2) for n in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, None, 0), (203, [0.0] * 8, 0), (204, [float("nan")] * 8, 0),
             (205, [1.0, None], 0), (206, rows[0][1], None), (207, [1.0, 2.0], 0), (208, [2.0, 4.0], 0), (209, [], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 30)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rows, table = made_vectors(spark)
    unit = {n: np.float32(v) / np.linalg.norm(np.float32(v).astype(float)) for n, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {n: one for n, _, one in rows}
    near = {a: {b for b in unit if b != a and label[a] == label[b] and len(unit[a]) == len(unit[b])
                and float(unit[a].astype(float) @ unit[b].astype(float)) >= 0.93} for a in unit}
    group = {n: n for n, _, _ in rows}
    for _ in rows:
        group = {n: min([group[n], *(group[other] for other in near.get(n, ()))]) for n in group}
    got = {row["vec_id"]: (row["n_links"], row["component"]) for row in vectors.near_duplicate_vectors(table).collect()}
    assert got == {n: (len(near.get(n, ())), group[n]) for n in group}
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_nearest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 40)
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rng = np.random.default_rng(7)
    weights = rng.integers(-4, 5, size=(150, 6))
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(weights)], "vec_id long, weights array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vectors.nearest(table, table.where("vec_id % 10 = 0")).collect()}
    for query in range(0, 150, 10):
        score = weights @ weights[query]
        best = [int(n) for n in np.lexsort((np.arange(150), -score)) if n != query][:5]
        assert [got[query, rank + 1] for rank in range(5)] == [(n, int(score[n])) for n in best]
    assert vectors.nearest(table.limit(1), table.limit(1)).count() == 0
    assert vectors.nearest(table.limit(0), table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(8, 60)] + [(3, 3), (None, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(got.groupBy("component").count().collect()) == {100: 61, 7: 53}
    assert got.where(F.col("node") < F.col("component")).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>Big &amp; small</h1></header>
<p>One<br>two <b>three</b>
<p>Four &eacute;<aside>Ad</aside></article><section id="comments"><p>First!</p></section><footer>&copy;</footer></body>"""


def test_pages(spark):
    shared = "all rights are reserved by the owners of this site"
    open_page = "<body><p>{}</p><p>" + shared + "</p></body>"
    apples, pears = "apples ripen late in the year and keep until spring", "pears are picked before they are ripe and soon go soft"
    rows = [(1, "https://a.example/1", PAGE, 0), (2, None, None, 0), (3, "not a url", "", 0), (None, "https://b.example/", "<p>x", 0),
            (4, "http://c.example/1", open_page.format(apples), 0), (5, "http://c.example/2", open_page.format(pears), 0),
            (5, "http://c.example/2", open_page.format(pears), 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, part int")
    got = sorted((row["page_id"] or 0, row["text"]) for row in extraction.extract_main_text(pages).collect())
    assert got == [(0, "x"), (1, "Big & small\n\nOne two three\n\nFour é"), (2, ""), (3, ""), (4, apples), (5, pears), (5, pears)]
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


def test_names_do_not_rule_out_what_holds_the_article():
    story = "<p>Lead</p><article class='post comments-open'><p>Story</p><p class='share'>Share</p></article>"
    article = [(extraction.OPEN, "Lead"), (extraction.ARTICLE, "Story")]
    assert extraction.page_blocks(f"<html class='no-sidebar'><body class='single has-sidebar'>{story}</body></html>") == article
    assert extraction.page_blocks(f"<div class='layout no-sidebar'>{story}</div><div class='sidebar'>Links</div>") == article
    assert extraction.page_blocks(f"<div id='sidebar-layout'>{story}</div><p class='menu'>Left open") == article
    assert extraction.page_blocks("<main class='widget'><div class='social'><p>Lead</p><article>Story</article></div></main>") == [
        (extraction.ARTICLE, "Lead"), (extraction.ARTICLE, "Story")]
    assert extraction.page_blocks("<div class='layout no-sidebar'>One <b class='ad'>two<p>three</p>four</b> five</div>") == [
        (extraction.OPEN, "One"), (extraction.OPEN, "five")]


def test_what_few_pages_of_a_large_host_share_is_cut(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", 2)
    stories = {n: " ".join(f"w{n}x{i}" for i in range(20)) for n in range(60)}
    notice = "this notice stands on only three pages of the whole host"
    rows = [(n, f"http://large.example/{n}", f"<p>{stories[n]}</p>" + f"<p>{notice}</p>" * (n % 20 == 0)) for n in range(60)]
    rows += [(60, "http://other.example/", f"<p>{notice}</p>"), (61, "http://large.example/61", "<article>Own</article>"),
             (62, "http://large.example/62", f"<article>{notice} too</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extraction.extract_main_text(pages).collect()}
    assert got == stories | {60: notice, 61: "Own", 62: f"{notice} too"}


def test_markup_of_common_pages():
    def text(html):
        return [text for _, text in extraction.page_blocks(html)]

    story = "<h1>Story</h1><p>A long story about the town, its river and the people who live there.</p>"
    told = ["Story", "A long story about the town, its river and the people who live there."]
    assert text(f"<body><form id=aspnetForm><div class=menu>Home</div><article>{story}</article></form>") == told
    assert text(f"<body><form id=aspnetForm><div class=menu>Home</div><div>{story}</div></form>") == told
    assert text(f"<html><head><title>T</title><body>{story}") == told and text(f"<head><title>T</title>{story}") == told
    assert text(f"<article>{story}<div class='social-history'>Guilds</div><p id='notice-period'>Three weeks</p></article>") == [
        *told, "Guilds", "Three weeks"]
    assert text(f"<section class='ad-hoc'>Ad hoc</section>{story}") == ["Ad hoc", *told]
    assert text(f"<article><p class=ad>Buy!<div>More</div>{story}</article>") == ["More", *told]
    assert text(f"{story}<ul><li>One<li class=share>Share<li>Three</ul>") == [*told, "One", "Three"]
    for comments in ("<ol class='commentlist'><li><article class='comment-body'>First!</article></ol>",
                     "<div id='reader-replies'>First!</div>", "<div class='comments-area'><p>First!</div>"):
        assert text(f"<article>{story}</article>{comments}") == told and text(f"<div>{story}</div>{comments}") == told


def test_copies_of_a_story_keep_it_and_lose_the_boilerplate(spark):
    menu = "front page news sport culture weather travel letters archive contact help"
    stories = [" ".join(f"w{(n * 37 + i * i) % 1009}" for i in range(60)) for n in range(8)]
    rows = [(n, f"http://paper.example/{n}", f"<div><div>{menu}</div><div>{story}</div></div>") for n, story in enumerate(stories)]
    rows.append((100, "http://paper.example/0?print=1", f"<div>Print version</div><div>{stories[0]}</div>"))
    got = {row["page_id"]: row["text"] for row in extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(stories)) | {100: f"Print version\n\n{stories[0]}"}


def test_the_frame_of_a_host_leaves_its_articles_and_quotations_stay(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", 40)
    frame = "read more stories like this one every morning in our paper"
    quoted = "to be or not to be that is the question"
    stories = {n: " ".join(f"w{n}x{i}" for i in range(30)) for n in range(100)}
    rows = [(n, f"http://framed.example/{n}", f"<article><p>{story}</p><p>{frame}</p>" + f"<p>{quoted}</p>" * (n % 2) + "</article>")
            for n, story in stories.items()]
    rows += [(n, f"http://small.example/{n}", f"<article><p>{stories[n - 100]}</p><p>{frame}</p></article>") for n in range(100, 105)]
    rows += [(n, f"http://copies.example/{n}", f"<article><p>{stories[0]}</p><p>{frame}</p></article>") for n in range(200, 220)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extraction.extract_main_text(pages).collect()}
    assert got == ({n: f"{story}\n\n{quoted}" if n % 2 else story for n, story in stories.items()}
                   | {n: f"{stories[n - 100]}\n\n{frame}" for n in range(100, 105)}
                   | {n: f"{stories[0]}\n\n{frame}" for n in range(200, 220)})
