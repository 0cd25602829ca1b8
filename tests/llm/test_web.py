"""Page text on hand-written pages, archives by round trip, and vector search against brute force."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm.page_text import common_lines, extract_main_text, page_lines
from latewatch.llm.vector_search import nearest_vectors
from latewatch.llm.web_archive import read_captures, write_archive

PAGES = "page_id long, url string, html string"


def test_article_text(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav>
      <header>Site</header><div class="cookie-notice">Accept</div><article><h1>Title &amp;amp; more</h1><p>One <b>bo</b>ld
      line<br>goes&nbsp;on<p>1 < 2 &lt;p&gt;<script>var a = "</p><p>no";</script><aside>Also read</aside><form>Mail</form>
      <blockquote>Quoted</blockquote><div id="comments"><p>First!</p></div></article><footer>Imprint</footer>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (None, "http://a.example/1", page), (1, "http://a.example/1", page)]
    docs = spark.createDataFrame(rows, PAGES).withColumn("text", F.lit("clash"))
    want = "Title &amp; more\nOne bold line goes on\n1 < 2 <p>\nQuoted"
    got = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, want, len(want))] * 2 + [(None, want, len(want)), (2, "", 0), (3, "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_template_lines_go_where_markup_names_no_article(spark):
    def page(*own):
        return "".join(f"<div>{line}</div>" for line in ["Our site", "Start", *own, "Call us"])

    rows = [(1, "http://h.example/a/1", page("Text one", "Start")), (2, "http://h.example/a/2?x=1", page("Text two")),
            (3, "http://h.example/a/3", page("Text three")), (4, "http://other.example/", page("Alone"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert got == {1: "Text one\nStart", 2: "Text two", 3: "Text three", 4: "Our site\nStart\nAlone\nCall us"}


def test_template_lines_go_inside_articles_too(spark):
    page = "<article><h1>{0}</h1><p>Quoted by all.</p><div>Sign up now</div><div>More on {0}</div></article>Call us"
    rows = [(i, f"http://h.example/{i}", page.format(name)) for i, name in enumerate(["One", "Two", "Three"])]
    got = sorted((r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows + rows[:1], PAGES)).collect())
    texts = [(i, f"{name}\nQuoted by all.\nMore on {name}") for i, name in enumerate(["One", "Two", "Three"])]
    assert got == texts[:1] + texts


def test_template_lines_go_at_the_edges_of_partitions(spark):
    rows = [(i, f"http://h.example/{i}", f"<div>Our site</div><div>Text {i}</div><div>Call us</div>") for i in range(10, 22)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few pages share one partition
    try:
        got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {i: f"Text {i}" for i, _, _ in rows}


def test_an_article_in_a_wrapper_named_like_an_aside_is_kept():
    page = """<div class="content-sidebar-wrap"><p>Menu</p><main><p>Text</p><div class="share">Share</div></main></div>
      <div class="related-posts"><article>Other</article></div><div id="comments"><article>First!</article></div>"""
    assert page_lines(page) == (["Text"], True)


def test_an_article_may_have_a_name_like_an_aside():
    for opening in ('main class="content has-sidebar"', 'article class="post social-share"', 'article class="post comments-open"'):
        name = opening.split()[0]
        assert page_lines(f"<nav>Menu</nav><{opening}><p>The text.</p></{name}>") == (["The text."], True)
    page = '<article><p>The text.</p><article class="comment"><p>First!</p></article></article>'
    assert page_lines(page) == (["The text."], True)


def test_stray_closing_tags_cost_nothing():
    started = time.process_time()
    assert page_lines("<div>" * 20_000 + "</section>" * 20_000 + "Text") == (["Text"], False)
    assert time.process_time() - started < 2


def test_a_related_teaser_is_no_article(spark):
    page = '<div>Site name</div><p>{}</p><div class="related"><article>Read this too</article></div>'
    pages = [(i, f"http://a.example/{i}", page.format(text)) for i, text in enumerate(["One.", "Two.", "Three."])]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {0: "One.", 1: "Two.", 2: "Three."}


def test_common_lines_are_a_longest_subsequence():
    assert common_lines(list("abcxdef"), list("abcydez")) == {0, 1, 2, 4, 5}
    assert common_lines(list("aab"), list("ab")) == {0, 2}
    assert common_lines([], ["a"]) == set()


def test_archive_round_trip(spark, tmp_path):
    trap = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nx é𝒳"
    rows = [(4, "http://a/4", "same"), (2, "http://a/2\r\nX: 1", "same"), (9, None, "same"), (1, "u", trap), (3, "u", None),
            (5, "u", ""), (6, "u", "z" * 300_000), (None, "u", "no id")]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, PAGES).withColumn("digest", F.lit(1)), path)
    got = {r.page_id: r for r in read_captures(spark, path).collect()}
    assert len(got) == len(rows)
    first = {4: 2, 9: 2, 5: 3}
    for page_id, _, html in rows:
        capture, payload = got[page_id], (html or "").encode()
        assert capture.metadata.payload_bytes == len(payload)
        assert capture.response.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.metadata.first_page_id == first.get(page_id)
        assert capture.response.record_type == ("revisit" if page_id in first else "response")
        if page_id in first:
            assert capture.response.refers_to == got[first[page_id]].response.id
        else:
            assert bytes(capture.response.payload) == payload
        assert capture.request.id


def test_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "archive"))
    assert read_captures(spark, str(tmp_path / "archive")).count() == 0


def test_small_equal_payloads_can_all_be_kept(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab")], PAGES), str(tmp_path / "a"), least_revisit_bytes=3)
    assert {r.response.record_type for r in read_captures(spark, str(tmp_path / "a")).collect()} == {"response"}


def test_pages_that_share_an_id_are_captures_of_their_own(spark, tmp_path):
    rows = [(1, "u", "a"), (1, "v", "b"), (1, "w", "c"), (2, "x", "b"), (3, "y", "c"), (1, "w", "c"), (1, "s", "c")]
    write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    got = read_captures(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id, r.url, r.response.record_type, r.metadata.first_page_id or 0) for r in got) == sorted(
        (i, url, "response" if i == 1 else "revisit", 0 if i == 1 else 1) for i, url, _ in rows)
    by_url = {r.url: r.response for r in got}
    assert by_url["x"].refers_to == by_url["v"].id and by_url["y"].refers_to == by_url["s"].id
    assert len({r.response.id for r in got}) == len(set(rows))


def test_vectors_that_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (2, [0.1, 1.0]), (2, [0.1, 1.0]), (3, [1.0, 0.5]), (4, [0.5, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_vectors(table, table.filter("vec_id = 1"), k=2).orderBy("rank").collect():
        got.setdefault(r.query_vector, []).append((r.query_id, r["rank"], r.vec_id))
    assert sorted(got.values()) == [[(1, 1, 2), (1, 2, 3)], [(1, 1, 2), (1, 2, 4)]]


def test_vector_search_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 16))
    vectors = {i: (centres[i % 30] + 0.5 * random.standard_normal(16)).tolist() for i in range(1_500)}
    vectors |= {i: vectors[7] for i in range(1_500, 1_512)}
    odd = {2_000: None, 2_001: [], 2_002: [0.0] * 16, 2_003: [float("nan")] * 16, 2_004: [None] * 16, 2_005: [float("inf")] * 16,
           2_006: [1.0, 2.0], None: [1.0] * 16}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got: dict = {}
    for r in nearest_vectors(table, table.filter("vec_id % 50 = 0 or vec_id = 7 or vec_id > 1999")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    hits = 0
    for query, found in got.items():
        cosines = np.round(matrix @ matrix[np.searchsorted(ids, query)], 12)
        best = [i for i in np.lexsort((ids, -cosines)) if ids[i] != query][:5]
        hits += len({ids[i] for i in best} & {i for i, _ in found})
        assert [round(score, 9) for _, score in found] == sorted((round(score, 9) for _, score in found), reverse=True)
    assert set(got) == {i for i in vectors if i % 50 == 0 or i == 7} and hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[7]] == [1_500, 1_501, 1_502, 1_503, 1_504]
    assert got[7][0][1] == pytest.approx(1.0, abs=1e-12)
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    few = table.filter("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6
