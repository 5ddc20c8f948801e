"""Main text of web pages, on generated pages and made-up layouts."""

from __future__ import annotations

import html
import re

from rentgrid.llm import pages


def test_generated_pages_give_their_article(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    found = {row.page_id: row for row in pages.page_texts(spark, small_dir).collect()}
    assert len(found) == len(rows)
    for row in rows:
        article = re.search(r"(?s)<article>(.*)</article>", row.html)[1]
        text = " ".join(html.unescape(re.sub(r"</?(?:p|br|h1)>", " ", re.sub(r"</?b>", "", article))).split())
        assert (found[row.page_id].text, found[row.page_id].n_chars) == (text, len(text))


def test_layouts_without_an_article_element():
    page = ('<body><div id="top-menu"><a href=x>Home</a></div><div class="content"><h2>Title</h2><p>Long <b>wor</b>ds of the '
            'story &eacute;.</p><p>More of the story follows here.</p><div class="comments"><p>I like it</p></div></div></body>')
    assert pages.main_text(page) == "Title Long words of the story é. More of the story follows here."
    assert [pages.main_text(x) for x in (None, "", "<p", "a < b", "<div>" * 3000 + "deep")] == ["", "", "", "a < b", "deep"]


# Made-up story for the layouts below.
LONG = "<p>The tenants of the old house met in the yard, and each of them told how the roof had come to leak.</p>"
TEXT = LONG[3:-4]


def test_text_spread_over_articles_is_kept_whole():
    page = f"<main><article>{LONG * 3}</article><article><h2>Part two</h2>{LONG}</article><article>{LONG * 2}</article></main>"
    assert pages.main_text(page) == " ".join([TEXT] * 3 + ["Part two"] + [TEXT] * 3)


def test_thin_links_in_an_article_are_left_out():
    links = "<ul class=x1><li><a href=a>Other</a><li><a href=b>More</a></ul><div class=x2><a href=c>Offer of the day</a></div>"
    assert pages.main_text(f"<article>{LONG * 3}{links}<ul><li>a roof<li>a yard</ul></article>") == " ".join(
        [TEXT] * 3 + ["a roof a yard"])
    assert pages.main_text(f"<main>{links}<section>{LONG * 3}</section></main>") == " ".join([TEXT] * 3)


def test_marked_wrappers_keep_their_article():
    side = "<div class=sidebar><p>Buy a roof</p></div>"
    for start, end in [('<div class="content has-sidebar">', "</div>"), ('<div id="page" class="no-comments"><article>', "</article></div>"),
                       ("<form>", "</form>"), ("<div hidden>", "</div>")]:
        assert pages.main_text(f"<body>{start}{LONG * 2}{side}{end}{side}</body>") == f"{TEXT} {TEXT}", start


def test_long_comments_and_footers_beside_a_short_article_go():
    for marked in ("<section class=comments>{}</section>", "<footer>{}</footer>", "<div id=comments><article>{}</article></div>"):
        long = marked.format(LONG * 9)
        for short in (f"<article>{LONG}</article>", f"<div><h1>Roofs</h1>{LONG}</div>"):
            wanted = TEXT if "article" in short else f"Roofs {TEXT}"
            assert pages.main_text(f"<body>{short}{long}</body>") == wanted
            assert pages.main_text(f'<body><header><h1>The paper</h1></header><div class="has-sidebar">{short}{long}</div></body>') == wanted


def test_odd_tables(spark, tmp_path):
    rows = [(1, "a", None, "x", 1), (1, "a", None, "x", 1), (2, None, "", "y", 2), (3, "c", f"<p>{'long ' * 200_000}</p>", None, None)]
    for name, part in (("rows", rows), ("none", [])):
        frame = spark.createDataFrame(part, "page_id long, url string, html string, text string, n_chars int")
        frame.write.parquet(f"{tmp_path}/{name}/pages.parquet")
        found = sorted((row.page_id, row.n_chars) for row in pages.page_texts(spark, f"{tmp_path}/{name}").collect())
        assert found == [(1, 0), (1, 0), (2, 0), (3, 999_999)][: len(part)]
