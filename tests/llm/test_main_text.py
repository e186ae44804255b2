"""Main texts of made-up pages with clutter of every kind, and of the stored pages."""

import re
from html import unescape

import pytest

from salesframe.llm.main_text import main_text, main_text_column, run_page_texts
from pyspark.sql import functions as F

LONG = "A sentence, with commas, that is long enough to count as text."
MENU = "<ul class=menu><li><a href=/>Home, and all that belongs to it</a><li><a href=/b>Blog</a></ul>"
SIDE = "<div id='sidebar'><p>Also read, if you like, these other stories, old and new.</p></div>"


@pytest.mark.parametrize("page", [
    "<body><header><p>{L}</p></header>{M}<article><header><h1>T</h1></header><p>{L}</p><p>b &lt; c</article>{S}",
    "<body><div class='has-sidebar'><div><h2>T</h2><div class=post><p>{L}<p>b\n &#60;&nbsp;c</div></div>{S}</div>{M}",
    "<main><h1>T</h1><p>{L}</p><form><p>{L}</p></form><script>'<p>'</script><div>b &lt; c</div></main><footer>{L}",
    "<div class=cookie-notice>{L}</div><article><h1>T<p>{L}<div class=ad>{L}</div><p><b>b &lt;</b> c</article>"
    "<section class='comments'><article class=comment><p>{L}</p></article></section>",
])
def test_only_the_article_stays(page):
    html = page.replace("{L}", LONG).replace("{M}", MENU).replace("{S}", SIDE)
    assert main_text(html) == f"T\n{LONG}\nb < c"


@pytest.mark.parametrize("page", [
    "<body>{M}<div><section>{P}</section>bare<section><p>{L}</p></section><p>short</p>{U}</div>{S}",
    "<body>{M}<div><div><div>{P}</div></div>bare<div><div><p>{L}</p></div><p>short</p></div>{U}</div>{S}",
])
def test_an_article_in_several_elements_stays_whole(page):
    links = "<ul><li><a href=/1>Another story, to be read elsewhere</a><li><a href=/2>One more</a></ul>"
    html = page.replace("{P}", f"<p>{LONG * 5}</p>" * 10).replace("{L}", LONG).replace("{M}", MENU).replace("{S}", SIDE)
    assert main_text(html.replace("{U}", links)) == "\n".join([LONG * 5] * 10 + ["bare", LONG, "short"])


@pytest.mark.parametrize("body, kept", [
    ('<h2 id="social-history">Social history</h2><p>{L}</p><h2 id="form">Form</h2>', ["Social history", LONG, "Form"]),
    ('<section id="related-work"><p>{L}</p></section><div id="comments-list"><p>{L}</p></div>', [LONG]),
    ("<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be a number.</p>", ["Let x be a number."]),
])
def test_names_from_headings_and_formulas_stay(body, kept):
    body = body.replace("{L}", LONG)
    assert main_text(f"<article><p>{LONG}</p>{body}</article>") == "\n".join([LONG, *kept])
    assert main_text(f"{MENU}<div><p>{LONG}</p>{body}</div>{SIDE}") == "\n".join([LONG, *kept])


def test_a_short_ending_stays():
    assert main_text(f"<body>{MENU}<div><div><p>{LONG}</p><p>{LONG}</p></div><p>Short ending.</p></div>{SIDE}") == f"{LONG}\n{LONG}\nShort ending."


def test_odd_pages(spark):
    pages = [None, "", "plain, text", "<p>open < tag", "<!-- x", "<script>x", "</p></div>", MENU, "<div>" * 50_000 + "deep",
             "<p>" + "word " * 100_000, '<p title="a>b">c</p>']
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, text string")
    got = [r[1] for r in rows.select("i", main_text_column(F.col("text"))).orderBy("i").collect()]
    assert got == ["", "", "plain, text", "open < tag", "", "", "", "", "deep", ("word " * 100_000).strip(), "c"]
    assert rows.limit(0).select(main_text_column(F.col("text"))).count() == 0


def test_stored_pages(spark, odd):
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(odd + "/pages.parquet").collect()}
    rows = run_page_texts(spark, odd).collect()
    assert {r["page_id"] for r in rows} == set(html)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", html[r["page_id"]] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article[1]).replace("<br>", " ")) if article else []
        want = "\n".join(" ".join(unescape(b).split()) for b in blocks if unescape(b).strip())
        assert (r["text"], r["n_chars"]) == (want, len(want))
