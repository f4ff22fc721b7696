"""Tests for main text extraction on synthetic sites and malformed pages."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazemill.llm import jobs, templates
from hazemill.llm.addresses import extract_registered_domain, extract_host, extract_tld
from hazemill.llm.markup import ParsedPage
from hazemill.operators import skew
from tests.llm.corpus import index_by_id, make_random_words, make_web_pages_df


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("plain a < b &amp; c", "plain a < b & c"),
        (
            "<p>in<b>li</b>ne\n  text<br>more<p>&lt;p&gt; &#233;&amp;amp;",
            "inline text more\n\n<p> é&amp;",
        ),
        (
            '<title>t</title><script>var a="</p><p>";</script><STYLE>p{}</style><!-- <p>c</p> -->x',
            "x",
        ),
        ('<p title="a > b">x<div>y</div>z', "x\n\ny\n\nz"),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            "<p>lead</p><article><header><h1>T</h1></header>x<div id=userComments><p>c</div>y</article>",
            "T\n\nx\n\ny",
        ),
        (
            '<div class="page has-sidebar"><div class="cookie-notice">c</div><p hidden>h<p>x</div>',
            "x",
        ),
        ("<form class=sidebar-layout>f<main>x</main>f</form>", "x"),
        (
            "<ul><li><a href=/>Home</a><li class=ad>buy<li>see <a href=/>this</a></ul>",
            "see this",
        ),
        (
            "<table><tr><td class=menu>m<td>one<tr><td>two</table><script>never closed",
            "one\n\ntwo",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert ParsedPage(markup).main_text() == text


def test_deeply_nested_and_unclosed_markup_does_not_hit_recursion_limit():
    assert (
        ParsedPage(
            "<div><b>" * 30_000 + "x" + "</i>" * 30_000 + '<a b="' * 30_000
        ).main_text()
        == "x"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<li>",
                "<nav>",
                "</div>",
                "<div>",
                "<",
                ">",
                '"',
                "a ",
                "<!--",
                "&",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = ParsedPage("".join(fragments)).main_text()
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_removes_only_subtrees_recurring_within_the_same_host(
    spark, like_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(templates, "PAGES_PER_PART", 5)
    articles = make_random_words(random.Random(1), 30)
    pages = {}
    for i, article in enumerate(articles[:20]):
        quote = ["A much quoted line"] * (i % 4 == 0)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in [article, *quote])
        markup = f'<div id="x{i}"><p>Welcome</p><p>Since 1990</p></div><div>{body}<p>Thanks for reading</p></div>'
        pages[f"https://News.example:8080/{i}", markup] = "\n\n".join([article, *quote])
    for i, article in enumerate(articles[20:]):
        quote = ["Quoted"] * (i % 2)
        markup = f"<article><p>{'<p>'.join([article, *quote])}<p>Follow us</article>"
        pages[f"https://blog.example/{i}", markup] = "\n\n".join([article, *quote])
    pages |= {
        (f"https://mirror.example/{i}", "<p>One story</p>"): "One story"
        for i in range(9)
    }
    pages |= {
        (url, "<p>Welcome</p>"): "Welcome" for url in ("https://other.example", None)
    } | {("?", None): ""}
    rows = index_by_id(
        templates.extract_main_text(make_web_pages_df(spark, pages)), "page_id"
    )
    assert rows == {
        page_id: (page_id, url, text, len(text))
        for page_id, ((url, _), text) in enumerate(pages.items())
    }


def test_removes_per_section_templates_on_large_host(spark):
    pages, expected = [], []
    for i, article in enumerate(make_random_words(random.Random(2), 180)):
        section_label = f"Edition {i % 3}"
        pages.append(
            (f"https://news.example/{i}", f"<div>{section_label}</div><p>{article}</p>")
        )
        pages.append(
            (
                f"https://blog.example/{i}",
                f"<article><p>{section_label}<p>{article}</article>",
            )
        )
        expected += [article, f"{section_label}\n\n{article}"]
    rows = index_by_id(
        templates.extract_main_text(make_web_pages_df(spark, pages)), "page_id"
    )
    assert [rows[page_id].text for page_id in range(len(pages))] == expected


def test_job_extracts_article_text_from_each_page(spark, medium):
    rows = index_by_id(jobs.page_texts(spark, medium), "page_id")
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert rows[page["page_id"]].text == "\n\n".join(filter(None, blocks))


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = {
        "HTTPS://user:x@WWW.Shop.example.co.uk.:80/a?b": (
            "www.shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "blog.example.de/x@y": ("blog.example.de", "example.de", "de"),
        "http://192.0.2.7#top": ("192.0.2.7", "192.0.2.7", None),
        "http:///": (None, None, None),
        None: (None, None, None),
    }
    host = extract_host(F.col("url"))
    parsed_df = make_web_pages_df(spark, [(url, "") for url in expected]).select(
        "url", host, extract_registered_domain(host), extract_tld(host)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected
