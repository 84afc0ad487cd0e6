import re
from collections import Counter
from html import unescape

import pytest

from hearthmart.llm.page_outline import Outline
from hearthmart.llm.queries import page_texts
from hearthmart.llm.site_templates import extract_main_text
from tests.comparison import rows_of
from tests.llm.corpus import (
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


# The malformed HTML is synthetic test data.
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; &#233;\n  b<b>c</b><br>d<p>e", "a &amp; é bc d e"),
        (
            "<title>t</title><script>var p='</p>';</script><style>p{}</style><!-- <p>x -->y",
            "y",
        ),
        (
            "<header>h</header>out<article><header><h1>T</h1></header>a<aside>s</aside>b</article><footer>f",
            "T a b",
        ),
        (
            "<main>a<form>f</form><section id=comments><article>c</article></section></main>out",
            "a",
        ),
        (
            "<div class='has-sidebar'><p title='1>0'>a <span class=ad><span>x</span>y</span>b</div>",
            "a b",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><P>1 < 2, see <a href=/>this</A>",
            "1 < 2, see this",
        ),
        (
            "<div hidden>x</div><div class='Cookie-Bar'>c</div><table><tr><td>a<td>b</table><p class=",
            "a b",
        ),
        ("<div>" * 20_000 + "deep<script>cut off", "deep"),
        (f"<h2 id=social-life>Social life</h2>&#{'9' * 5000};", "Social life \ufffd"),
    ],
    ids=range(9),
)
def test_extracts_main_text_from_html(html, text):
    assert Outline(html).main_text() == text


def test_unmarked_templates_are_learned_per_host(spark, tight_limits):
    def render_page(body):
        header = "<div><p>Welcome here</p><p>Open daily</p></div>"
        return f"{header}<div><p><b>Note</b> {body}</p><p>Tell a friend</p></div>"

    rows = [
        (
            n,
            f"https://{'BIG' if n % 2 else 'big'}.example:80/{n}",
            render_page(generate_text(n, 8)),
        )
        for n in range(40)
    ]
    rows += [(50, "http://other.example/", render_page("alone"))]
    rows += [
        (60 + n, f"http://copies.example/{n}", render_page("same")) for n in range(20)
    ]
    rows += [
        (100 + n, "http://few.example/", f"<article><p>Refrain</p><p>{n}</p></article>")
        for n in range(5)
    ]
    rows += [
        (
            200 + n,
            "http://many.example/",
            f"<article><p>Refrain</p><p>{n}</p></article>",
        )
        for n in range(15)
    ]
    texts = dict(rows_of(extract_main_text(pages(spark, rows)), "page_id", "text"))
    assert all(texts[n] == f"Note {generate_text(n, 8)}" for n in range(40))
    assert texts[50] == "Welcome here Open daily Note alone Tell a friend"
    assert texts[60] == "Welcome here Open daily Note same Tell a friend"
    assert (texts[101], texts[201]) == ("Refrain 1", "1")


def test_removes_per_section_templates_outside_articles(spark):
    bodies = [
        f"<div>Welcome to section {n % 3}</div><p>{generate_text(n, 8)}</p>"
        for n in range(36)
    ]
    bodies += [f"<article><p>Refrain</p><p>{n}</p></article>" for n in range(15)]
    bodies += [f"<p>Same story</p><p>Revision {n}</p>" for n in range(4)]
    expected = [generate_text(n, 8) for n in range(36)] + [
        f"Refrain {n}" for n in range(15)
    ]
    expected += [f"Same story Revision {n}" for n in range(4)]
    rows = [(n, f"http://large.example/{n}", body) for n, body in enumerate(bodies)]
    assert rows_of(extract_main_text(pages(spark, rows)), "page_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "<p>x" * 200_000),
        *[(3, "http://a.example", "<p>y")] * 2,
    ]
    result = extract_main_text(pages(spark, rows)).collect()
    lengths = Counter((row.page_id, len(row.text)) for row in result)
    assert lengths == {(1, 0): 1, (2, 0): 1, (None, 399_999): 1, (3, 1): 2}
    assert clashing_columns_preserved(result)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, html in rows_of(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    ):
        article = html.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert (
        rows_of(page_texts(spark, sample_dir), "page_id", "text", "n_chars") == expected
    )
