"""Tests for HTML main text extraction, using synthetic pages."""

import pytest

from clickloom.llm.html import extraction
from clickloom.llm.html.blocks import PageParser
from clickloom.llm.html.extraction import infer_templates, extract_main_text
from clickloom.llm.html.templates import (
    extract_article_text,
    infer_single_page_template,
)
from clickloom.llm.tables import TABLE_SCHEMAS
from tests.llm.samples import (
    LONG_TEXT,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)
from tests.plans import get_largest_task_share


def article(number):
    return [
        prose(4, f"title {number}"),
        *(prose(40, (number, line)) for line in range(1 + number % 4)),
    ]


def to_html_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def obscure_page(number, title, *lines):
    """Build a page with opaque class names, so boilerplate is detectable only by comparing pages."""
    replies = "".join(
        f'<div class="r"><div class="u">{prose(1, (number, reply))}</div>'
        f"<p>{prose(30, (reply, number, 0))}</p></div>"
        for reply in range(number % 5)
    )
    return f"""<html><body><div class="t"><h1>The Daily Syllable</h1><a href="/">Home</a></div>
        <div class="w"><div class="s">{prose(12, f"teaser {number}")}</div>
        <div class="m" id="post-{number}"><h1>{title}</h1>{to_html_paragraphs(lines[:1])}
        <div class="q">{prose(9, f"advert {number % 3}")}</div>{to_html_paragraphs(lines[1:])}
        <p>Liked this? Tell a friend.</p><ul><li><a href="/{number}">{prose(5, -number - 1)}</a></ul>
        {replies}</div></div><div class="z">All rights reserved.</div></body></html>"""


def nameless_page(number, title, *lines):
    return f"""<div>Visitor {number}</div><table><tr><td>{prose(8, f"side {number}")}
        <td><h2>{title}</h2>{"<br>".join(lines)}</table><div>Made in {number} ms</div>"""


def extract_single_page(html):
    page = PageParser().read(html)
    return extract_article_text(page, infer_single_page_template(page))


def extract_pages(spark, rows):
    return (
        extract_main_text(table(spark, rows, TABLE_SCHEMAS["pages"]))
        .orderBy("page_id")
        .collect()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;\n\t caf&eacute;</p><p>un<b>bro</b>ken<br>line",
            "a & b! <p> café unbroken line",
        ),
        (
            '<title>t</title><script>x = "</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->yes',
            "yes",
        ),
        (
            '<nav>n</nav><div class="cookie-bar">c</div><article><p>yes</article><footer>f</footer>',
            "yes",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><p>body</p></article>",
            "Title body",
        ),
        (
            '<article><p>yes<aside>a</aside><form>f</form><div id="comments"><p>c</div></article>',
            "yes",
        ),
        (
            '<div class="has-sidebar"><p>yes <span hidden>n<span>o</span>pe</span> too</div>',
            "yes too",
        ),
        ("<form><main><p>yes</main><input> no</form>", "yes"),
        ('<p title="a > b">1 < 2</div></b> and<p>on <a href="cut', "1 < 2 and on"),
        ("<svg/><p>yes<script>never closed", "yes"),
        pytest.param("&#" + "9" * 5000 + ";", "�", id="overlong reference"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_single_page_text_from_markup(html, text):
    assert extract_single_page(html) == text


def test_host_template_removes_unlabelled_boilerplate(spark, either_size):
    layouts = {
        "https://One.example/": obscure_page,
        "http://two.example:80/": nameless_page,
    }
    rows = [
        (100 * site_index + number, f"{site}{number}", layout(number, *article(number)))
        for site_index, (site, layout) in enumerate(layouts.items())
        for number in range(30)
    ]
    result = extract_pages(spark, rows)
    assert [row.text for row in result] == [
        " ".join(article(number)) for number in range(30)
    ] * 2
    assert all(row.by_host for row in result)
    assert "Tell a friend" in extract_single_page(rows[0][2])


def test_handles_multiple_layouts_and_duplicate_articles_per_host(spark):
    articles = [article(number if number < 30 else 0) for number in range(60)]
    rows = [
        (
            number,
            "https://one.example/",
            (obscure_page, nameless_page)[number % 2](number, *lines),
        )
        for number, lines in enumerate(articles)
    ]
    article_html = f"<div>{to_html_paragraphs(article(3))}</div>"
    rows += [
        (100 + number, "//same.example", f"<div>{number}</div>{article_html}")
        for number in range(9)
    ]
    assert [row.text for row in extract_pages(spark, rows)] == [
        " ".join(lines) for lines in articles + [article(3)] * 9
    ]


def test_skewed_host_is_salted_when_templates_cannot_be_broadcast(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(extraction, "PAGES_PER_SALT", 5)
    rows = [(number, "https://hot.example/", f"<p>{number}") for number in range(400)]
    pages = table(spark, rows, TABLE_SCHEMAS["pages"])
    assert (
        get_largest_task_share(extract_main_text(pages, infer_templates(pages))) < 0.3
    )


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "<p>x"),
        (3, "a", "<nav>n"),
        (3, "a", "<nav>n"),
    ]
    pages = table(spark, [*rows, (4, "b", f"<p>{LONG_TEXT}")], TABLE_SCHEMAS["pages"])
    result_df = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", pages.url)
    ).drop("by_host")
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "no url", "x"),
        (3, "a", ""),
        (3, "a", ""),
        (4, "b", LONG_TEXT),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert extract_pages(spark, []) == []
