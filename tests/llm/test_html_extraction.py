"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import random

import pytest

from rankloom.llm.html_extraction import find_consensus_paths, extract_main_text
from rankloom.llm.html_page import Page
from rankloom.tasks import create_local_df
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LINK_LIST_HTML = (
    "<ul><li><a href=/a>One</a><li><a href=/b>Two</a><li><a href=/c>Three</a></ul>"
)
CLUTTER = (
    f"<header><h1>Site</h1></header><div>{LINK_LIST_HTML}</div><div class='cookie-notice'>Accept</div>"
    "<aside>More</aside><form>Search <button>Go</button></form><div id=comments><article>"
    f"<p>{generate_text(0, 500)}</p></article></div><p hidden>Unseen</p><footer>Imprint</footer>"
)


def alone(html):
    page = Page(html)
    return page.text([container]) if (container := page.best_container()) else ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>T</h1><p><b>a<br><p>b<i>c</i>\n d</article>e", "T a bc d"),
        (
            "<main><p>&lt;b&gt; &amp;amp; &#x263A; &eacute;</p>1 < 2</main>",
            "<b> &amp; ☺ é 1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c -->x',
            "x",
        ),
        ('<ARTICLE><P title="a>b">x</P></span></div><P>y</ARTICLE>', "x y"),
        (
            f"{CLUTTER}<article><p>x <a href=/>y</a></p><div class=ad>Buy</div></article>",
            "x y",
        ),
        ("<article><header><h1>T</h1>By nobody</header><p>x</p></article>", "T x"),
        (f"<div><h1>T</h1><div class=text><p>{'x' * 99}</div></div>", "T " + "x" * 99),
        ("<form><div class=has-sidebar><h1>T</h1><p>text</p></div></form>", "T text"),
        (
            "<article><section>aaaa</section><table><tr><td>b<td>c</table></article>",
            "aaaa b c",
        ),
        (
            f"<div><div><h1>T</h1><p>{'x' * 50}</div><div><p>{'y' * 99}</div></div>",
            "T " + "x" * 50,
        ),
        (CLUTTER, ""),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=range(12),
)
def test_extracts_main_text_from_single_page(html, text):
    assert alone(html) == text


def test_host_consensus_selects_article_over_longer_comments(spark, either_plan):
    def make_page(i, host, article_class, comments_class):
        body = f"<div class='{article_class}'><p>{generate_text(i, 30)}</div>"
        body += f"<div class='{comments_class}'><p>{generate_text(-i, 300 if i % 10 == 0 else 5, 'sch')}</div>"
        return i, f"https://{host}/{i}", f"<div>{body}</div>"

    rows = [
        make_page(i, "a.example" if i % 2 else "A.example:80", "c1", "c2")
        for i in range(10)
    ]
    rows += [make_page(i, "b.example", "c2", "c1") for i in range(10, 20)]
    rows += [make_page(i, "c.example", f"text item-{i}", "talk") for i in range(20, 30)]
    rows += [make_page(i, "d.example", "", "") for i in range(30, 40)]
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA).repartition(3)
    assert alone(rows[0][2]) != generate_text(0, 30)
    assert collect_by_id(find_consensus_paths(pages_df), "host")["c.example"].paths == [
        "body div div.text"
    ]
    results = collect_by_id(extract_main_text(pages_df, pages_per_task=4), "page_id")
    assert [(results[i].text, results[i].by_consensus) for i in range(40)] == [
        (generate_text(i, 30), True) for i in range(40)
    ]


def test_consensus_applies_to_every_template_of_a_host(spark, either_plan):
    def make_page(i):
        body = f"<div class=c1><p>{generate_text(i, 30)}</div>"
        body += (
            f"<div class=c2><p>{generate_text(-i, 300 if i < 20 else 5, 'sch')}</div>"
        )
        return (
            i,
            f"https://a.example/{i}",
            f"<div class=look-{chr(97 + i % 20)}>{body}</div>",
        )

    pages_df = create_local_df(
        spark, [*map(make_page, range(80)), (80, "//b.example", "<p>x")], PAGE_SCHEMA
    )
    results = collect_by_id(
        extract_main_text(pages_df.repartition(3), pages_per_task=16), "page_id"
    )
    assert [(results[i].text, results[i].by_consensus) for i in range(81)] == [
        *((generate_text(i, 30), True) for i in range(80)),
        ("x", False),
    ]


def test_returns_one_result_per_edge_case_row(spark, either_plan):
    long_text = generate_text(1, 100_000)
    cases = [
        ((1, None, "<p>no url"), "no url"),
        ((2, "::: no url", None), ""),
        ((None, "http://a.example", ""), ""),
        ((4, "http://a.example", f"<article>{long_text}</article>"), long_text),
        *[((5, "http://b.example", "<main>twice</main>"), "twice")] * 2,
    ]
    input_df = create_local_df(spark, [row for row, _ in cases], PAGE_SCHEMA)
    pages_df = with_conflicting_columns(input_df, "host paths text salt")
    results = sorted(
        extract_main_text(pages_df).collect(), key=lambda row: row.page_id or 3
    )
    assert [(row.url, row.text) for row in results] == [
        (row[1], text) for row, text in cases
    ]
    assert extract_main_text(create_local_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_malformed_html_does_not_raise(spark):
    rng = random.Random(0)
    tags = "div section article header h1 p b a td li nav form main script".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "", "/")]
    fragments += [
        "text",
        "&#x110000;",
        f"&#{'9' * 5000};",
        "<",
        '<i a="',
        "<div class='header c1'>",
    ] * 3
    malformed_pages = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    rows = [
        (i, f"http://h{i % 300}.example", html)
        for i, html in enumerate(malformed_pages)
    ]
    assert len(
        extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA)).collect()
    ) == len(rows)
