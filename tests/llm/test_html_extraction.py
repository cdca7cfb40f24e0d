import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimeway.llm.html_extraction import _extract_page_text, extract_main_text
from rimeway.llm.jobs import page_texts
from rimeway.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    add_conflicting_columns,
)

# All test pages are synthetic.
ONE = "The river rose overnight, flooding the low fields, and the ferry, for once, stayed in port."
SECOND_PARAGRAPH = "By noon the water fell again, leaving mud, branches and, to some surprise, a piano behind."
ARTICLE_HTML = f"<p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, told at length, no. {n}</a>' for n in range(9)
)
COMMENTS_HTML = (
    "<p>First, I think, this is wrong, wrong, wrong, and long, too, as comments go.</p>"
    * 8
)

PAGES = {
    "marked clutter": (
        f"<header><h1>Site</h1></header><nav>Home</nav><div id=cookieBanner>We bake.</div><main>"
        f"<article><header><h1>Flood</h1></header><p>{ONE}</p><div class='ad-slot'>Buy</div>"
        f"<aside>See also</aside><p hidden>Secret<p>{SECOND_PARAGRAPH}<form><label>Mail</label></form></article>"
        f"<section id=comments><article>{COMMENTS_HTML}</article></section></main><footer>Ours</footer>",
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "no marks at all": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}<p>Short.</div></div><div>Imprint</div>",
        [ONE, SECOND_PARAGRAPH, "Short."],
    ),
    "siblings": (
        f"<h2>Flood</h2><div>{ARTICLE_HTML * 3}</div><p>In short.</p><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div>",
        ["Flood", *[ONE, SECOND_PARAGRAPH] * 3, "In short.", ONE, SECOND_PARAGRAPH],
    ),
    "sections": (
        f"<article><section>{ARTICLE_HTML * 30}</section><section><p>End</section><ul>{LINKS_HTML}</article>",
        [*[ONE, SECOND_PARAGRAPH] * 30, "End"],
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ONE}<br> <br>{SECOND_PARAGRAPH}<br>More<tr><td>Imprint</table>",
        [ONE, f"{SECOND_PARAGRAPH} More"],
    ),
    "wrappers": (
        f'<body class="menu-open"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div></form>',
        [ONE, SECOND_PARAGRAPH],
    ),
    "a form around everything": (
        f"<form><header><h1>Site</h1></header><div><h1>Flood</h1>{ARTICLE_HTML * 2}</div></form>",
        ["Flood", *[ONE, SECOND_PARAGRAPH] * 2],
    ),
    "unmarked clutter inside and outside the main part": (
        f"<main><div class=post-meta>Ours</div><div>{ARTICLE_HTML}</div></main><div>{COMMENTS_HTML[:240]}</div>",
        [ONE, SECOND_PARAGRAPH],
    ),
    "comments that outweigh the article": (
        f"<div><div>{ARTICLE_HTML}</div><div itemtype='https://schema.org/Comment'>{COMMENTS_HTML}</div>"
        f"<ol class=commentlist><li>{COMMENTS_HTML}</ol><div class=reply>{COMMENTS_HTML}</div></div>",
        [ONE, SECOND_PARAGRAPH],
    ),
    "a short lead": (
        f"<div><h1>Flood</h1><p>In brief</p><div>{ARTICLE_HTML * 3}</div><p>Print</p></div>",
        ["Flood", "In brief", *[ONE, SECOND_PARAGRAPH] * 3],
    ),
    "mostly a list": (
        f"<div><p>We saw</p><ul><li>{ONE}<li>{SECOND_PARAGRAPH}</ul><p>The end</p></div><div>Imprint</div>",
        ["We saw", ONE, SECOND_PARAGRAPH, "The end"],
    ),
    "sections with anchors": (
        f"<main><section id=a>{ARTICLE_HTML * 9}</section><section id=b><h2>Later</h2><p>Dry</section>",
        [*[ONE, SECOND_PARAGRAPH] * 9, "Later", "Dry"],
    ),
    "highlighted code": (
        f"<article>{ARTICLE_HTML}<pre><code>x = 1 <span class=comment># one</span></code></pre></article>",
        [ONE, SECOND_PARAGRAPH, "x = 1 # one"],
    ),
    "markup and references": (
        '<title>T</title><script>a="</p>"</script><article><P title="a>b">Fi<B>sh</b> &amp;\n\t'
        "<a href=x>chips</a> &lt;p&gt; 1 < 2<!-- <p>no -->&#233;&nbsp;</i><style>p{}</style><p>x<a",
        ["Fish & chips <p> 1 < 2é", "x"],
    ),
    "tie": (
        "<div><p>one</p></div><nav></nav><div><div><div><p>two</p></div></div></div>",
        ["one"],
    ),
    "only clutter": ("<nav>Home</nav><article> </article><footer>Ours</footer>", []),
    "overlong reference": (f"<p>a&#{'1' * 5000};", ["a\ufffd"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    page, expected_blocks = PAGES[name]
    assert _extract_page_text(page) == "\n\n".join(expected_blocks)


TAG_SOUP = "<p> </p> <div> </div> <li> <td> <tr> <a href=x> </a> <br> <h1> <article> <nav> <!-- < x &"


@given(st.lists(st.sampled_from(TAG_SOUP.split(" ")) | st.text(max_size=3)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = _extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_pages(spark):
    nested_html = "<div><b>" * 20_000 + ONE
    long_html = f"<article>{ARTICLE_HTML * 20_000}</article>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", nested_html),
        (4, "u", long_html),
        *[(5, "u", ONE)] * 2,
    ]
    actual = extract_main_text(
        add_conflicting_columns(create_corpus_df(spark, "pages", rows), "text")
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        ONE,
        "\n\n".join([ONE, SECOND_PARAGRAPH] * 20_000),
        ONE,
        ONE,
    ]
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(create_corpus_df(spark, "pages", [])).count() == 0


def test_job_extracts_complete_articles(spark, sample_dir):
    expected = []
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_replaces_invalid_utf8_bytes(spark):
    # The input is intentionally invalid UTF-8.
    pages_df = spark.range(1).select(
        F.lit(b"<p>caf\xe9</p>").cast("string").alias("html")
    )
    assert extract_main_text(pages_df).select("text").first().text == "caf\ufffd"
