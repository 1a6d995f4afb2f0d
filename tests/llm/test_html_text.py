"""Tests for main-text extraction across different page layouts. All pages are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    write_table_dir,
    to_sorted_tuples,
    prose,
    add_conflicting_columns,
)
from tidebook.llm.html_text import main_text
from tidebook.llm.queries import html_extraction

PARAGRAPHS = [prose(1, 60), "Short", prose(2, 90), prose(3, 70)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_HTML = f"<h1>The headline</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 6)}</a>' for n in range(12))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{prose('chatter', 300)}</p>"
COMMENTS_HTML = "".join(
    f"<div><div>Reader {n}</div><p>{prose(n, 30)}</p></div>" for n in range(8)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>The headline</h1></header>{BODY}<footer>Tags</footer></article>
        <aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_HTML}</footer>""",
    "telling names": f"""<div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="page has-sidebar">
        <div class="entry"><header><h1>The headline</h1></header>{BODY}
        <div class="ad-slot">{BOILERPLATE_HTML}</div></div>
        <div class="sidebar">{BOILERPLATE_HTML}</div><div class="post-comments">{BOILERPLATE_HTML}</div></div>Bye.""",
    "no hints": f"""<div class="a">{LINKS}</div><div class="b">{ARTICLE_HTML}</div>
        <div class="c"><p>{prose('side', 25)}</p></div><div class="d">{COMMENTS_HTML}</div>
        <p>Printed somewhere, some time.</p>""",
    "bare divs": f"""<div><p>{prose('notice', 30)}</p></div><div>{LINKS}</div>
        <div>{ARTICLE_HTML}<div>Buy this, now!</div></div><div>{COMMENTS_HTML}</div>
        <div><h3>About</h3><p>{prose('side', 60)}</p></div><div>Printed here.</div>""",
    "bare table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><p>{prose('side', 40)}<p>Buy.</table>",
    "line breaks": f"<p>Hi.</p><div><h1>The headline</h1>{'<br> <br>'.join(PARAGRAPHS)}</div>",
    "div per paragraph": f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Printed here.</div>",
    "table": f"""<table><tr><td class="l">{LINKS}<td class="m">{ARTICLE_HTML}
        <td class="r">Buy now.</table>""",
    "headline apart": f'<div><div class="t"><h1>The headline</h1></div><div>{BODY}</div></div>',
    "page in a form": f"<form><div>{LINKS}</div><div id=x>{ARTICLE_HTML}</div><button>Go</button></form>",
    "clutter inside": f"""<article>{ARTICLE_HTML}<div>{LINKS}</div><form><p>Sign up, now.</p></form>
        <p hidden>No.</p><p style="display: none">No.</p><script>var p = "<p>No.</p>"</script>
        <!-- No. --><section id="comments"><article>{BOILERPLATE_HTML}</article></section></article>""",
    "run-together and foreign names": f"""<div class="cookiebar">{BOILERPLATE_HTML}</div><main>{ARTICLE_HTML}
        <div class="werbung">{BOILERPLATE_HTML}</div><ol class="commentlist"><li>{BOILERPLATE_HTML}</ol></main>""",
    "hints for screen readers": f"""<div role="dialog">{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}
        <p aria-hidden="true">No.</p><section aria-label="Reader comments">{BOILERPLATE_HTML}</section>""",
    "frames and a cut tag": f'<noframes>{BOILERPLATE_HTML}</noframes><article>{ARTICLE_HTML}<a href="/cut',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>No</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == "\n\n".join(["The headline", *PARAGRAPHS])


def test_keeps_section_with_title_slug_id_and_splits_on_unmatched_end_tags():
    page = f"""<article>{BODY}<section id="side-effects">one</p>two</br>three</section>
        <section id="related-posts">{BOILERPLATE_HTML}</section></article>"""
    assert main_text(page) == "\n\n".join([*PARAGRAPHS, "one", "two three"])


def test_preserves_article_headings_lists_tables_and_sections():
    page = f"""<article>{BODY}<h2 id="related-work">Part <i>t</i>wo</h2><ul><li>one<li>two</ul>
        <table><tr><td>3<td>4</table><pre>x  =\n1 <span class="comment">set</span></pre>
        <section><blockquote>Fish &amp; chips&#33;<br>&lt;b&gt;</blockquote></section></article>"""
    blocks = ["Part two", "one", "two", "3", "4", "x = 1 set", "Fish & chips! <b>"]
    assert main_text(page) == "\n\n".join(PARAGRAPHS + blocks)


def test_sample_page_text_matches_article_element(large_dir):
    for page in pq.read_table(f"{large_dir}/pages.parquet")["html"].to_pylist():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<.*?>", " ", part)) for part in article.split("<p>")
        ]
        expected = [" ".join(block.split()) for block in blocks if block.strip()]
        assert main_text(page) == "\n\n".join(expected)


def test_handles_edge_case_pages(spark, tmp_path):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "just text", "just text"),
        (
            3,
            f"<nav>{LINKS}</nav><form><p>Name</p></form><footer>All of it.</footer>",
            "",
        ),
        (
            4,
            "</p></div><![odd]><p>a < b &bogus; 😀<p><b>open",
            "a < b &bogus; 😀\n\nopen",
        ),
        (5, "<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (6, BODY * 2000, "\n\n".join(PARAGRAPHS * 2000)),
        (8, "<p>story</p>" + "<form>" * 500 + "field", "story"),
        *[(7, "<p>twice</p>", "twice")] * 2,
    ]
    ids, pages, _ = zip(*cases)
    table = pa.table(
        {"page_id": ids, "url": pa.nulls(len(ids), pa.string()), "html": pages}
    )
    data_dir = write_table_dir(
        tmp_path, add_conflicting_columns(table, ["text", "n_chars"]), "pages"
    )
    assert to_sorted_tuples(
        html_extraction(spark, data_dir).collect()
    ) == to_sorted_tuples(
        (page_id, None, text, len(text)) for page_id, _, text in cases
    )
