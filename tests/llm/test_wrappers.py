"""Tests for wrapper-based article extraction and template removal. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from isotherm.llm import jobs
from isotherm.llm.dom import TreeMatcher, parse_html
from isotherm.llm.frames import read_corpus
from isotherm.llm.wrappers import extract_main_text
from isotherm.session import BROADCAST_ROWS_KEY, create_local_dataframe
from tests.llm.support import generate_text, normalize_rows
from tests.support import settings

PAGES_SCHEMA = "page_id long, url string, html string, host string, text string"


def extract_content_blocks(page):
    tree = parse_html(page)
    return [
        block.text
        for block, _, _ in TreeMatcher().place(tree, tree.shape)
        if not block.furniture
    ]


def make_non_semantic_page(page_id):
    """Return a page without semantic markup and its expected article text."""
    article_blocks = [
        generate_text(4, page_id),
        *[generate_text(30, (page_id, i)) for i in range(1 + page_id % 3)],
    ]
    promotion = f"<div class='k'>{generate_text(5, -page_id)}</div>" * (
        page_id % 4 == 1
    )
    paragraphs = "".join(f"<p>{text}</p>" for text in article_blocks[1:])
    page = (
        f"<div class='a'>The Daily Example</div>{promotion}<div class='b'><div class='c'>{generate_text(6, -page_id)}</div>"
        f"<div class='d'><h1>{article_blocks[0]}</h1>{paragraphs}<p>Thanks for reading.</p></div></div>"
        f"<div class='e'>{generate_text(400, 'terms of use')}</div>"
    )
    return page, "\n\n".join(article_blocks)


SEMANTIC_PAGE_HTML = (
    "<body><header><h1>Site</h1></header><form><div class='page has-sidebar'><div id='cookie-bar'>Accept</div>"
    "<article><header><h1>Title</h1><p>by someone</p></header><p>One <a href='/'>link</a>.<div class='ad'>Buy</div>"
    "<ul><li>first<li>second</ul><section class='comments'><article><p>Nice</p></article></section></article>"
    "<aside>More</aside></div></form><footer>End</footer>"
)
STORY_HTML = "<nav>Home</nav><article><h1>Same</h1><p>Story</p></article>"
CASES = [
    *[
        (page_id, f"https://Daily.example/{page_id}", *make_non_semantic_page(page_id))
        for page_id in range(12)
    ],
    (
        12,
        "http://daily.example:80/other",
        "<main><p>Another layout</p></main><div>Stray</div>",
        "Another layout",
    ),
    (
        20,
        "https://single.example/",
        SEMANTIC_PAGE_HTML,
        "Title\n\nOne link.\n\nfirst\n\nsecond",
    ),
    *[(30, "https://copies.example/", STORY_HTML, "Same\n\nStory")] * 6,
    (40, "https://versions.example/1", STORY_HTML, "Same\n\nStory"),
    (
        41,
        "https://versions.example/2",
        STORY_HTML.replace("</p>", "</p><p>Update</p>"),
        "Same\n\nStory\n\nUpdate",
    ),
    (50, None, "<ul><li><a href='/'>Home</a></ul>plain &amp; simple", "plain & simple"),
    (51, "not a url", "", ""),
    (None, "https://daily.example/none", None, ""),
    (52, "https://deep.example/", "<div>" * 5000 + "deep", "deep"),
    (
        53,
        "https://long.example/",
        "<p>a</p><h2>b</h2>" * 5000,
        "\n\n".join("ab" * 5000),
    ),
    (54, "https://blank.example/", "<nav>Home</nav>", ""),
]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a\n <b>b</b>c<br>d<p>&lt;e&gt;&nbsp;&#233;", ["a bc d", "<e> é"]),
        (
            "<script>x='</p>'</script><!-- <p>no --><STYLE>p{}</STYLE><P title='a>b'>1 < 2</P>",
            ["1 < 2"],
        ),
        (
            "<p>shown <span hidden>no</span><button>no</button>text</p><p style='display: none'>no",
            ["shown text"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d", ["a", "b", "c", "d"]),
        ("<b><p>a</b>b</p>c<p class='cut", ["ab", "c"]),
    ],
)
def test_parses_html_into_content_blocks(page, expected):
    assert extract_content_blocks(page) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<li>",
                "<b>",
                "</b>",
                "<td>",
                "<h1>",
                " x ",
            ]
        )
    )
)
def test_parser_preserves_text_in_malformed_html(tokens):
    assert " ".join(extract_content_blocks("".join(tokens))).split() == [
        "x"
    ] * tokens.count(" x ")


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left = parse_html(
        "<h1>a</h1><div><p>b</p></div><div><ul><li>c</ul><p>d</p></div>"
    ).shape
    right = parse_html("<div><ul><li>e<li>f</ul><p>g</p></div><h1>h</h1>").shape
    assert TreeMatcher().match(left, right) == (7, {2: 0})


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_removes_templates_and_preserves_articles(spark, broadcast_rows):
    pages_df = create_local_dataframe(spark, [case[:3] for case in CASES], PAGES_SCHEMA)
    with settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        actual = extract_main_text(pages_df).collect()
    assert normalize_rows(actual) == normalize_rows(
        (page_id, url, text) for page_id, url, _, text in CASES
    )


# Host -> templates for the article container, the first section and each additional section.
SECTION_TEMPLATES = {
    "named": (
        "<main>{}</main>",
        "<div class=text>{}</div>",
        "<div class=text><p>{}</p></div>",
    ),
    "plain": ("<main>{}</main>", "<div>{}</div>", "<div><p>{}</p></div>"),
    "nested": (
        "<main>{}</main>",
        "<section><div>{}</div></section>",
        "<section><div><p>{}</p></div></section>",
    ),
    "bare": ("<main>{}</main>", "<div class=text>{}</div>", "{}<hr>"),
    "parts": (
        "<main>{}</main>",
        "<article>{}</article>",
        "<article><p>{}</p></article>",
    ),
    "unmarked": (
        "<div class=b>{}</div>",
        "<div class=text>{}</div>",
        "<div class=more><p>{}</p></div>",
    ),
    "listed": ("{}", "<div class=text>{}</div>", "<ul><li>{}</ul>"),
}


def make_sectioned_page(host, page_id):
    """Return a page and its article text. Pages 7 and 13 have extra sections, and page 13 also has promotions."""
    container, first_template, extra_template = SECTION_TEMPLATES[host]
    title = generate_text(4, page_id)
    lead = generate_text(60, (page_id, "lead"))
    extra_texts = [
        generate_text(20, (page_id, i)) for i in range({7: 1, 13: 3}.get(page_id, 0))
    ]
    sections = first_template.format(f"<h1>{title}</h1><p>{lead}</p>") + "".join(
        map(extra_template.format, extra_texts)
    )
    if host == "named":
        sections = sections.removesuffix("</div>") + "<p>Thanks for reading.</p></div>"
    promotion = f"<div class=k>{generate_text(5, 'offer')}</div>" * (page_id == 13)
    boilerplate = (
        "<div class=comments><p>Nice</p></div><ol><li><a href='/'>Next</a></ol>"
        * (page_id == 13)
    )
    page = f"<div class=c>{generate_text(6, (page_id, 'side'))}</div>{promotion}{container.format(sections + boilerplate)}{promotion}"
    return page, "\n\n".join([title, lead, *extra_texts])


def test_preserves_extra_sections_in_long_articles(spark):
    cases = [
        (n, f"https://{host}.example/{n}", *make_sectioned_page(host, n))
        for host in SECTION_TEMPLATES
        for n in range(20)
    ]
    actual = extract_main_text(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    ).collect()
    assert {row.url: row.text for row in actual} == {
        url: text for _, url, _, text in cases
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGES_SCHEMA)).count() == 0
    )


def test_main_texts_job_extracts_article_from_each_sample_page(spark, sample):
    expected = []
    for page in read_corpus(spark, sample, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(jobs.main_texts(spark, sample).collect()) == sorted(expected)
