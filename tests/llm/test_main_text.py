"""Tests for main text extraction. All pages are synthetic."""

import re
from html import unescape

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import values
from tests.llm.corpora import LONG_TEXT, declared, make_pages_df, random_text
from wardledger.llm.corpus import read_table
from wardledger.llm.main_text import select_content_lines, extract_main_text, page_texts

FIRST = random_text(1)
SECOND = random_text(2)
OTHER = random_text(3)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
CASES = {
    "plain layout": (
        f"<div><ul>{LINKS}</ul></div><div><div>Buy now</div></div><div><div><h1>Title</h1>"
        f"<p>{FIRST}<p>See <a href=x>this</a>.<p>{SECOND}</div></div><div><div>Imprint</div></div>",
        ["Title", FIRST, "See this.", SECOND],
    ),
    "labelled furniture": (
        f'<div id="site-header">{OTHER}</div><div class="cookie-notice"><p>{OTHER}</p></div>'
        f'<div class="post has-sidebar"><p>{FIRST}</p><div class="ad"><div>{OTHER}</div></div>'
        f'<p>End.</p></div><div class="sidebar">{OTHER}</div><div id=comments><p>{OTHER}</div>',
        [FIRST, "End."],
    ),
    "marked article": (
        f"<header>{OTHER}</header><main><div>{OTHER}</div><article><header><h1>Title</h1></header>"
        f"<div><div><div><p>Short.</p></div></div></div><aside>{OTHER}</aside><form>{OTHER}</form>"
        f"<p hidden>{OTHER}<p><a href=x>Source</a></p><ul><li>One<li>Two</ul>"
        f'<section class="comments"><article>{OTHER}</article></section></article></main>',
        ["Title", "Short.", "Source", "One", "Two"],
    ),
    "page inside a form": (
        f"<form id=page><nav>{LINKS}</nav><div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>"
        f"<div class=comments>{OTHER}</div><button>Send</button></form>",
        ["Title", FIRST, SECOND],
    ),
    "layout named after its sidebar": (
        f'<div class="layout sidebar-right"><article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>'
        f'<div class="sidebar">{OTHER}</div></div>',
        ["Title", FIRST, SECOND],
    ),
    "long advert with a headline": (
        f"<div class=promo><h1>Offer</h1><p>{OTHER}</div><article>Short.</article>",
        ["Short."],
    ),
    "topics as labels": (
        f'<article class="tag-cookies category-social">{FIRST}',
        [FIRST],
    ),
    "header of an unmarked article": (
        f"<header>Site</header><div><header class=entry-header><h1>Title</h1></header><p>{FIRST}",
        ["Title", FIRST],
    ),
    "main part by role": (
        f"<div>{OTHER}</div><div role=main><p>Short.</div>",
        ["Short."],
    ),
    "teaser": (f"<article>Read more</article><article>{FIRST}</article>", [FIRST]),
    "tie": ("<article>one</article><article>two</article>", ["one", "two"]),
    "markup": (
        "<!DOCTYPE html><TITLE>Name</TITLE><style>p{}</style><script>a = '</p>'</script><svg/>"
        '<P title="a > b">x <!-- <p>no</p> -->&lt;b&gt; &amp;amp;\n\tca<B>f</B>&eacute;<br>'
        "1 < 2&nbsp;&#x1F600; <script>never closed",
        ["x <b> &amp; café 1 < 2 \U0001f600"],
    ),
    "no markup": ("just words", ["just words"]),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", []),
    "long and deep": (
        "<div>" * 20_000 + f"{LONG_TEXT}<p>End" + "<a " * 20_000,
        [LONG_TEXT, "End"],
    ),
    "absurd reference": (f"&#{'9' * 5000};", ["�"]),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_main_text_from_varied_layouts(spark):
    rows = [(7, html, name) for name, (html, _) in CASES.items()] + [
        (None, "a", None)
    ] * 2
    texts = [(7, name, "\n\n".join(blocks)) for name, (_, blocks) in CASES.items()]
    expected = [(None, None, "a", 1)] * 2 + [
        (*row, len(row[2])) for row in sorted(texts)
    ]
    assert values(extract_main_text(make_pages_df(spark, rows))) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_sample_page_text_matches_article_content(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    result = page_texts(spark, sample_dir)
    assert declared(result) == "page_id bigint, url string, text string, n_chars bigint"
    texts = dict(values(result, "page_id", "text"))
    for page_id, html in values(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        blocks = [" ".join(unescape(fragment).split()) for fragment in fragments]
        assert texts[page_id] == "\n\n".join(filter(None, blocks))


def reference_content_lines(lengths, window, min_chars, min_peak_ratio):
    segments = []
    for line in np.flatnonzero(lengths):
        if not segments or line - segments[-1][-1] > window:
            segments.append([])
        segments[-1].append(line)
    densities = [max(sum(lengths[i : i + window]) for i in lines) for lines in segments]
    peak = max(densities, default=0)
    threshold = min(peak, max(min_chars, min_peak_ratio * peak))
    return [
        line
        for lines, density in zip(segments, densities)
        if density >= threshold
        for line in lines
    ]


@given(
    st.lists(st.lists(st.sampled_from([0, 0, 0, 5, 40, 300]), max_size=25)),
    st.integers(1, 4),
)
def test_select_content_lines_matches_brute_force(batch, window):
    page_indices = np.repeat(
        np.arange(len(batch)), np.array([len(page) for page in batch], int)
    )
    lengths = np.array(sum(batch, []), int)
    is_content = select_content_lines(lengths, page_indices, window, 50, 0.25) & (
        lengths > 0
    )
    for page_index, page in enumerate(batch):
        actual = np.flatnonzero(is_content[page_indices == page_index]).tolist()
        assert actual == reference_content_lines(page, window, 50, 0.25)
