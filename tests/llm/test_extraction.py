"""Tests for main-text extraction on synthetic pages held out from training."""

from __future__ import annotations

import html
import itertools
import random
import re
from html.parser import HTMLParser

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
    generate_text,
)
from tillwatch.llm import extraction, queries
from tillwatch.llm.extraction.boosting import Boosting
from tillwatch.llm.extraction.dom import Forest
from tillwatch.llm.extraction.extractor import OUTPUT_COLUMNS, decode

PAGES_SCHEMA = "page_id bigint, html string"
TITLE = "Tills & tallies"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 80)
MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 1)}</a>' for n in range(6))
HEAD = "<h1>Tills &amp; tallies</h1>"
BODY = f"<p>{FIRST}<p>{SECOND}</p><p>{THIRD}</p>"
BOILERPLATE_TEXT = generate_text("noise", 35)

LAYOUTS = [
    f"""<header><a href=/>Site</a><nav><ul>{MENU}</ul></nav></header><div role=dialog>{BOILERPLATE_TEXT}</div>
    <main><article>{HEAD}{BODY}<footer>{BOILERPLATE_TEXT}</footer></article>
    <section id=comments><h2>Replies</h2><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main>
    <aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>""",
    f"""<body class="has-sidebar"><div id=topNav><ul>{MENU}</ul></div><div class=cookie-bar>{BOILERPLATE_TEXT}
    </div><div class=wrap><div class=entry-content>{HEAD}<p>{FIRST}</p><div class="ad-slot">{BOILERPLATE_TEXT}
    </div><p>{SECOND}</p><form><label>Mail</label><input></form><p>{THIRD}</p></div>
    <div class=sidebar><h3>About</h3>{BOILERPLATE_TEXT}</div></div><div class=comment><p>{BOILERPLATE_TEXT}</div>""",
    f"""<div class=x1><ul>{MENU}</ul></div><div class=x2><div class=x3>{HEAD}{BODY}</div>
    <div class=x4><h3>More</h3><ul>{MENU}</ul></div></div><div class=x5>{generate_text(4, 9)}</div>""",
    f"""<table><tr><td><ul>{MENU}</ul><td>{HEAD}{FIRST}<br><br>{SECOND}<br><br>{THIRD}
    <tr><td class=footer>{BOILERPLATE_TEXT}</table>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(extraction.composed_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a\n <b>b</b>c&nbsp;&lt;d&#62;<p>1 < 2 &am", ["a bc <d>", "1 < 2 &am"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT>a<!-- <p>b --><style>p{}</style>c",
            ["ac"],
        ),
        (
            "<ul><li>a<li><a title='x>y'>b</a></ul></div>c<br>d</p>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i>d<div hidden><p>e</div>f",
            ["bd", "f"],
        ),
        (f"a&#{'9' * 5000};<svg/>b<script>c", ["a�b"]),
        (f"&#{'0' * 5000}65;<!-->b<!--->c<!-- x --!>d", ["Abcd"]),
        ("<p>a<video src=x><p>b<object><p>c<video>no player</video>", ["a", "b", "c"]),
        (
            "a<script src='a.js'/>code()</script>b<script/>c<script>code()</script>",
            ["abc"],
        ),
        (
            "a<svg><svg>x</svg>y</svg>b<template><template></template><p>z</template>c",
            ["abc"],
        ),
        ("a<span hidden><span>x</span>y</span>b<button>Buy</button>c", ["abc"]),
    ],
    ids=range(10),
)
def test_parser_tolerates_malformed_html_like_browsers(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


class VisibleTextParser(HTMLParser):
    """Reference parser that extracts visible text blocks. Requires every element to be closed."""

    BLOCKS = ("div", "section", "blockquote")
    UNSHOWN = ("svg", "template", "button", "video", "object", "script")

    def __init__(self):
        super().__init__()
        self.hiding, self.text = [], ""

    def handle_starttag(self, tag, attributes):
        self.handle_data("\n" * (tag in self.BLOCKS))
        self.hiding.append(tag in self.UNSHOWN or ("hidden", None) in attributes)

    def handle_endtag(self, tag):
        self.hiding.pop()
        self.handle_data("\n" * (tag in self.BLOCKS))

    def handle_data(self, data):
        self.text += "" if any(self.hiding) else data


def test_parser_matches_reference_parser():
    rng = random.Random(0)
    leaves = [
        "a",
        " b ",
        "&amp;",
        "&#x263A;",
        "<!-- <p> -->",
        "<script>if (a<b) c('<p>')</script>",
    ]
    inline_tags = [
        "span",
        "span hidden",
        "b title='>'",
        *VisibleTextParser.UNSHOWN[:-1],
    ]

    def generate_html(depth, tags):
        if not depth or rng.random() < 0.2:
            return rng.choice(leaves)
        tag = rng.choice(tags)
        children = (
            generate_html(depth - 1, inline_tags if "hidden" in tag else tags)
            for _ in range(3)
        )
        return f"<{tag}>{''.join(children)}</{tag.split()[0]}>"

    for page in (
        generate_html(4, [*inline_tags, *VisibleTextParser.BLOCKS * 3])
        for _ in range(300)
    ):
        parser = VisibleTextParser()
        parser.feed(page)
        parser.close()
        expected = (" ".join(line.split()) for line in parser.text.split("\n"))
        assert list(filter(None, Forest([page]).texts)) == list(filter(None, expected))


def test_decode_returns_highest_scoring_valid_mask():
    forest = Forest(["<div><p>a<p>b</div>c<div></div><div>d</div>"])
    children = [(forest.parent == node) & (forest.depth > 0) for node in forest.index]
    valid_masks = [
        mask
        for mask in map(
            np.array, itertools.product([False, True], repeat=len(forest.index))
        )
        if mask[forest.parent[mask]].all()
        and all(
            forest.chars[node] or mask[children[node]].any()
            for node in np.flatnonzero(mask)
        )
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.index))):
        assert list(decode(forest, log_odds)) == list(
            max(valid_masks, key=log_odds.dot)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) != (features[2] > 0.6)
    classifier = Boosting(trees=20, depth=3).fit(features[:, :3000], labels[:3000])
    assert (
        (classifier.log_odds(features[:, 3000:]) > 0) == labels[3000:]
    ).mean() > 0.96


def test_extracts_exact_article_from_handwritten_layouts(spark, model):
    result_df = extraction.extract_main_text(
        create_df_with_conflicting_columns(spark, enumerate(LAYOUTS), PAGES_SCHEMA),
        model,
    )
    for row in result_df.collect():
        assert row.text.split("\n") == [TITLE, FIRST, SECOND, THIRD], row.page_id


def test_preserves_text_of_very_short_pages(spark, model):
    pages = ["Hello", "<p>Hello</p>", "<article>Hello</article>"]
    result_df = extraction.extract_main_text(
        create_df_with_conflicting_columns(spark, enumerate(pages), PAGES_SCHEMA), model
    )
    assert [row.text for row in result_df.collect()] == ["Hello"] * 3


def test_held_out_layouts_meet_exact_match_threshold(spark, model):
    result_df = extraction.extract_main_text(
        extraction.composed_pages(spark, 200, seed=1), model
    )
    assert result_df.filter("text = main_text").count() >= 180


@pytest.mark.parametrize(
    "wrapper",
    [
        "<section>{}</section>",
        "<div>{}</div>",
        '<section id="discussion">{}</section>',
        '<section id="side-effects">{}</section>',
        '<div class="level2"><section id="related-work">{}</section></div>',
    ],
)
def test_preserves_sections_between_paragraphs(spark, model, wrapper):
    rng, pages, expected = random.Random(0), [], []
    for page_id in range(200):
        lines = [
            generate_text((page_id, n), rng.randint(5, 90))
            for n in range(rng.randint(3, 9))
        ]
        blocks = [f"<p>{line}</p>" for line in lines]
        start = rng.randint(0, len(lines) - 2)
        blocks[start : start + 2] = [
            wrapper.format(f"<h2>Findings</h2>{''.join(blocks[start : start + 2])}")
        ]
        article = f"<article>{HEAD}{''.join(blocks)}</article>"
        pages.append(
            f"<nav>{MENU}</nav><div class=ad>{BOILERPLATE_TEXT}</div>{article}<footer>{BOILERPLATE_TEXT}"
        )
        expected.append("\n".join([TITLE, *lines[:start], "Findings", *lines[start:]]))
    result_df = extraction.extract_main_text(
        create_df_with_conflicting_columns(spark, enumerate(pages), PAGES_SCHEMA), model
    )
    assert sum(row.text == expected[row.page_id] for row in result_df.collect()) >= 195


def test_handles_edge_case_pages(spark, model):
    paragraphs = [generate_text(i, 40) + " 🙂" for i in range(5000)]
    long_page = f"<nav>{MENU}</nav><article>{HEAD}<p>{'<p>'.join(paragraphs)}</article>"
    nested_page = "<div>" * 3000 + f"<article>{BODY}" + "<a " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        *[(None, nested_page)] * 2,
        (4, long_page),
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, rows, PAGES_SCHEMA, also=OUTPUT_COLUMNS
    )
    result_rows = extraction.extract_main_text(pages_df, model).collect()
    assert_conflicting_columns_preserved(result_rows)
    expected = {None: f"{FIRST}\n{SECOND}\n{THIRD}", 4: "\n".join([TITLE, *paragraphs])}
    assert len(result_rows) == 6
    for row in result_rows:
        assert row.n_chars == len(expected.get(row.page_id, ""))
        assert row.text == expected.get(row.page_id, "")
    assert extraction.extract_main_text(pages_df.limit(0), model).collect() == []
    assert extraction.self_labelled_pages(pages_df).count() == 1


def test_query_extracts_article_from_every_page(spark, medium):
    pages = dict(
        queries.read_table(spark, medium, "pages").select("page_id", "html").collect()
    )
    for row in queries.page_main_text(spark, medium).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
    assert not pages
