"""Build training examples, with columns ``html`` and ``main_text``, for an unlabelled crawl.

Pages with unambiguous markup are labelled automatically. They capture the crawl's conventions but
none of the hard cases, so synthetic pages with varied layouts and known main text are generated
as well.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.extraction import markup
from tillwatch.llm.extraction.dom import Forest
from tillwatch.session import ship_package

_SCHEMA = "html string, main_text string"

# Semantic HTML tag for each page region that has one.
_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def self_labelled_pages(
    pages: DataFrame,
    max_pages: int = 300,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Sample up to ``max_pages`` pages by hash and label those with a single, plain ``<article>``.

    A plain article contains only headings and paragraphs, which become the main text.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _extract_plain_article(page.as_py() or "") for page in batch.column(0)
            ]
            columns = {
                "html": batch.column(0),
                "main_text": pa.array(texts, pa.string()),
            }
            yield pa.record_batch(columns).drop_null()

    ship_package(pages.sparkSession)
    sampled_ids = (
        pages.select(id_column).orderBy(F.xxhash64(id_column)).limit(max_pages)
    )
    sample = pages.select(id_column, html_column).join(
        F.broadcast(sampled_ids), id_column, "semi"
    )
    return sample.select(html_column).mapInArrow(label_batches, _SCHEMA)


def _extract_plain_article(page: str) -> str | None:
    forest = Forest([page])
    articles = np.flatnonzero(forest.in_group("article"))
    if len(articles) != 1:
        return None
    in_article = (forest.index > articles[0]) & (forest.index < forest.end[articles[0]])
    is_plain = forest.in_group("paragraph", "title", "heading")
    is_plain &= forest.inherited(forest.hints) == markup.CONTENT
    return forest.page_texts(in_article)[0] if is_plain[in_article].all() else None


def composed_pages(spark: SparkSession, count: int = 1300, seed: int = 0) -> DataFrame:
    """Generate ``count`` pages of filler text in random layouts, deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _SyntheticPageBuilder(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*pages))), names=["html", "main_text"]
            )

    ship_package(spark)
    return spark.range(count).mapInArrow(generate_batches, _SCHEMA)


class _SyntheticPageBuilder:
    """Builder for one synthetic page.

    Page regions are marked with semantic tags, with class and id attributes, or not at all.
    """

    def __init__(self, seed: str) -> None:
        self.random = random.Random(seed)
        self.semantic = self._chance(0.5)
        self.naming = self.random.choice([0, 0.6, 1, 1])
        self.main_lines: list[str] = []
        self.is_in_text = False

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        body = self._sparse_body() if self._chance(0.14) else self._full_body()
        return f"<html><body>{body}</body></html>", "\n".join(self.main_lines)

    def _sparse_body(self) -> str:
        """Generate a body with optional main text and little boilerplate.

        Regions always get a class or id, since nothing else distinguishes them.
        """
        self.naming = 1
        build_main = self.random.choice(
            [self._stub, self._article, self._loose_article, str]
        )
        top = self._some(self._menu, self._advert, self._notice, chance=0.3)
        return top + build_main() + self._some(self._footer, chance=0.4)

    def _full_body(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.6
        )
        middle = self._some(self._menu, self._advert, self._notice, chance=0.15)
        middle += self._article() if self._chance(0.94) else self._some(self._stub)
        middle += self._some(
            self._teasers, self._advert, self._comments, self._form, chance=0.35
        )
        if self._chance(0.6):
            middle = (
                f"<main>{middle}</main>"
                if self.semantic
                else self._part("content", middle)
            )
        columns = [
            self._some(self._sidebar, chance=0.2),
            middle,
            self._some(self._sidebar),
        ]
        if not self.semantic and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{c}</td>" for c in columns if c),
                "</tr></table>",
            ]
        bottom = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        if self._chance(0.08):
            body = self.random.choice(
                [f"<form>{body}</form>", f'<div id="with-side">{body}</div>']
            )
        return body

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(builder() for _ in range(self._count(min_count, max_count)))

    def _count(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def _words(self, min_words: int, max_words: int) -> str:
        punctuation = ["", "", "", "", "", "", ",", "."] if self._chance(0.8) else [""]
        lengths = self.random.choices(range(2, 11), k=self._count(min_words, max_words))
        return " ".join(
            "x" * length + self.random.choice(punctuation) for length in lengths
        )

    def _wrapped(self, inner: str) -> str:
        return self._wrapped(f"<div>{inner}</div>") if self._chance(0.3) else inner

    def _part(self, kind: str, inner: str) -> str:
        """Wrap a page region in an element that follows this page's markup conventions."""
        tag = (
            _SEMANTIC_TAGS.get(kind, "div")
            if self.semantic or kind == "form"
            else "div"
        )
        name = (
            self.random.choice(markup.HINTS[kind].split())
            if self._chance(self.naming)
            else ""
        )
        if (
            name
            and inner.count("<") == 2
            and inner.startswith("<p>")
            and self._chance(0.5)
        ):
            return inner.replace("<p>", f'<p class="{name}">')
        is_unambiguous = name not in markup.TOPIC_WORDS or not self.is_in_text
        attribute = "id" if is_unambiguous and self._chance(0.3) else "class"
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>'

    def _prose(self, min_words: int, max_words: int) -> str:
        tag = self.random.choice(["p", "p", "div", "span"])
        return f"<{tag}>{self._words(min_words, max_words)}</{tag}>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _links(self, max_words: int = 2) -> str:
        template = self.random.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} | ", "<p>{}</p>"]
        )
        links = self._several(
            lambda: template.format(f"<a>{self._words(1, max_words)}</a>"), 1, 7
        )
        return f"<ul>{links}</ul>" if "li" in template else links

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        logo = self.random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "{}", "{}"]
        )
        extras = self._some(
            lambda: self._prose(3, 12), self._menu, self._form, chance=0.3
        )
        return self._part("header", logo.format(self._words(1, 3)) + extras)

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links) + self._prose(4, 120))

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose(8, 60) + self._some(lambda: "<button>xx</button>")
        )

    def _advert(self) -> str:
        link = f"<a>{self._words(2, 12)}</a>"
        return self._part(
            "advert", self._some(lambda: self._prose(2, 100), lambda: link) or link
        )

    def _form(self) -> str:
        controls = f"<label>{self._words(1, 5)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some(self._heading, lambda: self._prose(5, 30)) + controls
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "content", f"<h3><a>{self._words(3, 9)}</a></h3>{self._prose(8, 30)}"
            )

        inner = (
            self._several(build_teaser, 2, 4) if self._chance(0.3) else self._links(10)
        )
        return self._part("teaser", self._some(self._heading) + inner)

    def _sidebar(self) -> str:
        builders = (
            self._heading,
            lambda: self._prose(10, 90),
            self._teasers,
            self._advert,
        )
        return self._part("sidebar", self._some(*builders) or self._links(6))

    def _comments(self) -> str:
        author = self.random.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        kind = self.random.choice(["comment", "comment", "content"])

        def build_comment() -> str:
            body = self._several(lambda: f"<p>{self._words(4, 120)}</p>", 1, 2)
            return self._part(kind, author.format(self._words(1, 3)) + body)

        return self._part(
            "comment", self._some(self._heading) + self._several(build_comment, 1, 6)
        )

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of main text, with occasional links or bold words."""
        self.main_lines.append(self._words(min_words, max_words))
        words = self.main_lines[-1].split()
        for i in self.random.sample(
            range(len(words)), len(words) // self._count(3, 300)
        ):
            words[i] = self.random.choice(["<a>{}</a>", "<b>{}</b>"]).format(words[i])
        return " ".join(words)

    def _stub(self) -> str:
        """Generate main text consisting of a single block."""
        block = self.random.choice(["{}", "<p>{}</p>"]).format(self._main(1, 40))
        return self._part("content", block) if self._chance(0.7) else block

    def _loose_article(self) -> str:
        return f"<h1>{self._main(2, 14)}</h1>{self._article_body()}"

    def _article(self) -> str:
        title = self._some(lambda: f"<h1>{self._main(2, 14)}</h1>", chance=0.85)
        if self.naming == 1:
            title += self._some(
                lambda: self._part("byline", self._words(2, 8)), chance=0.25
            )
        if self.semantic and self._chance(0.15):
            return self._part(
                "content", f"<header>{title}</header>{self._article_body()}"
            )
        if self._chance(0.15):
            return title + self._part("content", self._article_body())
        name = "text" if self._chance(self.naming) else ""
        wrapper = self.random.choice(["{}", "{}", f'<div class="{name}">{{}}</div>'])
        sections = self._several(
            lambda: wrapper.format(self._article_body()), 1, self._count(1, 3)
        )
        return self._part(
            "content", title + sections + self._some(self._comments, chance=0.1)
        )

    def _article_body(self) -> str:
        paragraph = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )

        def build_list(wrapper: str, item_template: str, max_words: int) -> str:
            items = self._several(
                lambda: item_template.format(self._main(1, max_words)), 2, 6
            )
            return wrapper.format(items)

        def build_row() -> str:
            return build_list("<tr>{}</tr>", "<td>{}</td>", 5)

        extras = (
            lambda: f"<h2>{self._main(1, 9)}</h2>",
            lambda: f"<blockquote><p>{self._main(5, 60)}</p></blockquote>",
            lambda: f"<p><a>{self._main(1, 12)}</a></p>",
            lambda: f"<pre>{self._main(3, 60)}</pre>",
            lambda: f"<figure><img><figcaption>{self._main(3, 20)}</figcaption></figure>",
            lambda: build_list("<ul>{}</ul>", "<li>{}</li>", 30),
            lambda: f"<table>{self._several(build_row, 1, 3)}</table>",
        )
        boilerplate = [self._teasers, self._form]
        if self.naming == 1:
            boilerplate += [
                self._advert,
                self._advert,
                self._notice,
                self._sidebar,
                self._footer,
            ]

        def build_block() -> str:
            word_range = self.random.choice([(1, 20), (15, 200), (15, 200)])
            text = paragraph.format(self._main(*word_range))
            return (
                text
                + self._some(*extras, chance=0.04)
                + self._some(*boilerplate, chance=0.02)
            )

        def build_section() -> str:
            tag = self.random.choice(["section", "div"])
            name = self.random.choice(["", self.random.choice(markup.TOPIC_WORDS)])
            heading = self._some(lambda: f"<h2>{self._main(1, 9)}</h2>", chance=0.8)
            inner = (
                heading
                + self._several(build_block, 1, 4)
                + self._some(build_section, chance=0.15)
            )
            return self._wrapped(f'<{tag} id="{name}">{inner}</{tag}>')

        section_prob, self.is_in_text = self.random.choice([0, 0, 0.15, 0.4]), True
        body = self._several(
            lambda: build_section() if self._chance(section_prob) else build_block(),
            1,
            14,
        )
        self.is_in_text = False
        return body
