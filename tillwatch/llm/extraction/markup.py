"""HTML tag groups and page region hints derived from tags and class, id and role attributes."""

from __future__ import annotations

import functools
import re

# Block-level elements, grouped into the categories used as model features.
TAG_GROUPS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "quotation": "blockquote pre",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "box": "div section main center details summary",
    "frame": "nav header footer aside form fieldset legend dialog address",
}
GROUP_OF_TAG = {
    tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}

# Elements whose content is never rendered as body text. Raw text elements contain no markup and end
# at the next matching end tag. Embedded elements can be nested.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
EMBEDDED_TAGS = frozenset(
    "select datalist button template svg canvas object video audio".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>, which any block closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tag names and attribute tokens, keyed by the page region they indicate. Every region except
# "content" is boilerplate.
HINTS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar skip",
    "header": "header masthead topbar banner logo brand hdr",
    "footer": "footer foot contentinfo copyright legal colophon ftr",
    "sidebar": "aside sidebar side rail widget complementary",
    "advert": "ad advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie consent gdpr notice alert alertdialog dialog modal popup overlay disclaimer",
    "form": "form fieldset search login signup subscribe subscription newsletter",
    "comment": "comment reply replies respond response discussion disqus feedback",
    "teaser": "related recommended popular trending teaser more share sharing social",
    "byline": "byline meta author tags",
}

# Hint words that also occur in headings, and therefore in section ids generated from headings.
# In an id they map to the neutral "topic" hint, which does not mark the element as boilerplate.
TOPIC_WORDS = (
    "advertising alert author brand consent discussion feedback foot form legal meta more popular"
    " promotion rail related response search share sharing side social subscription"
).split()

HINT_BITS = {name: 1 << i for i, name in enumerate([*HINTS, "topic"])}
CONTENT = HINT_BITS["content"]
TOPIC = HINT_BITS["topic"]
BOILERPLATE_MASK = sum(HINT_BITS.values()) - CONTENT - TOPIC

_HINT_BIT_BY_TOKEN = {
    token: HINT_BITS[name] for name, text in HINTS.items() for token in text.split()
}
_HINT_BIT_BY_ID_TOKEN = _HINT_BIT_BY_TOKEN | dict.fromkeys(TOPIC_WORDS, TOPIC)
_HEADING = re.compile("h[1-6]")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@functools.lru_cache(maxsize=1024)
def read_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Parse a start tag and return its hint bitmask and whether the element is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hint_text = " ".join(
        [tag, *(attrs.get(name, "") for name in ("class", "role", "itemprop"))]
    )
    # Ignore heading ids, which only repeat the heading text.
    element_id = "" if _HEADING.fullmatch(tag) else attrs.get("id", "")
    hints = 0
    for text, bits in (
        (hint_text, _HINT_BIT_BY_TOKEN),
        (element_id, _HINT_BIT_BY_ID_TOKEN),
    ):
        for token in map(str.lower, _TOKEN.findall(text)):
            hints |= bits.get(token) or bits.get(token.removesuffix("s"), 0)
    return hints, "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
