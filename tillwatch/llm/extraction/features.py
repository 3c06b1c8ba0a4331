"""Language-independent features for the node classifier."""

from __future__ import annotations

import numpy as np

from tillwatch.llm.extraction import markup
from tillwatch.llm.extraction.dom import Forest


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    chars = forest.subtree_sums(forest.chars)
    link_density = _safe_ratio(forest.subtree_sums(forest.link_chars), chars)
    page_share = _safe_ratio(chars, chars[forest.roots][forest.page])
    features = [
        *_density_features(forest, chars, link_density, page_share),
        *_attribute_features(forest, page_share),
        *_position_features(forest, chars),
        *_sibling_features(forest, chars, link_density),
        *_section_features(forest, chars),
    ]
    return np.array(features, np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_containers(forest: Forest) -> np.ndarray:
    """Return each node's nearest enclosing layout element with more than one text block."""
    is_layout = forest.in_group("article", "box", "frame", "cell")
    has_multiple_leaves = forest.subtree_sums(forest.chars > 0) > 1
    return forest.nearest(is_layout & has_multiple_leaves)


def _density_features(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray, page_share: np.ndarray
) -> list[np.ndarray]:
    """Compute text length and density features for each subtree, its parent and its container."""
    leaf_count = forest.subtree_sums(forest.chars > 0)
    per_leaf = _safe_ratio(chars, leaf_count)
    per_tag = _safe_ratio(chars, forest.subtree_sums(forest.inline_tags + 1))
    punctuation_density = _safe_ratio(forest.subtree_sums(forest.marks), chars)
    scopes = (forest.index, forest.parent, _find_containers(forest))
    context = [
        values[nodes]
        for nodes in scopes
        for values in (link_density, page_share, per_leaf)
    ]
    return [chars, leaf_count, per_tag, punctuation_density, *context]


def _attribute_features(forest: Forest, page_share: np.ndarray) -> list[np.ndarray]:
    """Compute features from tags, hints, and the nearest content and boilerplate ancestors."""
    inherited_hints = forest.inherited(forest.hints)
    is_content = forest.hints == markup.CONTENT
    is_boilerplate = forest.hints & markup.BOILERPLATE_MASK > 0
    content = forest.nearest(is_content)
    boilerplate = forest.nearest(is_boilerplate)
    has_title = forest.subtree_sums(forest.in_group("title")) > 0
    has_article = forest.subtree_sums(forest.in_group("article")) > 0
    return [
        forest.chars > 0,
        *(forest.in_group(name) for name in markup.TAG_GROUPS),
        *(inherited_hints & bit > 0 for bit in markup.HINT_BITS.values()),
        is_content,
        is_boilerplate,
        inherited_hints & markup.BOILERPLATE_MASK > 0,
        forest.inherited(forest.in_group("article")),
        forest.depth[content] - forest.depth[boilerplate],
        page_share[content],
        page_share[boilerplate],
        has_title,
        has_title[content],
        has_title[boilerplate],
        has_title[_find_containers(forest)],
        has_article,
        has_article[forest.roots][forest.page],
        forest.subtree_sums(is_content) > 0,
    ]


def _position_features(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute node depth and position relative to the page, its title and its densest container."""
    root = forest.roots[forest.page]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[root]

    in_boilerplate = forest.inherited(forest.hints) & markup.BOILERPLATE_MASK > 0
    text_score = (forest.chars - forest.link_chars) * np.where(in_boilerplate, 0.01, 1)
    container = _find_containers(forest)
    container_score = np.bincount(container, text_score, len(text_score))
    densest = np.lexsort((-container_score, forest.page))[forest.roots][forest.page]
    contains_densest = (forest.index <= densest) & (densest < forest.end)
    common_ancestor = forest.nearest(contains_densest)
    return [
        forest.depth,
        forest.depth - forest.depth[container],
        _safe_ratio(sum_preceding(forest.chars), chars[root]),
        _safe_ratio(sum_preceding(forest.chars) + chars, chars[root]),
        sum_preceding(forest.in_group("title")) > 0,
        contains_densest,
        forest.depth - forest.depth[common_ancestor],
        forest.depth[densest] - forest.depth[common_ancestor],
        np.sign(forest.index - densest) * (common_ancestor != densest),
        _safe_ratio(container_score[container], container_score[densest]),
    ]


def _section_features(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute features indicating whether the nearest layout element is a section.

    A section has its own non-link text and is nested within the text of a larger layout element.
    """
    is_box = forest.in_group("article", "box", "frame", "cell") & (forest.chars == 0)
    box, n_nodes = forest.nearest(is_box), len(chars)
    outer = box[forest.parent[box]]
    own_share = _safe_ratio(
        np.bincount(box, forest.chars - forest.link_chars, n_nodes), chars
    )
    titles = np.bincount(box, forest.in_group("title"), n_nodes) > 0
    headings = np.bincount(box, forest.in_group("heading"), n_nodes) > 0
    in_titled_box = forest.inherited(titles & (own_share > 0))
    features = (
        values[nodes]
        for nodes in (box, outer)
        for values in (own_share, titles, headings)
    )
    return [*features, in_titled_box]


def _sibling_features(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    """Compute sibling comparison features. Nodes without siblings inherit their parent's values."""
    n_nodes, is_child = len(chars), forest.depth > 0
    count = np.bincount(forest.parent, is_child, n_nodes)[forest.parent]
    parent_group_key = forest.parent * len(markup.TAG_GROUPS) + forest.group
    n_same_group = np.bincount(parent_group_key, is_child)[parent_group_key]
    n_paragraphs = np.bincount(forest.parent, forest.in_group("paragraph"), n_nodes)[
        forest.parent
    ]

    next_sibling = np.where(
        is_child & (forest.end < forest.end[forest.parent]), forest.end, -1
    )
    prev_sibling = np.full(n_nodes, -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = forest.index[next_sibling >= 0]
    adjacent = [
        np.where(sibling >= 0, values[sibling], -1)
        for sibling in (prev_sibling, next_sibling)
        for values in (chars, link_density, forest.group)
    ]
    features = [
        count,
        _safe_ratio(n_same_group, count),
        _safe_ratio(n_paragraphs, count),
        *adjacent,
    ]
    features += [_safe_ratio(chars, chars[forest.parent]), forest.group]
    nearest_with_siblings = forest.nearest(count > 1)
    return [values[nearest_with_siblings] for values in features]
