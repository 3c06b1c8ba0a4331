"""Test the URL filter against brute-force association rule mining. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from tillwatch.distributed import joins
from tillwatch.llm import queries
from tillwatch.llm.association_rules import MiningOptions
from tillwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_url_rules,
)

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
LOW_SUPPORT_OPTIONS = MiningOptions(min_support=0.01, min_count=5)


def split_url(url: str | None) -> tuple[str, str, str]:
    rest = (url or "").partition("://")[2].partition("#")[0]
    rest, _, query = rest.partition("?")
    host, slash, path = rest.partition("/")
    return host, slash + path, query


def tokenize_url(url: str | None) -> set[str]:
    host, *path_and_query = (part.lower() for part in split_url(url))
    components = zip(
        ("host", "path", "query"),
        (host, *(re.sub("[0-9]+", "0", part) for part in path_and_query)),
    )
    tokens = {
        f"{component}:{word}"
        for component, text in components
        for word in re.findall(r"[^\W_]+", text)
    }
    return tokens | ({f"site:{host}"} if host else set())


def brute_force_rules(labelled_urls, options: MiningOptions) -> dict[tuple, tuple]:
    """Map each itemset that meets the mining thresholds to its label, support and confidence."""
    unwanted_urls = {url for url, label in labelled_urls if label}
    urls = {
        url for url, label in labelled_urls if url is not None and label is not None
    }
    counts = Counter(
        (tokens, BLOCK if url in unwanted_urls else ALLOW)
        for url in urls
        for size in range(1, options.max_tokens + 1)
        for tokens in combinations(sorted(tokenize_url(url)), size)
    )
    min_support_count = max(
        options.min_count, math.ceil(options.min_support * len(urls))
    )
    return {
        tokens: (label, support, confidence)
        for (tokens, label), support in counts.items()
        for confidence in [support / (counts[tokens, BLOCK] + counts[tokens, ALLOW])]
        if support >= min_support_count and confidence >= options.min_confidence
    }


def expected_decision(url: str | None, rules: dict) -> tuple:
    tokens = tokenize_url(url)
    matches = [itemset for itemset in rules if tokens.issuperset(itemset)]
    if not matches:
        return None, ALLOW, None, None
    best_match = min(
        matches,
        key=lambda itemset: (
            -rules[itemset][2],
            -rules[itemset][1],
            len(itemset),
            itemset,
        ),
    )
    return " & ".join(best_match), *rules[best_match]


def crawl(seed: int, count: int, noise: float = 0.03) -> list[tuple[str, bool]]:
    """Generate noisily labelled URLs: free downloads and non-history casino pages are unwanted."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        site = rng.choice(["casino", "library", "library", "shop", "wiki"])
        topics = rng.sample(["free", "download", "history", "news", "help"], 2)
        is_gambling = site == "casino" and "history" not in topics
        is_unwanted = is_gambling or {*topics} == {"free", "download"}
        url = f"https://{site}.test/{'/'.join(topics)}/{page_id}{rng.choice(['', '?ref=Mail'])}"
        rows.append((url, is_unwanted != (rng.random() < noise)))
    return rows


TRAINING_ROWS = (
    crawl(1, 900) + crawl(1, 30) + [(None, True), ("http://x.test/", None), ("", False)]
)


@pytest.fixture(scope="module")
def mined(spark):
    return mine_url_rules(
        create_df_with_conflicting_columns(
            spark, TRAINING_ROWS, LABELLED_URLS_SCHEMA, ["key", "tokens", "label"]
        ),
        LOW_SUPPORT_OPTIONS,
    )


def test_mined_rules_match_non_redundant_brute_force_rules(mined):
    rules = brute_force_rules(TRAINING_ROWS, LOW_SUPPORT_OPTIONS)

    def is_redundant(tokens):
        subsets = (
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size)
        )
        return any(
            subset in rules and rules[subset][2] >= rules[tokens][2]
            for subset in subsets
        )

    expected = [
        (list(tokens), *rules[tokens]) for tokens in rules if not is_redundant(tokens)
    ]
    assert_same_rows(mined.drop("anchor"), expected)
    assert len(expected) < len(rules) and {rule[1] for rule in expected} == {
        ALLOW,
        BLOCK,
    }


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_classifies_held_out_urls_by_best_matching_rule(
    spark, mined, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    long_url = "http://a.test/" + "/".join(
        f"word{chr(97 + n % 26)}" for n in range(50_000)
    )
    held_out = (
        crawl(2, 300, noise=0)
        + [(f"{long_url}/FREE-download", True), (None, False)] * 2
    )
    result_df = classify_urls(
        create_df_with_conflicting_columns(
            spark, held_out, LABELLED_URLS_SCHEMA, ["verdict", "basket", "mined"]
        ),
        mined,
    )
    rows = result_df.collect()
    rules = brute_force_rules(TRAINING_ROWS, LOW_SUPPORT_OPTIONS)
    actual = [(r.url, r.mined_rule, r.verdict, r.support, r.confidence) for r in rows]
    assert_same_rows(
        actual, [(url, *expected_decision(url, rules)) for url, _ in held_out]
    )
    assert sum((row.verdict == BLOCK) == row.unwanted for row in rows) >= 0.98 * len(
        rows
    )
    assert_conflicting_columns_preserved(rows)
    assert ("Exchange" in get_physical_plan(result_df)) == (broadcast_rows == 0)


def test_mining_handles_long_shared_query_string(spark):
    query_string = "&".join(a + b for a in "abcdef" for b in "uvwxyz")
    labelled_urls = [
        (f"http://ads.test/{n}?{query_string}", True) for n in range(40)
    ] + crawl(3, 80)
    options = MiningOptions(min_support=0.01, min_count=5, max_tokens=2)
    df = create_df_with_conflicting_columns(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    classified_df = classify_urls(df, mine_url_rules(df, options))
    rules = brute_force_rules(labelled_urls, options)
    actual_df = classified_df.select(
        "url", "mined_rule", "verdict", "support", "confidence"
    )
    assert_same_rows(
        actual_df, [(url, *expected_decision(url, rules)) for url, _ in labelled_urls]
    )


def test_longest_matching_site_rule_takes_precedence(spark, mined):
    site_rules = [
        *queries.SITE_RULES,
        SiteRule(ALLOW, "a.io", "/x"),
        SiteRule(BLOCK, "io", "/xyz"),
    ]
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("http://É.net:80/", "É.net:80", "/", None, ALLOW),
        (
            "http://a.org/fr/free/download",
            "a.org",
            "/fr/free/download",
            "org/fr/",
            ALLOW,
        ),
        ("http://a.org/free/download", "a.org", "/free/download", None, BLOCK),
        (
            "a?b://example.com/de/\nc://d",
            "example.com",
            "/de/\nc://d",
            "example.com/de/",
            BLOCK,
        ),
        ("http://a.io/xyz", "a.io", "/xyz", "io/xyz", BLOCK),
        ("example.net/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, [row[:1] for row in expected], "url string", ["host", "rule"]
    )
    classified_df = classify_urls(pages_df, mined, site_rules)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_empty_training_data_falls_back_to_default_verdict(spark):
    empty_df = create_df_with_conflicting_columns(spark, [], LABELLED_URLS_SCHEMA)
    rules_df = mine_url_rules(empty_df)
    assert rules_df.isEmpty() and classify_urls(empty_df, rules_df).isEmpty()
    classified_df = classify_urls(
        create_df_with_conflicting_columns(spark, crawl(1, 3), LABELLED_URLS_SCHEMA),
        rules_df,
        default=BLOCK,
    )
    assert {row.verdict for row in classified_df.collect()} == {BLOCK}


def test_downsamples_training_data_to_max_examples(spark):
    rules_df = mine_url_rules(
        create_df_with_conflicting_columns(spark, TRAINING_ROWS, LABELLED_URLS_SCHEMA),
        MiningOptions(max_examples=300),
    )
    rule = rules_df.filter("tokens = array('path:download', 'path:free')").first()
    assert rule.label == BLOCK and 15 <= rule.support <= 45


def test_url_verdicts_query_matches_brute_force(spark, small):
    pages, labels = (
        pq.read_table(f"{small}/{n}.parquet").to_pylist() for n in ("pages", "labels")
    )
    unwanted_by_doc_id = {
        row["doc_id"]: row["toxic"] == 1 or row["quality"] == 0 for row in labels
    }
    labelled_urls = [
        (p["url"], unwanted_by_doc_id.get(int(re.search(r"/(\d+)", p["url"])[1])))
        for p in pages
    ]
    rules = brute_force_rules(labelled_urls, MiningOptions())
    expected = []
    for page in pages:
        host, path, _ = split_url(page["url"])
        matches = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        decision = (
            max(matches)[1:]
            if matches
            else (None, expected_decision(page["url"], rules)[1])
        )
        expected.append((page["page_id"], host, path, *decision))
    result_df = queries.url_verdicts(spark, small)
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)
