"""Allow or block pages by URL alone, before anything is fetched or parsed.

A short list of hand-written site rules takes precedence. All other URLs are classified by
association rules, which are mined from labelled URLs and can be reviewed individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.association_rules import (
    MiningOptions,
    mine_rules,
    with_deciding_rule,
)
from tillwatch.llm.columns import pack_columns, unpack_columns

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_WORD = r"[\p{L}\p{N}]++"

_OUTPUT_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "mined_rule",
    "support",
    "confidence",
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        _validate_verdict(self.verdict)

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, including user and port; empty if there is no ``://``."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path without normalization; empty if there is no ``://``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens: its site and the words in its host, path and query.

    Each token is prefixed with its URL component, as in ``path:login``. Numbers in the path and
    query are normalized to 0 so that rules do not overfit to a single page.
    """

    def extract_tokens(prefix: str, text: Column, pattern: str = _WORD) -> Column:
        matches = F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
        return F.transform(matches, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    host = _part(url, 1)
    path, query = (
        F.regexp_replace(_part(url, group), "[0-9]++", "0") for group in (2, 3)
    )
    site = extract_tokens("site", host, "[^/]++")
    tokens = F.concat(
        site,
        extract_tokens("host", host),
        extract_tokens("path", path),
        extract_tokens("query", query),
    )
    return F.array_distinct(tokens)


def mine_url_rules(
    labelled_df: DataFrame,
    options: MiningOptions = MiningOptions(),
    url_column: str = "url",
    label_column: str = "unwanted",
) -> DataFrame:
    """Mine allow and block rules from URLs labelled as unwanted or not.

    URLs are deduplicated, and a URL is unwanted if any of its rows is. Rows with a null URL or
    label are dropped. The result is a small table that can be stored, reviewed and edited.
    """
    valid_df = labelled_df.select(
        F.col(url_column).alias("key"),
        F.col(label_column).cast("boolean").alias("unwanted"),
    ).dropna()
    label = F.when(F.bool_or("unwanted"), BLOCK).otherwise(ALLOW).alias("label")
    examples = (
        valid_df.groupBy("key")
        .agg(label)
        .withColumn("tokens", tokenize_url(F.col("key")))
    )
    return mine_rules(examples, options)


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``verdict`` and the columns that explain the verdict.

    ``rule`` names the longest matching site rule, with block rules winning ties. If none matches,
    ``mined_rule`` applies and is reported with its ``support`` and ``confidence``. Unmatched, null
    and malformed URLs get the default verdict. All rows are preserved, including duplicates, and
    URLs are never truncated.
    """
    _validate_verdict(default)
    url = F.col(url_column)
    host = F.col("host")
    path = F.col("path")
    ranked_rules = sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    matches = (
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in ranked_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    df = pack_columns(
        pages, _OUTPUT_COLUMNS, url=url, host=extract_host(url), path=extract_path(url)
    )
    df = df.withColumns({"rule": best_match[0], "verdict": best_match[1]})

    unmatched_url_tokens = F.when(F.isnull("rule"), tokenize_url(F.col("url")))
    classified_df = with_deciding_rule(
        df, unmatched_url_tokens, mined_rules, "mined"
    ).withColumns(
        {
            "verdict": F.coalesce("verdict", "mined.label", F.lit(default)),
            "mined_rule": F.array_join("mined.tokens", " & "),
            "support": F.col("mined.support"),
            "confidence": F.col("mined.confidence"),
        }
    )
    return unpack_columns(classified_df, _OUTPUT_COLUMNS)
