"""Normalization of manually entered text."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode variants of ASCII characters are in the first two planes.
_VARIANT_CODE_POINTS = range(0x80, 0x20000)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def equals_normalized(text: Column, word: str) -> Column:
    """Check whether the text equals an ASCII word after Unicode NFKC and :func:`normalize_text`.

    Spark has no NFKC function. Only characters that normalize to a substring of the word, such as
    its full-width letters, can affect the result, and those are few enough to replace with built-ins.
    """
    word = word.lower()
    variants = {
        char: normalized
        for char, normalized in _ascii_variants().items()
        if normalized in f" {word} "
    }
    letters = {
        char: normalized
        for char, normalized in variants.items()
        if len(normalized) == 1
    }
    text = F.translate(text, "".join(letters), "".join(letters.values()))
    for ligature in sorted(variants.keys() - letters.keys()):
        text = F.replace(text, F.lit(ligature), F.lit(variants[ligature]))
    return normalize_text(text) == word


@functools.cache
def _ascii_variants() -> dict[str, str]:
    """Map each non-ASCII character whose NFKC form is ASCII to that form in lowercase."""
    pairs = (
        (char, unicodedata.normalize("NFKC", char))
        for char in map(chr, _VARIANT_CODE_POINTS)
    )
    return {
        char: normalized.lower() for char, normalized in pairs if normalized.isascii()
    }
