"""Main-text extraction from HTML, using gradient-boosted trees over each page's DOM nodes."""

from tillwatch.llm.extraction.examples import composed_pages, self_labelled_pages
from tillwatch.llm.extraction.extractor import extract_main_text, fit_extractor

__all__ = [
    "composed_pages",
    "extract_main_text",
    "fit_extractor",
    "self_labelled_pages",
]
