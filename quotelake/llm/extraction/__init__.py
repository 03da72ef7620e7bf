"""Extract article text from web pages by scoring DOM nodes with gradient-boosted trees."""

from quotelake.llm.extraction.extractor import Extractor, extract_main_text

__all__ = ["Extractor", "extract_main_text"]
