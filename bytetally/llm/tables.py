"""Corpus input tables and their schemas. Each is stored as ``NAME.parquet`` in the data directory."""

from bytetally.sources.inputs import InputSource

DOCUMENTS = InputSource(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = InputSource("labels", "doc_id long, quality long, toxic long")
BENCHMARK = InputSource("benchmark", "item_id long, text string")
WEB_PAGES = InputSource("pages", "page_id long, url string, html string")
CONVERSATIONS = InputSource(
    "conversations", "conv_id long, turn long, role string, text string"
)
