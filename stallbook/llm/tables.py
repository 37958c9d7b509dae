"""Schemas of the corpus input tables."""

from stallbook.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
# Raw crawled web pages.
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
# Evaluation texts that must be excluded from the training data.
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
# Human-annotated labels (0 or 1) for a subset of the documents.
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
