"""Corpus table definitions and tokenizer path resolution."""

import os

from greenbar.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
