"""Small synthetic test corpora, including deliberately malformed text."""

import random
import re

from pyspark.sql import functions as F

from greenbar.llm.tables import DOCUMENTS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "12345 ... 678",
    "no\xa0break here\x85either \x00 \x1c",
    "Ünïcödé 語語 🙂 é ΟΔΟΣ İ",
    "it's <|endoftext|> they'll<|startoftext|><s> ▁x  \n\n y",
    "x" * 20_000,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash n_words n_removed removed kept component_id shard slot curve_index score lang_pred "
    "sequence_id offset id size key node group count guess cut spans _block _seq _column_0 a.b"
).split()

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\xa0 \x85\x1c\x00'.,!-_▁aeinrstTS019éß語🙂́²\U00010fe0\U0001e4d0",
    *(
        "  ",
        "     ",
        "'s",
        "'ll",
        "'re",
        "the",
        "ing",
        "tion",
        "===",
        "<|endoftext|>",
        "<s>",
    ),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, n_words, letters="etaoinshrdlu"):
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)]


def replace_random_words(rng, words, n_edits):
    """Return a copy of ``words`` with new words at ``n_edits`` random positions."""
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = generate_words(rng, 1)[0]
    return edited_words


def generate_tokenizer_texts(n_texts, seed=0):
    """Generate random texts from characters and suffixes that tokenizers treat specially."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


def with_edge_case_rows(texts):
    """Assign IDs to texts and add edge-case texts, null IDs, a duplicate ID and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[1],
        (0, texts[2]),
        (None, texts[0]),
        (None, "all alone"),
        (None, None),
    ]


def create_documents_df(spark, rows, n_partitions=3):
    """Create documents from (doc_id, text) or longer tuples, adding ``CONFLICTING_COLUMNS``."""
    docs_df = create_df(spark, DOCUMENTS.schema, rows).repartition(
        n_partitions, "doc_id"
    )
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )
