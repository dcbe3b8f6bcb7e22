"""Test SentencePiece token IDs and token counts against the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from greenbar.llm import token_counts
from greenbar.llm.piece_encoding import PieceModel, decode_documents, encode_documents
from greenbar.llm.tables import get_tokenizer_path
from greenbar.llm.token_counts import count_tokens
from greenbar.llm.tokenizer_files import PreTokenizer, load_tokenizer, count_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_tokenizer_texts,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

PIECE_BPE_FILE = get_tokenizer_path("piece_bpe_32k.model")
BYTE_BPE_FILE = get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PIECE_BPE_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel(PIECE_BPE_FILE)


def test_backtracking_encoder_matches_reference(model, library):
    rng = random.Random(1)
    random_texts = [
        library.decode(rng.choices(range(259, 32_000), k=12)) for _ in range(2000)
    ]
    char_runs = [f"a{char * n}b" for char in " =-.*a\n" for n in range(70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_tokenizer_texts(3000),
        *random_texts,
        *char_runs,
        "".join(random_texts).replace(" ", ""),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        [t or "" for t in texts]
    )


def test_decoding_matches_reference_with_invalid_utf8_and_special_tokens(
    model, library
):
    rng = random.Random(2)
    sequences = [
        rng.choices([0, *range(3, 600)], k=rng.randint(0, 8)) for _ in range(2000)
    ]
    sequences += [[library.bos_id(), *ids, library.eos_id()] for ids in sequences]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_document_encode_decode_round_trip(spark, library):
    rows = with_edge_case_rows([*generate_tokenizer_texts(50), "a long text " * 40_000])
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, rows), PIECE_BPE_FILE),
        PIECE_BPE_FILE,
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, library.decode(library.encode(text or ""))) for doc_id, text in rows],
    )


def test_pre_tokenization_matches_reference():
    tokenizer = load_tokenizer(BYTE_BPE_FILE)
    texts = [
        text.replace("<|endoftext|>", "") for text in generate_tokenizer_texts(5000)
    ]
    spans_per_text = map(tokenizer.pre_tokenizer.pre_tokenize_str, texts)
    expected = [
        [text[start:end] for _, (start, end) in spans]
        for text, spans in zip(texts, spans_per_text)
    ]
    assert PreTokenizer(tokenizer).split(pa.array(texts))[0].to_pylist() == expected


@pytest.mark.parametrize("max_frequent", [0, 40, 100_000])
def test_token_counts_match_reference_for_any_broadcast_size(scattered, max_frequent):
    tokenizer = load_tokenizer(BYTE_BPE_FILE)
    rows = with_edge_case_rows(
        [*generate_tokenizer_texts(300), "a long text " * 40_000]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(create_documents_df(scattered, rows), BYTE_BPE_FILE, max_frequent),
        expected,
    )


def test_large_corpus_is_fully_counted_without_pre_tokenizing_twice(
    spark, monkeypatch, tmp_path
):
    counter_path = tmp_path / "a_dot_per_split_text"

    class CountingPreTokenizer(PreTokenizer):
        def split(self, texts):
            with counter_path.open("a") as file:
                file.write("." * len(texts))
            return super().split(texts)

    monkeypatch.setattr(token_counts, "PreTokenizer", CountingPreTokenizer)
    texts = [f"page {n}" for n in range(150_000)]
    docs_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "concat('page ', id) AS text"
    )
    actual = (
        count_tokens(docs_df, BYTE_BPE_FILE).toArrow().sort_by("doc_id")["n_tokens"]
    )
    assert actual.to_pylist() == list(
        map(len, load_tokenizer(BYTE_BPE_FILE).encode_batch_fast(texts))
    )
    assert len(texts) <= counter_path.stat().st_size < 1.5 * len(texts)


def test_pre_tokens_with_same_prefix_and_suffix_are_counted_separately(scattered):
    tokenizer = load_tokenizer(BYTE_BPE_FILE)
    variants = [
        f" counterw{middle}ionalists" for middle in ("eight", "xqzjk", "aaxaa", "qqzqz")
    ]
    rows = list(
        enumerate([variants[0] * 3, variants[1] * 2, *variants, "=" * 99, "=" * 99])
    )
    expected = [
        (doc_id, len(text), len(tokenizer.encode(text))) for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(create_documents_df(scattered, rows), BYTE_BPE_FILE), expected
    )


def test_piece_counts_match_reference_for_every_utf8_byte():
    tokenizer = load_tokenizer(BYTE_BPE_FILE)
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 61),
        *range(0xE000, 0x110000, 509),
    ]
    texts = [text for code in code_points for text in (chr(code) * 3, f" {chr(code)}")]
    expected = [len(tokenizer.encode(text)) for text in texts]
    assert count_pieces(tokenizer, pa.array(texts)).tolist() == expected


def test_rejects_tokenizer_with_nonstandard_pre_tokenization():
    with pytest.raises(ValueError, match="standard split"):
        PreTokenizer(load_tokenizer(get_tokenizer_path("word_bpe_49k.json")))
