import bisect
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from greenbar.llm.arrays import ArrayCache
from greenbar.llm.packing import assemble_sequences, pack_best_fit, tokenize_pieces
from greenbar.llm.tables import get_tokenizer_path
from greenbar.llm.tokenizer_files import TextEncoder, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_tokenizer_texts,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, create_df


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(3.5, 1)) + 1, 256),
        lambda rng: rng.choice([1, 1, 86]),
    ],
    ids=["long_tail", "ties"],
)
def test_packing_is_valid_and_as_efficient_as_sequential_best_fit(scattered, draw):
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(3000)]
    pieces_df = create_documents_df(scattered, [(n,) for n in lengths]).withColumn(
        "length", F.col("doc_id")
    )
    rows = pack_best_fit(pieces_df, 256).collect()
    assert Counter((row.length, row.id) for row in rows) == Counter(
        (n, "extra") for n in lengths
    )
    assert count_valid_sequences(rows, 256) <= 1.005 * sequential_best_fit(lengths, 256)


def test_assigns_pieces_by_best_fit_and_concatenates_token_ids(spark):
    rows = [(n, n, bytes([n]) * n) for n in (8, 7, 6, 4, 3, 2)]
    packed_df = pack_best_fit(
        create_df(spark, "doc_id bigint, length int, ids binary", rows), 10
    )
    actual = {
        (*row.doc_ids, *row.offsets, row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert actual == {
        (a, b, 0, a, bytes([a] * a + [b] * b)) for a, b in ((8, 2), (7, 3), (6, 4))
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_best_fit(create_df(spark, "length int", [(3,), (length,)]), 10)


def test_splits_only_documents_exceeding_sequence_length(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer, expected = load_tokenizer(path), []
    rows = with_edge_case_rows(["a " * n for n in (14, 15, 16, 31, 32)])
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for index, piece in enumerate(np.split(ids, range(16, len(ids), 16))):
            expected.append((doc_id, index, 16 * index, len(piece), piece.tobytes()))
    assert_same_rows(
        tokenize_pieces(create_documents_df(spark, rows), path, 1, 16), expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [*EDGE_CASE_TEXTS, *generate_tokenizer_texts(3000)]
    path = get_tokenizer_path(name)
    tokenizer = load_tokenizer(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert TextEncoder(path).encode(pa.array(texts)).to_pylist() == expected


def test_full_cache_evicts_entries_and_returns_correct_results():
    cache_misses = []

    def double(keys):
        cache_misses.extend(keys.to_pylist())
        return pa.array(2 * keys.to_numpy())

    cache = ArrayCache(double, max_bytes=800)
    rng = np.random.default_rng(1)
    for keys in rng.integers(0, 100, (20, 40)):
        results, indices = cache.look_up(pa.array(keys))
        assert (results.to_numpy()[indices] == 2 * keys).all()
    assert 100 < len(cache_misses) < 600
