import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from greenbar.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words
from tests.support import assert_same_rows

LETTERS_BY_LANG = {"aa": "etaoinshr", "bb": "etaoinzüß"}


def generate_sentence(rng, lang):
    return " ".join(generate_words(rng, 40, LETTERS_BY_LANG[lang]))


def brute_force_bits(examples, text, order):
    context_counts = defaultdict(Counter)
    for data in map(str.encode, examples):
        for pos, byte in enumerate(data):
            for n in range(min(order, pos) + 1):
                context_counts[data[pos - n : pos]][byte] += 1
    bits, data = 0.0, (text or "").encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for n in range(min(order, pos), -1, -1):
            counts = {
                b: c
                for b, c in context_counts[data[pos - n : pos]].items()
                if b not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (n, generate_sentence(rng, lang), lang)
        for n in range(100)
        for lang in LETTERS_BY_LANG
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    unusable_rows = [
        (1, None, "cc"),
        (2, "", "cc"),
        (3, "unlabelled", None),
        examples[0],
    ]
    return fit_languages(create_documents_df(spark, examples + unusable_rows), order=3)


def test_code_lengths_match_brute_force(model, examples):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        examples[0][1],
        generate_sentence(random.Random(2), "bb"),
    ]
    training_sets = [
        [text for _, text, label in examples if label == lang]
        for lang in LETTERS_BY_LANG
    ]
    expected = [
        [brute_force_bits(training_set, text, 3) for training_set in training_sets]
        for text in texts
    ]
    assert model.text_bits(pa.array(texts)) == pytest.approx(np.array(expected))


def test_probabilities_sum_to_one_after_sampling_and_pruning(spark, examples):
    tree = fit_languages(
        create_documents_df(spark, examples), sample_docs=30, max_grams=3000
    ).trees["aa"]
    for context in (b"", b"e", b"the ", b"neat", b"?!?!"):
        ngrams = int.from_bytes(b"\x01" + context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(
        generate_sentence(rng, lang) for lang in ["aa"] * 200 + ["bb"] * 900
    )
    cases = [
        (1, mixed_text, "bb"),
        (None, generate_sentence(rng, "aa"), "aa"),
        (3, None, "und"),
    ]
    cases += [(4, "", "und"), (5, "12 + 3", "und"), (5, "12 + 3", "und")]
    result_df = identify_languages(
        create_documents_df(spark, [case[:2] for case in cases]), model
    )
    expected = [(doc_id, lang, float(lang != "und")) for doc_id, _, lang in cases]
    assert_same_rows(result_df.select("doc_id", "lang_pred", "score"), expected)


def test_breaks_ties_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    result_df = identify_languages(docs_df, fit_languages(docs_df))
    assert_same_rows(result_df.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_filtering_rejects_unknown_scripts_and_unwanted_languages(spark, model):
    rng = random.Random(4)
    texts = [
        generate_sentence(rng, "aa"),
        generate_sentence(rng, "bb"),
        "это другой язык" * 5,
        "123",
        None,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert_same_rows(filter_by_language(docs_df, model).select("doc_id"), [(0,), (1,)])
    assert_same_rows(
        filter_by_language(docs_df, model, ["bb"]).select("doc_id"), [(1,)]
    )

    empty_model = fit_languages(docs_df)
    assert_same_rows(
        filter_by_language(docs_df, empty_model).select("doc_id"), [(0,), (1,), (2,)]
    )
    assert_same_rows(
        identify_languages(docs_df, empty_model).select("lang_pred"), [("und",)] * 5
    )
