import random

import pytest

from greenbar.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_rows


def brute_force_dedup(rows, width):
    first_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            first_id_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_id_by_ngram[tuple(words[start : start + width])] < doc_id
            ):
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, **options
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text))
        for r in deduped_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


@pytest.mark.parametrize("max_variants", [3, 1000])
def test_handles_near_duplicates_shared_passages_and_edge_cases(
    scattered, max_variants
):
    rng = random.Random(1)
    original = generate_words(rng, 400)
    passage = generate_words(rng, 70)
    texts = [replace_random_words(rng, original, rng.randint(0, 12)) for _ in range(40)]
    texts += [replace_random_words(rng, rng.choice(texts), 3) for _ in range(20)]
    texts += [
        generate_words(rng, 30) + passage[rng.randint(0, 25) :] + generate_words(rng, n)
        for n in range(40)
    ]
    texts += [
        ["la"] * 30_000,
        ["la"] * 50,
        ["la"] * 49,
        ["la", "di"] * 60,
        ["di", "la"] * 25,
    ]
    rows = with_edge_case_rows([" ".join(text) for text in texts])
    assert_matches_brute_force(scattered, rows, 50, max_variants=max_variants)


@pytest.mark.parametrize("seed_words", [1, 4, 12])
def test_handles_frequent_partial_matches_from_two_word_vocabulary(spark, seed_words):
    rng = random.Random(seed_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(120)]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), 12, seed_words=seed_words
    )


def test_removes_every_occurrence_of_duplicate_passage_from_later_document(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 55)
    paragraph = generate_words(rng, 100) + passage + generate_words(rng, 100)
    assert_matches_brute_force(
        spark, [(1, " ".join(passage)), (2, " ".join(paragraph * 3))], 50
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d", " x\ta b\nc d  y\n", "p\n\nq b c d ", "a b c", None]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(texts))), 3
    ).orderBy("doc_id")
    assert collect_rows(deduped_df.select("text", "removed", "`a.b`")) == [
        ("a b c d", [], "extra"),
        (" x\ty\n", [(1, 5)], "extra"),
        ("p\n\nq", [(2, 5)], "extra"),
        ("", [(0, 3)], "extra"),
        (None, [], "extra"),
    ]
