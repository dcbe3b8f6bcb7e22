"""Test the similarity joins against a brute-force comparison of all pairs."""

import random
from itertools import combinations, product

import pytest

from greenbar.operators.edit_distance import edit_distance_pairs
from greenbar.operators.jaccard import jaccard_pairs
from tests.support import assert_same_rows, edit_distance, create_df

LETTERS = "abcé𠮷 "


def generate_typo_variants(seed, n_rows):
    """Return (group, text) rows by applying up to three edits to base strings of 0-45 characters."""
    base_strings = [
        "".join(random.Random(size).choices(LETTERS, k=size))
        for size in (0, 2, 4, 7, 16, 45)
    ]
    rng, rows = random.Random(seed), set()
    while len(rows) < n_rows:
        text = rng.choice(base_strings)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *LETTERS])
                + text[pos + rng.randint(0, 1) :]
            )
        rows.add((rng.choice([1, 1, 1, 2, None]), text))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 2), (2, 2), (3, 8), (2, 1000)])
def test_edit_distance_pairs(spark, max_edits, crowd):
    probes = generate_typo_variants(1, 120)
    targets = generate_typo_variants(2, 200)
    expected = [
        (probe_group, probe, target, distance)
        for (probe_group, probe), (target_group, target) in product(probes, targets)
        if probe_group == target_group
        and (distance := edit_distance(probe, target)) <= max_edits
    ]
    input_dfs = create_df(spark, "g int, p string", probes), create_df(
        spark, "g int, t string", targets
    )
    assert_same_rows(
        edit_distance_pairs(*input_dfs, "p", "t", max_edits, ["g"], crowd), expected
    )


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 8), (1, 1000), (2, 4), (2, 1000), (3, 1000)]
)
def test_edit_distance_pairs_without_groups(spark, max_edits, crowd):
    edge_cases = [None, "", "", "a", "ab", "ab", "!a", "𠮷"]
    probes, targets = (
        [text for _, text in generate_typo_variants(seed, 150)] + edge_cases
        for seed in (4, 5)
    )
    expected = [
        (probe, target, distance)
        for probe, target in product(set(probes) - {None}, set(targets) - {None})
        if (distance := edit_distance(probe, target)) <= max_edits
    ]
    input_dfs = create_df(spark, "p string", zip(probes)), create_df(
        spark, "t string", zip(targets)
    )
    assert_same_rows(
        edit_distance_pairs(*input_dfs, "p", "t", max_edits, crowd=crowd), expected
    )


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.6, 2), (0.6, 1000), (0.3, 8), (0.9, 2)]
)
def test_jaccard_pairs(spark, threshold, crowd):
    few_trigram_rows = [
        (3, text) for text in ("aaa", "aaaa", "aaaaa", "abab", "baba", "ab", "ab", None)
    ]
    duplicate_rows = [(3, "a common name")] * 25 + [(3, "a common names")] * 9
    rows = [
        (key, *row)
        for key, row in enumerate(
            generate_typo_variants(3, 300) + few_trigram_rows + duplicate_rows
        )
    ]
    expected = []
    for (key_a, group_a, text_a), (key_b, group_b, text_b) in combinations(rows, 2):
        ngrams_a, ngrams_b = (
            {text[pos : pos + 3] for pos in range(len(text or "") - 2)}
            for text in (text_a, text_b)
        )
        if (
            group_a == group_b
            and ngrams_a
            and (similarity := len(ngrams_a & ngrams_b) / len(ngrams_a | ngrams_b))
            >= threshold
        ):
            expected.append((key_a, key_b, group_a, similarity))
    df = create_df(spark, "key int, g int, name string", rows)
    pairs_df = jaccard_pairs(df, "key", "name", threshold, ["g"], crowd, tile_rows=4)
    assert_same_rows(pairs_df, expected)
