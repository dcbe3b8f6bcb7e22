import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from greenbar.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from greenbar.llm.shingles import ShingleSets
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, brute_force_components


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    edges = [(n, n) for n in range(len(rows))]
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                edges.append((m, n))
    components = {n: component for n, component, _ in brute_force_components(edges)}
    min_ids = {}
    for doc_id, n in sorted(
        (row[0], n) for n, row in enumerate(rows) if row[0] is not None
    ):
        min_ids.setdefault(components[n], doc_id)
    for n, (doc_id, _) in enumerate(rows):
        yield doc_id, len(shingle_sets[n]), min_ids.get(
            components[n]
        ), doc_id == min_ids.get(components[n])


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(scattered, width):
    rng = random.Random(width)
    original = generate_words(rng, 200)
    boilerplate = generate_words(rng, 80)
    texts = [
        replace_random_words(rng, original, rng.randint(0, 30 // width))
        for _ in range(150)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 40)) for _ in range(100)]
    chain = generate_words(rng, 600)
    texts += [chain[start : start + 100] for start in range(0, 500, 9)]
    texts += [generate_words(rng, 30_000), [word.upper() for word in original]]
    rng.shuffle(texts)
    rows = with_edge_case_rows([" ".join(text) for text in texts])
    groups_df = find_near_duplicate_groups(
        create_documents_df(scattered, rows), MinHashConfig(width)
    )
    assert_same_rows(groups_df.drop("text_hash", "is_first"), brute_force(rows, width))


def test_finds_duplicate_pairs_that_do_not_match_bucket_representative(spark):
    rng = random.Random(3)
    prefix = generate_words(rng, 300)
    base_texts = [prefix + generate_words(rng, 60) for _ in range(30)]
    rows = list(
        enumerate(
            " ".join(base + suffix) for base in base_texts for suffix in ([], ["end"])
        )
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHashConfig(2, n_bands=2, band_rows=1)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(n, n - n % 2) for n in range(60)]
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (5, "a b c d"),
        (7, "A B C D E"),
        (8, "a b c"),
    ]
    docs_df = create_documents_df(spark, [*rows, (9, None), (10, None)])
    deduped_df = drop_near_duplicates(docs_df, MinHashConfig(1))
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 1,
        8: 1,
        9: 1,
        10: 1,
    }


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    word_lists = [[f"{pair}-{n}" for n in range(size)] for pair in range(100)]
    texts = [
        " ".join(subset)
        for words in word_lists
        for subset in (words, words[: size * 4 // 5])
    ]
    sketches = ShingleSets(pa.array([*texts, "single"]), 1).sketches(160)
    estimates = (sketches[0:-1:2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.015) and estimates.std() < 0.04
    assert (ShingleSets(pa.array(texts[:1]), 1).sketches(160) == sketches[0]).all()
