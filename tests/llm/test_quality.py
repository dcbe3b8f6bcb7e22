import random
from collections import Counter

from pyspark.sql import functions as F

from greenbar.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_thresholds,
    compute_text_metrics,
    sketch_signals,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    generate_tokenizer_texts,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeat_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
        base_failed,
    )


def make_mixed_source_rows():
    """Return plain-text 'news' rows and 'wiki' rows containing markup."""
    rng = random.Random(2)
    news_rows = [
        (n, " ".join(generate_words(rng, 60)), "en", "news") for n in range(150)
    ]
    return news_rows + [
        (n, "* ".join(generate_words(rng, 60)), "en", "wiki") for n in range(150, 180)
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=n)) for n in range(0, 200, 2)
    ]
    texts += [
        *generate_tokenizer_texts(100),
        " ".join(generate_words(rng, 20_000) * 2),
        "a " * 8,
        "a " * 9,
    ]
    rows = with_edge_case_rows(texts)
    result_df = assess_quality(create_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        result_df, [(doc_id, *brute_force_metrics(text)) for doc_id, text in rows]
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(scattered):
    rows = make_mixed_source_rows()
    markup_text, plain_text = rows[-1][1], rows[0][1]
    groups = [("en", "news"), ("en", "tiny"), ("xx", "wiki"), (None, None)]
    rejected_rows = [(179, markup_text, *group) for group in groups] + [
        (None, None, "en", "news")
    ]
    rows += [rows[0], (None, plain_text, None, None)]
    docs_df = create_documents_df(scattered, rows + rejected_rows)
    filtered_df = drop_low_quality(docs_df, min_group_docs=20)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows)


def test_passes_through_any_column_unless_an_output_column_overwrites_it(spark):
    docs_df = create_documents_df(spark, [(1, "two words", "en", "news")]).withColumn(
        "counts", F.lit("own")
    )
    metrics_df = compute_text_metrics(
        docs_df, ["doc_id", "lang", "text", "n_words", "counts", "doc_id"]
    )
    assert len(set(metrics_df.columns)) == len(metrics_df.columns)
    assert collect_rows(
        metrics_df.select("doc_id", "lang", "text", "n_words", "counts")
    ) == [(1, "en", "two words", 2, "own")]
    name_collision_df = docs_df.withColumn("monotony_high", F.lit("own"))
    result_row = assess_quality(
        name_collision_df, ["source", "kept", "monotony_high", "a.b"]
    ).first()
    assert (result_row.source, result_row.kept) == ("news", False)
    assert (result_row["monotony_high"], result_row["a.b"]) == ("own", "extra")


def test_merged_batch_sketches_give_same_thresholds_as_full_dataset(spark):
    metrics_df = compute_text_metrics(
        create_documents_df(spark, make_mixed_source_rows())
    )
    even_sketches_df, odd_sketches_df = (
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {n}")) for n in range(2)
    )
    expected_df = fit_thresholds(sketch_signals(metrics_df))
    assert_same_rows(
        fit_thresholds(even_sketches_df.union(odd_sketches_df)),
        collect_rows(expected_df),
    )
