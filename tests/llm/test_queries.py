"""End-to-end query tests against the sample corpus and empty tables."""

import hashlib
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from greenbar.llm import queries, sql
from greenbar.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES, get_tokenizer_path
from greenbar.llm.tokenizer_files import load_tokenizer
from tests.llm import test_embedding_dedup, test_minhash_dedup, test_packing, test_warc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    collect_rows,
)

QUERIES = (
    queries.substring_dedup,
    queries.hilbert_sharding,
    queries.minhash_dedup,
    queries.quality_rules,
    queries.best_fit_packing,
    queries.language_id,
    queries.sentencepiece_round_trip,
    queries.token_counts,
    queries.embedding_dedup,
    queries.warc_round_trip,
)


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_rows(DOCUMENTS.load(spark, data_dir).select("doc_id", "text"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_substring_dedup(spark, data_dir):
    result_df = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(result_df, sql.WORDS_WITHOUT_REPEATED_PASSAGES, data_dir)


def test_hilbert_sharding(spark, data_dir, texts):
    result_df = queries.hilbert_sharding(spark, data_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = dict(collect_rows(result_df.groupBy("shard").sum("size")))
    doc_sizes = [row[1] for row in expected]
    assert all(
        abs(shard_sizes.get(shard, 0) - sum(doc_sizes) / 24) <= max(doc_sizes)
        for shard in range(24)
    )


def test_minhash_dedup_matches_brute_force(spark, data_dir, texts):
    expected = test_minhash_dedup.brute_force(texts, 2)
    assert_same_rows(queries.minhash_dedup(spark, data_dir), expected)


def test_quality_rules_match_sql_counts_and_agree_with_labels(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    assert_matches_sql(result_df.drop("kept", "outliers"), sql.QUALITY_COUNTS, data_dir)
    labelled_df = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    counts = Counter(
        collect_rows(labelled_df.filter("NOT base_failed").select("quality", "kept"))
    )
    assert (
        counts[1, False] <= 0.005 * counts[1, True]
        and counts[0, True] <= 0.05 * counts[0, False]
    )


def test_best_fit_packing(spark, data_dir, texts):
    rows = queries.best_fit_packing(spark, data_dir).collect()
    tokenizer = load_tokenizer(get_tokenizer_path(queries.PACKING_TOKENIZER))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    for row in rows:
        piece = token_ids[row.doc_id][row.start : row.start + 4096]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in piece)
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert test_packing.count_valid_sequences(rows, 4096) <= n_tokens / 4096 + 2


def test_language_id_on_held_out_documents(spark, data_dir):
    result_df = queries.language_id(spark, data_dir).join(
        DOCUMENTS.load(spark, data_dir), "doc_id"
    )
    rows = result_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_sentencepiece_round_trip(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in ((doc_id, tokenizer.encode(text)) for doc_id, text in texts)
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, data_dir), expected)


def test_token_counts(spark, data_dir, texts):
    tokenizer = load_tokenizer(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = (
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    )
    expected = [(*row, row[2] > 1024) for row in counts]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_embedding_dedup_matches_brute_force(spark, data_dir):
    expected = test_embedding_dedup.brute_force_dedup(
        collect_rows(EMBEDDINGS.load(spark, data_dir)), 0.93
    )
    assert_same_rows(
        queries.embedding_dedup(spark, data_dir).drop("audited_recall"), expected
    )


def test_warc_round_trip(spark, data_dir):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(collect_rows(PAGES.load(spark, data_dir))):
        payload = html.encode()
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), test_warc.digest(payload), *type_and_ref, True)
        )
    assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for table in (DOCUMENTS, EMBEDDINGS, PAGES):
        spark.createDataFrame([], table.schema).write.parquet(table.path(corpus_dir))
    return run_checks_concurrently(
        request, lambda query: query(spark, corpus_dir).collect()
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
