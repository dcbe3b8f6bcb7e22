import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from greenbar.llm.frames import materialize
from greenbar.llm.stages import run_stages
from greenbar.llm.tables import DOCUMENTS
from tests.llm.corpus import create_documents_df, replace_random_words, generate_words
from tests.support import list_visible_entries, write_table


def test_each_stage_transforms_output_of_previous_stage(spark):
    rng = random.Random(1)
    clean_docs = [generate_words(rng, 120) for _ in range(30)] + [
        generate_words(rng, 6_000)
    ]
    unique_prefix = generate_words(rng, 100)
    dirty_docs = {
        100: [f"{word}###" for word in generate_words(rng, 120)],
        101: generate_words(rng, 120, "абвгдежзик"),
        102: replace_random_words(rng, clean_docs[0], 1),
        103: unique_prefix + clean_docs[1][:60],
        None: generate_words(rng, 120),
    }
    texts = {
        n: " ".join(words)
        for n, words in (dict(enumerate(clean_docs)) | dirty_docs).items()
    }
    rows = [
        (n, text, None if n == 101 else "en", None, len(text))
        for n, text in texts.items()
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[2], (104, None, "en"), (105, "", None, "web")]
    )

    expected_ids = [*texts, 2, 104, 105]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([100, 104, 105], [101], [102, 2], [])
    ):
        result_df = materialize(stage(spark, docs_df, ""))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert result_df.dtypes == docs_df.dtypes
        assert sorted((row.doc_id for row in result_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )
        docs_df = result_df

    texts[103] = " ".join(unique_prefix)
    assert all(
        r.text == texts[r.doc_id] and r.n_chars == len(r.text)
        for r in docs_df.collect()
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    assert {row.doc_id for row in pieces} == set(expected_ids)
    assert {row.doc_id for row in pieces if row.piece} == {30}
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (4096 - row.offset) for row in pieces
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_and_cleans_up_scratch_files(spark, tmp_path):
    scratch_files = []

    def drop_first_row(spark, docs_df, data_dir):
        materialized_df = materialize(docs_df.orderBy("doc_id").offset(1))
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    def fail_stage(spark, docs_df, data_dir):
        raise OSError("stopped")

    write_table(tmp_path, DOCUMENTS, [(1,), (2,), (3,)])
    dirs = str(tmp_path), str(tmp_path / "out")
    with pytest.raises(OSError, match="stopped"):
        run_stages(spark, [("a", drop_first_row), ("b", fail_stage)], *dirs)
    result_df = run_stages(spark, [("a", fail_stage), ("b", drop_first_row)], *dirs)
    assert [row.doc_id for row in result_df.collect()] == [3]
    assert list_visible_entries(tmp_path / "out") == ["1_a", "2_b"]
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )
