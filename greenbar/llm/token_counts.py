"""Compute exact token counts without materializing token ids.

A text's token count is the sum over its pre-tokens, and a few pre-tokens dominate a corpus. Each
distinct pre-token is therefore encoded once, and its subword count is multiplied by its frequency
in each document. The most frequent pre-tokens would be hot keys in a shuffle, so they are broadcast
and joined map-side. Only rare pre-tokens are shuffled, which co-locates equal values for encoding.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from greenbar.llm.arrays import (
    CACHE_SLICE_BYTES,
    TextLookup,
    build_list_array,
    build_struct_array,
    slice_by_bytes,
)
from greenbar.llm.frames import broadcast_model, materialize, make_text_udf
from greenbar.llm.tokenizer_files import PreTokenizer, load_tokenizer, count_pieces

# Together these limits cap the broadcast at about 24 MB.
MAX_FREQUENT = 500_000
MAX_FREQUENT_BYTES = 32
# This sample size is enough to identify the frequent pre-tokens, regardless of corpus size.
SAMPLE_DOCS = 50_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level tokenizer.

    No special tokens are added, and one that appears in a text counts as a single token. At most
    ``max_frequent`` pre-tokens are broadcast, selected from a sample of about ``SAMPLE_DOCS``
    documents. Sampling does not affect the result: every pre-token of every text is counted.

    Null text is treated as empty. Rows with null or duplicate ids are counted independently.
    Other columns are ignored, and empty input produces empty output.
    """
    sample = docs.select("text").sample(
        SAMPLE_DOCS / max(docs.count(), SAMPLE_DOCS), seed=0
    )
    repeated = materialize(
        build_pre_token_table(sample, tokenizer_path).filter(F.col("occurrences") > 1)
    )
    frequent = _collect_most_frequent(repeated, max_frequent).sort_by(
        [("occurrences", "descending")]
    )
    lookup = TextLookup(frequent["pre_token"], frequent["n_pieces"])
    tokenizer = load_tokenizer(tokenizer_path)
    model_bc = broadcast_model(docs.sparkSession, (PreTokenizer(tokenizer), lookup))
    count_udf = make_text_udf(
        lambda texts: _count_pre_tokens(texts, *model_bc.value),
        "n_known bigint, rare array<struct<pre_token string, frequency bigint>>",
    )
    doc_counts = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count_udf(F.make_valid_utf8("text")).alias("tally"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_counts = materialize(doc_counts.select(row_id, "doc_id", "n_bytes", "tally.*"))

    rare_counts = _sum_rare_tokens(
        doc_counts.select("row", F.inline("rare")), tokenizer
    )
    n_tokens = F.col("n_known") + F.coalesce("n_rare", F.lit(0))
    return doc_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def build_pre_token_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the texts with its ``occurrences`` and ``n_pieces``."""
    tokenizer = load_tokenizer(tokenizer_path)
    pre_tokenizer_bc = broadcast_model(docs.sparkSession, PreTokenizer(tokenizer))
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"], CACHE_SLICE_BYTES):
                counts = (
                    pre_tokenizer_bc.value.split(batch["text"][part])[0]
                    .flatten()
                    .value_counts()
                )
                yield pa.record_batch(counts.flatten(), names=["pre_token", "n"])

    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(count_pieces(tokenizer_bc.value, pre_tokens))

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_occurrences, "pre_token string, n bigint")
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("n").alias("occurrences")
    )
    return total_counts.withColumn(
        "n_pieces", F.arrow_udf(count_subwords, "int")("pre_token")
    )


def _collect_most_frequent(vocabulary: DataFrame, n: int) -> pa.Table:
    """Collect at most ``n`` short pre-tokens from the highest-frequency buckets that fit.

    Bucketing by similar counts avoids a global sort. Buckets are subdivided by hash so that a
    large one can be partially included.
    """
    bucket = F.pmod(F.xxhash64("pre_token"), F.lit(8)) - 8 * F.floor(
        2 * F.log2("occurrences")
    )
    candidates = vocabulary.filter(F.octet_length("pre_token") <= MAX_FREQUENT_BYTES)
    selected_buckets = []
    for bucket_id, size in sorted(candidates.groupBy(bucket).count().collect()):
        n -= size
        if n >= 0:
            selected_buckets.append(bucket_id)
    return candidates.filter(bucket.isin(selected_buckets)).toArrow()


def _count_pre_tokens(
    texts: pa.Array, pre_tokenizer: PreTokenizer, lookup: TextLookup
) -> pa.StructArray:
    """Sum token counts for each text's frequent pre-tokens; list the rest with their frequency."""
    pre_tokens, n_special = pre_tokenizer.split(texts)
    row_idx = pre_tokens.value_parent_indices().to_numpy()
    pre_tokens = pre_tokens.flatten()
    n_pieces = lookup.look_up(pre_tokens)
    n_known = np.bincount(row_idx, n_pieces, len(texts)).astype(np.int64) + n_special

    rare_idx = np.flatnonzero(n_pieces == 0)
    encoded = pre_tokens.take(rare_idx).dictionary_encode()
    pairs, frequency = np.unique(
        row_idx[rare_idx] << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rare = build_struct_array(
        pre_token=encoded.dictionary.take(pairs & 0xFFFFFFFF), frequency=frequency
    )
    return build_struct_array(
        n_known=n_known, rare=build_list_array(pairs >> 32, len(texts), rare)
    )


def _sum_rare_tokens(rare: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``n_rare`` per ``row``: the sum of subword counts weighted by ``frequency``."""
    tokenizer_bc = broadcast_model(rare.sparkSession, tokenizer)

    def count_rare_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["pre_token"].dictionary_encode()
            n_pieces = count_pieces(tokenizer_bc.value, encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            n_rare = n_pieces * batch["frequency"].to_numpy()
            yield pa.record_batch({"row": batch["row"], "n_rare": n_rare})

    # Unlike repartition, rebalance lets Spark split a partition skewed by a hot pre-token that is
    # too long to be broadcast.
    clustered = rare.hint("rebalance", "pre_token").sortWithinPartitions(
        F.xxhash64("pre_token")
    )
    partial_counts = clustered.mapInArrow(
        count_rare_tokens, "row bigint, n_rare bigint"
    )
    return partial_counts.groupBy("row").agg(F.sum("n_rare").alias("n_rare"))
