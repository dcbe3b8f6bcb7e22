"""Shared bucketing helpers for the similarity joins.

Texts are assigned to buckets so that every matching pair shares at least one, and are compared only
within a bucket. An oversized bucket, such as a common first name or a large postcode, is neither
truncated nor compared exhaustively: it is split into finer buckets with the same guarantee. In the
remaining buckets, a short fingerprint prunes nearly all pairs before their texts are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.operators.joins import broadcast_if_small, join_lookup, measure_size_bytes
from greenbar.workspace import materialize

BUCKET = "_bucket"

# Up to this many fingerprint comparisons per row are cheaper than splitting the bucket.
MAX_BUCKET_ROWS = 1000


def initial_bucket(within: Sequence[str]) -> Column:
    """Return the top-level bucket ID, shared by all rows with equal ``within`` columns."""
    return F.xxhash64(F.lit(0), *within)


def fingerprint(ngrams: Column, word_idx: int = 0, n_words: int = 1) -> Column:
    """Return the 64-bit word at ``word_idx`` of a fingerprint in which each n-gram sets one bit.

    A bit set for only one of two texts implies an n-gram that occurs only in that text.
    """

    def set_bit(acc: Column, ngram: Column) -> Column:
        return acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(ngram))
        )

    if n_words > 1:
        ngrams = F.filter(
            ngrams, lambda x: F.pmod(F.xxhash64(x), F.lit(n_words)) == word_idx
        )
    return F.aggregate(ngrams, F.lit(0).cast("bigint"), set_bit)


def find_oversized_buckets(df: DataFrame, is_oversized: Column) -> DataFrame | None:
    """Return the buckets that satisfy the aggregate ``is_oversized``, or None if there are none."""
    flagged_df = df.groupBy(BUCKET).agg(is_oversized.alias("_crowded"))
    oversized_df = materialize(flagged_df.filter("_crowded"))
    n_bytes = measure_size_bytes(oversized_df)
    return broadcast_if_small(oversized_df, n_bytes) if n_bytes else None


def join_within_buckets(
    left: DataFrame, right: DataFrame, within: Sequence[str], is_candidate: Column
) -> DataFrame:
    """Join rows in the same bucket and keep the pairs that satisfy ``is_candidate``."""
    # Force a sort-merge join: Spark's size estimates ignore row explosion, so broadcast is unsafe.
    return join_lookup(left, right.hint("merge"), [BUCKET, *within], "inner").filter(
        is_candidate
    )
