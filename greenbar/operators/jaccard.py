"""Exact self-join on the Jaccard similarity of character n-grams, using prefix filtering.

With each text's n-grams sorted rarest first, the first n-gram shared by two similar texts must fall
in a prefix of both lists, and it serves as their bucket key. A bucket that is still oversized is
split by the second shared n-gram, and then by the third.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import encode_ngrams
from greenbar.functions.numbers import numeric_array_literal
from greenbar.operators.buckets import (
    BUCKET,
    MAX_BUCKET_ROWS,
    join_within_buckets,
    find_oversized_buckets,
    fingerprint,
    initial_bucket,
)
from greenbar.operators.joins import join_lookup
from greenbar.operators.reshape import repartition_evenly
from greenbar.operators.unions import union_all
from greenbar.workspace import materialize, get_shuffle_partitions

GRAM_SIZE = 3
TILE_ROWS = 500

_MAX_SHARED_GRAMS = 3
_FINGERPRINT_WORDS = 2
_FREQUENCY_COUNTERS = 1 << 14
# Absorbs floating-point error in products that should be whole numbers, such as 0.6 * 15.
_TOLERANCE = 1e-9


def jaccard_pairs(
    df: DataFrame,
    key_col: str,
    text_col: str,
    threshold: float,
    within: Sequence[str] = (),
    max_bucket_rows: int = MAX_BUCKET_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all row pairs whose texts have a Jaccard ``similarity`` of at least ``threshold``.

    ``key_col`` must be unique. The smaller key of a pair is returned as ``<key_col>_a`` and the
    larger as ``<key_col>_b``. Only rows with equal ``within`` columns are paired, and texts with
    no n-grams never match.
    """
    tiles = materialize(_build_tiles(df, key_col, text_col, within, tile_rows))
    pairs = union_all(
        _find_candidate_pairs(
            _assign_buckets(tiles, within, threshold, max_bucket_rows),
            within,
            threshold,
        ),
        tiles.filter(F.size("_keys") > 1).select("_tile", "_tile"),
    )
    for side, shared_cols in (("a", within), ("b", ())):
        side_cols = (
            F.col(name).alias(f"{name}_{side}") for name in ("_tile", "_keys", "_grams")
        )
        pairs = join_lookup(
            pairs, tiles.select(*shared_cols, *side_cols), [f"_tile_{side}"], "inner"
        )

    overlap = F.size(F.array_intersect("_grams_a", "_grams_b"))
    similarity = overlap / (F.size("_grams_a") + F.size("_grams_b") - overlap)
    scored_df = pairs.withColumn("similarity", similarity).drop("_grams_a", "_grams_b")
    a, b = F.col("_a"), F.col("_b")
    keys = F.least(a, b).alias(f"{key_col}_a"), F.greatest(a, b).alias(f"{key_col}_b")
    return (
        repartition_evenly(scored_df.filter(F.col("similarity") >= threshold))
        .withColumn("_a", F.explode("_keys_a"))
        .withColumn("_b", F.explode("_keys_b"))
        .filter((F.col("_tile_a") != F.col("_tile_b")) | (a < b))
        .select(*keys, *within, "similarity")
    )


def _build_tiles(
    df: DataFrame, key_col: str, text_col: str, within: Sequence[str], tile_rows: int
) -> DataFrame:
    """Group duplicate texts into ``_tile`` rows, each with up to about ``tile_rows`` ``_keys``.

    Duplicates are compared once per tile, while salting spreads the pairs of a very common text
    across all tasks.
    """
    valid_df = materialize(df.select(*within, key_col, text_col)).filter(
        F.length(text_col) >= GRAM_SIZE
    )
    group_cols = [*within, text_col]
    tile_counts = valid_df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / tile_rows).alias("_n_tiles")
    )
    tiles = (
        join_lookup(valid_df, tile_counts.filter(F.col("_n_tiles") > 1), group_cols)
        .withColumn("_share", F.pmod(F.xxhash64(key_col), F.col("_n_tiles")))
        .repartition(get_shuffle_partitions(df), *group_cols, "_share")
        .groupBy(*group_cols, "_share")
        .agg(F.sort_array(F.collect_list(key_col)).alias("_keys"))
    )
    fingerprint_cols = {
        f"_bits{word_idx}": fingerprint(F.col("_grams"), word_idx, _FINGERPRINT_WORDS)
        for word_idx in range(_FINGERPRINT_WORDS)
    }
    encoded_df = tiles.select(
        *within, "_keys", encode_ngrams(text_col, GRAM_SIZE).alias("_grams")
    )
    return encoded_df.withColumns(
        {"_tile": F.monotonically_increasing_id(), **fingerprint_cols}
    )


def _assign_buckets(
    tiles: DataFrame, within: Sequence[str], threshold: float, max_bucket_rows: int
) -> DataFrame:
    """Return one row per tile and bucket, with the n-grams skipped to reach it in ``_passed``."""
    n_grams = F.size("_grams")
    skipped = F.col("_passed")
    min_overlap = F.ceil(n_grams * threshold - _TOLERANCE).cast("int")
    initial_cols = {
        BUCKET: initial_bucket(within),
        "_passed": F.array().cast("array<bigint>"),
    }
    df = tiles.drop("_keys").withColumns(initial_cols)
    finalized_dfs = []
    for n_shared in range(_MAX_SHARED_GRAMS):
        oversized_df = find_oversized_buckets(df, F.count("*") > max_bucket_rows)
        if oversized_df is None:
            break
        # Very short texts may share no further n-grams, so always compare them at this level.
        is_final = F.col("_crowded").isNull() | (min_overlap <= n_shared)
        finalized_dfs.append(
            df.join(oversized_df, BUCKET, "left").filter(is_final).select(*df.columns)
        )
        df = df.join(oversized_df, BUCKET, "left_semi").select(*df.columns)
        df = materialize(df if n_shared else _sort_grams_by_frequency(df))

        prefix_start = F.size(skipped) + (n_shared + 1)
        prefix = F.slice(
            "_grams", prefix_start, n_grams - min_overlap - F.size(skipped) + 1
        )
        refined_cols = {
            BUCKET: F.xxhash64(BUCKET, "_gram"),
            "_passed": F.concat(
                skipped, F.slice("_grams", prefix_start, F.col("_n_skipped"))
            ),
        }
        exploded_df = df.select("*", F.posexplode(prefix).alias("_n_skipped", "_gram"))
        df = exploded_df.withColumns(refined_cols).select(*df.columns)
    return union_all(*finalized_dfs, df).withColumn("_n_grams", n_grams).drop("_grams")


def _sort_grams_by_frequency(df: DataFrame) -> DataFrame:
    """Sort each text's ``_grams`` in the same global order, rarest first.

    Any consistent order yields the same pairs, so frequencies are only estimated, using a fixed
    number of hash counters.
    """

    def get_counter_index(ngram: Column) -> Column:
        return F.pmod(F.hash(ngram), F.lit(_FREQUENCY_COUNTERS))

    ngrams = df.select(F.explode("_grams").alias("gram"))
    counts = dict(ngrams.groupBy(get_counter_index(F.col("gram"))).count().collect())
    log_counts = numeric_array_literal(
        [counts.get(index, 0).bit_length() for index in range(_FREQUENCY_COUNTERS)]
    )
    ranked = F.transform(
        "_grams", lambda x: F.struct(log_counts[get_counter_index(x)], x.alias("gram"))
    )
    return df.withColumn("_grams", F.sort_array(ranked)["gram"])


def _find_candidate_pairs(
    df: DataFrame, within: Sequence[str], threshold: float
) -> DataFrame:
    """Return the distinct (``_tile_a``, ``_tile_b``) pairs that pass the fingerprint filter."""
    df = df.withColumn("_last_passed", F.try_element_at("_passed", F.lit(-1)))
    side_cols = [name for name in df.columns if name not in (BUCKET, *within)]
    a, b = (
        df.withColumnsRenamed({name: f"{name}_{side}" for name in side_cols})
        for side in "ab"
    )
    total_ngrams = F.col("_n_grams_a") + F.col("_n_grams_b")
    max_symmetric_diff = total_ngrams * ((1 - threshold) / (1 + threshold)) + _TOLERANCE
    hamming_distance = sum(
        F.bit_count(F.col(f"_bits{word_idx}_a").bitwiseXOR(F.col(f"_bits{word_idx}_b")))
        for word_idx in range(_FINGERPRINT_WORDS)
    )
    is_candidate = (
        (hamming_distance <= max_symmetric_diff)
        & (F.col("_tile_a") < F.col("_tile_b"))
        # Texts that skipped the same n-gram are already paired in that n-gram's bucket. For
        # near-duplicates, the last skipped n-gram detects this without scanning the arrays.
        & F.coalesce(F.col("_last_passed_a") != F.col("_last_passed_b"), F.lit(True))
        & ~F.arrays_overlap("_passed_a", "_passed_b")
    )
    return (
        join_within_buckets(a, b, within, is_candidate)
        .select("_tile_a", "_tile_b")
        .distinct()
    )
