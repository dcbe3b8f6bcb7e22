"""Exact edit-distance join based on the pigeonhole principle.

Each target is split into ``max_edits + 1`` segments. At least one is left unedited, so a matching
probe contains it at nearly the same position, and it serves as the bucket key. Within a bucket only
the remainders of the texts can differ, so an oversized bucket is split by segmenting the remainder.

These later splits use one extra segment, so that two are unedited. This gives finer buckets but
roughly doubles row replication, which is worthwhile only for oversized buckets.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import encode_ngrams
from greenbar.functions.numbers import numeric_array_literal, integer_divide
from greenbar.operators.buckets import (
    BUCKET,
    MAX_BUCKET_ROWS,
    join_within_buckets,
    find_oversized_buckets,
    fingerprint,
    initial_bucket,
)
from greenbar.operators.reshape import repartition_evenly
from greenbar.operators.unions import union_all
from greenbar.workspace import materialize_all

_INITIAL_UNEDITED_SEGMENTS = 1
_LATER_UNEDITED_SEGMENTS = 2
_GRAM_SIZE = 2


def edit_distance_pairs(
    probes: DataFrame,
    targets: DataFrame,
    probe_col: str,
    target_col: str,
    max_edits: int,
    within: Sequence[str] = (),
    crowd: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return all probe-target pairs with a Levenshtein ``distance`` of at most ``max_edits``.

    Only rows with equal ``within`` columns are paired, and all columns from both sides are kept.
    Each side should be deduplicated by text, and ``probes`` should be the smaller side. Buckets
    with more than ``crowd`` rows on each side are split where possible.
    """
    left = _prepare_join_side(probes, probe_col, within, "probe")
    right = _prepare_join_side(targets, target_col, within, "target")

    candidate_dfs = []
    n_unedited = 0 if within else _INITIAL_UNEDITED_SEGMENTS
    while True:
        left, right = materialize_all(left, right)
        if n_unedited:
            left = _refine_buckets(left, max_edits, n_unedited, growths=(-1, 0, 1))
            right = _refine_buckets(right, max_edits, n_unedited, growths=(0,))
        oversized_df = _find_buckets_to_split(left, right, max_edits, crowd)
        unsplit_df = (
            right
            if oversized_df is None
            else right.join(oversized_df, BUCKET, "left_anti")
        )
        pairs = _find_candidate_pairs(left, unsplit_df, within, max_edits)
        if n_unedited == _LATER_UNEDITED_SEGMENTS:
            # Only in split buckets are remainders short enough to be worth shuffling with the text.
            pairs = pairs.filter(F.levenshtein("_rest", "_other_rest", max_edits) >= 0)
        candidate_dfs.append(pairs)
        if oversized_df is None:
            break
        left = repartition_evenly(
            left.join(oversized_df, BUCKET, "left_semi")
        ).distinct()
        right = repartition_evenly(right.join(oversized_df, BUCKET, "left_semi"))
        n_unedited = _LATER_UNEDITED_SEGMENTS

    columns = dict.fromkeys([*probes.columns, *targets.columns])
    distance = F.levenshtein(probe_col, target_col, max_edits)
    matched_df = union_all(
        *(pairs.filter(distance >= 0).select(*columns) for pairs in candidate_dfs)
    )
    return matched_df.distinct().withColumn("distance", distance)


def _prepare_join_side(
    df: DataFrame, text_col: str, within: Sequence[str], side: str
) -> DataFrame:
    return repartition_evenly(df, [*within, text_col]).withColumns(
        {
            BUCKET: initial_bucket(within),
            "_rest": F.col(text_col),
            f"_{side}_bits": fingerprint(encode_ngrams(text_col, _GRAM_SIZE)),
            f"_{side}_parity": _character_parity(text_col),
        }
    )


def _character_parity(text_col: str) -> Column:
    """Return a 64-bit fingerprint in which each character flips the bit for its code point."""

    def flip_bit(acc: Column, character: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(character))
        return acc.bitwiseXOR(bit)

    return F.aggregate(F.split(text_col, ""), F.lit(0).cast("bigint"), flip_bit)


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, within: Sequence[str], max_edits: int
) -> DataFrame:
    """Join rows in the same bucket, pruning pairs whose fingerprints rule out a match."""
    # One edit removes at most _GRAM_SIZE n-grams and flips at most two parity bits.
    a, b = F.col("_probe_bits"), F.col("_target_bits")
    n_missing_bits = F.greatest(F.bit_count(a), F.bit_count(b)) - F.bit_count(
        a.bitwiseAND(b)
    )
    n_flipped_bits = F.bit_count(
        F.col("_probe_parity").bitwiseXOR(F.col("_target_parity"))
    )
    is_candidate = (n_flipped_bits <= max_edits * 2) & (
        n_missing_bits <= max_edits * _GRAM_SIZE
    )
    # A sort-merge join buffers each bucket's right side in memory, so put the probes on that side.
    return join_within_buckets(
        right.withColumnRenamed("_rest", "_other_rest"), left, within, is_candidate
    )


def _find_buckets_to_split(
    left: DataFrame, right: DataFrame, max_edits: int, crowd: int
) -> DataFrame | None:
    """Find buckets that exceed ``crowd`` rows on both sides and can be split further.

    Targets are the larger side, so they are counted only in buckets that have too many probes.
    """
    is_oversized = F.count("*") > crowd
    oversized_probe_buckets = find_oversized_buckets(left, is_oversized)
    if oversized_probe_buckets is None:
        return None
    splittable_df = right.filter(F.length("_rest") > max_edits)
    return find_oversized_buckets(
        splittable_df.join(oversized_probe_buckets, BUCKET, "left_semi"), is_oversized
    )


def _enumerate_alignments(
    max_edits: int, n_unedited: int, growths: Sequence[int]
) -> list[tuple[int, ...]]:
    """List the possible alignments of a target's unedited segments within an edited text.

    An alignment is the total length change, followed by the index and offset of each unedited
    segment. ``growths`` lists the length changes that a single edit can cause. Multiple edits in
    one segment shift the other segments just as edits in adjacent segments would.
    """
    segments = range(max_edits + n_unedited)
    alignments = set()
    for edited_segments in combinations(segments, max_edits):
        for length_deltas in product(growths, repeat=max_edits):
            delta_by_segment = dict(zip(edited_segments, length_deltas))
            alignment = [sum(length_deltas)]
            for segment in segments:
                if segment not in delta_by_segment:
                    alignment += [
                        segment,
                        sum(delta_by_segment.get(i, 0) for i in range(segment)),
                    ]
            alignments.add(tuple(alignment))
    return sorted(alignments)


def _refine_buckets(
    df: DataFrame, max_edits: int, n_unedited: int, growths: Sequence[int]
) -> DataFrame:
    """Explode each row into one finer bucket per alignment, storing the remainder in ``_rest``."""
    n_segments = max_edits + n_unedited
    text = F.col("_rest")
    alignment = F.col("_shape")
    target_len = F.col("_target_length")
    bounds = {}
    key_parts = [F.col(BUCKET), target_len]
    remainder = []
    position = F.lit(1)
    for index in range(1, 2 * n_unedited, 2):
        segment = alignment[index]
        offset = alignment[index + 1]
        for name, boundary in (
            (f"_start{index}", segment),
            (f"_stop{index}", segment + 1),
        ):
            bounds[name] = (
                integer_divide(boundary * target_len, n_segments).cast("int")
                + offset
                + 1
            )
        start = F.col(f"_start{index}")
        stop = F.col(f"_stop{index}")
        key_parts += [segment, F.substr(text, start, stop - start)]
        remainder.append(F.substr(text, position, start - position))
        position = stop

    alignments = numeric_array_literal(
        _enumerate_alignments(max_edits, n_unedited, growths), "array<int>"
    )
    return (
        df.withColumn("_shape", F.explode(alignments))
        .withColumn("_target_length", F.length(text) - alignment[0])
        .withColumns(bounds)
        .withColumns(
            {
                BUCKET: F.xxhash64(*key_parts),
                "_rest": F.concat(*remainder, F.substr(text, position)),
            }
        )
        .select(*df.columns)
    )
