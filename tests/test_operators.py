"""Tests for the basic DataFrame operators."""

import pytest
from pyspark.sql import functions as F

from greenbar.operators import columns, filters, grouping, joins, reshape, unions
from greenbar.operators.filters import ComparisonMode
from tests.support import assert_same_rows, create_df

CODES = [None, "", "  ", "17", "17 ", "01"]


def test_projection_and_constants(spark):
    df = columns.project_constants(
        create_df(spark, "a int, b int", [(1, 2)]), {"b": "0", "c": None}
    )
    renamed_df = columns.project_rename(df, {"z": "c", "y": "b", "x": F.col("a") + 1})
    assert renamed_df.dtypes == [("z", "string"), ("y", "string"), ("x", "int")]
    assert_same_rows(renamed_df, [(None, "0", 2)])


@pytest.mark.parametrize(
    ("mode", "kept"),
    [(ComparisonMode.LEGACY, CODES[3:]), (ComparisonMode.SQL, CODES[2:])],
)
def test_filter_nonblank(spark, mode, kept):
    df = create_df(spark, "code string", zip(CODES))
    assert_same_rows(filters.filter_nonblank(df, "code", mode), zip(kept))


@pytest.mark.parametrize(
    ("mode", "kept"),
    [(ComparisonMode.LEGACY, ["01"]), (ComparisonMode.SQL, ["", "17 ", "01"])],
)
def test_filter_exclude_codes(spark, mode, kept):
    df = create_df(spark, "code string", zip(CODES))
    assert_same_rows(
        filters.filter_exclude_codes(df, "code", ["17", "  "], mode), zip(kept)
    )


def test_legacy_comparison_flags_nulls_and_sql_comparison_flags_padding(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), ("x", "x "), (None, ""), ("x", "x")]
    )
    assert_same_rows(filters.filter_changed(df, [("a", "b")]), [("x", None)])
    assert_same_rows(filters.flag_mismatch(df, "a", "b", "why"), [("x", "x ", "why")])


def test_unpivot_preserves_slot_numbers_across_gaps(spark):
    wide_df = create_df(
        spark, "id int, k1 string, k2 string, k3 string", [(1, " ", None, "c"), (2,)]
    )
    assert_same_rows(
        reshape.unpivot_slots(wide_df, ["k"], 3, "k", keep=["id"]), [(1, 3, "c")]
    )
    assert reshape.unpivot_slots(wide_df, ["k"], 3).count() == 6


def test_expand_range_distributes_long_range_across_partitions(spark):
    ranges_df = create_df(spark, "a int, b int", [(1, 100), (7, 7)])
    expanded_df = reshape.expand_range(ranges_df, F.col("a"), F.col("b"), "n", step=7)
    assert_same_rows(expanded_df.select("n"), zip([*range(1, 101), 7]))
    assert (
        expanded_df.filter("a = 1").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_null_keys_match_in_lookup_join_but_not_left_join(spark):
    left_df = create_df(spark, "k int, a int", [(1, 10), (2, 20), (None, 30)])
    right_df = create_df(spark, "k int, b int", [(1, 11), (1, 12), (None, 13)])
    non_null_key_rows = [(1, 10, 11), (1, 10, 12), (2, 20, None)]
    assert_same_rows(
        joins.join_left(left_df, right_df, ["k"]),
        [*non_null_key_rows, (None, 30, None)],
    )
    assert_same_rows(
        joins.join_lookup(left_df, right_df, ["k"]),
        [*non_null_key_rows, (None, 30, 13)],
    )


def test_match_merge_flags_both_sides(spark):
    left_df = create_df(spark, "k int", [(1,), (2,)])
    right_df = create_df(spark, "k int", [(2,), (3,)])
    left_join_rows = [(1, True, False), (2, True, True)]
    assert_same_rows(joins.join_match_merge(left_df, right_df, ["k"]), left_join_rows)
    full_join_df = joins.join_match_merge(left_df, right_df, ["k"], how="full")
    assert_same_rows(full_join_df, [*left_join_rows, (3, False, True)])


def test_deduplication_keeps_whole_rows(spark):
    rows = [("a", 1, 2), (None, 1, 1), ("z", None, None), ("b", None, 5)]
    df = create_df(spark, "v string, k int, seq int", rows).repartition(3)
    assert_same_rows(grouping.dedup_keep_first(df, ["k"], ["seq"]), rows[1:3])
    latest_df = grouping.dedup_keep_last(df, ["k"], ["seq"], F.count("*").alias("n"))
    assert_same_rows(latest_df, [("a", 1, 2, 2), ("b", None, 5, 2)])


def test_null_keys_are_grouped_together(spark):
    df = create_df(spark, "a int, b int", [(None, 1), (None, 1), (None, 2)])
    assert_same_rows(grouping.distinct_rows(df, ["a"]), [(None,)])
    assert_same_rows(grouping.group_by_all(df), [(None, 1), (None, 2)])
    assert_same_rows(
        grouping.group_by_all(df, F.count("*")), [(None, 1, 2), (None, 2, 1)]
    )
    assert_same_rows(grouping.count_by_group(df, ["a"]), [(None, 3)])


def test_unions_by_position_and_by_name(spark):
    ab_df = create_df(spark, "a int, b int", [(1, None)])
    ba_df = create_df(spark, "b int, a int", [(1, None)])
    assert_same_rows(unions.union_all(ab_df, ba_df), [(1, None)] * 2)
    assert_same_rows(
        unions.union_aligned_distinct(ab_df, ba_df, ab_df.select("a")),
        [(1, None), (None, 1)],
    )
