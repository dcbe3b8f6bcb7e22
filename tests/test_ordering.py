"""Test distributed row numbering, pagination and run collapsing against sequential versions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from greenbar.operators import ordering
from greenbar.operators.grouping import count_by_group
from greenbar.operators.pagination import (
    PageRule,
    compute_page_ranges,
    paginate,
    paginate_varying,
)
from greenbar.operators.runs import collapse_runs
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "g string, n int, height int"


def nulls_last(row):
    return [(value is None, value) for value in row]


def len_or_one(group):
    return len(group or "-")


def make_grouped_rows(group_sizes, height_fn):
    rows = [
        (group, n, height_fn(group))
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    random.Random(1).shuffle(rows)
    return rows


def paginate_rows(rows, lines_per_page):
    """Paginate sequentially, returning rows with page and line numbers, and group summaries."""
    pages = []
    paginated_rows = []
    group_summaries = []
    for group, group_rows in groupby(
        sorted(rows, key=nulls_last), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        pages.append([])
        first_page = len(pages)
        for row in group_rows:
            paginated_rows.append((len(pages), 7 + len(pages[-1]), *row))
            pages[-1] += [row] * row[2]
            pages += [[]] * (len(pages[-1]) >= lines_per_page)
        footer_line = 7 + len(pages[-1])
        is_last = len(paginated_rows) == len(rows)
        group_summaries.append(
            (group, len(group_rows), first_page, len(pages), footer_line, is_last)
        )
    return paginated_rows, group_summaries


def test_sort_supports_nulls_first_and_last(spark):
    df = create_df(spark, "k string", zip(["𠮷", None, "～", "", "a", "B"]))
    non_null_rows = list(zip(["", "B", "a", "～", "𠮷"]))
    assert collect_rows(ordering.sort_rows(df, ["k"])) == [*non_null_rows, (None,)]
    assert collect_rows(ordering.sort_rows(df, ["k"], "first")) == [
        (None,),
        *non_null_rows,
    ]
    assert collect_rows(ordering.top_n(df, ["k"], 2, "pos")) == [(1, ""), (2, "B")]


def test_rows_are_numbered_within_groups_that_span_partitions(scattered):
    rows = make_grouped_rows({"a": 1, "hot": 200, "z": 3, None: 40}, len_or_one)
    numbered_df = ordering.control_breaks(
        create_df(scattered, SCHEMA, rows), ["g"], ["n"]
    )
    assert_same_rows(numbered_df, [(row[1] + 1, *row, row[1] == 0) for row in rows])


def test_duplicate_rows_are_numbered_across_partitions(scattered):
    duplicates_df = scattered.range(0, 400, numPartitions=8).select(
        F.lit("same").alias("k")
    )
    assert_same_rows(
        ordering.number_rows(duplicates_df, ["k"], "pos").select("pos"),
        zip(range(1, 401)),
    )
    block_sizes_df = (
        ordering.sort_into_blocks(duplicates_df, ["k"]).groupBy(ordering.BLOCK).count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) <= 150


@pytest.mark.parametrize("rule", [PageRule(), PageRule(start=0, limit=4)])
def test_pagination_with_fixed_row_height_per_group(scattered, rule):
    group_sizes = {
        "a": 30,
        "b": 31,
        "c": 32,
        "dd": 15,
        "ee": 16,
        "ff": 320,
        "ggg": 23,
        None: 62,
    }
    rows = make_grouped_rows(group_sizes, len_or_one)
    df = create_df(scattered, SCHEMA, rows)
    height = F.coalesce(F.length("g"), F.lit(1))
    expected_rows, expected_groups = paginate_rows(rows, rule.budget)
    pages = paginate(df, ["g"], ["n"], height, rule)
    assert_same_rows(pages.rows, expected_rows)
    assert_same_rows(pages.groups, expected_groups)
    assert_same_rows(
        compute_page_ranges(count_by_group(df, ["g"]), ["g"], height, rule),
        expected_groups,
    )


@pytest.mark.parametrize("fan_in", [7, 1000])
def test_pagination_with_varying_row_heights(scattered, fan_in):
    rng = random.Random(fan_in)
    rows = make_grouped_rows(
        {"": 1, "hot": 700, "z": 49, None: 20}, lambda _: rng.choice([1, 2, 2, 3])
    )
    expected_rows, expected_groups = paginate_rows(rows, 31)
    df = create_df(scattered, SCHEMA, rows)
    pages = paginate_varying(df, ["g"], ["n"], F.col("height"), fan_in=fan_in)
    assert_same_rows(pages.rows, expected_rows)
    assert_same_rows(pages.groups, expected_groups)


@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.6])
def test_runs_are_merged_across_partitions(scattered, chance_of_change):
    rng = random.Random(3)
    rows, expected = [], []
    for key, size in {None: 150, 1: 1, 2: 600, 3: 2, 4: 90}.items():
        values = [None]
        while len(values) < size:
            should_resample = rng.random() < chance_of_change
            values.append(
                rng.choice([None, "a", "b"]) if should_resample else values[-1]
            )
        rows += [(key, time, value) for time, value in enumerate(values)]
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            expected.append(
                (key, run_no, value, start, end if end < size else None, end - start)
            )
            start = end
    rng.shuffle(rows)
    df = create_df(scattered, "k int, time int, v string", rows)
    assert_same_rows(collapse_runs(df, "k", ["time"], ["v"]), expected)
