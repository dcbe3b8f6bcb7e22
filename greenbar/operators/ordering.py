"""Sorting and row numbering without moving a whole table or group into a single partition.

Sorting range-partitions a table into *blocks* of roughly equal size, one per task, regardless of
group skew. Cumulative values are computed within each block and then offset by the totals of the
preceding blocks, which requires only one row per block and group.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from greenbar.functions.numbers import numeric_array_literal
from greenbar.operators.joins import (
    is_broadcastable,
    join_lookup,
    join_stored_lookup,
    measure_size_bytes,
)
from greenbar.workspace import materialize, get_shuffle_partitions

BLOCK = "_block"
SEQ = "_seq"

Nulls = Literal["first", "last"]

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_SEQ_BITS = 33
_ASCENDING = {"first": F.asc_nulls_first, "last": F.asc_nulls_last}


def ascending(keys: Sequence[str], nulls: Nulls = "last") -> list[Column]:
    """Return ascending sort expressions for ``keys``; strings sort by code point."""
    return [_ASCENDING[nulls](key) for key in keys]


def sum_before(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of the window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def sort_rows(df: DataFrame, keys: Sequence[str], nulls: Nulls = "last") -> DataFrame:
    """Sort in ascending order. SQL sorts nulls last, while fixed-width files sort blanks first.

    Ties are broken by source partition ID to avoid skew. A plain sort would send all rows with
    equal keys to a single partition.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*ascending(keys, nulls), "_origin").drop("_origin")


def top_n(
    df: DataFrame, keys: Sequence[str], n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the ``n`` lowest rows without a full sort, optionally numbered in ``rank_col``."""
    top_df = df.orderBy(*ascending(keys)).limit(n)
    if rank_col is None:
        return top_df
    return top_df.select(
        F.row_number().over(Window.orderBy(*ascending(keys))).alias(rank_col), "*"
    )


def first_n(df: DataFrame, n: int, order_by: Sequence[str] = ("rec_no",)) -> DataFrame:
    """Return the first ``n`` rows in source order, given by the non-null ``order_by`` columns.

    The first ordering column is scanned to find an upper bound. Filtering on that bound lets
    Parquet statistics skip nearly all files when the remaining columns are read.
    """
    upper_bound = (
        top_n(df.select(order_by[0]), order_by[:1], n)
        .agg(F.max(order_by[0]))
        .first()[0]
    )
    return top_n(df.filter(F.col(order_by[0]) <= upper_bound), order_by, n)


def sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows and add ``BLOCK`` and an increasing ``SEQ`` that is consecutive within a block.

    The result is materialized because recomputing the sort would change the block boundaries.
    """
    position_cols = {
        BLOCK: F.spark_partition_id(),
        SEQ: F.monotonically_increasing_id(),
    }
    return materialize(sort_rows(df, order_by).withColumns(position_cols))


def restore_block_order(df: DataFrame) -> DataFrame:
    """Restore ``BLOCK`` partitioning and row order after a shuffle, without range sampling."""
    return df.repartitionById(get_shuffle_partitions(df), BLOCK).sortWithinPartitions(
        SEQ
    )


def join_lookup_ordered(
    blocks: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join a materialized lookup table of any size to sorted blocks, preserving their order."""
    if is_broadcastable(measure_size_bytes(lookup_df)):
        return join_lookup(blocks, F.broadcast(lookup_df), on)
    return restore_block_order(join_lookup(blocks, lookup_df.hint("merge"), on))


def compute_group_spans(blocks: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Materialize one row per span, the part of a group that falls within one block.

    Adding ``_shift`` to a row's ``SEQ`` gives its zero-based index within the group.
    ``n_records`` is the row count of the whole group, and ``_closes`` flags the group's last span.
    """
    size = F.col("_size")
    group_window = Window.partitionBy(*group_by)
    rows_before = sum_before(size, group_window.orderBy(BLOCK))
    n_records = F.sum(size).over(group_window)
    spans = blocks.groupBy(BLOCK, *group_by).agg(
        F.count("*").alias("_size"), F.min(SEQ).alias(SEQ)
    )
    span_metadata = spans.select(
        BLOCK,
        SEQ,
        *group_by,
        (rows_before - F.col(SEQ)).alias("_shift"),
        n_records.alias("n_records"),
        (rows_before + size == n_records).alias("_closes"),
    )
    return materialize(span_metadata)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number as the first column, sorting nulls last."""
    blocks = sort_into_blocks(df, order_by)
    rows_before, _ = _sum_by_block(blocks, F.lit(1))
    index_in_block = F.col(SEQ) - F.shiftleft(F.col(BLOCK).cast("bigint"), _SEQ_BITS)
    return blocks.select(
        (rows_before + index_in_block + 1).alias(output_col), *df.columns
    )


def control_breaks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` per group and an ``is_break`` flag for each group's first row."""
    blocks = sort_into_blocks(df, [*group_by, *order_by])
    joined = join_stored_lookup(
        blocks, compute_group_spans(blocks, group_by), [BLOCK, *group_by], ["_shift"]
    )
    row_no = F.col(SEQ) + F.col("_shift") + 1
    return joined.select(
        row_no.alias("row_no"), *df.columns, (row_no == 1).alias("is_break")
    )


def running_total(
    blocks: DataFrame, value: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a running total of ``value`` over materialized rows with ``BLOCK`` and ``SEQ``.

    ``_before`` is the sum over the group's preceding rows, and ``_total`` is the group total.
    """
    sum_in_block = sum_before(value, Window.partitionBy(BLOCK, *group_by).orderBy(SEQ))
    if not group_by:
        block_offset, total = _sum_by_block(blocks, value)
        return blocks.withColumns(
            {"_before": block_offset + sum_in_block, "_total": F.lit(total)}
        )

    subtotal = F.col("_subtotal")
    group_window = Window.partitionBy(*group_by)
    subtotals = blocks.groupBy(BLOCK, *group_by).agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(
        BLOCK,
        *group_by,
        sum_before(subtotal, group_window.orderBy(BLOCK)).alias("_carried"),
        F.sum(subtotal).over(group_window).alias("_total"),
    )
    joined = join_lookup(
        blocks.withColumn("_before", sum_in_block), offsets, [BLOCK, *group_by], "inner"
    )
    return joined.withColumn("_before", F.col("_before") + F.col("_carried")).drop(
        "_carried"
    )


def _sum_by_block(blocks: DataFrame, value: Column) -> tuple[Column, int]:
    """Return the sum of ``value`` over each row's preceding blocks, and the grand total.

    Only one number per sort partition is collected to the driver, regardless of table size.
    """
    block_sums = dict(blocks.groupBy(BLOCK).agg(F.sum(value)).collect())
    ordered_sums = (
        block_sums.get(block, 0) for block in range(max(block_sums, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_sums, initial=0))
    return numeric_array_literal(prefix_sums)[F.col(BLOCK)], prefix_sums[-1]
