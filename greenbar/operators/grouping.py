"""Deduplication and counting. Partial aggregation before the shuffle keeps hot keys cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.workspace import get_shuffle_partitions

_SLICES_PER_TASK = 20


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (default: all), treating nulls as equal."""
    return (df if columns is None else df.select(*columns)).distinct()


def group_by_all(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by all columns. With no aggregates, this deduplicates the rows."""
    return df.groupBy(*df.columns).agg(*aggregates) if aggregates else distinct_rows(df)


def count_by_group(
    df: DataFrame, group_cols: Sequence[str], count_col: str = "n_records"
) -> DataFrame:
    """Count the rows in each group, including groups with null keys."""
    return df.groupBy(*group_cols).agg(F.count("*").alias(count_col))


def has_hot_key(df: DataFrame, key_col: str) -> Column:
    """Return a predicate for rows that would skew a shuffle on ``key_col`` if not pre-aggregated.

    A single pass counts rows per hash slice of the key; the slice count depends only on the number
    of shuffle partitions. A slice is hot if it exceeds twice the mean size, so no other key adds
    more than 10% of the average task's rows.
    """
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    key_slice = F.pmod(F.xxhash64(key_col), F.lit(n_slices))
    counts = dict(
        count_by_group(df.select(key_slice.alias("slice")), ["slice"]).collect()
    )
    threshold = 2 * sum(counts.values()) / n_slices
    return key_slice.isin(
        [slice_id for slice_id, n_rows in counts.items() if n_rows > threshold]
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` (nulls first).

    The remaining columns break ties, so the result is independent of physical row order. Any
    ``aggregates`` are computed over all rows for the key and added to the retained row.
    """
    return _dedup_by_order(F.min, df, keys, order_by, aggregates)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``dedup_keep_first``, but keep the row with the highest ``order_by``."""
    return _dedup_by_order(F.max, df, keys, order_by, aggregates)


def _dedup_by_order(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    original_cols = (name if name in keys else f"_row.{name}" for name in df.columns)
    return deduped_df.select(*original_cols, *deduped_df.columns[len(keys) + 1 :])
