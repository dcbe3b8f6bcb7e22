"""Skew-tolerant equi-joins and broadcast helpers based on measured table size."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.operators.unions import union_aligned

MAX_BROADCAST_BYTES = 32 << 20


def join_left(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left outer join with SQL semantics: duplicate keys multiply rows and null keys never match.

    Spark can split a hot key on either side of an inner join, but only on the left side of a left
    outer join, so matched and unmatched rows are computed separately.
    """
    non_null_df = right.dropna(subset=list(on))
    unmatched_df = join_lookup(
        left, non_null_df.select(*on).distinct(), on, "left_anti"
    )
    return union_aligned(join_lookup(left, non_null_df, on, "inner"), unmatched_df)


def join_match_merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    flags: tuple[str, str] = ("in_left", "in_right"),
    how: str = "left",
) -> DataFrame:
    """Join two tables that each have unique join keys, and flag which sides contain each key."""
    left_flag, right_flag = flags
    merged_df = left.withColumn(left_flag, F.lit(True)).join(
        right.withColumn(right_flag, F.lit(True)), list(on), how
    )
    return merged_df.withColumns({flag: F.col(flag).isNotNull() for flag in flags})


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to ``lookup_df`` using null-safe equality.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from the
    join's own shuffle. A lookup just aggregated by the join key would skip that shuffle and leave
    the hot key in one task. Adding the key's hash to the join condition prevents this.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    hash_condition = F.xxhash64(*aliases) == F.xxhash64(*aliases.values())
    key_conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    condition = reduce(operator.and_, key_conditions, hash_condition)
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a materialized table of numbers and strings; 0 only if empty."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    return df.agg(F.sum(sum(lengths, F.lit(16 * len(df.columns))))).first()[0] or 0


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``n_bytes`` is within the threshold, otherwise a sort-merge join.

    Without the hint, Spark only detects that the table is small after shuffling the other side.
    """
    return F.broadcast(df) if is_broadcastable(n_bytes) else df.hint("merge")


def join_stored_lookup(
    fact_df: DataFrame,
    materialized_df: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Left join ``columns`` from a materialized table, broadcasting it if small to avoid a shuffle."""
    lookup_df = materialized_df.select(*on, *columns)
    return join_lookup(
        fact_df, broadcast_if_small(lookup_df, measure_size_bytes(lookup_df)), on
    )
