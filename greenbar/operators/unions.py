"""DataFrame union operators."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by position, keeping duplicates and the first DataFrame's column names."""
    return reduce(lambda left, right: left.union(right), dfs)


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_aligned_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name and remove duplicate rows."""
    return union_aligned(*dfs).distinct()
