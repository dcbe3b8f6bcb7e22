"""Row filters supporting both legacy and SQL string comparison semantics."""

import operator
from collections.abc import Iterable
from datetime import date
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.dates import is_anniversary
from greenbar.functions.text import ColumnOrName, as_column, clean_text

ColumnPairs = Iterable[tuple[str, str]]


class ComparisonMode(Enum):
    """String comparison semantics.

    ``LEGACY`` follows fixed-width record semantics: values are trimmed, and nulls and blanks are
    all equal. ``SQL`` compares values exactly, and any comparison with null evaluates to null.
    """

    LEGACY = "legacy"
    SQL = "sql"

    def compared(self, col: ColumnOrName) -> Column:
        """Return ``col`` normalized for comparison in this mode."""
        return clean_text(col) if self is ComparisonMode.LEGACY else as_column(col)


def filter_nonblank(
    df: DataFrame, col: ColumnOrName, mode: ComparisonMode = ComparisonMode.LEGACY
) -> DataFrame:
    """Drop rows where ``col`` is null or empty. Only legacy mode treats blank strings as empty."""
    return df.filter(mode.compared(col) != "")


def filter_exclude_codes(
    df: DataFrame,
    col: ColumnOrName,
    codes: Iterable[str],
    mode: ComparisonMode = ComparisonMode.LEGACY,
) -> DataFrame:
    """Drop rows whose code is in ``codes``.

    A null code is always dropped in SQL mode; in legacy mode it is treated as a blank code.
    """
    excluded = [mode.compared(F.lit(code)) for code in codes]
    value = mode.compared(col)
    return df.filter(value.isNotNull() & ~value.isin(excluded))


def any_differs(
    pairs: ColumnPairs, mode: ComparisonMode = ComparisonMode.LEGACY
) -> Column:
    """Return a predicate that is true when the columns in any pair differ."""
    conditions = (mode.compared(new) != mode.compared(old) for new, old in pairs)
    return reduce(operator.or_, conditions)


def filter_changed(
    df: DataFrame, pairs: ColumnPairs, mode: ComparisonMode = ComparisonMode.LEGACY
) -> DataFrame:
    """Keep rows where the columns in any pair differ."""
    return df.filter(any_differs(pairs, mode))


def flag_mismatch(
    df: DataFrame, col_a: str, col_b: str, reason: str, output_col: str = "remarks"
) -> DataFrame:
    """Keep rows where both columns are non-null and differ, and set ``output_col`` to ``reason``."""
    return filter_changed(df, [(col_a, col_b)], ComparisonMode.SQL).withColumn(
        output_col, F.lit(reason)
    )


def filter_anniversary(
    df: DataFrame, date_col: ColumnOrName, batch_date: date
) -> DataFrame:
    """Keep rows whose date has the same month and day as ``batch_date`` in an earlier year."""
    return df.filter(is_anniversary(date_col, F.lit(batch_date)))
