"""Helpers for selecting, renaming, setting and cleaning columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.text import ColumnOrName, as_column, clean_text


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select only the columns in ``mapping`` (output name to source), in mapping order."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def project_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with constants. ``None`` produces a null string column."""
    return df.withColumns(
        {
            name: F.lit(None).cast("string") if value is None else F.lit(value)
            for name, value in values.items()
        }
    )


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given string columns and replace nulls with empty strings."""
    return df.withColumns({name: clean_text(name) for name in columns})
