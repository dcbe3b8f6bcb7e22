"""Readers and writers for UTF-8 fixed-width text files and printed reports.

Each output is a directory of part files. For sorted output, concatenating the parts in filename
order gives the complete file.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.layout import Layout
from greenbar.operators.ordering import number_rows, sort_rows
from greenbar.sources.files import publishing
from greenbar.workspace import get_shuffle_partitions

PRINT_ORDER = ("page", "line_no")


def scan_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a text file, or a directory in filename order, as ``rec_no`` and ``raw_line``."""
    lines_df = spark.read.text(path, lineSep=line_sep).select(
        F.col("value").alias("raw_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    numbered_df = number_rows(
        lines_df, ["file_path", "file_block_start", "place"], "rec_no"
    )
    return numbered_df.select("rec_no", "raw_line")


def split_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``raw_line`` into the layout's fields, keeping ``rec_no``."""
    return lines_df.select("rec_no", *layout.read_text("raw_line"))


def scan_fixed_width(
    spark: SparkSession, path: str, layout: Layout, line_sep: str = "\n"
) -> DataFrame:
    """Read fixed-width text as ``rec_no`` (the line number) and the layout's fields."""
    return split_lines(scan_lines(spark, path, line_sep), layout)


def sink_lines(lines_df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column as newline-terminated text, overwriting any existing output."""
    with publishing(lines_df.sparkSession, path) as staging_path:
        (sort_rows(lines_df, order_by) if order_by else lines_df).select(
            "line"
        ).write.text(staging_path)


def sink_padded_text(df: DataFrame, path: str, layout: Layout) -> None:
    """Write one line per row, unsorted. Fields are padded but never truncated."""
    sink_lines(df.select(layout.padded_line().alias("line")), path)


def get_report_path(root: str, name: str, batch_date: date) -> str:
    """Return the report's output path for a batch date."""
    return f"{root}/{name}_{batch_date:%d-%m-%Y}"


def sink_report(
    lines_df: DataFrame,
    root: str,
    name: str,
    batch_date: date,
    order_by: Sequence[str] = PRINT_ORDER,
) -> str:
    """Write a report in print order to a date-suffixed path and return that path.

    Pass an empty ``order_by`` if the lines are already sorted.
    """
    path = get_report_path(root, name, batch_date)
    sink_lines(lines_df, path, order_by)
    return path


def sink_unit_reports(
    lines_df: DataFrame,
    path: str,
    unit_col: str,
    order_by: Sequence[str] = PRINT_ORDER,
    in_ranges: bool = False,
) -> None:
    """Write each unit's sorted lines to a ``unit=...`` partition. Large units span several files.

    Set ``in_ranges`` to skip the shuffle if the lines are already range-partitioned in print order.
    """
    sort_keys = ["unit", *order_by]
    unit_lines_df = lines_df.select(
        _encode_folder_name(F.col(unit_col)).alias("unit"), *order_by, "line"
    )
    if not in_ranges:
        # Write cost depends on file count rather than size, so pin the partition count to prevent
        # coalescing.
        unit_lines_df = unit_lines_df.repartitionByRange(
            get_shuffle_partitions(lines_df), *sort_keys
        )
    sorted_df = unit_lines_df.sortWithinPartitions(*sort_keys)
    with publishing(lines_df.sparkSession, path) as staging_path:
        sorted_df.select("unit", "line").write.partitionBy("unit").text(staging_path)


def _encode_folder_name(unit: Column) -> Column:
    """Keep path-safe codes as is; encode nulls and other text so they cannot collide with a code."""
    return (
        F.when(unit.isNull(), "_none")
        .when(unit.rlike(r"\A[A-Z0-9][A-Z0-9_-]{0,63}\z"), unit)
        .otherwise(F.concat(F.lit("_"), F.sha2(unit, 256)))
    )
