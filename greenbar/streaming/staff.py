"""Streaming job for the three staff feeds."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from greenbar.operators.unions import union_aligned
from greenbar.plans.staff.exceptions import build_exception_feeds
from greenbar.sources.stored import KeyedTable
from greenbar.sources.tables import STAFF_MATCHED, STAFF_NOT_FOUND, TAG_ERRORS
from greenbar.streaming.runner import (
    StreamJob,
    build_running_total_writer,
    read_parquet_stream,
    deduplicate_stream,
)


def exception_totals_stream(
    spark: SparkSession,
    not_found_path: str,
    matched_path: str,
    tag_errors_path: str,
    output: str,
    run_date: date,
    max_files: int | None = None,
) -> StreamJob:
    """Maintain distinct exception counts per batch and reason in ``exception_totals``."""
    feeds = (
        read_parquet_stream(spark, STAFF_NOT_FOUND, not_found_path, max_files),
        read_parquet_stream(spark, STAFF_MATCHED, matched_path, max_files),
        read_parquet_stream(spark, TAG_ERRORS, tag_errors_path, max_files),
    )
    keys = ["batch_date", "remarks"]
    exceptions_df = deduplicate_stream(
        union_aligned(*build_exception_feeds(*feeds, run_date))
    )
    increments_df = exceptions_df.select(
        *keys, F.lit(1).cast("bigint").alias("n_records")
    )
    table = KeyedTable(spark, f"{output}/exception_totals", increments_df.schema, keys)
    return StreamJob(
        spark, [build_running_total_writer(increments_df, table)], table.read
    )
