"""Queries that run each streaming job over a whole data directory into a new run directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.staff.exceptions import get_feed_paths
from greenbar.sources.tables import (
    ADDRESS_MASTER,
    PARTY_RECORDS,
    PARTY_WIDE,
    PHONE_RECORDS,
)
from greenbar.streaming import party
from greenbar.streaming.phone import current_phone_stream
from greenbar.streaming.staff import exception_totals_stream
from greenbar.workspace import new_run_dir


def stream_slot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract slots from raw party records, appending each exactly once."""
    output_dir = new_run_dir(spark, "slot_extract_stream")
    return party.slot_extract_stream(
        spark, PARTY_RECORDS.path(data_dir), output_dir
    ).catch_up()


def stream_address_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute address updates incrementally as party records arrive."""
    input_paths = PARTY_WIDE.path(data_dir), ADDRESS_MASTER.path(data_dir)
    output_dir = new_run_dir(spark, "address_updates_stream")
    return party.address_updates_stream(spark, *input_paths, output_dir).catch_up()


def stream_address_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently captured address per reference, regardless of arrival order."""
    output_dir = new_run_dir(spark, "latest_address_stream")
    return party.latest_address_stream(
        spark, PARTY_WIDE.path(data_dir), output_dir
    ).catch_up()


def stream_feed_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and resent party records per capture hour."""
    output_dir = new_run_dir(spark, "feed_volume_stream")
    return party.feed_volume_stream(
        spark, PARTY_WIDE.path(data_dir), output_dir
    ).catch_up()


def stream_staff_exception_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return running totals of distinct staff exceptions per batch and reason."""
    output_dir = new_run_dir(spark, "exception_totals_stream")
    return exception_totals_stream(
        spark, *get_feed_paths(data_dir), output_dir, run_date
    ).catch_up()


def stream_phone_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current phone per type, handling out-of-order changes."""
    output_dir = new_run_dir(spark, "current_phone_stream")
    return current_phone_stream(
        spark, PHONE_RECORDS.path(data_dir), output_dir
    ).catch_up()
