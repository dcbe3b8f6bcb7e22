"""Store and compare monthly batches of the staff feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenbar.operators.unions import union_aligned, union_all
from greenbar.plans.staff.exceptions import (
    EXCEPTION_COLUMNS,
    filter_batches,
    find_name_discrepancies,
)
from greenbar.sources.parquet import scan_output, sink_date_partitions
from greenbar.sources.tables import STAFF_MATCHED, STAFF_NOT_FOUND

DATED_FEEDS = (STAFF_NOT_FOUND, STAFF_MATCHED)


def run_batch_delivery(
    spark: SparkSession,
    not_found_path: str,
    matched_path: str,
    output: str,
    batch_date: date | None = None,
) -> DataFrame:
    """Write both feeds partitioned by batch date and return counts for all stored batches.

    Each incoming batch overwrites only its own partition. If ``batch_date`` is given, only that
    batch is written. ``output`` can be used as a data directory for the two feeds.
    """
    batch_dates = None if batch_date is None else [batch_date]
    for feed, path in zip(DATED_FEEDS, (not_found_path, matched_path)):
        sink_date_partitions(
            feed.read(spark, path), feed.path(output), "batch_date", batch_dates
        )
    return count_stored_batches(spark, output)


def count_stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct staff per feed and stored batch."""
    feeds = (
        scan_output(spark, feed.path(data_dir), feed.schema).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in DATED_FEEDS
    )
    return (
        union_aligned(*feeds)
        .groupBy("feed", "batch_date")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("staffid").alias("n_staff"))
    )


def diff_exceptions(
    not_found: DataFrame, matched: DataFrame, earlier_date: date, later_date: date
) -> DataFrame:
    """Compare two batches and label each exception as 'new', 'open' or 'cleared'."""
    exceptions = filter_batches(
        union_aligned(not_found, find_name_discrepancies(matched)),
        earlier_date,
        later_date,
    )
    status = (
        F.when(~F.bool_or(F.col("batch_date") == earlier_date), "new")
        .when(~F.bool_or(F.col("batch_date") == later_date), "cleared")
        .otherwise("open")
    )
    return exceptions.groupBy(*EXCEPTION_COLUMNS).agg(status.alias("status"))


def compute_exception_aging(not_found: DataFrame, matched: DataFrame) -> DataFrame:
    """Return one row per run of consecutive batches for each staff member and exception reason.

    The unpartitioned window, the broadcast table and each collected array hold at most one entry
    per batch date.
    """
    date_window = Window.orderBy("batch_date")
    dates = union_all(
        not_found.select("batch_date"), matched.select("batch_date")
    ).distinct()
    batches = dates.select(
        "batch_date",
        F.row_number().over(date_window).alias("batch_no"),
        F.lead("batch_date").over(date_window).isNull().alias("is_latest"),
    )
    group_keys = ["staffid", "remarks"]
    occurrences = (
        union_aligned(not_found, find_name_discrepancies(matched))
        .filter(F.col("staffid").isNotNull())
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_set("batch_date")).alias("dates"))
        .select(*group_keys, F.posexplode("dates").alias("listing_no", "batch_date"))
    )
    # Gaps and islands: batch_no - listing_no is constant within a run of consecutive batches.
    island_id = (F.col("batch_no") - F.col("listing_no")).alias("run")
    return (
        occurrences.join(F.broadcast(batches), "batch_date")
        .groupBy(*group_keys, island_id)
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.count("*").cast("int").alias("n_batches"),
            F.bool_or("is_latest").alias("still_open"),
        )
        .drop("run")
    )
