"""Union and deduplicate the three exception feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.dates import get_batch_date
from greenbar.operators.columns import project_constants
from greenbar.operators.filters import flag_mismatch
from greenbar.operators.ordering import number_rows
from greenbar.operators.unions import union_aligned_distinct
from greenbar.sources.tables import STAFF_MATCHED, STAFF_NOT_FOUND, TAG_ERRORS

# Reason codes assigned by this job, padded to match those in the not-found feed.
NAME_DISCREPANCY = "004 NAME DISCREPANCY".ljust(25)
FAILED_TAG_REMOVAL = "005 FAILED TO REMOVE TAG".ljust(25)

EXCEPTION_COLUMNS = (
    "remarks",
    "orgid",
    "staffid",
    "alias",
    "hrname",
    "custno",
    "custname",
    "aliaskey",
    "primsec",
    "acctcode",
    "acctnoc",
)
# Sort order within a reason. The columns after the first three are only tie-breakers.
ORDER_IN_REASON = (
    "staffid",
    "alias",
    "acctnoc",
    "orgid",
    "hrname",
    "custno",
    "custname",
    "aliaskey",
    "primsec",
    "acctcode",
)


def get_feed_paths(data_dir: str) -> tuple[str, str, str]:
    """Return the paths of the not-found, matched and tag error feeds under ``data_dir``."""
    return (
        STAFF_NOT_FOUND.path(data_dir),
        STAFF_MATCHED.path(data_dir),
        TAG_ERRORS.path(data_dir),
    )


def filter_batches(feed: DataFrame, *batch_dates: date) -> DataFrame:
    """Filter to the given batch dates. Partition pruning applies to feeds partitioned by batch."""
    return feed.filter(F.col("batch_date").isin(*batch_dates))


def find_name_discrepancies(matched: DataFrame) -> DataFrame:
    """Return the matched rows whose HR name differs from the customer name."""
    return flag_mismatch(matched, "hrname", "custname", NAME_DISCREPANCY)


def build_exception_feeds(
    not_found: DataFrame, matched: DataFrame, tag_errors: DataFrame, run_date: date
) -> list[DataFrame]:
    """Return each feed's exceptions with their reason and batch date. Supports streaming inputs.

    Tag errors have no date, so they are assigned the run's batch date.
    """
    constants = {"remarks": FAILED_TAG_REMOVAL, "batch_date": get_batch_date(run_date)}
    return [
        not_found,
        find_name_discrepancies(matched),
        project_constants(tag_errors, constants),
    ]


def get_exceptions_by_batch(
    not_found: DataFrame, matched: DataFrame, tag_errors: DataFrame, run_date: date
) -> DataFrame:
    """Return the distinct exceptions of each batch in the feeds."""
    exceptions = union_aligned_distinct(
        *build_exception_feeds(not_found, matched, tag_errors, run_date)
    )
    return exceptions.select("batch_date", *EXCEPTION_COLUMNS)


def read_exceptions(
    spark: SparkSession,
    not_found_path: str,
    matched_path: str,
    tag_errors_path: str,
    run_date: date,
) -> DataFrame:
    """Read the feeds and return the distinct exceptions for the run's batch.

    The two dated feeds may be unpartitioned or partitioned by batch date.
    """
    batch_date = get_batch_date(run_date)
    not_found = STAFF_NOT_FOUND.read_batch(spark, not_found_path, batch_date)
    matched = STAFF_MATCHED.read_batch(spark, matched_path, batch_date)
    tag_errors = TAG_ERRORS.read(spark, tag_errors_path)
    return get_exceptions_by_batch(not_found, matched, tag_errors, run_date).drop(
        "batch_date"
    )


def with_report_position(exceptions: DataFrame) -> DataFrame:
    """Add ``pos``, each exception's row number in report order."""
    return number_rows(exceptions, ["remarks", *ORDER_IN_REASON], "pos")
