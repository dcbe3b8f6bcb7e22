"""Run the staff jobs against a data directory. Jobs that write output use a new run directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from greenbar.functions.dates import get_batch_date
from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.staff import batches, follow_up, report
from greenbar.plans.staff.exceptions import (
    get_feed_paths,
    with_report_position,
    read_exceptions,
)
from greenbar.plans.staff.name_model import evaluate_thresholds, score_name_pairs
from greenbar.sources.tables import (
    ADDRESS_LINES,
    NAME_REVIEWS,
    STAFF_MATCHED,
    STAFF_NOT_FOUND,
    TAG_ERRORS,
)
from greenbar.workspace import new_run_dir


def staff_exceptions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Union, deduplicate and sort the three exception feeds for a batch."""
    return with_report_position(
        read_exceptions(spark, *get_feed_paths(data_dir), run_date)
    )


def staff_exception_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Generate the monthly report lines, with page headers and a total per reason."""
    output = new_run_dir(spark, "exception_report")
    return report.run_exception_report(
        spark, *get_feed_paths(data_dir), output, run_date
    )


def staff_reports_by_org(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Generate a complete report for each organisation unit, with its own pages and totals."""
    output = new_run_dir(spark, "unit_reports")
    return report.run_unit_reports(spark, *get_feed_paths(data_dir), output, run_date)


def staff_report_empty_notices(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Generate a no-records notice for each unit with no exceptions in the batch."""
    output = new_run_dir(spark, "empty_notices")
    return report.run_empty_notices(
        spark, STAFF_NOT_FOUND.path(data_dir), output, run_date
    )


def staff_report_index(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the report's table of contents: the record count and page range per reason."""
    reasons = report.summarize_reason_pages(
        read_exceptions(spark, *get_feed_paths(data_dir), run_date)
    )
    return reasons.select("remarks", "n_records", "first_page", "last_page")


def staff_report_page_headers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the six header lines for each report page."""
    return report.build_page_headers(
        read_exceptions(spark, *get_feed_paths(data_dir), run_date), run_date
    )


def staff_batches_publish(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write both feeds, overwrite the run's batch partition and return counts per batch."""
    not_found_path, matched_path, _ = get_feed_paths(data_dir)
    output = new_run_dir(spark, "batch_delivery")
    batches.run_batch_delivery(spark, not_found_path, matched_path, output)
    return batches.run_batch_delivery(
        spark, not_found_path, matched_path, output, get_batch_date(run_date)
    )


def staff_exception_delta(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Label exceptions as new, open or cleared relative to the previous month end."""
    batch_date = get_batch_date(run_date)
    previous_month_end = batch_date - timedelta(days=batch_date.day)
    return batches.diff_exceptions(
        *_load_dated_feeds(spark, data_dir), previous_month_end, batch_date
    )


def staff_exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive batches in which each staff member's exception appears."""
    return batches.compute_exception_aging(*_load_dated_feeds(spark, data_dir))


def staff_name_discrepancy_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify name discrepancies as formatting, word order, spelling or other differences."""
    return follow_up.grade_discrepancies(STAFF_MATCHED.load(spark, data_dir))


def staff_not_found_candidates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest up to three customers for each unmatched staff member by fuzzy name matching."""
    not_found = STAFF_NOT_FOUND.load(spark, data_dir)
    address_lines = ADDRESS_LINES.load(spark, data_dir)
    return follow_up.suggest_customer_candidates(
        not_found, address_lines, get_batch_date(run_date)
    )


def staff_tag_error_accounts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Enrich failed tag removals with staff and account details."""
    errors = TAG_ERRORS.load(spark, data_dir)
    matched = STAFF_MATCHED.load(spark, data_dir)
    return follow_up.enrich_tag_errors(errors, matched, get_batch_date(run_date))


def name_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each name pair's match probability with a model trained on manual reviews."""
    reviews = NAME_REVIEWS.load(spark, data_dir)
    matched = STAFF_MATCHED.load(spark, data_dir)
    return score_name_pairs(reviews, matched)


def name_model_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out discrepancies each threshold would clear, and its false positives."""
    return evaluate_thresholds(NAME_REVIEWS.load(spark, data_dir))


def _load_dated_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return STAFF_NOT_FOUND.load(spark, data_dir), STAFF_MATCHED.load(spark, data_dir)
