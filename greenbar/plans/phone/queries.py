"""Phone jobs over a data directory. Jobs that write output use a new run directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from greenbar.functions.dates import get_batch_date
from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.phone import anniversary, numbers
from greenbar.plans.phone.records import DATE_PARTS, date_rejects
from greenbar.sources.tables import PHONE_RECORDS
from greenbar.workspace import new_run_dir


def phone_anniversary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract records whose update anniversary is the batch date, with the prompt counter reset."""
    phones_path = PHONE_RECORDS.path(data_dir)
    output = new_run_dir(spark, "anniversary_extract")
    return anniversary.run_anniversary_extract(spark, phones_path, output, run_date)


def phone_anniversary_preview(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE, n: int = 500
) -> DataFrame:
    """Return the first ``n`` rows of the anniversary extract, sorted by customer."""
    return anniversary.preview_anniversary_extract(
        PHONE_RECORDS.load(spark, data_dir), run_date, n
    )


def phone_anniversary_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    n_days: int = 36,
) -> DataFrame:
    """Backfill the extracts for the last ``n_days`` batch dates, for example after an outage."""
    first = run_date - timedelta(days=n_days)
    last = get_batch_date(run_date)
    output = new_run_dir(spark, "catch_up")
    return anniversary.run_catch_up(
        spark, PHONE_RECORDS.path(data_dir), output, first, last
    )


def phone_anniversary_calendar(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    n_days: int = 365,
) -> DataFrame:
    """Count the records and customers due on each of the next ``n_days`` batch dates."""
    last = run_date + timedelta(days=n_days - 1)
    return anniversary.build_anniversary_calendar(
        PHONE_RECORDS.load(spark, data_dir), run_date, last
    )


def phone_prompt_reset(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply the run's prompt counter reset and return the updated phone table."""
    output = new_run_dir(spark, "prompt_reset")
    return anniversary.run_prompt_reset(
        spark, PHONE_RECORDS.path(data_dir), output, run_date
    )


def phone_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that never become due because their update date is invalid."""
    rejects = date_rejects(PHONE_RECORDS.load(spark, data_dir))
    return rejects.select("custno", "phonetype", "phonepac", *DATE_PARTS, "reason")


def phone_shared_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current numbers shared by multiple customers."""
    return numbers.find_shared_numbers(PHONE_RECORDS.load(spark, data_dir))


def phone_number_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each replaced number to its final replacement."""
    return numbers.resolve_number_chains(PHONE_RECORDS.load(spark, data_dir))


def approx_phone_age_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate percentiles of record age, per phone type and update channel."""
    return numbers.estimate_age_percentiles(
        PHONE_RECORDS.load(spark, data_dir), get_batch_date(run_date)
    )
