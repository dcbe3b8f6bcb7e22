"""Nightly batch queries that read from a data directory and write to a new run directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.batch.daily import run_daily_batch
from greenbar.plans.batch.deliveries import DeliverySchedule, check_deliveries
from greenbar.sources.tables import PARTY_WIDE, STAFF_MATCHED, STAFF_NOT_FOUND
from greenbar.workspace import new_run_dir

PARTY_CALENDAR = DeliverySchedule(since="2024-02-25", every="day")
STAFF_CALENDAR = DeliverySchedule(since="2023-09-30", every="month_end")


def daily_batch_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the five core jobs for one date and return their control counts."""
    return run_daily_batch(spark, data_dir, new_run_dir(spark, "daily_batch"), run_date)


def feed_delivery_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    party_due: DeliverySchedule = PARTY_CALENDAR,
    not_found_due: DeliverySchedule = STAFF_CALENDAR,
    matched_due: DeliverySchedule = STAFF_CALENDAR,
) -> DataFrame:
    """Check the dated feeds for missing, unexpected or empty deliveries before a run."""
    schedules = {
        PARTY_WIDE.name: party_due,
        STAFF_NOT_FOUND.name: not_found_due,
        STAFF_MATCHED.name: matched_due,
    }
    return check_deliveries(spark, data_dir, run_date, schedules)
