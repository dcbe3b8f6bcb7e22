"""Shared helpers for the phone jobs: update date parsing, validation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.dates import invalid_date_reason, date_from_parts
from greenbar.functions.text import clean_text
from greenbar.operators.grouping import dedup_keep_last

DATE_PARTS = ("updtyy", "updtmm", "updtdd")
PHONE_KEY = ("custno", "phonetype")
RECENCY_ORDER = ("upddate", "updtime", "phonepac")


def parse_update_date() -> Column:
    """Return the update date, or null if the year, month and day do not form a valid date."""
    return date_from_parts(*DATE_PARTS, strict=False)


def with_update_date(phones: DataFrame) -> DataFrame:
    """Add the parsed update date as ``upddate``."""
    return phones.withColumn("upddate", parse_update_date())


def date_rejects(phones: DataFrame) -> DataFrame:
    """Return records with an invalid update date, unchanged except for an added ``reason``."""
    return phones.withColumn("reason", invalid_date_reason(*DATE_PARTS)).dropna(
        subset=["reason"]
    )


def get_skip_reason() -> Column:
    """Return why a record cannot be a current phone (invalid date or 'no_customer'), else null."""
    return F.coalesce(
        invalid_date_reason(*DATE_PARTS),
        F.when(clean_text("custno") == "", "no_customer"),
    )


def current_phones(phones: DataFrame) -> DataFrame:
    """Return each customer's latest record per phone type. Supports streaming DataFrames."""
    valid_records = with_update_date(phones.filter(get_skip_reason().isNull()))
    records = valid_records.withColumn("custno", F.trim("custno")).select(
        *PHONE_KEY, *RECENCY_ORDER
    )
    return dedup_keep_last(records, PHONE_KEY, RECENCY_ORDER)
