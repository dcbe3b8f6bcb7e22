"""Helpers for batch dates and dates stored as separate year, month and day columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.functions.text import ColumnOrName, as_column


def get_batch_date(run_date: date) -> date:
    """Return the business date that a run processes: the day before ``run_date``."""
    return run_date - timedelta(days=1)


def format_batch_date(run_date: ColumnOrName) -> Column:
    """Format the batch date of ``run_date`` as ``dd-MM-yyyy`` for reports."""
    return F.date_format(F.date_sub(run_date, 1), "dd-MM-yyyy")


def invalid_date_reason(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Return why a date is invalid ('missing', 'year', 'month' or 'day'), or null if valid."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last_day = (
        F.when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return (
        F.when(year.isNull() | month.isNull() | day.isNull(), "missing")
        .when(~year.between(date.min.year, date.max.year), "year")
        .when(~month.between(1, 12), "month")
        .when(~day.between(1, last_day), "day")
    )


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, strict: bool = True
) -> Column:
    """Build a Gregorian date in the years 1-9999, or null if any part is null.

    An invalid date fails the job if ``strict`` is set, and returns null otherwise.
    """
    invalid_reason = invalid_date_reason(year, month, day)
    date_col = F.when(invalid_reason.isNull(), F.make_date(year, month, day))
    if not strict:
        return date_col
    message = F.format_string("Not a date: year %s, month %s, day %s", year, month, day)
    return date_col.when(invalid_reason != "missing", F.raise_error(message))


def date_parts(col: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    return (
        F.year(col).alias("year"),
        F.month(col).alias("month"),
        F.dayofmonth(col).alias("day"),
    )


def is_anniversary(event_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Check whether ``event_date`` has the day and month of ``as_of_date`` in an earlier year.

    29 February matches only 29 February.
    """
    event_year, event_month, event_day = date_parts(event_date)
    year, month, day = date_parts(as_of_date)
    return (event_day == day) & (event_month == month) & (event_year < year)


def truncate_to_hour(col: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    midnight = as_column(col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(col))
