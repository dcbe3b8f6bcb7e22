"""Check feeds against their delivery schedules, so a late feed is not mistaken for a clean one."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.dates import get_batch_date
from greenbar.operators.unions import union_aligned
from greenbar.sources.parquet import scan_output, list_partition_dates
from greenbar.sources.tables import PARTY_WIDE, STAFF_MATCHED, STAFF_NOT_FOUND

# Each dated feed, paired with its delivery date column.
DATED_FEEDS = (
    (PARTY_WIDE, "load_date"),
    (STAFF_NOT_FOUND, "batch_date"),
    (STAFF_MATCHED, "batch_date"),
)


@dataclass(frozen=True)
class DeliverySchedule:
    """A daily or month-end delivery schedule starting on ``since`` (yyyy-mm-dd)."""

    since: str
    every: Literal["day", "month_end"]

    def __post_init__(self) -> None:
        if self.every not in ("day", "month_end"):
            raise ValueError(
                f"A feed is due every 'day' or 'month_end', not {self.every!r}"
            )

    def due_until(self, end_date: date) -> list[date]:
        """Return the scheduled delivery dates up to and including ``end_date``."""
        start_date = date.fromisoformat(self.since)
        days = (
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        )
        return [
            day for day in days if self.every == "day" or (day + timedelta(1)).day == 1
        ]


def check_deliveries(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    schedules: Mapping[str, DeliverySchedule],
) -> DataFrame:
    """Return the ``status`` of each scheduled or delivered date for every feed in ``schedules``.

    A date counts as delivered if it has a row or a partition directory. The status is 'missing',
    'unexpected', 'empty' or 'ok'. ``blocks_run`` flags a missing delivery for the run's batch date.
    """
    batch_date = get_batch_date(run_date)
    feed_dfs = []
    for feed, date_col in DATED_FEEDS:
        if feed.name in schedules:
            path = feed.path(data_dir)
            row_dates_df = (
                scan_output(spark, path, f"{date_col} date")
                .select(date_col)
                .toDF("delivery_date")
            )
            flagged_dates_df = union_aligned(
                row_dates_df.withColumn("has_row", F.lit(True)),
                _build_flagged_dates(
                    spark, list_partition_dates(spark, path, date_col), "has_folder"
                ),
                _build_flagged_dates(
                    spark, schedules[feed.name].due_until(batch_date), "is_due"
                ),
            )
            feed_dfs.append(flagged_dates_df.withColumn("feed", F.lit(feed.name)))

    n_rows = F.count("has_row")
    is_missing = n_rows + F.count("has_folder") == 0
    status = (
        F.when(is_missing, "missing")
        .when(F.count("is_due") == 0, "unexpected")
        .when(n_rows == 0, "empty")
        .otherwise("ok")
    )
    blocks_run = is_missing & F.col("delivery_date").eqNullSafe(batch_date)
    grouped = union_aligned(*feed_dfs).groupBy("feed", "delivery_date")
    return grouped.agg(
        n_rows.alias("n_rows"), status.alias("status"), blocks_run.alias("blocks_run")
    )


def _build_flagged_dates(
    spark: SparkSession, dates: list[date], flag_col: str
) -> DataFrame:
    dates_df = spark.createDataFrame(
        pa.table({"delivery_date": pa.array(dates, pa.date32())})
    )
    return dates_df.withColumn(flag_col, F.lit(True))
