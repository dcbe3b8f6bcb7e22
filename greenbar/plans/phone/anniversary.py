"""Jobs that prompt customers to confirm a phone record on each anniversary of its last update."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenbar.functions.dates import get_batch_date, invalid_date_reason, is_anniversary
from greenbar.operators.columns import project_constants
from greenbar.operators.filters import filter_anniversary
from greenbar.operators.ordering import top_n
from greenbar.plans.phone.records import (
    DATE_PARTS,
    date_rejects,
    parse_update_date,
    with_update_date,
)
from greenbar.sources.files import publish_outputs
from greenbar.sources.parquet import scan_output, sink_date_partitions, sink_parquet
from greenbar.sources.stored import PartitionedTable
from greenbar.sources.tables import PHONE_RECORDS
from greenbar.workspace import materialize

NO_PROMPTS = "0"
EXTRACT = "phone_anniversaries"

# Extract columns, named as the downstream consumer expects.
EXTRACT_COLUMNS = (
    "bankno",
    "applcode",
    "custno",
    "phonetype",
    "phonepac",
    "phoneprev",
    "indorg",
    "firstdate",
    "promptno",
    "promtsource",
    "promptdate",
    "prompttime",
    "updsource",
    "upddate",
    "updtime",
    "updoper",
    "trxapplcode",
    "trxapplno",
    "phonenew",
)
# Sort by customer; the other columns break ties to make the order deterministic.
EXTRACT_ORDER = ("custno", *(name for name in EXTRACT_COLUMNS if name != "custno"))


def anniversary_extract(phones: DataFrame, run_date: date) -> DataFrame:
    """Return records whose anniversary is the run's batch date, with the prompt counter reset."""
    batch_date = get_batch_date(run_date)
    candidates = with_update_date(phones.filter(matches_update_month_day(batch_date)))
    return _format_extract(filter_anniversary(candidates, "upddate", batch_date))


def preview_anniversary_extract(phones: DataFrame, run_date: date, n: int) -> DataFrame:
    """Return the first ``n`` rows of the extract, with the row number in ``pos``."""
    return top_n(anniversary_extract(phones, run_date), EXTRACT_ORDER, n, "pos")


def missed_extracts(phones: DataFrame, first: date, last: date) -> DataFrame:
    """Return the extracts for all batch dates from ``first`` to ``last`` in a single scan."""
    return _format_extract(_join_due_dates(phones, first, last), "batch_date")


def build_anniversary_calendar(phones: DataFrame, first: date, last: date) -> DataFrame:
    """Count the records and distinct customers due on each batch date in a range."""
    custno = F.nullif(F.trim("custno"), F.lit(""))
    counts = (
        _join_due_dates(phones, first, last)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(custno).alias("n_customers"),
        )
    )
    return (
        _build_calendar(phones.sparkSession, first, last)
        .join(counts, "batch_date", "left")
        .fillna(0)
    )


def run_anniversary_extract(
    spark: SparkSession, phones_path: str, output: str, run_date: date
) -> DataFrame:
    """Write ``phone_anniversaries`` sorted by customer, and invalid dates to ``date_rejects``."""
    phones = PHONE_RECORDS.read(spark, phones_path)
    scan_filter = (
        matches_update_month_day(get_batch_date(run_date))
        | invalid_date_reason(*DATE_PARTS).isNotNull()
    )
    # Both outputs are a small subset of the table, so materialize it to scan only once.
    candidates = materialize(phones.filter(scan_filter))
    extract = anniversary_extract(candidates, run_date)
    writers = {
        EXTRACT: lambda path: sink_parquet(extract, path, EXTRACT_ORDER),
        "date_rejects": lambda path: sink_parquet(date_rejects(candidates), path),
    }
    publish_outputs(spark, output, writers)
    return extract


def run_catch_up(
    spark: SparkSession, phones_path: str, output: str, first: date, last: date
) -> DataFrame:
    """Backfill a range of batch date partitions in ``missed_extracts``, leaving others intact."""
    table_path = f"{output}/missed_extracts"
    extracts = missed_extracts(PHONE_RECORDS.read(spark, phones_path), first, last)
    sink_date_partitions(extracts, table_path, "batch_date", _list_dates(first, last))
    stored = scan_output(spark, table_path, extracts.schema).select(*extracts.columns)
    return stored.filter(F.col("batch_date").between(first, last))


def open_phone_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the stored phone table, partitioned by update month (0 if missing or invalid)."""
    month = F.when(F.col("updtmm").between(1, 12), F.col("updtmm")).otherwise(0)
    return PartitionedTable(
        spark, path, StructType.fromDDL(PHONE_RECORDS.schema), month
    )


def reset_prompts(table: PartitionedTable, batch_date: date) -> None:
    """Reset the prompt counter of due records, rewriting only that month's partition."""
    is_due = is_anniversary(parse_update_date(), F.lit(batch_date))
    prompt_count = F.when(is_due, NO_PROMPTS).otherwise(F.col("promptno"))
    table.update(
        batch_date.month, lambda phones: phones.withColumn("promptno", prompt_count)
    )


def run_prompt_reset(
    spark: SparkSession, phones_path: str, output: str, run_date: date
) -> DataFrame:
    """Apply a run's prompt counter reset to the ``stored_phones`` table and return the table.

    The first run initializes the table from ``phones_path``; later runs update the stored data.
    """
    table = open_phone_table(spark, f"{output}/stored_phones")
    if not table.exists():
        table.replace(PHONE_RECORDS.read(spark, phones_path))
    reset_prompts(table, get_batch_date(run_date))
    return table.read()


def matches_update_month_day(batch_date: date) -> Column:
    """Match on the raw month and day, which, unlike the parsed date, allow predicate pushdown."""
    return (F.col("updtmm") == batch_date.month) & (F.col("updtdd") == batch_date.day)


def _format_extract(due_records: DataFrame, *leading_cols: str) -> DataFrame:
    reset_records = project_constants(due_records, {"promptno": NO_PROMPTS})
    return reset_records.withColumnRenamed("newphone", "phonenew").select(
        *leading_cols, *EXTRACT_COLUMNS
    )


def _list_dates(first: date, last: date) -> list[date]:
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def _build_calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    offsets = spark.range(0, len(_list_dates(first, last)), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("batch_date")
    )


def _join_due_dates(phones: DataFrame, first: date, last: date) -> DataFrame:
    """Join each record to the batch dates in the range on which it is due."""
    months = sorted({day.month for day in _list_dates(first, last)})
    candidates = with_update_date(phones.filter(F.col("updtmm").isin(months)))
    # Safe to broadcast: one row per day in the range, regardless of the phone table's size.
    calendar = F.broadcast(_build_calendar(phones.sparkSession, first, last))
    return candidates.join(calendar, is_anniversary("upddate", "batch_date"))
