"""Single-step queries, each showing the output of one operator at its stage in a job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions import dates, text
from greenbar.operators import (
    columns,
    filters,
    grouping,
    joins,
    ordering,
    report,
    unions,
)
from greenbar.operators.filters import ComparisonMode
from greenbar.operators.reshape import unpivot_slots
from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.address import legacy, rules
from greenbar.plans.address.controls import MASTER_UPDATE_MAPPING
from greenbar.plans.address.converted import feed_addresses
from greenbar.plans.address.slots import (
    SOURCE_ORDER,
    extract_cleaned_slots,
    extract_raw_slots,
)
from greenbar.plans.branch.listing import BRANCH_ORDER, build_listing_lines
from greenbar.plans.phone.anniversary import matches_update_month_day
from greenbar.plans.phone.records import DATE_PARTS, with_update_date
from greenbar.plans.staff import exceptions
from greenbar.plans.staff import report as staff_report
from greenbar.sources import parquet, tables
from greenbar.sources.records import sink_fixed_records
from greenbar.sources.text import scan_lines, sink_padded_text, sink_report
from greenbar.workspace import new_run_dir


def party_slot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the 25 slot columns that the address job needs from the party table."""
    return parquet.scan_parquet(
        spark, tables.PARTY_WIDE.path(data_dir), list(tables.SLOT_COLUMNS)
    )


def all_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each party record into five rows, one per slot, including empty slots."""
    party = tables.PARTY_WIDE.load(spark, data_dir)
    return unpivot_slots(party, tables.SLOT_FIELDS, tables.N_SLOTS, keep=["rec_no"])


def used_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated slots (non-blank customer number) with their raw values."""
    return filters.filter_nonblank(all_slots(spark, data_dir), "custno")


def eligible_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated slots whose state is neither blank nor excluded."""
    return rules.STANDARD_RULES.eligible(used_slots(spark, data_dir))


def slot_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each populated slot's state ID to its state code; unknown IDs have no code."""
    state_code = text.recode_values("state_id", rules.STATE_CODES).alias("state_code")
    return used_slots(spark, data_dir).select(*SOURCE_ORDER, "state_id", state_code)


def slot_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each populated slot's address reference as a number and a zero-padded master key."""
    text_key = text.zero_fill("addref", rules.SLOT_RECORD["addref"].width).alias(
        "text_key"
    )
    return used_slots(spark, data_dir).select(*SOURCE_ORDER, "addref", text_key)


def fitted_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each populated slot's town, raw and padded or truncated for an update record."""
    fixed_width = text.pad_or_truncate("town", rules.UPDATE_RECORD["town"].width).alias(
        "fitted"
    )
    return used_slots(spark, data_dir).select(*SOURCE_ORDER, "town", fixed_width)


def slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated rows per slot in SQL, leaving the ``used_slots`` temp view registered."""
    parquet.stage_table(used_slots(spark, data_dir), "used_slots")
    return spark.sql("SELECT slot, count(*) AS n_used FROM used_slots GROUP BY slot")


def first_used_slots(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` populated slots in source order."""
    return ordering.first_n(used_slots(spark, data_dir), n, SOURCE_ORDER)


def written_slot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the party table's slots as 200-character records and read them back in order."""
    path = new_run_dir(spark, "slot_records")
    slots = extract_cleaned_slots(tables.PARTY_WIDE.load(spark, data_dir))
    sink_fixed_records(slots, path, rules.SLOT_RECORD, SOURCE_ORDER)
    return scan_lines(spark, path)


def written_slot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the converted job's slot file and read its lines back."""
    path = new_run_dir(spark, "slot_lines")
    sink_padded_text(
        extract_raw_slots(tables.PARTY_WIDE.load(spark, data_dir)),
        path,
        rules.SLOT_LINE,
    )
    return spark.read.text(path, lineSep="\n").toDF("line")


def distinct_feed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses that the converted job compares with the master."""
    return feed_addresses(extract_raw_slots(tables.PARTY_WIDE.load(spark, data_dir)))


def distinct_master_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct master rows, ignoring the customer number."""
    fields = [name for name in tables.MASTER_FIELDS if name != "custno"]
    return grouping.distinct_rows(tables.ADDRESS_MASTER.load(spark, data_dir), fields)


def first_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the master by address reference, as in the legacy job."""
    return legacy.deduplicate_master(tables.ADDRESS_MASTER.load(spark, data_dir))


def written_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated master to Parquet and read it back."""
    path = new_run_dir(spark, "kept_master")
    parquet.sink_parquet(first_master_rows(spark, data_dir), path)
    return parquet.scan_parquet(spark, path)


def master_as_update_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the master columns to match the update record layout."""
    return columns.project_rename(
        tables.ADDRESS_MASTER.load(spark, data_dir), MASTER_UPDATE_MAPPING
    )


def feed_with_first_master_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated feed towns and master cities on address reference, as in the legacy job."""
    feed = legacy.deduplicate_eligible_slots(
        extract_cleaned_slots(tables.PARTY_WIDE.load(spark, data_dir))
    )
    master = first_master_rows(spark, data_dir).select("addref", "city")
    return joins.join_match_merge(feed.select("addref", "town"), master, ["addref"])


def feed_with_all_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each feed reference to all matching master rows, as in the converted job."""
    slot_counts = grouping.count_by_group(
        used_slots(spark, data_dir), ["addref"], "n_slots"
    )
    master = tables.ADDRESS_MASTER.load(spark, data_dir)
    master_rows = master.select(
        text.parse_number("addref").alias("addref"), "rec_no", "city", "zip"
    )
    return joins.join_left(slot_counts, master_rows, ["addref"])


def changed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compared feed and master columns for addresses where any pair differs."""
    party = tables.PARTY_WIDE.load(spark, data_dir)
    matched = legacy.reconcile(party, tables.ADDRESS_MASTER.load(spark, data_dir))
    compared = matched.select(
        "addref", *rules.COMPARED_COLUMNS, *rules.COMPARED_COLUMNS.values()
    )
    return filters.filter_changed(
        compared, rules.COMPARED_COLUMNS.items(), ComparisonMode.LEGACY
    )


def lowest_changed_addresses(
    spark: SparkSession, data_dir: str, n: int = 50
) -> DataFrame:
    """Return the ``n`` changed addresses with the lowest address references."""
    return ordering.top_n(changed_addresses(spark, data_dir), ["addref"], n, "pos")


def phone_update_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone record's year, month and day with the derived date, if valid."""
    phones = tables.PHONE_RECORDS.load(spark, data_dir)
    return with_update_date(phones.select("custno", "phonetype", *DATE_PARTS))


def phone_updates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone updates by year, month and day, grouping undated records under nulls."""
    days = phone_update_dates(spark, data_dir).select(*dates.date_parts("upddate"))
    return grouping.count_by_group(days, days.columns)


def due_phone_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the update dates whose anniversary falls on the batch date."""
    batch_date = dates.get_batch_date(run_date)
    candidates = phone_update_dates(spark, data_dir).filter(
        matches_update_month_day(batch_date)
    )
    return filters.filter_anniversary(candidates, "upddate", batch_date)


def delivery_batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed load date with the batch date label that a run on that day prints."""
    daily_counts = grouping.count_by_group(
        tables.PARTY_WIDE.load(spark, data_dir), ["load_date"]
    )
    return daily_counts.withColumn("label", dates.format_batch_date("load_date"))


def staff_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the not-found and matched staff feeds, keeping duplicates."""
    feeds = (tables.STAFF_NOT_FOUND, tables.STAFF_MATCHED)
    common_columns = ("batch_date", "staffid", "alias", "hrname", "custno")
    return unions.union_all(
        *(feed.load(spark, data_dir).select(*common_columns) for feed in feeds)
    )


def flagged_name_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched staff rows from all batches whose two names differ, with their reason."""
    return exceptions.find_name_discrepancies(
        tables.STAFF_MATCHED.load(spark, data_dir)
    )


def failed_tag_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tag errors to exceptions with a constant reason and null staff columns."""
    constants = {
        "remarks": exceptions.FAILED_TAG_REMOVAL,
        "staffid": None,
        "hrname": None,
    }
    return columns.project_constants(tables.TAG_ERRORS.load(spark, data_dir), constants)


def exceptions_of_all_batches(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Union the three staff feeds into one schema and deduplicate, without filtering by batch."""
    feeds = (tables.STAFF_NOT_FOUND, tables.STAFF_MATCHED, tables.TAG_ERRORS)
    return exceptions.get_exceptions_by_batch(
        *(feed.load(spark, data_dir) for feed in feeds), run_date
    )


def two_line_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each not-found row's reason and whether it has a continuation line in the report."""
    df = tables.STAFF_NOT_FOUND.load(spark, data_dir).select(
        "batch_date", "staffid", "remarks"
    )
    return df.withColumn("has_second_line", staff_report.shows_both_names())


def reason_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the batch's exceptions by reason."""
    return grouping.count_by_group(
        _load_exceptions(spark, data_dir, run_date), ["remarks"]
    )


def reason_breaks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Number the batch's exceptions within each reason and flag the first row of each group."""
    df = _load_exceptions(spark, data_dir, run_date)
    return ordering.control_breaks(df, ["remarks"], exceptions.ORDER_IN_REASON)


def placed_exceptions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assign a report page and line number to each exception."""
    return staff_report.paginate_exceptions(
        _load_exceptions(spark, data_dir, run_date)
    ).rows


def exception_detail_lines(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the report's detail and continuation lines."""
    df = placed_exceptions(spark, data_dir, run_date)
    is_continued = staff_report.shows_both_names()
    return report.report_detail_lines(df, staff_report.STAFF_REPORT, is_continued)


def unit_page_headers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the page headers for each organisation unit's report."""
    reasons = staff_report.summarize_reason_pages(
        _load_exceptions(spark, data_dir, run_date), ["orgid"]
    )
    return report.report_page_headers(
        reasons, staff_report.STAFF_REPORT, run_date, ["orgid"]
    )


def reason_footers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the footer lines for each reason group in the report."""
    reasons = staff_report.summarize_reason_pages(
        _load_exceptions(spark, data_dir, run_date)
    )
    return report.report_group_footers(reasons)


def cleared_staff_notices(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a no-records notice for each staff member no longer listed in the not-found feed."""
    is_current_batch = F.col("batch_date") == dates.get_batch_date(run_date)
    not_found = tables.STAFF_NOT_FOUND.load(spark, data_dir)
    totals = not_found.groupBy("staffid").agg(
        F.count_if(is_current_batch).alias("n_records")
    )
    return report.report_empty_notice(
        totals, staff_report.STAFF_REPORT, run_date, ["staffid"]
    )


def sorted_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the branches, ordered by branch number with nulls last."""
    return ordering.number_rows(
        tables.BRANCHES.load(spark, data_dir), BRANCH_ORDER, "pos"
    )


def padded_branch_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-align branch numbers and left-align branch names, without truncating either."""
    return tables.BRANCHES.load(spark, data_dir).select(
        text.pad_text("brnbr", 7, "right").alias("brnbr"),
        text.pad_text("brname", 20).alias("brname"),
    )


def blanked_branch_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format nullable branch fields as text, blanking nulls; ``known_state`` also blanks 0."""
    return tables.BRANCHES.load(spark, data_dir).select(
        "brnbr",
        text.null_to_empty("addr3").alias("addr3"),
        text.null_to_empty("brstcode").alias("brstcode"),
        text.null_to_empty("brstcode", blank_zero=True).alias("known_state"),
    )


def branch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line label for each branch using null-safe concatenation."""
    label = text.concat_line(
        F.col("brnbr"), " ", F.col("brabbrv"), " == ", F.col("brname")
    )
    return tables.BRANCHES.load(spark, data_dir).select(label.alias("label"))


def branch_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three listing lines for each branch without writing them."""
    return build_listing_lines(tables.BRANCHES.load(spark, data_dir))


def written_branch_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the branch listing to a date-stamped path and read it back in order."""
    lines = branch_blocks(spark, data_dir)
    root = new_run_dir(spark, "branch_report")
    path = sink_report(
        lines, root, "branches", dates.get_batch_date(run_date), order_by=()
    )
    return scan_lines(spark, path)


def _load_exceptions(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return exceptions.read_exceptions(
        spark, *exceptions.get_feed_paths(data_dir), run_date
    )
