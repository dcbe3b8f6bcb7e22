"""Render the full staff exception report, the reports per organisation unit and the index."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.dates import get_batch_date
from greenbar.functions.layout import Field, Layout
from greenbar.functions.text import trim_equals
from greenbar.operators.grouping import count_by_group
from greenbar.operators.pagination import Pagination, compute_page_ranges, paginate
from greenbar.operators.report import (
    ReportTemplate,
    report_empty_notice,
    report_lines,
    report_page_headers,
)
from greenbar.plans.staff.exceptions import (
    NAME_DISCREPANCY,
    ORDER_IN_REASON,
    read_exceptions,
)
from greenbar.sources.tables import STAFF_NOT_FOUND
from greenbar.sources.text import get_report_path, sink_report, sink_unit_reports
from greenbar.workspace import materialize

REPORT_NAME = "staff_exceptions"

STAFF_REPORT = ReportTemplate(
    report_id="STAFF EXIT",
    organisation="EXAMPLE SAVINGS",
    program="STAFFRPT",
    branch="0000000",
    title="MONTHLY STAFF EXCEPTIONS",
    detail=Layout(
        Field("staffid", 1, 10),
        Field("alias", 11, 16),
        Field("hrname", 27, 41),
        Field("remarks", 68, 26),
        Field("custno", 94, 12),
        Field("acctcode", 106, 9),
        Field("acctnoc", 115, 20),
    ),
    continuation=Layout(Field("custname", 28, 40)),
    captions={
        "staffid": "STAFFID",
        "alias": "ALIAS",
        "hrname": "HR NAME / CUSTOMER NAME",
        "remarks": "REMARKS",
        "custno": "CUSTNO",
        "acctcode": "ACCTCODE",
        "acctnoc": "ACCTNOC",
    },
)


def shows_both_names() -> Column:
    """Check whether an exception prints the customer name on a continuation line."""
    return trim_equals("remarks", NAME_DISCREPANCY.strip())


def paginate_exceptions(
    exceptions: DataFrame, report_by: Sequence[str] = ()
) -> Pagination:
    """Paginate the exceptions, starting a new page for each reason."""
    return paginate(
        exceptions,
        ["remarks"],
        ORDER_IN_REASON,
        _count_detail_lines(),
        report_by=report_by,
    )


def summarize_reason_pages(
    exceptions: DataFrame, report_by: Sequence[str] = ()
) -> DataFrame:
    """Return the record count and page range per reason, without sorting the exception rows."""
    totals = count_by_group(exceptions, [*report_by, "remarks"])
    return compute_page_ranges(
        totals, ["remarks"], _count_detail_lines(), report_by=report_by
    )


def build_page_headers(
    exceptions: DataFrame, run_date: date, template: ReportTemplate = STAFF_REPORT
) -> DataFrame:
    """Return each page's header lines. An empty report has one page, for the no-records notice."""
    page_range = summarize_reason_pages(exceptions).agg(
        F.lit(1).alias("first_page"),
        F.coalesce(F.max("last_page"), F.lit(1)).alias("last_page"),
    )
    return report_page_headers(page_range, template, run_date)


def exception_report(
    exceptions: DataFrame,
    run_date: date,
    template: ReportTemplate = STAFF_REPORT,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Return the report lines, with one complete report per ``report_by`` group if given."""
    pages = paginate_exceptions(exceptions, report_by)
    return report_lines(pages, template, shows_both_names(), run_date, report_by)


def empty_notices(
    not_found: DataFrame, run_date: date, template: ReportTemplate = STAFF_REPORT
) -> DataFrame:
    """Return a no-records notice for each unit that has exceptions only in other batches."""
    n_records = F.count_if(F.col("batch_date") == get_batch_date(run_date)).alias(
        "n_records"
    )
    unit_counts = (
        not_found.filter(F.col("orgid").isNotNull()).groupBy("orgid").agg(n_records)
    )
    return report_empty_notice(unit_counts, template, run_date, ["orgid"]).drop("page")


def run_exception_report(
    spark: SparkSession,
    not_found_path: str,
    matched_path: str,
    tag_errors_path: str,
    output: str,
    run_date: date,
    template: ReportTemplate = STAFF_REPORT,
) -> DataFrame:
    """Write the report to ``staff_exceptions_<batch date>``, overwriting it if it exists."""
    exceptions = read_exceptions(
        spark, not_found_path, matched_path, tag_errors_path, run_date
    )
    lines = exception_report(exceptions, run_date, template)
    sink_report(lines, output, REPORT_NAME, get_batch_date(run_date), order_by=())
    return lines


def run_unit_reports(
    spark: SparkSession,
    not_found_path: str,
    matched_path: str,
    tag_errors_path: str,
    output: str,
    run_date: date,
    template: ReportTemplate = STAFF_REPORT,
) -> DataFrame:
    """Write each organisation unit's report to a subdirectory of ``unit_reports_<batch date>``."""
    exceptions = read_exceptions(
        spark, not_found_path, matched_path, tag_errors_path, run_date
    )
    lines = exception_report(exceptions, run_date, template, ["orgid"])
    path = get_report_path(output, "unit_reports", get_batch_date(run_date))
    sink_unit_reports(lines, path, "orgid", in_ranges=True)
    return lines


def run_empty_notices(
    spark: SparkSession,
    not_found_path: str,
    output: str,
    run_date: date,
    template: ReportTemplate = STAFF_REPORT,
) -> DataFrame:
    """Write a notice per unit without exceptions to a subdirectory of ``notices_<batch date>``."""
    STAFF_NOT_FOUND.require_batch(spark, not_found_path, get_batch_date(run_date))
    not_found = STAFF_NOT_FOUND.read(spark, not_found_path)
    lines = materialize(empty_notices(not_found, run_date, template))
    path = get_report_path(output, "notices", get_batch_date(run_date))
    sink_unit_reports(lines, path, "orgid", ["line_no"])
    return lines


def _count_detail_lines() -> Column:
    return shows_both_names().cast("int") + 1
