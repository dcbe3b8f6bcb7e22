"""Paginated report of address updates by state, showing the old address below each change."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.dates import get_batch_date
from greenbar.functions.layout import Layout
from greenbar.operators.pagination import Pagination, paginate_varying
from greenbar.operators.report import ReportTemplate, report_detail_lines, report_lines
from greenbar.plans.address.legacy import filter_updates, reconcile
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_LINE,
    AddressRules,
)
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE
from greenbar.sources.text import sink_report

UPDATE_REPORT = ReportTemplate(
    report_id="ADDRESSES ",
    organisation="EXAMPLE SAVINGS",
    program="ADDRRPT ",
    branch="0000000",
    title="ADDRESS UPDATES BY STATE",
    detail=UPDATE_LINE,
    continuation=Layout(
        *(replace(UPDATE_LINE[new], name=old) for new, old in COMPARED_COLUMNS.items())
    ),
    captions={
        "custno": "CUSTNO",
        "addref": "REFERENCE",
        "town": "NEW TOWN / OLD TOWN",
        "state_code": "ST",
        "postcode": "POST",
        "country": "COUNTRY",
    },
    cut=True,
)


def paginate_updates(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> Pagination:
    """Paginate the updates. A changed address takes two lines and a new address takes one."""
    updates = filter_updates(reconcile(party, master, rules))
    report_rows = updates.select(
        *UPDATE_FIELDS, *COMPARED_COLUMNS.values(), "in_master"
    )
    return paginate_varying(
        report_rows, ["state_code"], ["addref"], F.col("in_master").cast("int") + 1
    )


def run_update_report(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    run_date: date,
    rules: AddressRules = STANDARD_RULES,
    template: ReportTemplate = UPDATE_REPORT,
) -> DataFrame:
    """Write the full report to ``address_updates_<batch date>`` and return its detail lines."""
    party = PARTY_WIDE.read(spark, party_path)
    master = ADDRESS_MASTER.read(spark, master_path)
    pages = paginate_updates(party, master, rules)
    has_old_address = F.col("in_master")
    lines = report_lines(pages, template, has_old_address, run_date)
    sink_report(lines, output, "address_updates", get_batch_date(run_date), order_by=())
    details = report_detail_lines(
        pages.rows, template, has_old_address, ["state_code", "addref"]
    )
    return details.select("page", "line_no", "state_code", "addref", "line")
