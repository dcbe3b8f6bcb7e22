"""Rendering report sections as DataFrames with one row per output line.

Every section has the columns ``page``, ``line_no`` and ``line``, preceded by any ``report_by``
columns that identify the report. A complete report is the union of its sections.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.dates import format_batch_date
from greenbar.functions.layout import Layout
from greenbar.functions.text import concat_line
from greenbar.operators.pagination import Pagination
from greenbar.operators.reshape import expand_range

# Notice shown instead of the detail lines when a report has no records.
NO_RECORDS_INDENT = 44
NO_RECORDS_BOX = (
    "**********************************",
    "*                                *",
    "*       NO RECORDS TODAY         *",
    "*                                *",
    "**********************************",
)

_SECTION_SCHEMA = "struct<page bigint, line_no int, _lines array<string>>"


@dataclass(frozen=True)
class ReportTemplate:
    """A report's page header fields, detail layouts and column captions.

    A value that overflows its field shifts later fields right, or is truncated if ``cut`` is set.
    """

    report_id: str
    organisation: str
    program: str
    branch: str
    title: str
    detail: Layout
    continuation: Layout
    captions: Mapping[str, str]
    cut: bool = False

    def header_lines(self, page: Column, run_date: date) -> list[Column]:
        """Return the six page header lines."""
        report_date = format_batch_date(F.lit(run_date))
        *leading_fields, last_field = self.detail.fields
        underlines = {field.name: "=" * (field.width - 1) for field in leading_fields}
        # Labels and spacing follow the standard page header.
        return [
            concat_line(
                "REPORT ID   : ",
                self.report_id,
                " " * 25,
                self.organisation,
                "     PAGE : ",
                page,
            ),
            concat_line(
                "PROGRAM ID  : ", self.program, " " * 65, "REPORT DATE : ", report_date
            ),
            concat_line("BRANCH      : ", self.branch, " " * 25, self.title),
            concat_line(" " * 46, "=" * 44),
            self.detail.caption_line(self.captions),
            self.detail.caption_line(
                underlines | {last_field.name: "=" * last_field.width}
            ),
        ]

    def detail_lines(self, has_continuation: Column) -> list[Column]:
        """Return the detail and continuation lines; the latter is null unless ``has_continuation``."""
        format_line = Layout.fixed_line if self.cut else Layout.padded_line
        return [
            format_line(self.detail),
            F.when(has_continuation, format_line(self.continuation)),
        ]


def report_detail_lines(
    df: DataFrame,
    template: ReportTemplate,
    has_continuation: Column,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Render each paginated row's detail line, plus a continuation line if ``has_continuation``."""
    return _render_lines(df, template.detail_lines(has_continuation), report_by)


def report_record_block(
    df: DataFrame, layouts: Sequence[Layout], report_by: Sequence[str] = ()
) -> DataFrame:
    """Render each paginated row as one line per layout, including blank lines."""
    return _render_lines(df, [layout.padded_line() for layout in layouts], report_by)


def report_page_headers(
    groups: DataFrame,
    template: ReportTemplate,
    run_date: date,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Render a header for every page in the groups' ranges, including pages without details."""
    ranges = groups.select(
        *report_by, "first_page", "last_page", F.lit(1).alias("line_no")
    )
    pages = expand_range(ranges, F.col("first_page"), F.col("last_page"), "page")
    return _render_lines(
        pages, template.header_lines(F.col("page"), run_date), report_by
    )


def report_group_footers(groups: DataFrame, report_by: Sequence[str] = ()) -> DataFrame:
    """Render group footers: a blank line, the total and, except for the last group, another blank."""
    footer_positions = groups.withColumnsRenamed(
        {"last_page": "page", "footer_line_no": "line_no"}
    )
    return _render_lines(footer_positions, _footer_lines(), report_by)


def report_empty_notice(
    totals: DataFrame,
    template: ReportTemplate,
    run_date: date,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Render a header and the no-records notice for each report whose ``n_records`` is 0."""
    start_position = {"page": F.lit(1).cast("bigint"), "line_no": F.lit(1)}
    notice = [F.lit(" " * NO_RECORDS_INDENT + line) for line in NO_RECORDS_BOX]
    empty_reports = totals.filter(F.col("n_records") == 0).withColumns(start_position)
    return _render_lines(
        empty_reports,
        [*template.header_lines(F.col("page"), run_date), *notice],
        report_by,
    )


def report_lines(
    pagination: Pagination,
    template: ReportTemplate,
    has_continuation: Column,
    run_date: date,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Render complete reports: headers, detail and continuation lines, and group totals.

    The first row of a page emits its header and the last row of a group emits its total, so the
    output is already in print order and needs no further sort. Without ``report_by``, empty input
    produces the no-records notice.
    """
    rows = pagination.in_print_order
    if not report_by and pagination.groups.isEmpty():
        zero_count_df = rows.sparkSession.range(0, 1, numPartitions=1).toDF("n_records")
        return report_empty_notice(zero_count_df, template, run_date)

    page = F.col("page")
    line_no = F.col("line_no")
    ends_group = F.col("ends_group")
    last_page = F.col("last_page")
    footer_line_no = F.col("footer_line_no")
    header, last_header = (
        template.header_lines(page_no, run_date) for page_no in (page, last_page)
    )
    header_start = F.lit(1)
    body_start = len(header) + 1
    sections = (
        (line_no == body_start, page, header_start, header),
        (F.lit(True), page, line_no, template.detail_lines(has_continuation)),
        (
            ends_group & (footer_line_no == body_start),
            last_page,
            header_start,
            last_header,
        ),
        (ends_group, last_page, footer_line_no, _footer_lines()),
    )
    section_structs = (
        F.struct(page_no, start_line, F.when(condition, F.array(*lines))).cast(
            _SECTION_SCHEMA
        )
        for condition, page_no, start_line, lines in sections
    )
    sections_df = rows.select(*report_by, F.inline(F.array(*section_structs)))
    return _render_line_array(sections_df, F.col("_lines"), report_by)


def _footer_lines() -> list[Column]:
    total = concat_line("TOTAL RECORDS = ", F.col("n_records"))
    return [F.lit(""), total, F.when(~F.col("ends_report"), "")]


def _render_lines(
    df: DataFrame, lines: Sequence[Column], report_by: Sequence[str]
) -> DataFrame:
    """Explode ``lines`` into rows starting at each row's ``page`` and ``line_no``, dropping nulls."""
    return _render_line_array(df, F.array(*lines), report_by)


def _render_line_array(
    df: DataFrame, lines: Column, report_by: Sequence[str]
) -> DataFrame:
    exploded_df = df.select(
        *report_by, "page", "line_no", F.posexplode(lines).alias("_below", "line")
    )
    line_no = (F.col("line_no") + F.col("_below")).alias("line_no")
    return exploded_df.filter(F.col("line").isNotNull()).select(
        *report_by, "page", line_no, "line"
    )
