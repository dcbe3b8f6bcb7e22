"""Assigning sorted rows to report pages without a sequential print loop.

A position within a group is encoded as a single number, the *cursor*: the number of full pages
times the detail lines per page, plus the lines used on the current page. Every group starts on a
new page, so once the cursors of each row and each group's end are known, page numbers follow from
a running total of the groups' page counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.numbers import integer_divide
from greenbar.operators.joins import join_lookup, join_stored_lookup
from greenbar.operators.ordering import (
    BLOCK,
    SEQ,
    restore_block_order,
    compute_group_spans,
    join_lookup_ordered,
    sort_into_blocks,
    running_total,
)
from greenbar.workspace import materialize

FAN_IN = 256

_RANGE_COLUMNS = (
    "n_records",
    "first_page",
    "last_page",
    "footer_line_no",
    "ends_report",
)


@dataclass(frozen=True)
class PageRule:
    """Page break settings.

    After a header of ``header_lines`` lines, the line counter is reset to ``start``, and each
    detail line increments it. A page break follows any row that brings the counter to ``limit`` or
    above, including the last row of a group. A row is never split across pages.
    """

    start: int = 9
    limit: int = 40
    header_lines: int = 6

    def __post_init__(self) -> None:
        if self.limit <= self.start:
            raise ValueError("A page needs a limit above the counter's start")

    @property
    def budget(self) -> int:
        """The number of detail lines that fill a page."""
        return self.limit - self.start

    def advance(self, cursor: Column, height: Column) -> Column:
        """Return the cursor advanced by one row of the given height."""
        return F.least(cursor + height, cursor - cursor % self.budget + self.budget)

    def cursor_after(self, n_rows: Column, height: Column) -> Column:
        """Return the cursor after a group's first ``n_rows``, assuming a uniform row height."""
        rows_per_page = integer_divide(height + (self.budget - 1), height)
        return (
            integer_divide(n_rows, rows_per_page) * self.budget
            + n_rows % rows_per_page * height
        )

    def pages_filled(self, cursor: Column) -> Column:
        """Return the number of full pages in the group before the cursor."""
        return integer_divide(cursor, self.budget)

    def line_no(self, cursor: Column) -> Column:
        """Return the cursor's line number within its page."""
        return (cursor % self.budget + (self.header_lines + 1)).cast("int")


STANDARD_PAGE = PageRule()


@dataclass(frozen=True)
class Pagination:
    """Page and line positions of a report's rows and groups.

    ``rows`` holds the input rows with the ``page`` and ``line_no`` of their first line. ``groups``
    has one row per group, with ``n_records``, ``first_page``, ``last_page``, the ``footer_line_no``
    on its last page, and an ``ends_report`` flag. ``in_print_order`` extends ``rows`` with those
    group columns and an ``ends_group`` flag.
    """

    rows: DataFrame
    groups: DataFrame
    in_print_order: DataFrame


def compute_page_ranges(
    group_counts: DataFrame,
    group_by: Sequence[str],
    row_height: Column,
    rule: PageRule = STANDARD_PAGE,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``groups`` output of ``paginate`` using only each group's ``n_records``."""
    keys = [*report_by, *group_by]
    end_cursor = rule.cursor_after(F.col("n_records"), row_height)
    ranges = _with_page_ranges(
        sort_into_blocks(group_counts, keys), end_cursor, F.lit(True), rule, report_by
    )
    return ranges.select(*keys, *_RANGE_COLUMNS)


def paginate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_height: Column,
    rule: PageRule = STANDARD_PAGE,
    report_by: Sequence[str] = (),
) -> Pagination:
    """Paginate rows whose ``row_height`` depends only on the grouping columns.

    Each distinct ``report_by`` value produces a separate report, with pages numbered from 1.
    """
    keys = [*report_by, *group_by]
    blocks = sort_into_blocks(df, [*keys, *order_by])
    end_cursor = rule.cursor_after(F.col("n_records"), row_height)
    spans = materialize(
        _with_page_ranges(
            compute_group_spans(blocks, keys),
            end_cursor,
            F.col("_closes"),
            rule,
            report_by,
        )
    )
    span_metadata = spans.select(BLOCK, *keys, "_shift", *_RANGE_COLUMNS)
    index = F.col(SEQ) + F.col("_shift")
    rows = join_lookup_ordered(blocks, span_metadata, [BLOCK, *keys]).withColumns(
        {"_index": index, "_cursor": rule.cursor_after(index, row_height)}
    )
    return _build_pagination(
        rows, df.columns, spans.filter("_closes").select(*keys, *_RANGE_COLUMNS), rule
    )


def paginate_varying(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_height: Column,
    rule: PageRule = STANDARD_PAGE,
    fan_in: int = FAN_IN,
) -> Pagination:
    """Paginate rows whose heights vary within a group, so page breaks depend on earlier ones."""
    blocks = sort_into_blocks(df, [*group_by, *order_by])
    spans = compute_group_spans(blocks, group_by)
    max_group_size = spans.agg(F.max("n_records")).first()[0] or 0
    items = join_stored_lookup(
        blocks, spans, [BLOCK, *group_by], ["_shift"]
    ).withColumns({"_index": F.col(SEQ) + F.col("_shift"), "_move": row_height})
    positioned_df = _scan_cursors(
        items, group_by, max_group_size, rule.advance, rule, fan_in
    )
    positioned_df = materialize(restore_block_order(positioned_df))
    group_ends = positioned_df.groupBy(*group_by).agg(
        F.count("*").alias("n_records"),
        F.max(rule.advance(F.col("_cursor"), F.col("_move"))).alias("_end"),
        *(F.max(column).alias(column) for column in (BLOCK, SEQ)),
    )
    ranges = _with_page_ranges(
        materialize(group_ends), F.col("_end"), F.lit(True), rule, ()
    )
    groups = materialize(ranges.select(*group_by, *_RANGE_COLUMNS))
    return _build_pagination(
        join_lookup_ordered(positioned_df, groups, group_by), df.columns, groups, rule
    )


def _build_pagination(
    df: DataFrame, columns: list[str], groups: DataFrame, rule: PageRule
) -> Pagination:
    """Build a ``Pagination`` from sorted rows with group page ranges, ``_index`` and ``_cursor``."""
    cursor = F.col("_cursor")
    paginated_df = df.select(
        (F.col("first_page") + rule.pages_filled(cursor)).alias("page"),
        rule.line_no(cursor).alias("line_no"),
        *columns,
        *_RANGE_COLUMNS,
        (F.col("_index") == F.col("n_records") - 1).alias("ends_group"),
    )
    return Pagination(
        paginated_df.select("page", "line_no", *columns), groups, paginated_df
    )


def _with_page_ranges(
    spans: DataFrame,
    end_cursor: Column,
    is_last_span: Column,
    rule: PageRule,
    report_by: Sequence[str],
) -> DataFrame:
    """Add the group's page range to each span, counting its pages only once, on the last span."""
    n_pages = rule.pages_filled(end_cursor) + 1
    last_page = F.col("_before") + n_pages
    return running_total(
        spans, F.when(is_last_span, n_pages).otherwise(0), report_by
    ).withColumns(
        {
            "first_page": F.col("_before") + 1,
            "last_page": last_page,
            "footer_line_no": rule.line_no(end_cursor),
            "ends_report": last_page == F.col("_total"),
        }
    )


def _scan_cursors(
    items: DataFrame,
    group_by: Sequence[str],
    max_group_size: int,
    advance: Callable[[Column, Column], Column],
    rule: PageRule,
    fan_in: int,
) -> DataFrame:
    """Add each item's starting ``_cursor`` using a recursive prefix scan.

    ``advance`` applies an item's ``_move`` to a cursor. How far a chunk of consecutive items
    advances the cursor depends only on its starting line, so each chunk can be summarized as a
    lookup table with one entry per line. The chunks then become the items of a scan that is
    ``fan_in`` times shorter, so no step collects more than ``fan_in`` items into one array.
    """
    fields = [name for name in items.columns if name not in (*group_by, "_index")]
    chunks = items.groupBy(
        *group_by, integer_divide("_index", fan_in).alias("_chunk")
    ).agg(F.sort_array(F.collect_list(F.struct("_index", *fields))).alias("_members"))
    chunks = chunks.withColumn("_moves", F.col("_members._move"))
    if max_group_size <= fan_in:
        chunks_with_cursor = chunks.withColumn("_cursor", F.lit(0).cast("bigint"))
    else:
        start_lines = F.sequence(F.lit(0).cast("bigint"), F.lit(rule.budget - 1))
        deltas = F.transform(
            start_lines, lambda line: F.aggregate("_moves", line, advance) - line
        )
        chunk_scan = _scan_cursors(
            chunks.select(
                *group_by, F.col("_chunk").alias("_index"), deltas.alias("_move")
            ),
            group_by,
            -(-max_group_size // fan_in),
            lambda cursor, lookup: cursor
            + F.get(lookup, (cursor % rule.budget).cast("int")),
            rule,
            fan_in,
        )
        start_cursors = chunk_scan.select(
            *group_by, F.col("_index").alias("_chunk"), "_cursor"
        )
        chunks_with_cursor = join_lookup(
            chunks, start_cursors, [*group_by, "_chunk"], "inner"
        )
    cursors = F.aggregate(
        F.slice("_moves", 1, F.size("_moves") - 1),
        F.array("_cursor"),
        lambda acc, move: F.array_append(acc, advance(F.element_at(acc, -1), move)),
    )
    scanned_df = chunks_with_cursor.withColumn("_cursor", cursors)
    exploded_df = scanned_df.select(
        *group_by, F.inline(F.arrays_zip("_members", "_cursor"))
    )
    return exploded_df.select(*group_by, "_members.*", "_cursor")
