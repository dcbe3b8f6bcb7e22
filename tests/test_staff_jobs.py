"""Tests for staff report formatting and batch storage. All names are fictional."""

from dataclasses import replace
from datetime import date

import pytest

from greenbar.operators import joins
from greenbar.plans.batch.queries import feed_delivery_check
from greenbar.plans.staff import batches, report
from greenbar.plans.staff.exceptions import get_feed_paths
from greenbar.plans.staff.queries import staff_exceptions
from greenbar.sources.tables import (
    STAFF_MATCHED,
    STAFF_NOT_FOUND,
    TAG_ERRORS,
    MissingDeliveryError,
)
from tests.support import (
    BATCH_DATE,
    RUN_DATE,
    assert_same_rows,
    read_output_lines,
    collect_rows,
    list_visible_entries,
    write_table,
)

EARLIER = date(2024, 2, 29)


def make_not_found_rows(n_rows, batch_date=BATCH_DATE, **overrides):
    row = {"remarks": "001 NOT FOUND", "batch_date": batch_date} | overrides
    return [row | {"staffid": f"S{i:03d}"} for i in range(n_rows)]


def write_feeds(data_dir, not_found=(), matched=(), tag_errors=()):
    for table, rows in (
        (STAFF_NOT_FOUND, not_found),
        (STAFF_MATCHED, matched),
        (TAG_ERRORS, tag_errors),
    ):
        write_table(data_dir, table, rows)
    return get_feed_paths(str(data_dir))


def render_report_lines(spark, data_dir, *feed_rows, **options):
    report.run_exception_report(
        spark, *write_feeds(data_dir, *feed_rows), str(data_dir), RUN_DATE, **options
    )
    return read_output_lines(data_dir / "staff_exceptions_31-03-2024")


def test_report_matches_expected_layout(spark, tmp_path):
    account = {"staffid": "S1", "hrname": "ANA BEL", "custno": "7", "acctcode": "SAV"}
    matched = [
        account | {"custname": name, "batch_date": BATCH_DATE}
        for name in ("A. BEL", None)
    ]
    template = replace(report.STAFF_REPORT, organisation="OTHER BANK")
    lines = render_report_lines(
        spark, tmp_path, [], matched, [("9",), ("9",)], template=template
    )
    assert lines[:4] == [
        f"REPORT ID   : {'STAFF EXIT':35}OTHER BANK     PAGE : 1",
        f"PROGRAM ID  : {'STAFFRPT':73}REPORT DATE : 31-03-2024",
        f"BRANCH      : {'0000000':32}MONTHLY STAFF EXCEPTIONS",
        ("=" * 44).rjust(90),
    ]
    assert [len(underline) for underline in lines[5].split(" ")] == [
        9,
        15,
        40,
        25,
        11,
        8,
        20,
    ]
    assert lines[6:11] == [
        f"{'S1':26}{'ANA BEL':41}{'004 NAME DISCREPANCY':26}{'7':12}{'SAV':29}",
        "A. BEL".ljust(40).rjust(67),
        "",
        "TOTAL RECORDS = 1",
        "",
    ]
    assert lines[11].endswith("PAGE : 2")
    assert lines[17:] == [
        f"{'':67}005 FAILED TO REMOVE TAG  {'9':41}",
        "",
        "TOTAL RECORDS = 1",
    ]


def test_total_overflows_to_next_page_and_empty_rerun_writes_notice(spark, tmp_path):
    lines = render_report_lines(spark, tmp_path, make_not_found_rows(31))
    assert len(lines) == 45
    assert lines[37].endswith("PAGE : 2") and lines[-1] == "TOTAL RECORDS = 31"
    lines = render_report_lines(spark, tmp_path, make_not_found_rows(3, EARLIER))
    assert len(lines) == 11
    assert lines[8] == "*       NO RECORDS TODAY         *".rjust(78)


@pytest.mark.parametrize("max_broadcast", [0, joins.MAX_BROADCAST_BYTES])
def test_report_preserves_line_order_across_part_files(
    scattered, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    rows = (
        make_not_found_rows(200)
        + make_not_found_rows(62, remarks="002")
        + make_not_found_rows(1, remarks=None)
    )
    lines_df = report.run_exception_report(
        scattered, *write_feeds(tmp_path, rows), str(tmp_path), RUN_DATE
    )
    report_dir = tmp_path / "staff_exceptions_31-03-2024"
    assert len(list_visible_entries(report_dir)) == 5
    assert read_output_lines(report_dir) == [
        line for *_, line in sorted(collect_rows(lines_df))
    ]


def test_each_unit_gets_report_or_empty_notice(spark, tmp_path):
    rows = make_not_found_rows(32, orgid="U1") + make_not_found_rows(
        1, EARLIER, orgid="U2"
    )
    paths = write_feeds(tmp_path, rows, [], [("9",)])
    report.run_unit_reports(spark, *paths, str(tmp_path), RUN_DATE)
    report.run_empty_notices(spark, paths[0], str(tmp_path), RUN_DATE)
    reports_dir = tmp_path / "unit_reports_31-03-2024"
    notices_dir = tmp_path / "notices_31-03-2024"
    assert (list_visible_entries(reports_dir), list_visible_entries(notices_dir)) == (
        ["unit=U1", "unit=_none"],
        ["unit=U2"],
    )
    assert read_output_lines(reports_dir / "unit=U1") == render_report_lines(
        spark, tmp_path / "alone", rows
    )
    assert read_output_lines(reports_dir / "unit=_none")[0].endswith("PAGE : 1")
    assert "NO RECORDS TODAY" in read_output_lines(notices_dir / "unit=U2")[8]


def test_delivery_without_batch_date_defaults_to_current_batch(spark, tmp_path):
    for feed in (STAFF_NOT_FOUND, STAFF_MATCHED, TAG_ERRORS):
        write_table(tmp_path, feed.without("batch_date"), make_not_found_rows(2))
    assert staff_exceptions(spark, str(tmp_path), RUN_DATE).count() == 3


@pytest.fixture
def store(spark, tmp_path):
    initial_paths = write_feeds(
        tmp_path / "first",
        make_not_found_rows(2, EARLIER) + make_not_found_rows(3),
        make_not_found_rows(1),
    )
    batches.run_batch_delivery(spark, *initial_paths[:2], str(tmp_path / "store"))
    return tmp_path / "store"


def test_redelivery_overwrites_only_its_batch_partition(spark, store, tmp_path):
    earlier_partition = store / "staff_not_found.parquet" / "batch_date=2024-02-29"
    files_before = list_visible_entries(earlier_partition)
    redelivery_paths = write_feeds(
        tmp_path / "again", make_not_found_rows(9, EARLIER) + make_not_found_rows(1)
    )
    counts_df = batches.run_batch_delivery(
        spark, *redelivery_paths[:2], str(store), BATCH_DATE
    )
    assert_same_rows(
        counts_df.select("batch_date", "n_rows"), [(EARLIER, 2), (BATCH_DATE, 1)]
    )
    assert list_visible_entries(earlier_partition) == files_before
    for feed, expected_rows in ((STAFF_NOT_FOUND, [("S000",)]), (STAFF_MATCHED, [])):
        batch_df = feed.read_batch(spark, feed.path(str(store)), BATCH_DATE)
        assert collect_rows(batch_df.select("staffid")) == expected_rows


def test_staff_exceptions_prunes_other_batch_partitions(spark, store):
    write_table(store, TAG_ERRORS, [])
    earlier_partition = store / "staff_not_found.parquet" / "batch_date=2024-02-29"
    # Add a corrupt Parquet file to verify that the earlier partition is never read.
    (earlier_partition / "a.parquet").write_bytes(b"broken")
    assert staff_exceptions(spark, str(store), RUN_DATE).count() == 3


def test_missing_delivery_raises_and_empty_delivery_writes_notice(
    spark, store, tmp_path
):
    def get_april_status():
        status_df = feed_delivery_check(spark, str(store), run_date)
        april_df = status_df.filter(
            "delivery_date = '2024-04-30' AND feed = 'staff_matched'"
        )
        return collect_rows(april_df.select("status", "blocks_run"))

    write_table(store, TAG_ERRORS, [])
    paths = get_feed_paths(str(store))
    output_dir = tmp_path / "out"
    run_date = date(2024, 5, 1)
    for job, n_inputs in (
        (report.run_exception_report, 3),
        (report.run_empty_notices, 1),
    ):
        with pytest.raises(MissingDeliveryError, match="staff_not_found .* 2024-04-30"):
            job(spark, *paths[:n_inputs], str(output_dir), run_date)
    assert not output_dir.exists() and get_april_status() == [("missing", True)]

    batches.run_batch_delivery(
        spark, *write_feeds(tmp_path / "none")[:2], str(store), date(2024, 4, 30)
    )
    report.run_exception_report(spark, *paths, str(output_dir), run_date)
    assert (
        "NO RECORDS TODAY"
        in read_output_lines(output_dir / "staff_exceptions_30-04-2024")[8]
    )
    assert get_april_status() == [("empty", False)]
