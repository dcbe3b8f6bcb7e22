"""Tests for the daily batch: configuration, control counts and restart after failure."""

import shutil
from dataclasses import replace

import pytest

from greenbar.plans.address.rules import AddressRules
from greenbar.plans.batch.daily import run_daily_batch
from greenbar.plans.batch.sql import CONTROL_COUNTS
from greenbar.plans.staff.report import STAFF_REPORT
from greenbar.sources import files, tables
from tests.support import (
    RUN_DATE,
    make_address_line,
    assert_matches_sql,
    read_output_bytes,
    read_output_lines,
    make_host_record,
    list_visible_entries,
    write_table,
)


def test_restart_runs_only_unfinished_jobs(spark, small_data_dir, tmp_path):
    def make_data_dir(name, *table_names):
        (tmp_path / name).mkdir()
        for table in table_names:
            shutil.copy(f"{small_data_dir}/{table}.parquet", tmp_path / name)
        return str(tmp_path / name)

    output = str(tmp_path / "out")
    batch_dir = tmp_path / "out" / "2024-03-31"
    early_dir = make_data_dir(
        "early", "party_records", "staff_not_found", "staff_matched", "tag_errors"
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_daily_batch(spark, early_dir, output, RUN_DATE)
    assert list_visible_entries(batch_dir) == [
        "finished",
        "slot_extract_legacy",
        "staff_exception_report",
    ]

    # These directories omit the inputs of the completed jobs, so rerunning those jobs would fail.
    late_dir = make_data_dir("late", "address_lines", "phone_records", "branches")
    for data_dir in (late_dir, make_data_dir("nothing")):
        counts_df = run_daily_batch(spark, data_dir, output, RUN_DATE)
        assert_matches_sql(counts_df, CONTROL_COUNTS, small_data_dir)

    n_records = {row.job: row.n_records for row in counts_df.collect()}
    report = read_output_lines(
        batch_dir / "staff_exception_report" / "staff_exceptions_31-03-2024"
    )
    assert len(report) == n_records["staff_exception_report"]
    updates = read_output_bytes(batch_dir / "address_updates_host" / "update_file")
    assert len(updates) == 200 * n_records["address_updates_host"]


def test_passes_host_files_and_config_to_jobs_and_publishes_once(
    spark, tmp_path, monkeypatch
):
    # The same byte decodes to '!' in code page 037 and to ']' in code page 500.
    slots = ("C1", "ALDER!", "10000", "01", 1), ("C1", "BIRCH", "10000", "01", 2)
    master_line = make_address_line(
        "C1", "00000000001", city="ALDER]", state="ZZZ01", postcode="10000"
    )
    (tmp_path / "party.dat").write_bytes(make_host_record(*slots))
    (tmp_path / "master.txt").write_text(master_line)
    write_table(tmp_path, tables.BRANCHES, [{"brnbr": 1, "addr2": "TWO\nLINES"}])
    for table in (tables.STAFF_NOT_FOUND, tables.STAFF_MATCHED, tables.TAG_ERRORS):
        write_table(tmp_path, table, [])
    write_table(tmp_path, tables.PHONE_RECORDS, [])
    move_calls = []
    original_move = files.move_into_place
    monkeypatch.setattr(
        files,
        "move_into_place",
        lambda *args: move_calls.append(args) or original_move(*args),
    )

    counts_df = run_daily_batch(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        RUN_DATE,
        party_file=str(tmp_path / "party.dat"),
        master_file=str(tmp_path / "master.txt"),
        code_page="cp500",
        rules=AddressRules({"01": "ZZZ"}),
        template=replace(STAFF_REPORT, organisation="OTHER BANK"),
    )
    assert {
        row.job: (row.n_records, row.n_read_back) for row in counts_df.collect()
    } == {
        "slot_extract_legacy": (2, 2),
        "address_updates_host": (1, 1),
        "staff_exception_report": (11, 11),
        "phone_anniversary": (0, 0),
        "branch_listing": (3, 4),
    }
    report_path = (
        tmp_path / "out/2024-03-31/staff_exception_report/staff_exceptions_31-03-2024"
    )
    assert "OTHER BANK" in read_output_lines(report_path)[0]
    assert len(move_calls) == 2 * counts_df.count()
