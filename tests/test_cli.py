"""Tests for the command-line interface."""

import pytest

from greenbar.cli import main
from greenbar.sources.tables import (
    ADDRESS_LINES,
    ADDRESS_MASTER,
    PARTY_WIDE,
    PHONE_RECORDS,
)
from tests.support import read_output_lines, list_visible_entries


def test_job_accepts_paths_and_rules(spark, small_data_dir, tmp_path):
    party_path = PARTY_WIDE.path(small_data_dir)
    master_path = ADDRESS_MASTER.path(small_data_dir)
    args = [
        "--party-path",
        party_path,
        "--master-path",
        master_path,
        "--output",
        str(tmp_path),
    ]
    main(["job", "address_job", *args, "--rules", '{"country": "ELSEWHERE"}'])
    assert {line[55:65] for line in read_output_lines(tmp_path / "update_file")} == {
        "ELSEWHERE "
    }


def test_job_accepts_custom_layout(spark, small_data_dir, tmp_path):
    args = [
        "--lines-path",
        ADDRESS_LINES.path(small_data_dir),
        "--output",
        str(tmp_path),
    ]
    main(["job", "address_conversion", *args, "--layout", '[["street", 229, 15]]'])
    assert spark.read.parquet(str(tmp_path / "address_master")).columns == [
        "rec_no",
        "street",
    ]


def test_stream_processes_available_data_and_stops(spark, small_data_dir, tmp_path):
    phones_path = PHONE_RECORDS.path(small_data_dir)
    main(
        [
            "stream",
            "current_phone",
            "--phones-path",
            phones_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert {"current_phones", "skipped_records"} < set(list_visible_entries(tmp_path))
    assert not spark.streams.active


def test_query_prints_or_saves_results(spark, small_data_dir, tmp_path, capsys):
    args = ["query", "staff_report_page_headers", "--data-dir", small_data_dir]
    main([*args, "--run-date", "2024-03-01"])
    assert "REPORT DATE : 29-02-2024" in capsys.readouterr().out
    output = str(tmp_path / "preview")
    main(
        [
            "query",
            "party_preview",
            "--data-dir",
            small_data_dir,
            "--n",
            "7",
            "--save-as",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 7


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["job", "daily_batch", "--data-dir", "somewhere"])
    assert "--output" in capsys.readouterr().err
