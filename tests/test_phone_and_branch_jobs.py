"""Tests for the output of the phone jobs and the branch listing job."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from greenbar.plans.branch.listing import run_branch_listing
from greenbar.plans.phone import anniversary
from greenbar.sources.tables import BRANCHES, PHONE_RECORDS
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    read_output_lines,
    list_visible_entries,
    write_table,
)


def make_phone_row(custno, year, month, day):
    return {
        "custno": custno,
        "promptno": "2",
        "updtyy": year,
        "updtmm": month,
        "updtdd": day,
    }


@pytest.fixture
def phones(tmp_path):
    due_rows = [make_phone_row(custno, 2020, 3, 31) for custno in (None, "b", "a", "b")]
    other_rows = [
        make_phone_row("a", 2024, 3, 31),
        make_phone_row("c", 2020, 2, 29),
        make_phone_row("d", 0, 3, 31),
    ]
    return write_table(tmp_path, PHONE_RECORDS, due_rows + other_rows)


def test_extract_is_sorted_and_invalid_dates_are_rejected(scattered, phones, tmp_path):
    anniversary.run_anniversary_extract(scattered, phones, str(tmp_path), RUN_DATE)
    extract = pq.read_table(tmp_path / "phone_anniversaries").to_pydict()
    assert (extract["custno"], set(extract["promptno"])) == (
        ["a", "b", "b", None],
        {"0"},
    )
    rejects = pq.read_table(tmp_path / "date_rejects").to_pydict()
    assert (rejects["custno"], rejects["reason"]) == (["d"], ["year"])


def test_backfill_overwrites_only_partitions_in_date_range(spark, phones, tmp_path):
    anniversary.run_catch_up(
        spark, phones, str(tmp_path), date(2024, 2, 28), date(2024, 3, 31)
    )
    corrected_path = write_table(
        tmp_path / "corrected", PHONE_RECORDS, [make_phone_row("e", 2001, 3, 30)]
    )
    anniversary.run_catch_up(
        spark, corrected_path, str(tmp_path), date(2024, 3, 30), date(2024, 3, 31)
    )
    output_df = spark.read.parquet(str(tmp_path / "missed_extracts")).select(
        "batch_date", "custno"
    )
    assert_same_rows(output_df, [(date(2024, 2, 29), "c"), (date(2024, 3, 30), "e")])
    assert len(list_visible_entries(tmp_path / "missed_extracts")) == 33


def test_prompt_resets_accumulate_across_runs(spark, phones, tmp_path):
    for run_date in (RUN_DATE, RUN_DATE, date(2024, 3, 1)):
        output_df = anniversary.run_prompt_reset(spark, phones, str(tmp_path), run_date)
    reset_rows = [(custno, "0") for custno in (None, "a", "b", "b", "c")]
    assert_same_rows(
        output_df.select("custno", "promptno"), [*reset_rows, ("a", "2"), ("d", "2")]
    )


def test_branch_listing_output_format(scattered, tmp_path):
    long_name_row = (
        10,
        "ALD",
        "ALDER HEIGHTS AGENCY TWO",
        "NO 1",
        None,
        "EAST",
        "123",
        0,
    )
    rows = [{}, long_name_row, {"brnbr": 9}]
    run_branch_listing(scattered, write_table(tmp_path, BRANCHES, rows), str(tmp_path))
    blank_address_lines = [" " * 80] * 2
    assert read_output_lines(tmp_path / "branch_listing") == [
        "      9".ljust(89),
        *blank_address_lines,
        f"     10  ALD  ALDER HEIGHTS AGENCY TWO  {'NO 1':35}  123            0",
        " " * 80,
        "EAST".ljust(35).rjust(80),
        " " * 89,
        *blank_address_lines,
    ]
