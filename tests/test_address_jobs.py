"""Tests for the legacy and converted address jobs and their outputs, using handwritten cases."""

from datetime import date

import pytest

from greenbar.functions.text import parse_number
from greenbar.plans.address import history, legacy, master, parity, quality, slots
from greenbar.plans.address.confirmation import run_update_confirmation
from greenbar.plans.address.converted import (
    converted_updates,
    run_converted_address_job,
)
from greenbar.plans.address.rekey import run_master_rekey
from greenbar.plans.address.report import run_update_report
from greenbar.plans.address.rules import AddressRules
from greenbar.plans.host.convert import run_address_conversion, run_party_conversion
from greenbar.plans.host.defects import run_defect_check
from greenbar.sources import parquet
from greenbar.sources.tables import (
    ADDRESS_LINES,
    ADDRESS_MASTER,
    PARTY_RECORDS,
    PARTY_WIDE,
)
from tests.support import (
    RUN_DATE,
    make_address_line,
    assert_same_rows,
    read_output_bytes,
    read_output_lines,
    create_df,
    make_host_record,
    make_party_row,
    collect_rows,
    count_shuffled_rows,
    list_visible_entries,
    write_table,
)

LONG_TOWN = "CEDAR UPON THE LONG RIVER BANK"


def slot(addref, town="ALDER", state_id="01", custno="C1"):
    return custno, town, "10000", state_id, addref


def make_master_row(rec_no, addref, width=11, **overrides):
    address = {"city": "ALDER", "statex": "JOH", "zip": "10000", "country": "MALAYSIA"}
    keys = {"rec_no": rec_no, "addref": str(addref).zfill(width), "custno": "OWNER"}
    return keys | address | overrides


# Each case is (slot overrides, master row overrides, legacy job updates, converted job updates).
CASES = {
    "all equal": ([{}], [{}], False, False),
    "one field differs": ([{}], [{"country": "ELSEWHERE"}], True, True),
    "case differs": ([{"town": "Alder"}], [{}], True, True),
    "excluded state": ([{"state_id": "17", "town": "X"}], [{}], False, False),
    "blank state": ([{"state_id": "  ", "town": "X"}], [{}], False, False),
    "empty state": ([{"state_id": "", "town": "X"}], [{}], False, True),
    "unknown state": ([{"state_id": "99"}], [{}], True, False),
    "reference not in the master": ([{}], [], True, False),
    "null in the master": ([{}], [{"zip": None}], True, False),
    "null in the master and a difference": (
        [{"town": "X"}],
        [{"zip": None}],
        True,
        True,
    ),
    "second slot differs": ([{}, {"town": "X"}], [{}], False, True),
    "first slot is excluded": ([{"state_id": "17"}, {"town": "X"}], [{}], True, True),
    "second master row differs": ([{}], [{}, {"city": "X"}], False, True),
    "customer of blanks": ([{"custno": "   ", "town": "X"}], [{}], False, True),
    "trailing blanks differ": ([{}], [{"city": "ALDER  "}], False, True),
    "unpadded key": ([{}], [{"width": 1}], True, False),
    "unpadded key and a difference": ([{"town": "X"}], [{"width": 1}], True, True),
    "stale row under an unpadded key": (
        [{}],
        [{}, {"width": 1, "city": "X"}],
        False,
        True,
    ),
    "empty state beside a good slot": (
        [{}, {"state_id": "", "town": "X"}],
        [{}],
        False,
        True,
    ),
    "padded excluded state": ([{"state_id": "17 ", "town": "X"}], [{}], False, True),
    "padded other state": ([{"state_id": " 02"}], [{}], True, False),
}


@pytest.fixture(scope="module")
def case_tables(spark):
    party_rows, master_rows = [], []
    for key, (slot_specs, master_specs, *_) in enumerate(CASES.values()):
        party_rows.append(
            make_party_row(key, *(slot(key, **spec) for spec in slot_specs))
        )
        master_rows += [
            make_master_row(9 * key + n, key, **spec)
            for n, spec in enumerate(master_specs)
        ]
    return create_df(spark, PARTY_WIDE.schema, party_rows), create_df(
        spark, ADDRESS_MASTER.schema, master_rows
    )


@pytest.fixture(scope="module")
def updated_cases(case_tables):
    party_df, master_df = case_tables
    converted_df = converted_updates(slots.extract_raw_slots(party_df), master_df)
    results = legacy.address_updates(party_df, master_df), converted_df
    return [{list(CASES)[int(row.addref)] for row in df.collect()} for df in results]


@pytest.mark.parametrize("case", CASES)
def test_legacy_and_converted_rules_emit_expected_updates(updated_cases, case):
    assert tuple(case in updated for updated in updated_cases) == CASES[case][2:]


def test_identifies_cause_of_each_parity_mismatch(case_tables):
    causes = parity.find_mismatch_causes(*case_tables).collect()
    assert {list(CASES)[int(row.addref)]: row.cause for row in causes} == {
        "empty state": "blank_slot",
        "customer of blanks": "blank_slot",
        "unknown state": "missing_value",
        "null in the master": "missing_value",
        "reference not in the master": "not_in_master",
        "second slot differs": "other_slot",
        "second master row differs": "repeated_master",
        "trailing blanks differ": "padding",
        "unpadded key": "key_form",
        "stale row under an unpadded key": "key_form",
        "empty state beside a good slot": "blank_slot",
        "padded excluded state": "padded_state",
        "padded other state": "padded_state",
    }


def test_not_in_master_keys_are_absent_in_any_format(spark, data_dir):
    master_df = ADDRESS_MASTER.load(spark, data_dir)
    causes = parity.find_mismatch_causes(
        PARTY_WIDE.load(spark, data_dir), master_df
    ).collect()
    master_keys = {row[0] for row in master_df.select(parse_number("addref")).collect()}
    absent_keys = {
        int(row.addref) for row in causes if row.cause == "not_in_master" and row.addref
    }
    assert absent_keys and not absent_keys & master_keys


@pytest.fixture
def inputs(tmp_path):
    party_rows = [
        make_party_row(1, slot(42, LONG_TOWN), slot(7, state_id="99")),
        make_party_row(2, slot(1), load_date=date(2024, 3, 2)),
        make_party_row(
            3, slot(42, LONG_TOWN), slot(7, state_id="99"), load_date=date(2024, 3, 3)
        ),
    ]
    master_rows = [make_master_row(1, 42), make_master_row(2, 1)]
    input_dir = tmp_path / "in"
    return write_table(input_dir, PARTY_WIDE, party_rows), write_table(
        input_dir, ADDRESS_MASTER, master_rows
    )


def test_legacy_update_file_truncates_fields_and_sorts_rows(spark, inputs, tmp_path):
    legacy.run_address_job(spark, *inputs, str(tmp_path))
    assert read_output_lines(tmp_path / "update_file") == [
        "C1         00000000007ALDER                       10000MALAYSIA".ljust(200),
        "C1         00000000042CEDAR UPON THE LONG RIVERJOH10000MALAYSIA".ljust(200),
    ]


def test_address_rules_are_configurable(spark, inputs, tmp_path):
    rules = AddressRules({"99": "ZZZ"}, excluded_states=("01",), country="ELSEWHERE")
    updates_df = legacy.run_address_job(spark, *inputs, str(tmp_path), rules).drop(
        "line"
    )
    assert collect_rows(updates_df) == [
        ("C1", "00000000007", "ALDER", "ZZZ", "10000", "ELSEWHERE")
    ]


def test_converted_job_writes_four_outputs_and_overwrites_on_rerun(
    spark, inputs, tmp_path
):
    output = tmp_path / "out"
    for _ in range(2):
        run_converted_address_job(spark, *inputs, str(output))
    assert list_visible_entries(output) == [
        "slot_lines",
        "slots",
        "update_lines",
        "updates",
    ]
    untruncated_line = f"C1         42         {LONG_TOWN}JOH10000MALAYSIA  "
    assert read_output_lines(output / "update_lines") == [untruncated_line]
    assert f"C1         {'ALDER':30}100000100000000001" in read_output_lines(
        output / "slot_lines"
    )
    assert spark.read.parquet(str(output / "slots")).count() == 5


def test_jobs_accept_extracts_with_uppercase_columns_and_no_metadata(
    spark, inputs, tmp_path
):
    extract_paths = [str(tmp_path / name) for name in ("party", "master")]
    for source_path, extract_path in zip(inputs, extract_paths):
        extract_df = spark.read.parquet(source_path).drop(
            "rec_no", "load_date", "captured_at"
        )
        extract_df.toDF(*map(str.upper, extract_df.columns)).write.parquet(extract_path)
    for job in (legacy.run_address_job, run_converted_address_job):
        expected = collect_rows(job(spark, *inputs, str(tmp_path / "out")))
        assert_same_rows(job(spark, *extract_paths, str(tmp_path / "out")), expected)


@pytest.mark.parametrize("kind", ["int", "bigint", "double", "decimal(13, 2)"])
def test_jobs_accept_numeric_master_keys(spark, inputs, tmp_path, kind):
    master_df = spark.read.parquet(inputs[1])
    numeric_path = str(tmp_path / "numeric")
    master_df.withColumn("addref", master_df["addref"].cast(kind)).write.parquet(
        numeric_path
    )
    assert_same_rows(ADDRESS_MASTER.read(spark, numeric_path), collect_rows(master_df))
    run_master_rekey(spark, numeric_path, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "address_master")), collect_rows(master_df)
    )


def test_rejects_inexact_numeric_keys(spark, tmp_path):
    keys_df = spark.sql(
        "SELECT explode(array(-0D, 1.5D, 1e15, double('nan'), NULL)) AS addref"
    )
    keys_df.write.parquet(str(tmp_path / "double"))
    outcomes_df = run_master_rekey(spark, str(tmp_path / "double"), str(tmp_path))
    expected = [
        ("00000000000", "rewritten"),
        *[(None, "invalid")] * 3,
        (None, "missing"),
    ]
    assert_same_rows(outcomes_df.select("addref", "outcome"), expected)
    keys_df.selectExpr("float(addref) AS addref").write.parquet(str(tmp_path / "float"))
    with pytest.raises(TypeError, match="address_master.addref"):
        ADDRESS_MASTER.read(spark, str(tmp_path / "float"))


def test_rekey_quarantines_unusable_rows_and_is_idempotent(spark, tmp_path):
    rows = [
        (n, "C1", key) for n, key in enumerate(["7", "00000000007", " -3 ", "7X", " "])
    ]
    outcomes_df = run_master_rekey(
        spark, write_table(tmp_path, ADDRESS_MASTER, rows), str(tmp_path)
    )
    assert sorted(collect_rows(outcomes_df)) == [
        (0, "00000000007", "rewritten", 0, True),
        (1, "00000000007", "unchanged", 0, True),
        (2, "-0000000003", "rewritten", 2, False),
        (3, None, "invalid", None, False),
        (4, None, "missing", None, False),
    ]
    unusable_df = spark.read.parquet(str(tmp_path / "unusable_rows"))
    assert_same_rows(unusable_df.select("rec_no", "custno", "addref"), rows[3:])
    rerun_df = run_master_rekey(
        spark, str(tmp_path / "address_master"), str(tmp_path / "again")
    )
    assert_same_rows(rerun_df.select("outcome", "collides"), [("unchanged", False)] * 3)


def test_resends_only_outstanding_updates(spark, tmp_path):
    # Each status maps to the town in the old and new master; None means the key is absent.
    truncated = LONG_TOWN[:25]
    cases = {
        "pending": ("ALDER", "ALDER"),
        "not_inserted": (None, None),
        "closed": ("ALDER", None),
        "no_effect": (truncated, truncated),
        "applied": (None, truncated),
        "diverged": ("ALDER", "BIRCH"),
    }
    old_towns, new_towns = (list(enumerate(towns)) for towns in zip(*cases.values()))
    location = {"state": "JOH01", "postcode": "10000"}
    lines = [
        (n, make_address_line("C", f"{n:011d}", city=town, **location))
        for n, town in new_towns
        if town
    ]
    master_rows = [make_master_row(n, n, city=town) for n, town in old_towns if town]
    status_df = run_update_confirmation(
        spark,
        write_table(
            tmp_path,
            PARTY_WIDE,
            [make_party_row(n, slot(n, LONG_TOWN)) for n, _ in old_towns],
        ),
        write_table(tmp_path, ADDRESS_MASTER, master_rows),
        write_table(tmp_path, ADDRESS_LINES, lines),
        str(tmp_path),
    )
    assert_same_rows(status_df.selectExpr("int(addref)", "status"), enumerate(cases))
    assert read_output_lines(tmp_path / "resend_file") == [
        f"C1         {n:011d}{truncated}JOH10000MALAYSIA".ljust(200) for n in (0, 1)
    ]


def test_update_report_has_headers_old_addresses_and_totals(spark, inputs, tmp_path):
    run_update_report(spark, *inputs, str(tmp_path), RUN_DATE)
    lines = read_output_lines(tmp_path / "address_updates_31-03-2024")
    assert [line[-8:] for line in lines if line.startswith("REPORT ID")] == [
        "PAGE : 1",
        "PAGE : 2",
    ]
    assert lines[7:10] == ["", "TOTAL RECORDS = 1", ""]
    assert lines[17:] == [
        f"{'':22}{'ALDER':25}JOH10000MALAYSIA  ",
        "",
        "TOTAL RECORDS = 1",
    ]


def test_upsert_is_idempotent(spark, inputs, tmp_path):
    expected = [
        ("00000000001", "OWNER", "ALDER", "JOH", "", "10000", "", "MALAYSIA", "kept"),
        ("00000000007", "C1", "ALDER", "", "", "10000", "", "MALAYSIA", "inserted"),
        (
            "00000000042",
            "OWNER",
            LONG_TOWN[:25],
            "JOH",
            "",
            "10000",
            "",
            "MALAYSIA",
            "updated",
        ),
    ]
    for _ in range(2):
        assert_same_rows(
            master.run_master_upsert(spark, *inputs, str(tmp_path)), expected
        )
    table = master.stored_master(spark, str(tmp_path / "stored_master"))
    master.upsert_updates(table, legacy.run_address_job(spark, *inputs, str(tmp_path)))
    assert_same_rows(table.read(), expected)


def test_replay_resumes_without_rewriting_completed_days(
    spark, inputs, tmp_path, monkeypatch
):
    original_move = parquet.move_into_place

    def fail_on_second_day(session, staging_path, path):
        if path.endswith("03-02"):
            raise OSError("stopped")
        original_move(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(parquet, "move_into_place", fail_on_second_day)
        history.run_daily_replay(spark, *inputs, str(tmp_path))
    root = tmp_path / "daily_updates"
    assert list_visible_entries(root) == ["load_date=2024-03-01"]
    first_day_files = list_visible_entries(root / "load_date=2024-03-01")

    updates_df = history.run_daily_replay(spark, *inputs, str(tmp_path))
    assert list_visible_entries(root / "load_date=2024-03-01") == first_day_files
    assert len(list_visible_entries(root)) == 3
    actual_df = updates_df.selectExpr("day(load_date)", "int(addref)", "is_new")
    assert_same_rows(actual_df, [(1, 7, True), (1, 42, False), (3, 42, False)])


def make_party_row_for_day(rec_no, day, *slot_values):
    return make_party_row(rec_no, *slot_values, load_date=date(2024, 3, day))


@pytest.mark.parametrize("flooding", [None, 1, 2])
def test_replay_handles_normal_and_hot_keys_consistently(scattered, flooding):
    towns = {
        None: [None, " ", "BIRCH", "BIRCH"],
        1: ["ALDER", "BIRCH", "ALDER", "ALDER"],
        2: [LONG_TOWN, "BIRCH", LONG_TOWN, LONG_TOWN],
        3: [LONG_TOWN] * 4,
    }
    days = range(1, 5)
    base_rows = [
        make_party_row_for_day(d, d, *(slot(key, towns[key][d - 1]) for key in towns))
        for d in days
    ]
    hot_key_rows = [
        make_party_row_for_day(n, n % 4 + 1, slot(flooding, "LATER"))
        for n in range(10, 2010)
    ]
    master_rows = [
        make_master_row(1, 1),
        make_master_row(2, 2, city=LONG_TOWN),
        make_master_row(3, 3, city=LONG_TOWN),
    ]
    updates_df = history.daily_updates(
        create_df(scattered, PARTY_WIDE.schema, hot_key_rows + base_rows * 2),
        create_df(scattered, ADDRESS_MASTER.schema, master_rows * 2),
    )
    assert_same_rows(
        updates_df.selectExpr("right(addref, 1)", "day(load_date)", "town", "is_new"),
        [
            *[("", 1, "", True), ("", 3, "BIRCH", False)],
            *[("1", 2, "BIRCH", False), ("1", 3, "ALDER", False)],
            *[
                ("2", 2, "BIRCH", False),
                ("2", 3, LONG_TOWN, False),
                ("2", 4, LONG_TOWN, False),
            ],
        ],
    )


def test_replay_shuffles_normal_keys_once_and_preaggregates_hot_keys(scattered):
    rows = [
        make_party_row_for_day(n, n % 3 + 1, slot(n), slot(0), slot(0))
        for n in range(1, 1001)
    ]
    party_df = create_df(scattered, PARTY_WIDE.schema, rows)
    master_df = create_df(scattered, ADDRESS_MASTER.schema, [make_master_row(1, 1)])
    *_, second_largest, largest = sorted(
        count_shuffled_rows(
            scattered, lambda: history.daily_updates(party_df.coalesce(2), master_df)
        )
    )
    assert largest == 1003 and second_largest < 500


@pytest.mark.parametrize("n_flooding", [0, 2000])
@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_duplicate_summary_handles_normal_and_hot_keys(request, session, n_flooding):
    rows = [make_master_row(n, n) for n in range(10, 1010)]
    rows += [
        make_master_row(1, 1),
        make_master_row(1, 1, custno="EARLIER"),
        make_master_row(2, 1, city=" ALDER "),
    ]
    rows += [
        {"rec_no": 3},
        {"rec_no": 4, "addref": " ", "city": ""},
        {"rec_no": 5, "city": "X"},
    ]
    rows += [{"rec_no": 2000 + n, "zip": str(n // 2)} for n in range(n_flooding)]
    master_df = create_df(request.getfixturevalue(session), ADDRESS_MASTER.schema, rows)
    address = ("ALDER", "JOH", "", "10000", "", "MALAYSIA")
    expected = [(f"{n:011d}", n, "OWNER", *address, 1, 1) for n in range(10, 1010)]
    expected += [("00000000001", 1, "EARLIER", *address, 3, 1)]
    expected += [("", 3, *[""] * 7, 3 + n_flooding, 2 + n_flooding // 2)]
    assert_same_rows(quality.summarize_master_duplicates(master_df), expected)


def test_duplicate_summary_shuffles_normal_keys_once_and_preaggregates_hot_keys(
    scattered,
):
    rows = [make_master_row(n, n if n <= 1000 else 0) for n in range(1, 3001)]
    master_df = create_df(scattered, ADDRESS_MASTER.schema, rows).coalesce(2)
    *_, second_largest, largest = sorted(
        count_shuffled_rows(
            scattered, lambda: quality.summarize_master_duplicates(master_df)
        )
    )
    assert largest <= 1000 and second_largest < 500


@pytest.fixture
def host_files(tmp_path):
    raw_records = [
        make_host_record(slot(2, "  BÉLA"), slot(0, custno=""), slot(1)),
        make_host_record(slot(2, "LATER"), slot(-(10**10), "NO KEY"), filler=b"\x0a"),
        b"\xf1" * 99,
    ]
    lines = [
        make_address_line(
            "OWNER", "00000000001", city=city, state="JOH01", postcode="10000"
        )
        for city in ("ALDER", "STALE")
    ]
    (tmp_path / "party.dat").write_bytes(b"".join(raw_records))
    (tmp_path / "master.txt").write_text("\n".join(lines))
    return str(tmp_path / "party.dat"), str(tmp_path / "master.txt")


def test_host_job_restarts_from_second_step(spark, host_files, tmp_path):
    party_path, lines_path = host_files
    output = tmp_path / "out"
    options = {"flat_file": True, "text_file": True, "restart": True}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        legacy.run_host_address_job(
            spark, party_path, lines_path + ".late", str(output), **options
        )
    assert list_visible_entries(output) == ["short_records", "slot_file"]
    assert collect_rows(spark.read.parquet(str(output / "short_records"))) == [
        (3, b"\xf1" * 99)
    ]
    key1, key2 = "00000000001", "00000000002"
    in_source_order = [("BÉLA", key2), ("ALDER", key1), ("LATER", key2), ("NO KEY", "")]
    assert read_output_bytes(output / "slot_file").decode("cp037") == "".join(
        f"C1         {town:30} 1000001{key}".ljust(200) for town, key in in_source_order
    )

    legacy.run_host_address_job(
        spark, party_path + ".gone", lines_path, str(output), **options
    )
    assert read_output_bytes(output / "update_file").decode("cp037") == "".join(
        f"C1         {key:11}{town:25}JOH10000MALAYSIA".ljust(200)
        for town, key in (in_source_order[3], in_source_order[0])
    )


def test_host_match_fails_on_truncated_slot_file(spark, host_files, tmp_path):
    slot_file = tmp_path / "slots.dat"
    slot_file.write_bytes(b"@" * 399)
    with pytest.raises(ValueError, match="ends inside a record"):
        legacy.run_host_match(spark, str(slot_file), host_files[1], str(tmp_path), True)
    assert "update_file" not in list_visible_entries(tmp_path)


def test_address_conversion_accepts_crlf_line_endings(spark, host_files, tmp_path):
    trimmed = [
        line.rstrip() for line in (tmp_path / "master.txt").read_text().split("\n")
    ]
    (tmp_path / "crlf.txt").write_bytes(
        "".join(f"{line}\r\n" for line in trimmed).encode()
    )
    expected = collect_rows(
        run_address_conversion(spark, host_files[1], str(tmp_path), True)
    )
    actual_df = run_address_conversion(
        spark, str(tmp_path / "crlf.txt"), str(tmp_path), True
    )
    assert_same_rows(actual_df, expected)


def test_converts_host_files_to_tables(spark, host_files, tmp_path):
    party_path, lines_path = host_files
    party_df = run_party_conversion(spark, party_path, str(tmp_path), flat_file=True)
    expected = [(1, "BÉLA", 0), (2, "LATER", -(10**10))]
    assert_same_rows(party_df.select("rec_no", "town1", "addref2"), expected)
    master_df = run_address_conversion(spark, lines_path, str(tmp_path), text_file=True)
    assert_same_rows(master_df.select("rec_no", "city"), [(1, "ALDER"), (2, "STALE")])


def test_corrupt_record_is_quarantined_once_and_unchanged(spark, tmp_path):
    # These records are intentionally corrupt.
    corrupt_record = make_host_record(
        slot(None), slot(None, custno=""), slot(b"\xff" * 6)
    )
    party_path = write_table(
        tmp_path, PARTY_RECORDS, [(1, make_host_record(slot(1))), (2, corrupt_record)]
    )
    lines_path = write_table(tmp_path, ADDRESS_LINES, [(2, "cut")])
    defects_df = run_defect_check(spark, party_path, lines_path, str(tmp_path))
    assert_same_rows(
        defects_df.select("slot", "found"), [(1, "40" * 6), (3, "F" * 12), (0, "3")]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "raw_record", "raw_line"
    )
    assert_same_rows(quarantine_df, [(corrupt_record, None), (None, "cut")])
