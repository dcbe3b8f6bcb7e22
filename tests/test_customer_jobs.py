"""Tests for customer link groups and golden records. All personal data is synthetic."""

from datetime import date, datetime

import pytest

from greenbar.plans.address.sql import ALL_SLOTS
from greenbar.plans.customer import queries
from greenbar.plans.customer.sql import DUPLICATE_CUSTOMERS
from greenbar.plans.sql import clean
from greenbar.sources import tables
from tests.support import (
    BATCH_DATE,
    make_address_line,
    assert_same_rows,
    brute_force_components,
    make_party_row,
    run_sql,
    write_table,
)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_link_groups_match_brute_force_connected_components(request, scattered, folder):
    data_dir = request.getfixturevalue(folder)
    nodes_sql = f"(SELECT rec_no, {clean('custno')} AS name FROM ({ALL_SLOTS}) WHERE name <> '')"
    edges_sql = (
        f"SELECT a.name, b.name FROM {nodes_sql} a JOIN {nodes_sql} b USING (rec_no)"
    )
    _, edges = run_sql(edges_sql, data_dir)
    assert_same_rows(
        queries.customer_link_groups(scattered, data_dir), brute_force_components(edges)
    )


@pytest.fixture(scope="module")
def people(spark, tmp_path_factory):
    def make_line(custno, name, house, postcode="10000"):
        addref = custno.zfill(11)
        return make_address_line(
            custno, addref, name, house, "ELM WAY", "ALDER", "JOH01", postcode
        )

    def make_phone(custno, number, year):
        return {
            "custno": custno,
            "phonepac": number,
            "updtyy": year,
            "updtmm": 1,
            "updtdd": 1,
        }

    def make_staff(custno, name, n=1):
        id_fields = {"staffid": f"S{n}", "alias": f"A{n}", "aliaskey": "ID"}
        return id_fields | {
            "custno": custno,
            "custname": name,
            "batch_date": BATCH_DATE,
        }

    lines = [
        make_line("1", "ANA BELMORE", "NO 1"),
        make_line("2", "ána  belmor", "no 1"),
        make_line("3", "ANA BELMORE", "NO 7"),
        make_line("4", "COR BELMORE", "NO 1"),
        make_line("5", "ANA BELMORE", "NO 9"),
        make_line("6", "ANA BELMORE", "NO 11"),
        # Two relatives with different ID documents, and a customer that could match either.
        make_line("10", "ANA BELMORE", "NO 20"),
        make_line("11", "IDA BELMORE", "NO 20"),
        make_line("12", "INA BELMORE", "NO 20"),
        make_line("13", "IDA BELMORE", "NO 20"),
        # Unrelated customers that share a placeholder phone number.
        make_line("20", "DAN ELVEYS", "NO 1", "21000"),
        make_line("21", "DON ELVEYS", "NO 1", "22000"),
        make_line("22", "DON ELVEYS", "NO 1", "23000"),
        # Similar names that share a valid phone number; two also share a postcode.
        make_line("30", "RON ELVERS", "NO 1", "31000"),
        make_line("31", "RON ELVER", "NO 2", "31000"),
        make_line("32", "RAN ELVERS", "NO 3", "32000"),
    ]
    phones = [
        make_phone("2", "12-34", 2020),
        make_phone("3", "1234", 2021),
        make_phone("4", "1234", 2022),
    ]
    placeholders = [make_phone(custno, "000", 2020) for custno in "56"]
    placeholders += [
        make_phone(custno, "012-3456789", 2020) for custno in ("20", "21", "22")
    ]
    phones += [make_phone(custno, "0194827", 2020) for custno in ("30", "31", "32")]
    staff_rows = [
        make_staff("7", "DUN ELVEY"),
        make_staff("8", "DUN ELVY"),
        make_staff("10", "ANA BELMORE", 2),
    ]
    staff_rows += [
        make_staff("11", "IDA BELMORE", 3),
        make_staff("13", "IDA BELMORE", 3),
    ]
    master_rows = [(1, "4", "4", "OLD TOWN", "JOH", "01", "9"), (2, " 9")]
    party_rows = [
        make_party_row(
            1, ("2", "BIRCH", "20000", "02", 8), captured_at=datetime(2024, 3, 5)
        ),
        make_party_row(
            2, ("3", "CEDAR", "30000", "03", 9), captured_at=datetime(2024, 3, 1)
        ),
        make_party_row(3, ("1", "", "", "", None), captured_at=datetime(2024, 3, 9)),
        make_party_row(
            4, ("5", "ALDER VALE", "10000", "01", 5), ("6", "CEDAR", "30000", "03", 6)
        ),
    ]
    data_dir = tmp_path_factory.mktemp("people")
    write_table(data_dir, tables.ADDRESS_LINES, enumerate(lines))
    write_table(data_dir, tables.PHONE_RECORDS, phones + placeholders)
    write_table(data_dir, tables.PARTY_WIDE, party_rows)
    write_table(data_dir, tables.ADDRESS_MASTER, master_rows)
    write_table(data_dir, tables.STAFF_MATCHED, staff_rows)
    golden_df = queries.customer_golden_record(spark, str(data_dir))
    return {row.person_id: row for row in golden_df.collect()}


def sizes(people, custnos):
    return {
        person: row.n_custnos
        for person, row in people.items()
        if int(person) in custnos
    }


def test_merge_requires_similar_name_and_shared_blocking_key(people):
    assert sizes(people, range(10)) == {"1": 3, "4": 1, "5": 1, "6": 1, "7": 2, "9": 1}


def test_conflicting_id_documents_prevent_direct_and_transitive_merges(people):
    assert sizes(people, range(10, 20)) == {"10": 1, "11": 2, "12": 1}
    assert (people["10"].staffid, people["11"].staffid) == ("S2", "S3")


def test_phone_match_requires_valid_number_and_same_name_or_postcode(people):
    assert sizes(people, range(20, 40)) == {"20": 1, "21": 1, "22": 1, "30": 2, "32": 1}


def test_retains_house_and_street_unless_customer_moved(people):
    addresses = [
        (row.house, row.street, row.town, row.country) for row in map(people.get, "456")
    ]
    assert addresses == [
        ("NO 1", "ELM WAY", "ALDER", "MALAYSIA"),
        ("NO 9", "ELM WAY", "ALDER VALE", "MALAYSIA"),
        (None, None, "CEDAR", "MALAYSIA"),
    ]


def test_survivorship_selects_values_across_merged_customers(people):
    ana = people["1"]
    assert (ana.name, ana.town, ana.state_code) == ("ANA BELMORE", "BIRCH", "KED")
    assert (ana.phone_number, ana.phone_updated, ana.n_feed_slots) == (
        "1234",
        date(2021, 1, 1),
        3,
    )
    assert (people["4"].town, people["4"].address_source) == ("ALDER", "address_lines")
    assert people["5"].phone_number is None
    assert (people["7"].name, people["7"].staffid, people["7"].town) == (
        "DUN ELVEY",
        "S1",
        None,
    )


def test_golden_records_count_each_customer_once(scattered, odd_dir):
    custnos_sql = f"""
        SELECT custno FROM ({ALL_SLOTS}) UNION ALL SELECT custno FROM address_master
        UNION ALL SELECT raw_line[1:11] FROM address_lines
        UNION ALL SELECT custno FROM phone_records UNION ALL SELECT custno FROM staff_matched"""
    count_sql = (
        f"SELECT count(DISTINCT nullif({clean('custno')}, '')) FROM ({custnos_sql})"
    )
    _, [(n_customers,)] = run_sql(count_sql, odd_dir)
    records = queries.customer_golden_record(scattered, odd_dir).collect()
    assert sum(row.n_custnos for row in records) == n_customers
    assert len({row.person_id for row in records}) == len(records)


def test_merge_map_covers_most_duplicate_pairs(spark, data_dir):
    merge_map_df = queries.customer_merge_map(spark, data_dir)
    person_ids = {row.custno: row.person_id for row in merge_map_df.collect()}
    _, duplicates = run_sql(DUPLICATE_CUSTOMERS, data_dir)
    is_merged = [
        person_ids.get(a, a) == person_ids.get(b, b) for a, b, *_ in duplicates
    ]
    assert sum(is_merged) / len(is_merged) >= 0.9
