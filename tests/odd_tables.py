"""Generate a small, fully synthetic dataset with edge-case values, duplicates and skewed keys."""

import random
from datetime import date, datetime

from greenbar.sources import tables
from tests.support import (
    make_address_line,
    make_host_record,
    make_party_row,
    write_table,
)

N_FILES = 3

BLANKS = [None, "", "   "]
CUSTOMERS = [
    *BLANKS,
    *["00000000001"] * 12,
    *(f"{number:011d}" for number in range(2, 20)),
    " 00000000002",
    "2",
    "\t",
    "0000000000 12345",
    "ß𠮷",
]
TOWNS = [
    *BLANKS,
    *["ALDER"] * 8,
    "alder",
    " ALDER  ",
    "ALDER\t",
    "ALDER\xa0",
    "ALDRE",
    "ÄLDER",
    "AL𠮷DER",
    "BIRCH",
    "BIRCH\nWOOD",
    "BIRCH\x00",
    "CEDAR UPON THE LONG RIVER",
    "CEDAR UPON THE LONG RIVER BANK",
    "CEDAR UPON THE LONG WEIR BANK AND BEYOND",
]
POSTCODES = [*BLANKS, *["10000"] * 8, "10000 ", "20000", "100001", "1"]
STATE_IDS = [
    *BLANKS,
    "  ",
    *["01"] * 10,
    "01 ",
    "02",
    "16",
    "17",
    " 17",
    "1",
    "99",
    "011",
]
MASTER_STATES = [
    *[("JOH", "01")] * 5,
    ("KED", "02"),
    ("joh", " 01"),
    (None, None),
    ("", "17"),
]
REFERENCES = [None, 0, -7, -(10**10), 10**11, -(2**63), *[1] * 30, *range(2, 60)]
EDGE_CASE_KEYS = [
    *BLANKS,
    "7",
    " 8 ",
    "-7",
    "+9",
    "1e1",
    "5\n",
    "٣",
    "X0000000002",
    "9" * 19,
]
NAMES = [
    *BLANKS,
    *["ANA BEL"] * 4,
    "ana  bel ",
    "BEL ANA",
    "ANA BELL",
    "ÁNA BEL",
    "ANA\tBEL",
    "ANA BEL𠮷",
    "DR ANA BEL",
    "ANA ANA BEL",
    "COR DUNMORE ELVEY",
    "COR DUNMOOR ELVEY",
    "COR DUNMORE ELVEY OF THE VERY LONG DOUBLE NAME",
    "straße",
    "AB",
    "B",
]
REMARKS = [
    *BLANKS,
    *["001 NO CUSTOMER RECORD   "] * 8,
    "001 NO CUSTOMER RECORD",
    " 004 NAME DISCREPANCY\t",
    "004 NAME DISCREPANCY     ",
    "005 FAILED TO REMOVE TAG ",
    "009 A REASON THAT IS LONGER THAN ITS FIELD",
    "～",
    "𠮷",
]
UNITS = [*BLANKS, *["U1"] * 4, "u1", "U/2", "..", "Ü=3", "U" * 300]
EXTREME_DATES = [date.min, date(1582, 10, 10), date.max]
MONTH_ENDS = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    *[date(2024, 3, 31)] * 3,
    date(2024, 4, 30),
]
BATCH_DATES = EXTREME_DATES + MONTH_ENDS * 4
NUMBERS = [
    *BLANKS,
    "000",
    "n/a",
    "1-1",
    "11",
    "12",
    "13",
    "014",
    "14",
    "15",
    "16",
    "17",
    "١٢",
]
UPDATE_DATES = [
    *[(2020, 3, 31)] * 3,
    (1, 3, 31),
    (1582, 10, 10),
    (2023, 3, 31),
    (2024, 3, 31),
    (2024, 4, 1),
    (9999, 12, 31),
    (2020, 2, 29),
    (2000, 2, 29),
    (2023, 2, 25),
    (2023, 2, 24),
    (1900, 2, 29),
    (2021, 4, 31),
    (0, 3, 31),
    (10000, 3, 31),
    (2020, 13, 0),
    (2**31 - 1, -(2**31), 1),
    (None, 3, 31),
    (2020, None, 31),
]
CAPTURE_TIMESTAMPS = [
    None,
    *[datetime(2024, 3, 1, 9)] * 3,
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 2, 0, 0),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 30),
    datetime(1582, 10, 10, 12),
    datetime.max,
]


def write_edge_case_tables(data_dir, seed=0):
    """Write each input table as multiple files of unsorted rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_slots():
        value_pools = (CUSTOMERS, TOWNS, POSTCODES, STATE_IDS, REFERENCES)
        return [tuple(map(choice, value_pools)) for _ in range(rng.randint(0, 5))]

    def generate_address_key():
        return (
            choice(EDGE_CASE_KEYS)
            if rng.random() < 0.2
            else f"{choice(REFERENCES[1:]):011d}"
        )

    def generate_master_row():
        state = choice(MASTER_STATES)
        return {
            "custno": choice(CUSTOMERS),
            "addref": generate_address_key(),
            "city": choice(TOWNS),
            "statex": state[0],
            "stateid": state[1],
            "zip": choice(POSTCODES),
            "zip2": choice([None, "0000"]),
            "country": choice([None, "", "ELSEWHERE", "MALAYSIA ", *["MALAYSIA"] * 8]),
        }

    def generate_address_line():
        custno = choice([choice(CUSTOMERS), f"{rng.randrange(100):011d}"])
        line = make_address_line(
            custno,
            generate_address_key(),
            choice(NAMES),
            "NO 1",
            "",
            choice(TOWNS),
            "JOH01",
            choice(POSTCODES),
        )
        return choice(
            [*[line] * 8, line + "𠮷" * 9, line[:282], line[:281], line[:30], ""]
        )

    def generate_raw_record():
        record = make_host_record(
            *generate_slots(), filler=choice([b"\x40", b"\x00", b"\x0a", b"\xff"])
        )
        return choice([*[record] * 8, record + b"\x25", record[:-1], b""])

    def generate_staff_row():
        return {
            "remarks": choice(REMARKS),
            "orgid": choice([choice(UNITS)] * 9 + [f"U{rng.randrange(99)}"]),
            "staffid": choice(
                [None, "", "S000000000001", *(f"S{n}" for n in range(9))]
            ),
            "alias": choice([None, "A1", "A2"]),
            "hrname": choice(NAMES),
            "custno": choice(CUSTOMERS),
            "custname": choice(NAMES),
            "primsec": choice("PS"),
            "acctcode": choice([None, "SAV"]),
            "acctnoc": choice([None, "1", "2" * 25]),
            "batch_date": choice(BATCH_DATES),
        }

    def generate_phone_row():
        return {
            "bankno": choice([None, "1", "2"]),
            "custno": choice(CUSTOMERS),
            "phonetype": choice([None, "HOME", "home", "FAX"]),
            "phonepac": choice(NUMBERS),
            "phoneprev": choice(NUMBERS),
            "promptno": choice([None, "3"]),
            "updsource": choice([None, "WEB"]),
            "updtime": choice([None, "", "09:00:00", "9:00:00"]),
            "newphone": choice(NUMBERS),
            **dict(zip(("updtyy", "updtmm", "updtdd"), choice(UPDATE_DATES))),
        }

    def generate_branch_row():
        return {
            "brnbr": choice([None, 0, -1, 9, 10, 10**9]),
            "brname": choice(TOWNS),
            "addr2": choice(NAMES),
            "addr3": choice(BLANKS),
            "brstcode": choice([None, 0, 1234]),
        }

    def generate_party_row():
        load_date = choice(
            [*EXTREME_DATES, *(date(2024, 3, day) for day in [1, 2, 3, 10, 31] * 3)]
        )
        return make_party_row(
            None,
            *generate_slots(),
            load_date=load_date,
            captured_at=choice(CAPTURE_TIMESTAMPS),
        )

    def generate_name_review_row():
        names = {"hrname": choice(NAMES), "custname": choice(NAMES)}
        return names | {"same_person": choice([None, 0, 1, 2])}

    for table, make_row, n_rows in (
        (tables.PARTY_WIDE, generate_party_row, 400),
        (tables.PARTY_RECORDS, lambda: {"raw_record": generate_raw_record()}, 90),
        (tables.ADDRESS_MASTER, generate_master_row, 150),
        (tables.ADDRESS_LINES, lambda: {"raw_line": generate_address_line()}, 200),
        (tables.STAFF_NOT_FOUND, generate_staff_row, 300),
        (tables.STAFF_MATCHED, generate_staff_row, 200),
        (tables.TAG_ERRORS, lambda: {"custno": choice(CUSTOMERS)}, 40),
        (tables.PHONE_RECORDS, generate_phone_row, 600),
        (tables.BRANCHES, generate_branch_row, 40),
        (tables.NAME_REVIEWS, generate_name_review_row, 80),
    ):
        rows = [make_row() for _ in range(n_rows)]
        rows += rng.choices(rows, k=n_rows // 5) + rows[:1] * (n_rows // 2)
        row_ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
        rows = [
            row | {"rec_no": row_id, "review_id": row_id}
            for row, row_id in zip(rows, row_ids)
        ]
        for part in range(N_FILES):
            write_table(data_dir, table, rows[part::N_FILES], part)
