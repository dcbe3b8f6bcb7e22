"""DuckDB reference SQL for the expected results of the single-step queries."""

from greenbar.plans.address import sql as address
from greenbar.plans.branch.sql import LISTING_LINES
from greenbar.plans.phone.sql import DATED_PHONES, is_due_on
from greenbar.plans.sql import BATCH_DATE, clean, clean_columns, fit, pad, zero_filled
from greenbar.plans.staff import sql as staff

PARTY_SLOT_COLUMNS = "SELECT * EXCLUDE (rec_no, load_date, captured_at) FROM party_wide"

ALL_SLOTS = address.unpivot_slots_sql("party_wide")

USED_SLOTS = f"SELECT * FROM ({ALL_SLOTS}) WHERE {clean('custno')} <> ''"

ELIGIBLE_SLOTS = (
    f"SELECT * FROM ({USED_SLOTS}) WHERE {clean('state_id')} NOT IN ('', '17')"
)

SLOT_STATE_CODES = f"""
SELECT rec_no, slot, state_id, {address.STATE_CODE} AS state_code FROM ({USED_SLOTS})
"""

SLOT_TEXT_KEYS = f"""
SELECT rec_no, slot, addref, {zero_filled("addref")} AS text_key FROM ({USED_SLOTS})
"""

FITTED_TOWNS = (
    f"SELECT rec_no, slot, town, {fit('town', 25)} AS fitted FROM ({USED_SLOTS})"
)

SLOT_USAGE = f"SELECT slot, count(*) AS n_used FROM ({USED_SLOTS}) GROUP BY slot"

FIRST_USED_SLOTS = f"{USED_SLOTS} ORDER BY rec_no, slot LIMIT 5"

WRITTEN_SLOT_RECORDS = f"""
SELECT row_number() OVER (ORDER BY rec_no, slot) AS rec_no, {address.SLOT_RECORD} AS raw_line
FROM (SELECT * REPLACE ({clean_columns("custno", "town", "postcode", "state_id")}) FROM ({USED_SLOTS}))
"""

WRITTEN_SLOT_LINES = f"SELECT line FROM ({address.CONVERTED_SLOTS})"

DISTINCT_FEED_ADDRESSES = f"SELECT DISTINCT * FROM ({address.CONVERTED_FEED})"

DISTINCT_MASTER_ADDRESSES = (
    "SELECT DISTINCT * EXCLUDE (rec_no, custno) FROM address_master"
)

FIRST_MASTER_ROWS = f"WITH {address.LEGACY_STAGES} SELECT * EXCLUDE rec_no FROM master"

WRITTEN_MASTER_ROWS = FIRST_MASTER_ROWS

MASTER_AS_UPDATE_FIELDS = """
SELECT custno, addref, city AS town, statex AS state_code, zip AS postcode, country
FROM address_master
"""

FEED_WITH_FIRST_MASTER_ROW = f"""
WITH {address.LEGACY_STAGES}
SELECT addref, town, true AS in_left, city, outcome <> 'new' AS in_right FROM matched
"""

FEED_WITH_ALL_MASTER_ROWS = f"""
SELECT addref, n_slots, rec_no, city, zip
FROM (SELECT addref, count(*) AS n_slots FROM ({USED_SLOTS}) GROUP BY addref)
LEFT JOIN ({address.NUMERIC_KEY_MASTER}) USING (addref)
"""

CHANGED_ADDRESSES = f"""
WITH {address.LEGACY_STAGES}
SELECT addref, town, postcode, state_code, country, city, zip, statex, master_country FROM updates
"""

LOWEST_CHANGED_ADDRESSES = f"""
SELECT row_number() OVER (ORDER BY addref)::INT AS pos, * FROM ({CHANGED_ADDRESSES})
QUALIFY pos <= 50
"""

PHONE_UPDATE_DATES = f"""
SELECT custno, phonetype, updtyy, updtmm, updtdd, upddate FROM ({DATED_PHONES})
"""

PHONE_UPDATES_PER_DAY = f"""
SELECT year(upddate)::INT AS year, month(upddate)::INT AS month, day(upddate)::INT AS day,
       count(*) AS n_records
FROM ({DATED_PHONES}) GROUP BY ALL
"""

DUE_PHONE_DATES = f"SELECT * FROM ({PHONE_UPDATE_DATES}) WHERE {is_due_on(BATCH_DATE)}"

DELIVERY_BATCH_LABELS = """
SELECT load_date, count(*) AS n_records, strftime(load_date - 1, '%d-%m-%Y') AS label
FROM party_wide GROUP BY load_date
"""

STAFF_LISTINGS = """
SELECT batch_date, staffid, alias, hrname, custno
FROM (FROM staff_not_found UNION ALL BY NAME FROM staff_matched)
"""

FLAGGED_NAME_DISCREPANCIES = """
SELECT *, rpad('004 NAME DISCREPANCY', 25, ' ') AS remarks
FROM staff_matched WHERE hrname <> custname
"""

FAILED_TAG_REMOVALS = """
SELECT custno, rpad('005 FAILED TO REMOVE TAG', 25, ' ') AS remarks, NULL::VARCHAR AS staffid,
       NULL::VARCHAR AS hrname
FROM tag_errors
"""

EXCEPTIONS_OF_ALL_BATCHES = (
    f"SELECT batch_date, {staff.COLUMNS} FROM ({staff.ALL_EXCEPTIONS})"
)

TWO_LINE_REMARKS = f"""
SELECT batch_date, staffid, remarks, {staff.SHOWS_BOTH_NAMES} AS has_second_line
FROM staff_not_found
"""

REASON_TOTALS = f"SELECT remarks, n_records FROM ({staff.REASON_PAGES})"

REASON_BREAKS = f"""
WITH {staff.FULL_REPORT_CTES}
SELECT n_before + 1 AS row_no, {staff.COLUMNS}, n_before = 0 AS is_break FROM exceptions
"""

PLACED_EXCEPTIONS = f"""
WITH {staff.FULL_REPORT_CTES} SELECT page, line_no, {staff.COLUMNS} FROM placed
"""

EXCEPTION_DETAIL_LINES = (
    f"WITH {staff.FULL_REPORT_CTES} SELECT page, line_no, line FROM details"
)

UNIT_PAGE_HEADERS = f"""
WITH {staff.build_report_ctes("orgid")} SELECT unit AS orgid, page, line_no, line FROM headers
"""

REASON_FOOTERS = (
    f"WITH {staff.FULL_REPORT_CTES} SELECT page, line_no, line FROM footers"
)

CLEARED_STAFF_NOTICES = f"""
SELECT staffid, page, {staff.NOTICE_LINES}
FROM (SELECT staffid, 1::BIGINT AS page FROM staff_not_found
      EXCEPT SELECT staffid, 1 FROM staff_not_found WHERE batch_date = {BATCH_DATE})
"""

SORTED_BRANCHES = """
SELECT row_number() OVER (ORDER BY brnbr, brabbrv, brname, addr1, addr2, addr3, phone, brstcode)
       AS pos, *
FROM branches
"""

PADDED_BRANCH_FIELDS = f"""
SELECT {pad("brnbr", 7, "lpad")} AS brnbr, {pad("brname", 20)} AS brname FROM branches
"""

BLANKED_BRANCH_FIELDS = """
SELECT brnbr, concat(addr3) AS addr3, concat(brstcode) AS brstcode,
       concat(nullif(branches.brstcode, 0)) AS known_state
FROM branches
"""

BRANCH_LABELS = (
    "SELECT concat(brnbr, ' ', brabbrv, ' == ', brname) AS label FROM branches"
)

BRANCH_BLOCKS = LISTING_LINES

WRITTEN_BRANCH_REPORT = (
    f"SELECT line_no AS rec_no, line AS raw_line FROM ({LISTING_LINES})"
)
