"""DuckDB reference SQL for the staff queries."""

from greenbar.plans.sql import (
    BATCH_DATE,
    edit_distance,
    extract_line_field,
    normalize_name,
    pad,
)

COLUMNS = """remarks, orgid, staffid, alias, hrname, custno, custname, aliaskey, primsec, acctcode,
    acctnoc"""
ORDER = """remarks, staffid, alias, acctnoc, orgid, hrname, custno, custname, aliaskey, primsec,
    acctcode"""
SHOWS_BOTH_NAMES = (
    r"coalesce(regexp_full_match(remarks, '\s*004 NAME DISCREPANCY\s*'), false)"
)

_DATED_EXCEPTIONS = """
SELECT * FROM staff_not_found
UNION BY NAME
SELECT *, rpad('004 NAME DISCREPANCY', 25, ' ') AS remarks
FROM staff_matched WHERE hrname <> custname
"""

ALL_EXCEPTIONS = f"""
{_DATED_EXCEPTIONS}
UNION BY NAME
SELECT custno, rpad('005 FAILED TO REMOVE TAG', 25, ' ') AS remarks, {BATCH_DATE} AS batch_date
FROM tag_errors
"""

SORTED_EXCEPTIONS = f"""
SELECT row_number() OVER (ORDER BY {ORDER}) AS pos, {COLUMNS}
FROM ({ALL_EXCEPTIONS}) WHERE batch_date = {BATCH_DATE}
"""

_WIDTHS = (10, 16, 41, 26, 12, 9, 20)
_DETAIL_FIELDS = (
    "staffid",
    "alias",
    "hrname",
    "remarks",
    "custno",
    "acctcode",
    "acctnoc",
)
_NAME_CAPTION = "HR NAME / CUSTOMER NAME"
_CAPTIONS = (
    "STAFFID",
    "ALIAS",
    _NAME_CAPTION,
    "REMARKS",
    "CUSTNO",
    "ACCTCODE",
    "ACCTNOC",
)
_HEADER_UNDERLINES = ["=" * length for length in (9, 15, 40, 25, 11, 8, 20)]

_HEADER = f"""[
    printf('REPORT ID   : %-35s%-20sPAGE : %d', 'STAFF EXIT', 'EXAMPLE SAVINGS', page),
    printf('PROGRAM ID  : %-73sREPORT DATE : 31-03-2024', 'STAFFRPT'),
    printf('BRANCH      : %-32s%s', '0000000', 'MONTHLY STAFF EXCEPTIONS'),
    lpad(repeat('=', 44), 90, ' '),
    '{"".join(map(str.ljust, _CAPTIONS, _WIDTHS))}',
    '{"".join(map(str.ljust, _HEADER_UNDERLINES, _WIDTHS))}']"""


def build_report_ctes(unit_expr: str) -> str:
    """Build the per-unit CTEs ``reasons``, ``placed``, ``headers``, ``details`` and ``footers``."""
    return f"""
    exceptions AS (
        SELECT *, {unit_expr} AS unit, if({SHOWS_BOTH_NAMES}, 2, 1) AS height,
               if(height = 2, 16, 31) AS capacity,
               row_number() OVER (PARTITION BY unit, remarks ORDER BY pos) - 1 AS n_before
        FROM ({SORTED_EXCEPTIONS})),
    reasons AS (
        SELECT *, (sum(n_pages) OVER in_unit)::BIGINT AS last_page,
               last_page - n_pages + 1 AS first_page, lead(1) OVER in_unit IS NULL AS is_last
        FROM (SELECT unit, remarks, height, capacity, count(*) AS n_records,
                     count(*) // capacity + 1 AS n_pages
              FROM exceptions GROUP BY unit, remarks, height, capacity)
        WINDOW in_unit AS (PARTITION BY unit ORDER BY remarks)),
    placed AS (
        SELECT first_page + n_before // e.capacity AS page,
               (7 + n_before % e.capacity * e.height)::INT AS line_no, e.*
        FROM exceptions e JOIN reasons r
          ON e.unit IS NOT DISTINCT FROM r.unit AND e.remarks IS NOT DISTINCT FROM r.remarks),
    headers AS (
        SELECT unit, page, unnest([1, 2, 3, 4, 5, 6]) AS line_no, unnest({_HEADER}) AS line
        FROM (SELECT unit, unnest(generate_series(first_page, last_page)) AS page FROM reasons)),
    details AS (
        SELECT unit, page, line_no, {" || ".join(map(pad, _DETAIL_FIELDS, _WIDTHS))} AS line
        FROM placed
        UNION ALL
        SELECT unit, page, line_no + 1, repeat(' ', 27) || {pad("custname", 40)}
        FROM placed WHERE height = 2),
    footers AS (
        SELECT unit, last_page AS page, (7 + n_records % capacity * height + below)::INT AS line_no,
               if(below = 1, 'TOTAL RECORDS = ' || n_records, '') AS line
        FROM (SELECT *, unnest(range(if(is_last, 2, 3))) AS below FROM reasons))"""


_REPORT_LINES = "FROM headers UNION ALL FROM details UNION ALL FROM footers"
FULL_REPORT_CTES = build_report_ctes("'all'")

EXCEPTION_REPORT = (
    f"WITH {FULL_REPORT_CTES} SELECT page, line_no, line FROM ({_REPORT_LINES})"
)

UNIT_REPORTS = f"""
WITH {build_report_ctes("orgid")} SELECT unit AS orgid, page, line_no, line FROM ({_REPORT_LINES})
"""

PAGE_HEADERS = f"WITH {FULL_REPORT_CTES} SELECT page, line_no, line FROM headers"

REASON_PAGES = f"""
WITH {FULL_REPORT_CTES} SELECT remarks, n_records, first_page, last_page FROM reasons
"""

NOTICE_LINES = f"""unnest(range(1, 12))::INT AS line_no,
    unnest({_HEADER} || list_transform(
        [repeat('*', 32), '', '       NO RECORDS TODAY', '', repeat('*', 32)],
        lambda inside: printf('%45s%-32s*', '*', inside))) AS line"""

EMPTY_NOTICES = f"""
SELECT orgid, {NOTICE_LINES}
FROM (SELECT orgid, 1 AS page FROM staff_not_found WHERE orgid IS NOT NULL
      EXCEPT SELECT orgid, 1 FROM staff_not_found WHERE batch_date = {BATCH_DATE})
"""

BATCH_COUNTS = """
SELECT feed, batch_date, count(*) AS n_rows, count(DISTINCT staffid) AS n_staff
FROM (SELECT 'staff_not_found' AS feed, batch_date, staffid FROM staff_not_found
      UNION ALL SELECT 'staff_matched', batch_date, staffid FROM staff_matched)
GROUP BY feed, batch_date
"""

EXCEPTION_DELTA = f"""
WITH earlier AS (SELECT {COLUMNS} FROM ({_DATED_EXCEPTIONS}) WHERE batch_date = DATE '2024-02-29'),
later AS (SELECT {COLUMNS} FROM ({_DATED_EXCEPTIONS}) WHERE batch_date = {BATCH_DATE})
SELECT *, 'new' AS status FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'cleared' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'open' FROM (FROM earlier INTERSECT FROM later)
"""

EXCEPTION_AGING = f"""
WITH batches AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date DESC) AS age
    FROM (SELECT batch_date FROM staff_not_found UNION SELECT batch_date FROM staff_matched)),
listings AS (
    SELECT *, age + row_number() OVER (PARTITION BY staffid, remarks ORDER BY batch_date) AS run
    FROM (SELECT DISTINCT staffid, remarks, batch_date FROM ({_DATED_EXCEPTIONS}))
    JOIN batches USING (batch_date) WHERE staffid IS NOT NULL)
SELECT staffid, remarks, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(*)::INT AS n_batches, min(age) = 1 AS still_open
FROM listings GROUP BY staffid, remarks, run
"""

DISCREPANCY_GRADES = f"""
SELECT hrname, custname, n_rows, {edit_distance("a", "b")} AS distance,
       CASE WHEN distance = 0 THEN 'format'
            WHEN list_sort(string_split(a, ' ')) = list_sort(string_split(b, ' ')) THEN 'word_order'
            WHEN distance <= 2 THEN 'spelling' ELSE 'other' END AS grade
FROM (SELECT hrname, custname, {normalize_name("hrname")} AS a, {normalize_name("custname")} AS b,
             count(*) AS n_rows
      FROM staff_matched WHERE hrname <> custname GROUP BY ALL)
"""

CUSTOMER_CANDIDATES = f"""
WITH staff AS (
    SELECT DISTINCT staffid, hrname, {normalize_name("hrname")} AS sought
    FROM staff_not_found WHERE batch_date = {BATCH_DATE}),
customers AS (
    SELECT {extract_line_field(1, 11)} AS custno, arg_min({normalize_name("raw_line[25:64]")}, rec_no) AS custname
    FROM address_lines GROUP BY 1),
near AS MATERIALIZED (
    SELECT * FROM staff JOIN customers ON abs(length(sought) - length(custname)) <= 2
    WHERE '' NOT IN (sought, custno, custname) AND levenshtein(sought, custname) <= 8)
SELECT staffid, hrname,
       row_number() OVER (PARTITION BY staffid, hrname ORDER BY distance, custno)::INT
       AS candidate_no, custno, custname, distance
FROM (SELECT *, {edit_distance("sought", "custname")} AS distance FROM near)
WHERE distance <= 2 QUALIFY candidate_no <= 3
"""

TAG_ERROR_ACCOUNTS = f"""
SELECT custno, n_errors, m.custno IS NOT NULL AS has_staff, staffid, hrname, acctcode, acctnoc
FROM (SELECT trim(custno, ' ') AS custno, count(*) AS n_errors FROM tag_errors GROUP BY 1)
LEFT JOIN (SELECT DISTINCT trim(custno, ' ') AS custno, staffid, hrname, acctcode, acctnoc
           FROM staff_matched WHERE batch_date = {BATCH_DATE}) m USING (custno)
WHERE custno <> ''
"""
