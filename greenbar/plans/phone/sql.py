"""DuckDB reference SQL for the phone queries."""

from greenbar.plans.sql import BATCH_DATE, extract_digits

DATED_PHONES = """
SELECT *, if(updtyy BETWEEN 1 AND 9999, try(make_date(updtyy, updtmm, updtdd)), NULL) AS upddate
FROM phone_records
"""

_EXTRACT = """bankno, applcode, custno, phonetype, phonepac, phoneprev, indorg, firstdate,
    '0' AS promptno, promtsource, promptdate, prompttime, updsource, upddate, updtime, updoper,
    trxapplcode, trxapplno, newphone AS phonenew"""


def is_due_on(date_expr: str) -> str:
    """Build a SQL predicate that checks whether ``date_expr`` is an anniversary of ``upddate``."""
    return f"strftime(upddate, '%m-%d') = strftime({date_expr}, '%m-%d') AND upddate < {date_expr}"


def _select_date_range(start_date: str, end_date: str) -> str:
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"SELECT unnest({series})::DATE AS batch_date"


ANNIVERSARY_EXTRACT = (
    f"SELECT {_EXTRACT} FROM ({DATED_PHONES}) WHERE {is_due_on(BATCH_DATE)}"
)

ANNIVERSARY_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY custno, due)::INT AS pos, * FROM ({ANNIVERSARY_EXTRACT}) due
QUALIFY pos <= 500
"""

MISSED_EXTRACTS = f"""
SELECT batch_date, {_EXTRACT}
FROM ({_select_date_range("2024-02-25", "2024-03-31")}) JOIN ({DATED_PHONES}) ON {is_due_on("batch_date")}
"""

ANNIVERSARY_CALENDAR = f"""
SELECT batch_date, count(upddate) AS n_records,
       count(DISTINCT nullif(trim(custno, ' '), '')) AS n_customers
FROM ({_select_date_range("2024-04-01", "2025-03-31")}) LEFT JOIN ({DATED_PHONES}) ON {is_due_on("batch_date")}
GROUP BY batch_date
"""

PHONES_AFTER_RESET = f"""
SELECT * EXCLUDE upddate REPLACE (if({is_due_on(BATCH_DATE)}, '0', promptno) AS promptno)
FROM ({DATED_PHONES})
"""

DATE_REJECTS = f"""
SELECT custno, phonetype, phonepac, updtyy, updtmm, updtdd,
       CASE WHEN updtyy IS NULL OR updtmm IS NULL OR updtdd IS NULL THEN 'missing'
            WHEN updtyy NOT BETWEEN 1 AND 9999 THEN 'year'
            WHEN updtmm NOT BETWEEN 1 AND 12 THEN 'month' ELSE 'day' END AS reason
FROM ({DATED_PHONES}) WHERE upddate IS NULL
"""

_VALID_PHONES = f"""
SELECT * REPLACE (trim(custno, ' ') AS custno) FROM ({DATED_PHONES})
WHERE upddate IS NOT NULL AND trim(custno, ' ') <> ''
"""

CURRENT_PHONES = f"""
SELECT custno, phonetype, upddate, updtime, phonepac FROM ({_VALID_PHONES})
QUALIFY row_number() OVER (PARTITION BY custno, phonetype
    ORDER BY upddate DESC, updtime DESC NULLS LAST, phonepac DESC NULLS LAST) = 1
"""

SHARED_NUMBERS = f"""
SELECT {extract_digits("phonepac")} AS phone_number, count(DISTINCT custno) AS n_customers,
       count(*) AS n_phones, min(custno) AS lowest_custno
FROM ({CURRENT_PHONES}) WHERE phone_number <> '' GROUP BY 1 HAVING n_customers >= 2
"""

NUMBER_CHAINS = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT custno, {extract_digits("phoneprev")} AS replaced, {extract_digits("phonepac")} AS replacement
    FROM ({_VALID_PHONES}) WHERE replaced <> '' AND replacement NOT IN ('', replaced)
    QUALIFY row_number() OVER (
        PARTITION BY custno, replaced ORDER BY upddate DESC, replacement DESC) = 1),
walks(custno, visited, reached) AS (
    SELECT custno, [replaced], replacement FROM pointers
    UNION ALL
    SELECT w.custno, list_append(visited, reached), replacement
    FROM walks w JOIN pointers p ON p.custno = w.custno AND replaced = reached
    WHERE NOT list_contains(visited, reached))
SELECT custno, visited[1] AS old_number, if(in_loop, NULL, reached) AS final_number,
       if(in_loop, NULL, len(visited))::INT AS hops, in_loop
FROM (SELECT *, list_contains(visited, reached) AS in_loop FROM walks)
QUALIFY row_number() OVER (PARTITION BY custno, old_number ORDER BY len(visited) DESC) = 1
"""
