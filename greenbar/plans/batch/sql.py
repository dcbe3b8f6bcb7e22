"""DuckDB reference SQL for the expected results of the nightly batch control queries."""

from greenbar.plans.address.sql import HOST_UPDATES, LEGACY_SLOT_FILE
from greenbar.plans.branch.sql import LISTING_LINES
from greenbar.plans.phone.sql import ANNIVERSARY_EXTRACT
from greenbar.plans.sql import BATCH_DATE
from greenbar.plans.staff.sql import EXCEPTION_REPORT

_N_LINES = "coalesce(sum(len(string_split(line, chr(10)))), 0)::BIGINT"

CONTROL_COUNTS = f"""
SELECT job, {BATCH_DATE} AS batch_date, n_records, n_read_back FROM (
    SELECT 'slot_extract_legacy' AS job, count(*) AS n_records, count(*) AS n_read_back
    FROM ({LEGACY_SLOT_FILE})
    UNION ALL SELECT 'address_updates_host', count(*), count(*) FROM ({HOST_UPDATES})
    UNION ALL SELECT 'staff_exception_report', count(*), {_N_LINES} FROM ({EXCEPTION_REPORT})
    UNION ALL SELECT 'phone_anniversary', count(*), count(*) FROM ({ANNIVERSARY_EXTRACT})
    UNION ALL SELECT 'branch_listing', count(*), {_N_LINES} FROM ({LISTING_LINES}))
"""

DELIVERY_STATUS = f"""
WITH days AS (
    SELECT generate_series::DATE AS delivery_date
    FROM generate_series(DATE '2023-09-30', {BATCH_DATE}, INTERVAL 1 DAY)),
due AS (
    SELECT 'party_wide' AS feed, * FROM days WHERE delivery_date >= DATE '2024-02-25'
    UNION ALL SELECT unnest(['staff_not_found', 'staff_matched']), * FROM days
    WHERE delivery_date = last_day(delivery_date)),
delivered AS (
    SELECT 'party_wide' AS feed, load_date AS delivery_date, count(*) AS n
    FROM party_wide GROUP BY ALL
    UNION ALL SELECT 'staff_not_found', batch_date, count(*) FROM staff_not_found GROUP BY ALL
    UNION ALL SELECT 'staff_matched', batch_date, count(*) FROM staff_matched GROUP BY ALL)
SELECT feed, delivery_date, coalesce(n, 0) AS n_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN due.feed IS NULL THEN 'unexpected' ELSE 'ok' END
       AS status,
       n IS NULL AND delivery_date = {BATCH_DATE} AS blocks_run
FROM due FULL JOIN delivered USING (feed, delivery_date)
"""
