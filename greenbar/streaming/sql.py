"""DuckDB reference queries for the streaming jobs' output once all input is processed.

The slot and phone streams match the batch jobs' ``HOST_SLOTS`` and ``CURRENT_PHONES`` queries.
"""

from greenbar.plans.address.sql import LEGACY_STAGES
from greenbar.plans.staff.sql import ALL_EXCEPTIONS

CURRENT_ADDRESS_UPDATES = f"""
WITH {LEGACY_STAGES}
SELECT custno, addref, town, state_code, postcode, country, rec_no, slot FROM updates
"""

LATEST_ADDRESSES = f"""
WITH {LEGACY_STAGES}
SELECT addref, custno, town, state_code, postcode, captured_at, rec_no,
       count(*) OVER (PARTITION BY addref) AS n_slots
FROM eligible WHERE addref <> ''
QUALIFY row_number() OVER (
    PARTITION BY addref ORDER BY captured_at DESC NULLS LAST, rec_no DESC, slot DESC) = 1
"""

FEED_VOLUMES = """
WITH contents AS (
    SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS n_contents
    FROM (SELECT DISTINCT * EXCLUDE (rec_no, load_date) FROM party_wide) GROUP BY 1)
SELECT hour_start, count(*) AS n_records, count(*) FILTER (load_date > captured_at::DATE) AS n_late,
       count(*) - n_contents AS n_resent
FROM party_wide JOIN contents ON date_trunc('hour', captured_at) = hour_start
GROUP BY hour_start, n_contents
"""

EXCEPTION_TOTALS = f"""
SELECT batch_date, remarks, count(*) AS n_records FROM ({ALL_EXCEPTIONS}) GROUP BY ALL
"""
