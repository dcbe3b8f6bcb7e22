"""DuckDB reference SQL for the customer queries that are simple to express in SQL."""

from greenbar.plans.address.sql import LEGACY_UPDATES
from greenbar.plans.phone.sql import ANNIVERSARY_EXTRACT
from greenbar.plans.sql import extract_line_field, normalize_name
from greenbar.plans.staff.sql import SORTED_EXCEPTIONS

WORKLIST = f"""
SELECT trim(custno, ' ') AS custno, count(addref) AS n_address_updates,
       count(upddate) AS n_phone_prompts, count(pos) AS n_staff_exceptions,
       min(upddate) AS oldest_phone_update
FROM (SELECT custno, addref FROM ({LEGACY_UPDATES})
      UNION ALL BY NAME SELECT custno, upddate FROM ({ANNIVERSARY_EXTRACT})
      UNION ALL BY NAME SELECT custno, pos FROM ({SORTED_EXCEPTIONS}))
WHERE trim(custno, ' ') <> '' GROUP BY 1
"""

DUPLICATE_CUSTOMERS = f"""
WITH customers AS MATERIALIZED (
    SELECT custno, zip,
           list_distinct(list_transform(range(1, length(name) - 1), lambda i: name[i:i + 2]))
           AS grams
    FROM (SELECT {extract_line_field(1, 11)} AS custno, {extract_line_field(274, 5)} AS zip,
                 {normalize_name("raw_line[25:64]")} AS name
          FROM address_lines QUALIFY row_number() OVER (PARTITION BY custno ORDER BY rec_no) = 1)
    WHERE custno <> '' AND zip <> '' AND length(name) >= 3)
SELECT a.custno AS custno_a, b.custno AS custno_b, zip,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM customers a JOIN customers b USING (zip) WHERE a.custno < b.custno AND similarity >= 0.6
"""
