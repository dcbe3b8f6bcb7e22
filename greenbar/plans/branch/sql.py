"""DuckDB reference SQL for the expected contents of the branch directory report."""

from greenbar.plans.sql import pad

FIRST_LINE = f"""concat_ws('  ', {pad("brnbr", 7, "lpad")}, {pad("brabbrv", 3)},
    {pad("brname", 20)}, {pad("addr1", 35)}, {pad("phone", 11)}, {pad("brstcode", 3, "lpad")})"""

LISTING_LINES = f"""
SELECT 3 * branch_no - unnest([2, 1, 0]) AS line_no,
       unnest([{FIRST_LINE}, repeat(' ', 45) || {pad("addr2", 35)},
               repeat(' ', 45) || {pad("addr3", 35)}]) AS line
FROM (SELECT *, row_number() OVER (
          ORDER BY brnbr, brabbrv, brname, addr1, addr2, addr3, phone, brstcode) AS branch_no
      FROM branches)
"""
