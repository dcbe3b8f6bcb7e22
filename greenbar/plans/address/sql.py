"""DuckDB reference SQL for the expected results of the address queries."""

from greenbar.plans.address.rules import STATE_CODES
from greenbar.plans.host.sql import DECODED_PARTY_RECORDS, SPLIT_ADDRESS_LINES
from greenbar.plans.sql import (
    clean,
    clean_columns,
    edit_distance,
    fit,
    extract_line_field,
    pad,
    upper,
    zero_filled,
)


def unpivot_slots_sql(party_table: str, id_columns: str = "rec_no") -> str:
    """Build SQL that unpivots all five slots of each record, including empty slots."""
    return " UNION ALL ".join(
        f"""SELECT {id_columns}, {n} AS slot, custno{n} AS custno, town{n} AS town,
                   postcode{n} AS postcode, state_id{n} AS state_id, addref{n} AS addref
            FROM {party_table}""" for n in range(1, 6)
    )


def _select_first_per_reference(master_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT rec_no,
               {clean_columns("custno", "addref", "city", "statex", "stateid", "zip", "zip2", "country")}
        FROM {master_table})
    QUALIFY row_number() OVER (PARTITION BY addref ORDER BY rec_no) = 1"""


def _truncate_and_trim(value: str, width: int) -> str:
    return f"trim({value}[1:{width}], ' ')"


STATE_CODE = f"MAP {STATE_CODES}[state_id]"
ALL_SLOTS = unpivot_slots_sql("party_wide", "rec_no, load_date, captured_at")

_MATCHING = f"""
eligible AS (
    SELECT *, coalesce({STATE_CODE}, '') AS state_code, 'MALAYSIA' AS country
    FROM slots WHERE custno <> '' AND state_id NOT IN ('', '17')),
kept AS (
    SELECT * FROM eligible
    QUALIFY row_number() OVER (PARTITION BY addref ORDER BY rec_no, slot) = 1),
matched AS (
    SELECT k.*, m.custno AS master_custno, city, zip, statex, m.country AS master_country,
           CASE WHEN m.addref IS NULL THEN 'new'
                WHEN (town, postcode, state_code, k.country) = (city, zip, statex, m.country)
                THEN 'unchanged' ELSE 'changed' END AS outcome
    FROM kept k LEFT JOIN master m ON k.addref = m.addref),
updates AS (SELECT * FROM matched WHERE outcome <> 'unchanged')"""

LEGACY_STAGES = f"""
slots AS (
    SELECT rec_no, load_date, captured_at, slot,
           {clean_columns("custno", "town", "postcode", "state_id")},
           coalesce({zero_filled("addref")}, '') AS addref
    FROM ({ALL_SLOTS})),
master AS ({_select_first_per_reference("address_master")}),
{_MATCHING}"""

_UPDATE_RECORDS = f"""
SELECT custno, addref, town, state_code, postcode, country,
       {fit("custno", 11)} || {fit("addref", 11)} || {fit("town", 25)} || {fit("state_code", 3)}
       || {fit("postcode", 5)} || {fit("country", 10)} || repeat(' ', 135) AS line
FROM updates"""

FIRST_PARTY_RECORDS = """
SELECT * EXCLUDE (load_date, captured_at) FROM party_wide ORDER BY rec_no LIMIT 5
"""

HOST_SLOTS = f"""
WITH decoded AS MATERIALIZED ({DECODED_PARTY_RECORDS})
SELECT * FROM ({unpivot_slots_sql("decoded")}) WHERE custno <> ''
"""

SLOT_RECORD = f"""{fit("custno", 11)} || {fit("town", 30)} || ' ' || {fit("postcode", 5)}
    || {fit("state_id", 2)}
    || if(length({zero_filled("addref")}) = 11, {zero_filled("addref")}, repeat(' ', 11))
    || repeat(' ', 140)"""

LEGACY_SLOT_FILE = f"SELECT rec_no, slot, {SLOT_RECORD} AS line FROM ({HOST_SLOTS})"

CONVERTED_SLOTS = f"""
SELECT *, {pad("custno", 11)} || {pad("town", 30)} || {pad("postcode", 5)} || {pad("state_id", 2)}
          || {pad(zero_filled("addref"), 11)} AS line
FROM ({unpivot_slots_sql("party_wide")}) WHERE custno <> ''
"""

SHIFTED_VALUES = f"""
SELECT * FROM (
    SELECT rec_no, slot,
           unnest(['custno', 'town', 'postcode', 'state_id', 'addref']) AS field_name,
           unnest([{clean("custno")}, {clean("town")}, {clean("postcode")}, {clean("state_id")},
                   {clean(zero_filled("addref"))}]) AS written,
           unnest([{extract_line_field(1, 11, "line")}, {extract_line_field(12, 30, "line")},
                   {extract_line_field(42, 5, "line")}, {extract_line_field(47, 2, "line")},
                   {extract_line_field(49, 11, "line")}]) AS read_back
    FROM ({CONVERTED_SLOTS}))
WHERE written <> read_back
"""

LEGACY_UPDATES = f"WITH {LEGACY_STAGES} {_UPDATE_RECORDS}"

HOST_UPDATES = f"""
WITH slots AS (
    SELECT rec_no, slot, {extract_line_field(1, 11, "line")} AS custno,
           {extract_line_field(12, 30, "line")} AS town, {extract_line_field(43, 5, "line")} AS postcode,
           {extract_line_field(48, 2, "line")} AS state_id, {extract_line_field(50, 11, "line")} AS addref
    FROM ({LEGACY_SLOT_FILE})),
master AS ({_select_first_per_reference(f"({SPLIT_ADDRESS_LINES})")}),
{_MATCHING}
{_UPDATE_RECORDS}
"""

NUMERIC_KEY_MASTER = """
SELECT * REPLACE (try_cast(trim(addref, ' ') AS BIGINT) AS addref) FROM address_master
WHERE regexp_full_match(trim(addref, ' '), '-?[0-9]{1,18}')
"""

CONVERTED_FEED = f"""
SELECT custno, addref, town, {STATE_CODE} AS state_code, postcode, 'MALAYSIA' AS country
FROM ({ALL_SLOTS}) WHERE custno <> '' AND state_id <> '17' AND state_id <> '  '
"""

CONVERTED_UPDATES = f"""
SELECT DISTINCT *,
       {pad("custno", 11)} || {pad("addref", 11)} || {pad("town", 25)} || {pad("state_code", 3)}
       || {pad("postcode", 5)} || {pad("country", 10)} AS line
FROM ({CONVERTED_FEED}) f
WHERE EXISTS (
    SELECT 1 FROM ({NUMERIC_KEY_MASTER}) m
    WHERE m.addref = f.addref
      AND (town <> city OR postcode <> zip OR state_code <> statex OR f.country <> m.country))
"""

RULE_PARITY = f"""
WITH converted AS (
    SELECT {zero_filled("addref")} AS addref, {clean_columns("custno", "town", "state_code", "postcode")}
    FROM ({CONVERTED_UPDATES}))
SELECT coalesce(l.addref, c.addref) AS addref,
       count(DISTINCT l.addref) AS legacy_rows, count(c.addref) AS sql_rows,
       CASE WHEN sql_rows = 0 THEN 'legacy_only' WHEN legacy_rows = 0 THEN 'sql_only'
            WHEN NOT bool_or((l.custno, l.town, l.state_code, l.postcode)
                             = (c.custno, c.town, c.state_code, c.postcode)) THEN 'different'
            WHEN sql_rows = 1 THEN 'same' ELSE 'extra_rows' END AS verdict
FROM ({LEGACY_UPDATES}) l FULL JOIN converted c ON l.addref = c.addref GROUP BY 1
"""

PARITY_CAUSES = f"""
WITH {LEGACY_STAGES},
stored AS (SELECT *, {STATE_CODE} AS state_code FROM ({ALL_SLOTS})),
numbered AS (
    SELECT n.*, {clean("m.addref")} AS text_key
    FROM ({NUMERIC_KEY_MASTER}) n JOIN address_master m USING (rec_no)),
first_givers AS (
    SELECT * FROM stored WHERE custno <> '' AND state_id NOT IN ('17', '  ')
    QUALIFY row_number() OVER (
        PARTITION BY custno, addref, town, state_code, postcode ORDER BY rec_no, slot) = 1),
converted AS (
    SELECT f.rec_no, f.slot, coalesce(f.state_code, '') AS state_code,
           bool_or(n.rec_no IN (SELECT rec_no FROM master)
                   AND text_key = {zero_filled("f.addref")}) AS by_kept_row,
           bool_or(text_key = {zero_filled("f.addref")}) AS by_text_key
    FROM first_givers f JOIN numbered n USING (addref)
    WHERE town <> city OR postcode <> zip OR f.state_code <> statex OR country <> 'MALAYSIA'
    GROUP BY 1, 2, 3),
as_cleaned AS (SELECT * FROM converted JOIN slots USING (rec_no, slot))
SELECT c.addref, 'sql' AS only_in,
       CASE WHEN c.custno = '' OR c.state_id = '' THEN 'blank_slot'
            WHEN e.rec_no IS NULL THEN 'padded_state'
            WHEN (e.custno, e.town, e.state_code, e.postcode)
                 <> (k.custno, k.town, k.state_code, k.postcode) THEN 'other_slot'
            WHEN outcome <> 'unchanged' THEN 'padded_state'
            WHEN by_kept_row THEN 'padding' WHEN by_text_key THEN 'repeated_master'
            ELSE 'key_form' END AS cause,
       count(*) AS n_rows
FROM as_cleaned c ANTI JOIN updates USING (addref, custno, town, state_code, postcode)
LEFT JOIN eligible e ON e.rec_no = c.rec_no AND e.slot = c.slot
LEFT JOIN matched k ON k.addref = c.addref GROUP BY ALL
UNION ALL
SELECT u.addref, 'legacy',
       CASE WHEN n.addref IS NULL THEN if(outcome = 'new', 'not_in_master', 'key_form')
            WHEN outcome = 'new' THEN 'key_form'
            WHEN u.state_code <> coalesce(s.state_code, '') THEN 'padded_state'
            ELSE 'missing_value' END, 1
FROM updates u ANTI JOIN as_cleaned USING (addref, custno, town, state_code, postcode)
JOIN stored s ON s.rec_no = u.rec_no AND s.slot = u.slot
LEFT JOIN (SELECT DISTINCT addref FROM numbered) n ON n.addref = s.addref
"""

REKEYED_MASTER = f"""
SELECT rec_no, new_key AS addref,
       CASE WHEN old_key = '' THEN 'missing' WHEN new_key IS NULL THEN 'invalid'
            WHEN m.addref = new_key THEN 'unchanged' ELSE 'rewritten' END AS outcome,
       if(new_key IS NULL, NULL, min(rec_no) OVER same_key) AS first_rec_no,
       new_key IS NOT NULL AND count(DISTINCT old_key) OVER same_key > 1 AS collides
FROM (SELECT *, {clean("addref")} AS old_key FROM address_master) m
LEFT JOIN (SELECT rec_no, {zero_filled("addref")} AS new_key FROM ({NUMERIC_KEY_MASTER}))
USING (rec_no)
WINDOW same_key AS (PARTITION BY new_key)
"""


def _truncate_address_fields(*columns: str) -> str:
    return f"[{', '.join(map(_truncate_and_trim, columns, (25, 3, 5, 10)))}]"


CONFIRMED_UPDATES = f"""
WITH {LEGACY_STAGES},
sent AS (
    SELECT addref, custno, {_truncate_address_fields("town", "state_code", "postcode", "country")} AS wanted,
           if(outcome = 'new', NULL, {_truncate_address_fields("city", "statex", "zip", "master_country")})
           AS earlier
    FROM updates),
unloaded AS (
    SELECT addref, {_truncate_address_fields("city", "statex", "zip", "country")} AS later
    FROM ({_select_first_per_reference(f"({SPLIT_ADDRESS_LINES})")}))
SELECT addref, custno,
       CASE WHEN later IS NULL THEN if(earlier IS NULL, 'not_inserted', 'closed')
            WHEN later = wanted THEN if(later = earlier, 'no_effect', 'applied')
            ELSE if(later = earlier, 'pending', 'diverged') END AS status,
       later[1] AS later_city, later[2] AS later_statex, later[3] AS later_zip,
       later[4] AS later_country, status IN ('not_inserted', 'pending') AS resend
FROM sent LEFT JOIN unloaded USING (addref)
"""

STAGE_PREVIEWS = f"""
WITH {LEGACY_STAGES}
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY addref)::INT AS pos, * EXCLUDE stage
FROM (
    SELECT 'feed' AS stage, custno, addref, town, state_code, postcode, country FROM kept
    UNION ALL SELECT 'updates', custno, addref, town, state_code, postcode, country FROM updates
    UNION ALL SELECT 'master', custno, addref, city, statex, zip, country FROM master)
QUALIFY pos <= if(stage = 'updates', 50, 5)
"""

KEY_OUTCOMES = f"""
WITH {LEGACY_STAGES}
SELECT addref, true AS in_feed, outcome <> 'new' AS in_master, custno AS feed_custno, town,
       master_custno, city, outcome
FROM matched
UNION ALL
SELECT addref, false, true, NULL, NULL, custno, city, 'master_only'
FROM master ANTI JOIN kept USING (addref)
"""

_SLOT_OUTCOMES = (
    "unused",
    "no_state",
    "excluded",
    "repeated",
    "new",
    "changed",
    "unchanged",
)
_SLOT_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _SLOT_OUTCOMES
)

CONTROL_TOTALS = f"""
WITH {LEGACY_STAGES}
SELECT load_date, count(DISTINCT rec_no) AS n_records, {_SLOT_OUTCOME_COUNTS}
FROM (
    SELECT s.load_date, rec_no,
           CASE WHEN s.custno = '' THEN 'unused' WHEN s.state_id = '' THEN 'no_state'
                WHEN s.state_id = '17' THEN 'excluded'
                ELSE coalesce(outcome, 'repeated') END AS fate
    FROM slots s LEFT JOIN matched USING (rec_no, slot))
GROUP BY load_date
"""

UPDATE_RATES = f"""
WITH {LEGACY_STAGES}
SELECT grain, state_code, postcode, count(*) AS n_addresses,
       count(*) FILTER (outcome = 'new') AS n_new,
       count(*) FILTER (outcome = 'changed') AS n_changed,
       (n_new + n_changed) / n_addresses AS update_rate
FROM (
    SELECT 'postcode' AS grain, state_code, postcode, outcome FROM matched
    UNION ALL SELECT 'state', state_code, NULL, outcome FROM matched
    UNION ALL SELECT 'all', NULL, NULL, outcome FROM matched)
GROUP BY grain, state_code, postcode
"""

CHANGE_DETAILS = f"""
WITH {LEGACY_STAGES}
SELECT addref, field_name, old_value, new_value,
       CASE WHEN outcome = 'new' THEN 'new_key' WHEN old_value = '' THEN 'filled'
            WHEN new_value = '' THEN 'cleared'
            WHEN rtrim(left(new_value, width), ' ') = old_value THEN 'too_long'
            WHEN {upper("new_value")} = {upper("old_value")} THEN 'case_only'
            ELSE 'changed' END AS kind
FROM (
    SELECT addref, outcome, unnest(['town', 'postcode', 'state_code', 'country']) AS field_name,
           unnest([city, zip, statex, master_country]) AS old_value,
           unnest([town, postcode, state_code, country]) AS new_value,
           unnest([25, 5, 3, 10]) AS width
    FROM updates)
WHERE old_value IS DISTINCT FROM new_value
"""

UPDATE_REPORT_DETAILS = f"""
WITH RECURSIVE {LEGACY_STAGES},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY addref) AS n,
           if(outcome = 'new', 1, 2) AS height
    FROM updates),
counters(state_code, n, breaks, counter) AS (
    SELECT DISTINCT state_code, 1, 0, 9 FROM numbered
    UNION ALL
    SELECT state_code, n + 1, breaks + (counter + height >= 40)::INT,
           if(counter + height >= 40, 9, counter + height)
    FROM counters JOIN numbered USING (state_code, n)),
starts AS (
    SELECT state_code, sum(max(breaks) + 1) OVER (ORDER BY state_code) - max(breaks) AS first_page
    FROM counters GROUP BY state_code),
placed AS (
    SELECT (first_page + breaks)::BIGINT AS page, counter - 2 AS line_no, numbered.*
    FROM numbered JOIN counters USING (state_code, n) JOIN starts USING (state_code))
SELECT page, line_no, state_code, addref,
       {fit("custno", 11)} || {fit("addref", 11)} || {fit("town", 25)} || {fit("state_code", 3)}
       || {fit("postcode", 5)} || {fit("country", 10)} AS line
FROM placed
UNION ALL
SELECT page, line_no + 1, state_code, addref,
       repeat(' ', 22) || {fit("city", 25)} || {fit("statex", 3)} || {fit("zip", 5)}
       || {fit("master_country", 10)}
FROM placed WHERE height = 2
"""

UPSERTED_MASTER = f"""
WITH {LEGACY_STAGES}
SELECT addref, coalesce(m.custno, {_truncate_and_trim("u.custno", 11)}) AS custno,
       {_truncate_and_trim("town", 25)} AS city, state_code AS statex, coalesce(stateid, '') AS stateid,
       {_truncate_and_trim("postcode", 5)} AS zip, coalesce(zip2, '') AS zip2, u.country,
       if(outcome = 'new', 'inserted', 'updated') AS outcome
FROM updates u LEFT JOIN master m USING (addref)
UNION ALL
SELECT addref, custno, city, statex, stateid, zip, zip2, country, 'kept'
FROM master ANTI JOIN updates USING (addref)
"""

DAILY_UPDATES = f"""
WITH RECURSIVE {LEGACY_STAGES},
days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY addref ORDER BY load_date) AS n,
           [town, state_code, postcode, country] AS address
    FROM (SELECT * FROM eligible
          QUALIFY row_number() OVER (PARTITION BY addref, load_date ORDER BY rec_no, slot) = 1)),
mornings(addref, n, held) AS (
    SELECT addref, 1, if(city IS NULL, NULL, [city, statex, zip, m.country])
    FROM kept LEFT JOIN master m USING (addref)
    UNION ALL
    SELECT addref, n + 1,
           if(address = held, held,
              [{_truncate_and_trim("town", 25)}, state_code, {_truncate_and_trim("postcode", 5)}, country])
    FROM mornings JOIN days USING (addref, n))
SELECT load_date, custno, addref, town, state_code, postcode, country, held IS NULL AS is_new
FROM days JOIN mornings USING (addref, n) WHERE address IS DISTINCT FROM held
"""

ADDRESS_VERSIONS = f"""
WITH {LEGACY_STAGES},
marked AS (
    SELECT *, (town, postcode, state_id) IS DISTINCT FROM lag((town, postcode, state_id))
              OVER (PARTITION BY addref ORDER BY captured_at, rec_no, slot) AS moved
    FROM eligible WHERE addref <> '' AND captured_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (moved)
              OVER (PARTITION BY addref ORDER BY captured_at, rec_no, slot) AS version_no
    FROM marked)
SELECT addref, version_no, town, postcode, state_id, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY addref ORDER BY version_no) AS valid_to,
       count(*) AS n_slots
FROM numbered GROUP BY addref, version_no, town, postcode, state_id
"""

FIELD_PROFILE = f"""
WITH cells AS (
    SELECT 'party_wide' AS source_table, rec_no,
           unnest(['custno', 'town', 'postcode', 'state_id']) AS field_name,
           unnest([11, 25, 5, 2]) AS width, unnest([custno, town, postcode, state_id]) AS cell
    FROM (SELECT 1) LEFT JOIN ({ALL_SLOTS}) ON trim(custno, ' ') <> ''
    UNION ALL
    SELECT 'address_master', rec_no,
           unnest(['custno', 'addref', 'city', 'statex', 'stateid', 'zip', 'zip2', 'country']),
           unnest([11, 11, 25, 3, 2, 5, 4, 10]),
           unnest([custno, addref, city, statex, stateid, zip, zip2, country])
    FROM (SELECT 1) LEFT JOIN address_master ON true)
SELECT source_table, field_name, count(rec_no) AS n_values, n_values - count(cell) AS n_null,
       count(*) FILTER (stripped = '') AS n_blank,
       count(*) FILTER (stripped NOT IN ('', cell)) AS n_padded,
       count(*) FILTER (length(stripped) > width) AS n_too_long,
       count(*) FILTER (regexp_matches(cell, '[^ -~]')) AS n_non_ascii,
       count(DISTINCT cell) AS n_distinct, max(length(stripped))::INT AS max_length
FROM (SELECT *, trim(cell, ' ') AS stripped FROM cells) GROUP BY source_table, field_name
"""

MASTER_DUPLICATES = f"""
SELECT addref, rec_no, * EXCLUDE (addref, rec_no) FROM ({_select_first_per_reference("address_master")})
JOIN (
    SELECT addref, count(*) AS n_rows,
           count(DISTINCT (city, statex, stateid, zip, zip2, country)) AS n_variants
    FROM (SELECT {clean_columns("addref", "city", "statex", "stateid", "zip", "zip2", "country")}
          FROM address_master)
    GROUP BY addref) USING (addref)
"""

FEED_CONFLICTS = f"""
WITH {LEGACY_STAGES}
SELECT addref, len(seen) AS n_slots, len(list_distinct(seen)) AS n_variants,
       len(list_filter(seen, lambda address: address <> seen[1])) AS n_disagreeing,
       seen[1][1] AS first_town, seen[1][2] AS first_postcode, seen[1][3] AS first_state_id,
       seen[-1][1] AS last_town, seen[-1][2] AS last_postcode, seen[-1][3] AS last_state_id
FROM (SELECT addref, list([town, postcode, state_id] ORDER BY rec_no, slot) AS seen
      FROM eligible GROUP BY addref)
WHERE n_variants > 1
"""

OWNER_MISMATCHES = f"""
WITH {LEGACY_STAGES}
SELECT addref, e.custno, m.custno AS master_custno, count(*) AS n_slots,
       min(e.rec_no) AS first_rec_no
FROM eligible e
ANTI JOIN (SELECT {clean_columns("addref", "custno")} FROM address_master) USING (addref, custno)
JOIN master m USING (addref)
WHERE addref <> '' GROUP BY ALL
"""

STATE_OUTLIERS = f"""
WITH {LEGACY_STAGES},
counted AS (
    SELECT addref, zip, statex, count(*) OVER (PARTITION BY zip, statex) AS n_usual,
           count(*) OVER (PARTITION BY zip) AS n_addresses
    FROM master WHERE zip <> '' AND statex <> ''),
usual AS (SELECT DISTINCT * EXCLUDE addref FROM counted WHERE 2 * n_usual > n_addresses)
SELECT addref, zip, c.statex, u.statex AS usual_statex, u.n_usual, u.n_addresses
FROM counted c JOIN usual u USING (zip) WHERE c.statex <> u.statex
"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN o.{name} <> n.{name} THEN '{name}' END"
    for name in ("custno", "city", "statex", "stateid", "zip", "zip2", "country")
)

SNAPSHOT_DIFF = f"""
SELECT addref,
       CASE WHEN o.addref IS NULL THEN 'added' WHEN n.addref IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS changed_fields,
       o.city AS old_city, n.city AS new_city, o.zip AS old_zip, n.zip AS new_zip
FROM ({_select_first_per_reference("address_master")}) o
FULL JOIN ({_select_first_per_reference(f"({SPLIT_ADDRESS_LINES})")}) n USING (addref)
WHERE changed_fields IS DISTINCT FROM ''
"""

SPELLING_FIXES = f"""
WITH {LEGACY_STAGES},
towns AS (
    SELECT postcode, town, count(*) AS n_slots FROM slots
    WHERE '' NOT IN (custno, postcode, town) GROUP BY ALL),
spellings AS (
    SELECT {clean("zip")} AS postcode, {upper(clean("city"))} AS suggested_town,
           count(*) AS n_master
    FROM address_master WHERE suggested_town <> '' GROUP BY ALL)
SELECT postcode, town, suggested_town, {edit_distance(upper("town"), "suggested_town")} AS distance,
       n_slots, n_master
FROM towns JOIN spellings USING (postcode) WHERE distance <= 2
QUALIFY town <> suggested_town AND row_number() OVER (
    PARTITION BY postcode, town ORDER BY n_master DESC, distance, suggested_town) = 1
"""

HOT_REFERENCES = f"""
SELECT addref, count(*) AS est_slots, (sum(count(*)) OVER ())::BIGINT AS total_slots
FROM ({ALL_SLOTS}) WHERE trim(custno, ' ') <> '' AND addref IS NOT NULL
GROUP BY addref QUALIFY 500 * est_slots >= total_slots
"""
