"""DuckDB reference SQL for the ingestion queries."""

from greenbar.plans.sql import extract_line_field

_CODE_POINTS = [ord(char) for char in bytes(range(256)).decode("cp037")]


def _extract_hex(start: int, width: int) -> str:
    return f"hex(raw_record[{start}:{start + width - 1}])"


def _decode_text(start: int, width: int) -> str:
    characters = f"""list_transform(
        regexp_extract_all({_extract_hex(start, width)}, '..'),
        lambda byte: chr({_CODE_POINTS}[('0x' || byte)::INT + 1]))"""
    return f"trim(array_to_string({characters}, ''), ' ')"


def _decode_packed_decimal(start: int) -> str:
    hex_expr = _extract_hex(start, 6)
    return f"""CASE WHEN regexp_full_match({hex_expr}, '[0-9]{{11}}[A-F]')
        THEN {hex_expr}[1:11]::BIGINT * if({hex_expr}[12] IN ('B', 'D'), -1, 1) END"""


_SLOT_COLUMNS = ", ".join(
    f"""{_decode_text(1 + 621 * n, 11)} AS custno{n + 1}, {_decode_text(407 + 621 * n, 30)} AS town{n + 1},
        {_decode_text(457 + 621 * n, 5)} AS postcode{n + 1}, {_decode_text(467 + 621 * n, 2)} AS state_id{n + 1},
        {_decode_packed_decimal(8225 + 6 * n)} AS addref{n + 1}"""
    for n in range(5)
)

DECODED_PARTY_RECORDS = f"""
SELECT rec_no, {_SLOT_COLUMNS} FROM party_records WHERE octet_length(raw_record) >= 8254
"""

SPLIT_ADDRESS_LINES = f"""
SELECT rec_no, {extract_line_field(1, 11)} AS custno, {extract_line_field(13, 11)} AS addref,
       {extract_line_field(244, 25)} AS city, {extract_line_field(269, 3)} AS statex,
       {extract_line_field(272, 2)} AS stateid, {extract_line_field(274, 5)} AS zip,
       {extract_line_field(279, 4)} AS zip2, {extract_line_field(283, 10)} AS country
FROM address_lines
"""

_RAW_SLOTS = " UNION ALL ".join(
    f"""SELECT rec_no, {n + 1} AS slot, {_extract_hex(1 + 621 * n, 11)} AS custno,
               {_extract_hex(8225 + 6 * n, 6)} AS addref
        FROM party_records WHERE octet_length(raw_record) >= 8254""" for n in range(5)
)

RECORD_DEFECTS = f"""
SELECT 'party_records' AS source_table, rec_no, 0 AS slot, 'short_record' AS defect,
       octet_length(raw_record)::VARCHAR AS found
FROM party_records WHERE octet_length(raw_record) < 8254
UNION ALL
SELECT 'party_records', rec_no, slot, 'bad_packed', addref FROM ({_RAW_SLOTS})
WHERE custno <> repeat('40', 11) AND NOT regexp_full_match(addref, '[0-9]{{11}}[A-F]')
UNION ALL
SELECT 'address_lines', rec_no, 0, 'short_record', length(raw_line)::VARCHAR
FROM address_lines WHERE length(raw_line) < 282
UNION ALL
SELECT 'address_lines', rec_no, 0, 'bad_key', raw_line[13:23] FROM address_lines
WHERE length(raw_line) >= 282 AND NOT regexp_full_match(raw_line[13:23], '[0-9]{{11}}')
"""
