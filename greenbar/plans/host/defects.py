"""Detect and quarantine malformed mainframe records so they can be fixed upstream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC
from greenbar.operators.unions import union_aligned
from greenbar.plans.host.convert import read_address_lines, read_party_records
from greenbar.plans.host.layouts import ADDRESS_LINE, PARTY_RECORD
from greenbar.sources.parquet import scan_output, sink_parquet
from greenbar.sources.tables import ADDRESS_LINES, N_SLOTS, PARTY_RECORDS


def find_malformed_party_records(
    records: DataFrame, code_page: str = EBCDIC
) -> DataFrame:
    """Return truncated records and those with an invalid packed ``addref`` in a populated slot."""
    checks = []
    for slot in range(1, N_SLOTS + 1):
        custno = PARTY_RECORD[f"custno{slot}"]
        addref = PARTY_RECORD[f"addref{slot}"]
        is_populated = custno.slice("raw_record") != F.lit(
            (" " * custno.width).encode(code_page)
        )
        is_invalid = addref.read_binary("raw_record").isNull()
        addref_hex = F.hex(addref.slice("raw_record"))
        checks.append(
            F.when(
                is_populated & is_invalid, _build_defect("bad_packed", addref_hex, slot)
            )
        )
    return _filter_malformed(
        records, PARTY_RECORDS.name, "raw_record", PARTY_RECORD.length, checks
    )


def find_malformed_address_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are too short to hold the postcode extension or have a non-numeric key.

    A line may end within the country field, because unloads trim trailing blanks.
    """
    key = ADDRESS_LINE["addref"].slice("raw_line")
    checks = [F.when(key.rlike("[^0-9]"), _build_defect("bad_key", key))]
    return _filter_malformed(
        lines, ADDRESS_LINES.name, "raw_line", ADDRESS_LINE["zip2"].end, checks
    )


def run_defect_check(
    spark: SparkSession,
    party_path: str,
    lines_path: str,
    output: str,
    flat_file: bool = False,
    text_file: bool = False,
    code_page: str = EBCDIC,
) -> DataFrame:
    """Write malformed records unchanged to the ``quarantine`` table; return one row per defect."""
    malformed = union_aligned(
        find_malformed_party_records(
            read_party_records(spark, party_path, flat_file), code_page
        ),
        find_malformed_address_lines(read_address_lines(spark, lines_path, text_file)),
    )
    sink_parquet(malformed, f"{output}/quarantine")
    quarantine = scan_output(spark, f"{output}/quarantine", malformed.schema)
    return quarantine.select("source_table", "rec_no", F.inline("defects"))


def _build_defect(defect_type: str, actual_value: Column, slot: int = 0) -> Column:
    return F.struct(
        F.lit(slot).alias("slot"),
        F.lit(defect_type).alias("defect"),
        actual_value.alias("found"),
    )


def _filter_malformed(
    records: DataFrame,
    source_table: str,
    raw_col: str,
    min_length: int,
    checks: list[Column],
) -> DataFrame:
    """Return malformed records with their ``defects``. Truncated records skip the other checks."""
    length = F.length(raw_col)
    length_defects = F.array(_build_defect("short_record", length.cast("string")))
    defects = F.when(length < min_length, length_defects).otherwise(
        F.array_compact(F.array(*checks))
    )
    malformed = records.filter((length < min_length) | F.coalesce(*checks).isNotNull())
    return malformed.withColumns(
        {"source_table": F.lit(source_table), "defects": defects}
    )
