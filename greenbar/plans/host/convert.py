"""Convert mainframe files to Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC
from greenbar.functions.layout import Layout
from greenbar.plans.host.layouts import ADDRESS_LINE, PARTY_RECORD
from greenbar.sources.files import publish_outputs
from greenbar.sources.parquet import scan_output, sink_parquet
from greenbar.sources.records import (
    decode_records,
    scan_raw_records,
    short_records,
    filter_complete_records,
)
from greenbar.sources.tables import ADDRESS_LINES, PARTY_RECORDS
from greenbar.sources.text import scan_lines, split_lines
from greenbar.workspace import materialize


def read_party_records(
    spark: SparkSession,
    path: str,
    flat_file: bool = False,
    layout: Layout = PARTY_RECORD,
) -> DataFrame:
    """Read ``rec_no`` and ``raw_record`` from Parquet, or from a flat file without terminators."""
    if flat_file:
        return scan_raw_records(spark, path, layout.length)
    return PARTY_RECORDS.read(spark, path)


def read_address_lines(
    spark: SparkSession, path: str, text_file: bool = False
) -> DataFrame:
    """Read ``rec_no`` and ``raw_line`` from Parquet, or from UTF-8 lines that end in LF or CRLF."""
    if not text_file:
        return ADDRESS_LINES.read(spark, path)
    return scan_lines(spark, path).withColumn(
        "raw_line", F.rtrim("raw_line", F.lit("\r"))
    )


def run_party_conversion(
    spark: SparkSession,
    party_path: str,
    output: str,
    flat_file: bool = False,
    layout: Layout = PARTY_RECORD,
    record_length: int | None = None,
    code_page: str = EBCDIC,
) -> DataFrame:
    """Decode raw party records into the ``party`` table; write truncated ones to ``short_records``.

    The raw data is about 30 times the size of the decoded fields, so it is scanned only once.
    """
    layout = Layout(*layout.fields, length=record_length or layout.length)
    raw = read_party_records(spark, party_path, flat_file, layout)
    decoded = materialize(decode_records(raw, layout, code_page))
    party = filter_complete_records(decoded)
    writers = {
        "party": lambda path: sink_parquet(party, path),
        "short_records": lambda path: sink_parquet(short_records(decoded), path),
    }
    publish_outputs(spark, output, writers)
    return scan_output(spark, f"{output}/party", party.schema)


def run_address_conversion(
    spark: SparkSession,
    lines_path: str,
    output: str,
    text_file: bool = False,
    layout: Layout = ADDRESS_LINE,
) -> DataFrame:
    """Parse the fixed-width address file into the ``address_master`` table."""
    master = split_lines(read_address_lines(spark, lines_path, text_file), layout)
    sink_parquet(master, f"{output}/address_master")
    return scan_output(spark, f"{output}/address_master", master.schema)
