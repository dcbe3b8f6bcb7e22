"""Ingestion jobs over a data directory. Each writes its output to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans.host.convert import run_address_conversion, run_party_conversion
from greenbar.plans.host.defects import run_defect_check
from greenbar.sources.tables import ADDRESS_LINES, PARTY_RECORDS
from greenbar.workspace import new_run_dir


def party_records_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw party records to a five-slot table, decoding EBCDIC text and packed decimals."""
    output = new_run_dir(spark, "party_conversion")
    return run_party_conversion(spark, PARTY_RECORDS.path(data_dir), output)


def address_lines_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fixed-width address file to a table."""
    output = new_run_dir(spark, "address_conversion")
    return run_address_conversion(spark, ADDRESS_LINES.path(data_dir), output)


def host_record_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated records, invalid packed decimals and non-numeric keys in the raw files."""
    input_paths = PARTY_RECORDS.path(data_dir), ADDRESS_LINES.path(data_dir)
    return run_defect_check(spark, *input_paths, new_run_dir(spark, "defect_check"))
