"""Unpivot party records, which have five customer slots, to one row per populated slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC
from greenbar.functions.text import null_to_empty, clean_text
from greenbar.operators.columns import clean_columns
from greenbar.operators.filters import ComparisonMode
from greenbar.operators.reshape import unpivot_slots
from greenbar.plans.address.rules import SLOT_LINE, SLOT_RECORD
from greenbar.plans.host.convert import read_party_records
from greenbar.plans.host.layouts import PARTY_RECORD
from greenbar.sources.files import publish_outputs, publishing
from greenbar.sources.parquet import scan_output, sink_parquet
from greenbar.sources.records import (
    decode_records,
    short_records,
    sink_fixed_records,
    filter_complete_records,
)
from greenbar.sources.tables import N_SLOTS, PARTY_WIDE, SLOT_FIELDS, SLOT_TEXT
from greenbar.sources.text import sink_padded_text
from greenbar.workspace import materialize

SOURCE_ORDER = ("rec_no", "slot")
SLOT_ADDRESS = ("town", "postcode", "state_id")
SLOT_FILE = "slot_file"


def extract_cleaned_slots(
    party_df: DataFrame,
    keep: Sequence[str] = ("rec_no",),
    fields: Sequence[str] = SLOT_FIELDS,
) -> DataFrame:
    """Return slots with a non-blank ``custno``, trimming text and replacing null text with ''.

    Only ``fields`` are read, and they must include ``custno``.
    """
    slots_df = unpivot_slots(
        party_df, fields, N_SLOTS, "custno", ComparisonMode.LEGACY, keep
    )
    return clean_columns(slots_df, (name for name in fields if name in SLOT_TEXT))


def extract_raw_slots(
    party_df: DataFrame, keep: Sequence[str] = ("rec_no",)
) -> DataFrame:
    """Return slots whose ``custno`` is neither null nor '', without cleaning their values."""
    return unpivot_slots(
        party_df, SLOT_FIELDS, N_SLOTS, "custno", ComparisonMode.SQL, keep
    )


def with_text_key(df: DataFrame) -> DataFrame:
    """Convert a numeric ``addref`` to the master's zero-padded string format, with null as ''."""
    if dict(df.dtypes)["addref"] == "string":
        return df
    return df.withColumn("addref", null_to_empty(SLOT_RECORD["addref"].text()))


def find_shifted_values(party_df: DataFrame) -> DataFrame:
    """Return values that change when the converted job's slot file is read back as fixed-width.

    Fields in that file are never truncated, so an overflowing value shifts all subsequent fields.
    """
    lines_df = extract_raw_slots(party_df).withColumn("line", SLOT_LINE.padded_line())
    field_structs = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            clean_text(field.text()).alias("written"),
            field.read_text("line").alias("read_back"),
        )
        for field in SLOT_LINE.fields
    )
    overflow = F.greatest(
        *(F.length(field.text()) - field.width for field in SLOT_LINE.fields)
    )
    comparison_df = lines_df.filter(overflow > 0).select(
        *SOURCE_ORDER, F.inline(F.array(*field_structs))
    )
    return comparison_df.filter(F.col("written") != F.col("read_back"))


def run_legacy_slot_extract(
    spark: SparkSession,
    party_path: str,
    output: str,
    flat_file: bool = False,
    code_page: str = EBCDIC,
) -> DataFrame:
    """Unpivot raw party records to ``slot_file``, one host record per populated slot.

    Source order is preserved, and truncated input records go to the ``short_records`` table.
    Returns the slot records as fixed-width lines.
    """
    raw_df = read_party_records(spark, party_path, flat_file)
    decoded_df = materialize(decode_records(raw_df, PARTY_RECORD, code_page))
    slots_df = extract_cleaned_slots(filter_complete_records(decoded_df))
    writers = {
        SLOT_FILE: lambda path: sink_fixed_records(
            slots_df, path, SLOT_RECORD, SOURCE_ORDER, code_page
        ),
        "short_records": lambda path: sink_parquet(short_records(decoded_df), path),
    }
    publish_outputs(spark, output, writers)
    return slots_df.select(*SOURCE_ORDER, SLOT_RECORD.fixed_line().alias("line"))


def sink_converted_slots(slots_df: DataFrame, output: str) -> DataFrame:
    """Write the ``slots`` table and the ``slot_lines`` text output, and return the table.

    The text is generated from the written table, so party records are read and unpivoted only once.
    """
    spark = slots_df.sparkSession
    path = f"{output}/slots"
    with publishing(spark, path) as staging_path:
        slots_df.write.parquet(staging_path)
        staged_df = scan_output(spark, staging_path, slots_df.schema)
        sink_padded_text(staged_df, f"{output}/slot_lines", SLOT_LINE)
    return scan_output(spark, path, slots_df.schema)


def run_converted_slot_extract(
    spark: SparkSession, party_path: str, output: str
) -> DataFrame:
    """Unpivot the party table to the ``slots`` table and the ``slot_lines`` text output.

    The table contains the five slot fields, followed by the source record and slot numbers.
    """
    slots_df = extract_raw_slots(PARTY_WIDE.read(spark, party_path))
    written_df = sink_converted_slots(
        slots_df.select(*SLOT_FIELDS, *SOURCE_ORDER), output
    )
    return written_df.select(*slots_df.columns, SLOT_LINE.padded_line().alias("line"))
