"""Initial load and incremental upserts for the stored address master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from greenbar.functions.text import null_to_empty, truncate_text
from greenbar.operators.columns import project_constants, project_rename
from greenbar.plans.address.legacy import (
    deduplicate_master,
    deduplicate_eligible_slots,
    match_addresses,
    filter_updates,
)
from greenbar.plans.address.rules import (
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.address.slots import extract_cleaned_slots
from greenbar.sources.stored import KeyedTable
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE

STORED_COLUMNS = (
    "addref",
    "custno",
    "city",
    "statex",
    "stateid",
    "zip",
    "zip2",
    "country",
    "outcome",
)


def stored_master(spark: SparkSession, path: str) -> KeyedTable:
    """Open the master table. ``outcome`` is each row's change status since the initial load."""
    schema = StructType([StructField(name, StringType()) for name in STORED_COLUMNS])
    return KeyedTable(spark, path, schema, ["addref"])


def load_master(table: KeyedTable, master: DataFrame) -> None:
    """Overwrite the master table with the first row of each reference."""
    table.replace(project_constants(deduplicate_master(master), {"outcome": "kept"}))


def upsert_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert the updates by reference, truncating values to the update record's field widths.

    An existing reference keeps its owner, state id and postcode extension. The operation is
    idempotent.
    """
    truncated = {
        field.name: truncate_text(field.name, field.width)
        for field in UPDATE_RECORD.fields
    }
    existing_rows = table.read().select(
        "addref", F.col("custno").alias("owner"), "stateid", "zip2", "outcome"
    )
    column_mapping = {
        "addref": "addref",
        "custno": F.coalesce("owner", truncated["custno"]),
        "city": truncated["town"],
        "statex": truncated["state_code"],
        "stateid": null_to_empty("stateid"),
        "zip": truncated["postcode"],
        "zip2": null_to_empty("zip2"),
        "country": truncated["country"],
        "outcome": F.when(F.col("outcome") != "inserted", "updated").otherwise(
            "inserted"
        ),
    }
    table.upsert(
        project_rename(updates.join(existing_rows, "addref", "left"), column_mapping)
    )


def run_master_upsert(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    rules: AddressRules = STANDARD_RULES,
) -> DataFrame:
    """Upsert a feed's updates into the ``stored_master`` table and return its contents.

    The first run initializes the table from ``master_path``; later runs update the existing table.
    """
    table = stored_master(spark, f"{output}/stored_master")
    if not table.exists():
        load_master(table, ADDRESS_MASTER.read(spark, master_path))
    feed = deduplicate_eligible_slots(
        extract_cleaned_slots(PARTY_WIDE.read(spark, party_path)), rules
    )
    matched = match_addresses(feed, table.read().drop("outcome"))
    upsert_updates(table, filter_updates(matched).select(*UPDATE_FIELDS))
    return table.read()
