"""Verifying address updates against a later snapshot of the master."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.text import truncate_text
from greenbar.plans.address.legacy import deduplicate_master, filter_updates, reconcile
from greenbar.plans.address.rules import (
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.host.convert import read_address_lines
from greenbar.plans.host.layouts import ADDRESS_LINE
from greenbar.sources.records import sink_fixed_records
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE
from greenbar.sources.text import split_lines
from greenbar.workspace import materialize

RESEND_FILE = "resend_file"
OUTSTANDING_STATUSES = ("not_inserted", "pending")

# Maps each address field of an update to its master column.
_ADDRESS_FIELD_MAPPING = {
    "town": "city",
    "state_code": "statex",
    "postcode": "zip",
    "country": "country",
}


def confirm_updates(reconciled_df: DataFrame, later_master: DataFrame) -> DataFrame:
    """Return each update from ``reconcile`` with its ``status`` and address in a later master.

    Addresses are truncated to the record's field widths before comparison. The status is 'applied',
    'pending', 'no_effect' (the truncated update equals the old address), 'diverged' (changed to a
    third value), 'closed' (removed from the master) or 'not_inserted'. Only outstanding updates
    are flagged ``resend``, so a later change from another source is never overwritten.
    """
    old_address = _build_address_struct(["city", "statex", "zip", "master_country"])
    updates = filter_updates(reconciled_df).select(
        *UPDATE_FIELDS, F.when(F.col("in_master"), old_address).alias("old")
    )
    later_addresses = deduplicate_master(later_master).select(
        "addref", _build_address_struct(_ADDRESS_FIELD_MAPPING.values()).alias("later")
    )
    sent = _build_address_struct(_ADDRESS_FIELD_MAPPING)
    old = F.col("old")
    later = F.col("later")
    status = (
        F.when(later.isNull() & old.isNull(), "not_inserted")
        .when(later.isNull(), "closed")
        .when((later == sent) & (later == old), "no_effect")
        .when(later == sent, "applied")
        .when(later == old, "pending")
        .otherwise("diverged")
    )
    return updates.join(later_addresses, "addref", "left").select(
        *UPDATE_FIELDS,
        status.alias("status"),
        *(
            later[name].alias(f"later_{name}")
            for name in _ADDRESS_FIELD_MAPPING.values()
        ),
        status.isin(*OUTSTANDING_STATUSES).alias("resend"),
    )


def run_update_confirmation(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    lines_path: str,
    output: str,
    text_file: bool = False,
    rules: AddressRules = STANDARD_RULES,
) -> DataFrame:
    """Verify updates against a later address file and write outstanding ones to ``resend_file``."""
    party = PARTY_WIDE.read(spark, party_path)
    master = ADDRESS_MASTER.read(spark, master_path)
    later_master = split_lines(
        read_address_lines(spark, lines_path, text_file), ADDRESS_LINE
    )
    status_df = materialize(
        confirm_updates(reconcile(party, master, rules), later_master)
    )
    path = f"{output}/{RESEND_FILE}"
    sink_fixed_records(status_df.filter("resend"), path, UPDATE_RECORD, ["addref"])
    return status_df.select(
        "addref", "custno", *status_df.columns[len(UPDATE_FIELDS) :]
    )


def _build_address_struct(columns: Iterable[str]) -> Column:
    mappings = zip(columns, _ADDRESS_FIELD_MAPPING.items())
    return F.struct(
        *(
            truncate_text(column, UPDATE_RECORD[field].width).alias(name)
            for column, (field, name) in mappings
        )
    )
