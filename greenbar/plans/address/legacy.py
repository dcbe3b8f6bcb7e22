"""The address job under the legacy rules, which produce at most one update per address reference.

Text is trimmed before comparison, and nulls are treated as blank. The feed and the master are both
deduplicated to the first row per reference. A reference missing from the master is an update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC
from greenbar.operators.columns import clean_columns
from greenbar.operators.filters import any_differs
from greenbar.operators.grouping import dedup_keep_first
from greenbar.operators.joins import join_match_merge
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    SLOT_RECORD,
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.address.slots import (
    SLOT_FILE,
    SOURCE_ORDER,
    extract_cleaned_slots,
    run_legacy_slot_extract,
    with_text_key,
)
from greenbar.plans.host.convert import read_address_lines
from greenbar.plans.host.layouts import ADDRESS_LINE
from greenbar.sources.files import exists
from greenbar.sources.records import scan_binary_records, sink_fixed_records
from greenbar.sources.tables import ADDRESS_MASTER, MASTER_FIELDS, PARTY_WIDE
from greenbar.sources.text import split_lines
from greenbar.workspace import materialize

UPDATE_FILE = "update_file"
UPDATE_OUTCOMES = ("new", "changed")

# Aliases for master columns whose names would collide with feed columns in a join.
MASTER_ALIASES = {"custno": "master_custno", "country": "master_country"}


def deduplicate_eligible_slots(
    slots: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Keep the first eligible cleaned slot per reference and add the derived comparison columns."""
    # Deduplicate on the master's key format to avoid a second shuffle for the join.
    keyed_slots = with_text_key(rules.eligible(slots))
    return rules.completed(dedup_keep_first(keyed_slots, ["addref"], SOURCE_ORDER))


def deduplicate_master(master: DataFrame) -> DataFrame:
    """Clean the master's text columns and keep the first row per reference."""
    cleaned = clean_columns(master.select("rec_no", *MASTER_FIELDS), MASTER_FIELDS)
    return dedup_keep_first(cleaned, ["addref"], ["rec_no"]).drop("rec_no")


def match_addresses(
    slots: DataFrame, master: DataFrame, how: str = "left"
) -> DataFrame:
    """Join deduplicated slots and master rows, adding ``in_feed``, ``in_master`` and ``outcome``.

    The outcome is 'new', 'changed' or 'unchanged', or 'master_only' in a full join. The join key is
    unique on both sides, so duplicate references in the raw feed cannot skew this join.
    """
    aliased_master = master.withColumnsRenamed(MASTER_ALIASES)
    outcome = (
        F.when(~F.col("in_feed"), "master_only")
        .when(~F.col("in_master"), "new")
        .when(any_differs(COMPARED_COLUMNS.items()), "changed")
        .otherwise("unchanged")
    )
    merged = join_match_merge(
        slots, aliased_master, ["addref"], ("in_feed", "in_master"), how
    )
    return merged.withColumn("outcome", outcome)


def filter_updates(matched: DataFrame) -> DataFrame:
    """Filter matched addresses to those that are new or changed."""
    return matched.filter(F.col("outcome").isin(*UPDATE_OUTCOMES))


def reconcile(
    party: DataFrame,
    master: DataFrame,
    rules: AddressRules = STANDARD_RULES,
    how: str = "left",
) -> DataFrame:
    """Clean and deduplicate the raw party and master tables, then run ``match_addresses``."""
    return match_addresses(
        deduplicate_eligible_slots(extract_cleaned_slots(party), rules),
        deduplicate_master(master),
        how,
    )


def address_updates(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return the six update fields of every address that is new or differs from the master."""
    return filter_updates(reconcile(party, master, rules)).select(*UPDATE_FIELDS)


def run_address_job(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    rules: AddressRules = STANDARD_RULES,
) -> DataFrame:
    """Reconcile two Parquet tables and write ``update_file`` as text lines sorted by reference."""
    party = PARTY_WIDE.read(spark, party_path)
    master = ADDRESS_MASTER.read(spark, master_path)
    return _publish(address_updates(party, master, rules), output, code_page=None)


def run_host_match(
    spark: SparkSession,
    slot_file: str,
    lines_path: str,
    output: str,
    text_file: bool = False,
    rules: AddressRules = STANDARD_RULES,
    code_page: str = EBCDIC,
) -> DataFrame:
    """Reconcile a slot file with a fixed-width master and write ``update_file`` in host format."""
    records = scan_binary_records(spark, slot_file, SLOT_RECORD, code_page)
    slots = records.withColumn("slot", F.lit(1))
    master = split_lines(read_address_lines(spark, lines_path, text_file), ADDRESS_LINE)
    matched = match_addresses(
        deduplicate_eligible_slots(slots, rules), deduplicate_master(master)
    )
    return _publish(filter_updates(matched).select(*UPDATE_FIELDS), output, code_page)


def run_host_address_job(
    spark: SparkSession,
    party_path: str,
    lines_path: str,
    output: str,
    flat_file: bool = False,
    text_file: bool = False,
    restart: bool = False,
    rules: AddressRules = STANDARD_RULES,
    code_page: str = EBCDIC,
) -> DataFrame:
    """Run both steps on the raw mainframe files: extract the slot file, then reconcile it.

    With ``restart``, a completed slot file from a previous run is reused.
    """
    slot_file = f"{output}/{SLOT_FILE}"
    if not (restart and exists(spark, slot_file)):
        run_legacy_slot_extract(spark, party_path, output, flat_file, code_page)
    return run_host_match(
        spark, slot_file, lines_path, output, text_file, rules, code_page
    )


def _publish(updates: DataFrame, output: str, code_page: str | None) -> DataFrame:
    # Materialize first: a sorted write evaluates its input twice, once to sample and once to sort.
    updates = materialize(updates)
    sink_fixed_records(
        updates, f"{output}/{UPDATE_FILE}", UPDATE_RECORD, ["addref"], code_page
    )
    return updates.withColumn("line", UPDATE_RECORD.fixed_line())
