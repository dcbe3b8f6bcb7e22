"""Address version history (SCD Type 2) and day-by-day replay of a backlog of feed loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenbar.functions.text import truncate_text
from greenbar.operators.grouping import dedup_keep_first, has_hot_key
from greenbar.operators.runs import collapse_runs
from greenbar.operators.unions import union_all
from greenbar.plans.address.legacy import MASTER_ALIASES, deduplicate_master
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.address.slots import (
    SLOT_ADDRESS,
    SOURCE_ORDER,
    extract_cleaned_slots,
    with_text_key,
)
from greenbar.sources.files import exists
from greenbar.sources.parquet import (
    get_date_partition_path,
    scan_output,
    sink_date_partitions,
)
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE


def build_address_history(
    party: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return the address versions of each reference with their validity intervals.

    Slots are ordered by capture time, so late-arriving records are sequenced correctly.
    """
    slots = rules.eligible(extract_cleaned_slots(party, ["rec_no", "captured_at"]))
    dated_slots = slots.dropna(subset=["addref", "captured_at"])
    versions = collapse_runs(
        dated_slots, "addref", ["captured_at", *SOURCE_ORDER], SLOT_ADDRESS
    )
    return with_text_key(versions).withColumnsRenamed(
        {
            "run_no": "version_no",
            "run_start": "valid_from",
            "next_start": "valid_to",
            "n_rows": "n_slots",
        }
    )


def daily_updates(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return the updates for each load date, as if the daily loads were applied sequentially.

    No loop over the dates is needed. Until a reference is first updated, the master holds its
    original row. After that it holds the address from the reference's previous load date, truncated
    to the field widths, because that load either wrote or matched this value. The window has one
    row per date and runs before the join, while the rows are still sorted by date.
    """
    original_addresses = (
        deduplicate_master(master)
        .withColumnsRenamed(MASTER_ALIASES)
        .select("addref", F.array(*COMPARED_COLUMNS.values()).alias("original"))
    )
    address = F.array(*COMPARED_COLUMNS)
    original = F.col("original")
    truncated = F.array(
        *(truncate_text(name, UPDATE_RECORD[name].width) for name in COMPARED_COLUMNS)
    )
    date_window = Window.partitionBy("addref").orderBy("load_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    history_columns = {
        "lowest": F.min(address).over(preceding_window),
        "highest": F.max(address).over(preceding_window),
        "previous": F.lag(truncated).over(date_window),
    }
    never_updated = (F.col("lowest") == original) & (F.col("highest") == original)
    start_of_day_address = F.when(never_updated, original).otherwise(
        F.coalesce("previous", original)
    )
    return (
        rules.completed(_get_first_slots_by_day(party, rules))
        .withColumns(history_columns)
        .join(original_addresses, "addref", "left")
        .withColumn("that_morning", start_of_day_address)
        .filter(~address.eqNullSafe(F.col("that_morning")))
        .select(
            "load_date", *UPDATE_FIELDS, F.col("that_morning").isNull().alias("is_new")
        )
    )


def _get_first_slots_by_day(party: DataFrame, rules: AddressRules) -> DataFrame:
    """Return the first eligible slot per reference and load date, partitioned by the text key only.

    The downstream window and join reuse this partitioning and need no extra shuffle. Hot keys are
    deduplicated to one slot per date before repartitioning to avoid skew.
    """

    def deduplicate_by_day(slots: DataFrame) -> DataFrame:
        return dedup_keep_first(slots, ["addref", "load_date"], SOURCE_ORDER)

    references = rules.eligible(
        extract_cleaned_slots(party, (), ["custno", "state_id", "addref"])
    )
    is_hot_key = has_hot_key(references, "addref")
    slots = rules.eligible(extract_cleaned_slots(party, ["rec_no", "load_date"]))
    reduced_slots = union_all(
        slots.filter(~is_hot_key), deduplicate_by_day(slots.filter(is_hot_key))
    )
    return deduplicate_by_day(with_text_key(reduced_slots).repartition("addref"))


def run_daily_replay(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    rules: AddressRules = STANDARD_RULES,
) -> DataFrame:
    """Write the updates to ``daily_updates``, partitioned by load date.

    Each partition is written atomically, and a restart writes only the missing partitions.
    """
    root = f"{output}/daily_updates"
    party = PARTY_WIDE.read(spark, party_path)
    updates = daily_updates(party, ADDRESS_MASTER.read(spark, master_path), rules)
    days = party.agg(F.collect_set("load_date")).first()[0]
    if missing := [
        day
        for day in days
        if not exists(spark, get_date_partition_path(root, "load_date", day))
    ]:
        sink_date_partitions(updates, root, "load_date", missing)
    return scan_output(spark, root, updates.schema).select(*updates.columns)
