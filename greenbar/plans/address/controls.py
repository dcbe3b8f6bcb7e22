"""Operational and audit reports for checking a run of the address job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import ascii_upper
from greenbar.functions.text import clean_text, truncate_text
from greenbar.operators.columns import project_rename
from greenbar.operators.ordering import top_n
from greenbar.operators.reshape import unpivot_slots
from greenbar.operators.unions import union_all
from greenbar.plans.address.legacy import (
    deduplicate_master,
    deduplicate_eligible_slots,
    match_addresses,
    filter_updates,
    reconcile,
)
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.address.slots import extract_cleaned_slots
from greenbar.sources.parquet import stage_table
from greenbar.sources.tables import N_SLOTS
from greenbar.workspace import materialize_all

PREVIEW_ROWS = {"master": 5, "feed": 5, "updates": 50}

# Maps each update field to its master column.
MASTER_UPDATE_MAPPING = {
    "custno": "custno",
    "addref": "addref",
    "town": "city",
    "state_code": "statex",
    "postcode": "zip",
    "country": "country",
}


def stage_previews(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Preview the first rows by ``addref`` of the deduplicated master and feed, and the updates.

    The full output of each stage remains available as the view ``address_stage_<stage>``.
    """
    slots = deduplicate_eligible_slots(extract_cleaned_slots(party), rules).select(
        *UPDATE_FIELDS
    )
    feed, deduped_master = materialize_all(slots, deduplicate_master(master))
    stages = {
        "master": project_rename(deduped_master, MASTER_UPDATE_MAPPING),
        "feed": feed,
        "updates": filter_updates(match_addresses(feed, deduped_master)).select(
            *UPDATE_FIELDS
        ),
    }
    previews = []
    for stage, stage_df in stages.items():
        view = stage_table(stage_df, f"address_stage_{stage}")
        preview_df = top_n(view, ["addref"], PREVIEW_ROWS[stage], "pos")
        previews.append(preview_df.select(F.lit(stage).alias("stage"), "*"))
    return union_all(*previews)


def key_outcomes(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return presence flags and the reconciliation outcome for every ``addref`` in either input."""
    return reconcile(party, master, rules, "full").select(
        "addref",
        "in_feed",
        "in_master",
        F.col("custno").alias("feed_custno"),
        "town",
        "master_custno",
        "city",
        "outcome",
    )


def control_totals(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Count all slots per load date by drop reason or reconciliation outcome.

    The duplicate count is the eligible count minus the deduplicated count, which avoids joining
    every slot on ``addref``.
    """
    is_used = clean_text("custno") != ""
    state = clean_text("state_id")
    has_state = is_used & (state != "")
    is_excluded = state.isin(list(rules.excluded_states))
    slots = unpivot_slots(party, ["custno", "state_id"], N_SLOTS, keep=["load_date"])
    slot_counts = slots.groupBy("load_date").agg(
        F.count_if(F.col("slot") == 1).alias("n_records"),
        F.count_if(~is_used).alias("n_unused"),
        F.count_if(is_used & ~has_state).alias("n_no_state"),
        F.count_if(has_state & is_excluded).alias("n_excluded"),
        F.count_if(has_state & ~is_excluded).alias("n_eligible"),
    )

    outcomes = {
        f"n_{name}": F.col("outcome") == name
        for name in ("new", "changed", "unchanged")
    }
    deduped_slots = deduplicate_eligible_slots(
        extract_cleaned_slots(party, ["rec_no", "load_date"]), rules
    )
    outcome_counts = (
        match_addresses(deduped_slots, deduplicate_master(master))
        .groupBy("load_date")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    n_duplicates = F.col("n_eligible") - sum(map(F.col, outcomes))
    totals = slot_counts.join(outcome_counts, "load_date", "left").fillna(0)
    return totals.select(
        *slot_counts.columns[:-1], n_duplicates.alias("n_repeated"), *outcomes
    )


def update_rates(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Compute the fraction of addresses that need an update, by postcode, by state and overall."""
    grain = F.get(F.lit(["postcode", "state", "all"]), F.bit_count(F.grouping_id()))
    counts = (
        reconcile(party, master, rules)
        .rollup("state_code", "postcode")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_addresses"),
            F.count_if(F.col("outcome") == "new").alias("n_new"),
            F.count_if(F.col("outcome") == "changed").alias("n_changed"),
        )
    )
    rate = (F.col("n_new") + F.col("n_changed")) / F.col("n_addresses")
    return counts.select(
        "grain", *counts.drop("grain").columns, rate.alias("update_rate")
    )


def change_details(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per field changed by an update, with the change type in ``kind``.

    'too_long' marks a value that is truncated in the master, so the update recurs on every run.
    'case_only' marks a difference in letter case. Neither is a real change of address.
    """
    fields = (
        F.struct(
            F.lit(feed_col).alias("field_name"),
            F.col(master_col).alias("old_value"),
            F.col(feed_col).alias("new_value"),
            truncate_text(feed_col, UPDATE_RECORD[feed_col].width).alias(
                "stored_value"
            ),
        )
        for feed_col, master_col in COMPARED_COLUMNS.items()
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "new_key")
        .when(old_value == "", "filled")
        .when(new_value == "", "cleared")
        .when(old_value == F.col("stored_value"), "too_long")
        .when(ascii_upper(old_value) == ascii_upper(new_value), "case_only")
        .otherwise("changed")
    )
    return (
        filter_updates(reconcile(party, master, rules))
        .select("addref", F.inline(F.array(*fields)))
        .filter(~old_value.eqNullSafe(new_value))
        .select("addref", "field_name", old_value, new_value, change_type.alias("kind"))
    )
