"""Parity checks between the legacy and converted address jobs, used to validate the migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.text import clean_text, parse_number, recode_values
from greenbar.operators.columns import clean_columns
from greenbar.operators.filters import ComparisonMode, any_differs, filter_nonblank
from greenbar.operators.grouping import dedup_keep_first, count_by_group
from greenbar.operators.joins import join_lookup
from greenbar.operators.unions import union_aligned, union_all
from greenbar.plans.address.converted import (
    converted_updates,
    differs_from_any,
    build_value_bounds,
)
from greenbar.plans.address.legacy import (
    MASTER_ALIASES,
    UPDATE_OUTCOMES,
    address_updates,
    deduplicate_master,
    deduplicate_eligible_slots,
    match_addresses,
    filter_updates,
)
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    STANDARD_RULES,
    UPDATE_FIELDS,
    AddressRules,
)
from greenbar.plans.address.slots import SOURCE_ORDER, extract_raw_slots, with_text_key
from greenbar.sources.tables import SLOT_TEXT
from greenbar.workspace import materialize, materialize_all

# Fields that can differ between two updates of the same reference, with their legacy-side aliases.
_LEGACY_ALIASES = {
    name: f"legacy_{name}" for name in ("custno", "town", "state_code", "postcode")
}


def check_rule_parity(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return both jobs' output row counts and a parity ``verdict`` for each reference."""
    legacy = materialize(
        address_updates(party, master, rules).select("addref", *_LEGACY_ALIASES)
    )
    combined = union_aligned(
        legacy.select("addref", F.lit(True).alias("is_legacy")),
        _join_converted_to_legacy(legacy, party, master, rules).select(
            "addref", "agrees"
        ),
    )
    legacy_count = F.count("is_legacy")
    sql_count = F.count("agrees")
    verdict = (
        F.when(sql_count == 0, "legacy_only")
        .when(legacy_count == 0, "sql_only")
        .when(~F.bool_or("agrees"), "different")
        .when(sql_count == 1, "same")
        .otherwise("extra_rows")
    )
    return combined.groupBy("addref").agg(
        legacy_count.alias("legacy_rows"),
        sql_count.alias("sql_rows"),
        verdict.alias("verdict"),
    )


def find_mismatch_causes(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Classify the updates produced by only one job by root cause, per reference.

    - 'not_in_master': the reference is missing from the master, which only the legacy job reports.
    - 'missing_value': every difference involves a null or an unknown state, which SQL ignores.
    - 'other_slot': the converted job also processes slots after a reference's first.
    - 'repeated_master': it also compares against master rows after a reference's first.
    - 'blank_slot': it accepts a slot whose customer or state is blank.
    - 'padding': it treats leading or trailing spaces as a difference.
    - 'padded_state': it fails to exclude or recode a state id with leading or trailing spaces.
    - 'key_form': the relevant master row's key matches only as a number, or only as text.

    A converted update produced by several slots is classified using the first of them.
    """
    slots = extract_raw_slots(party).withColumn("stored_state", F.col("state_id"))
    first_slots = deduplicate_eligible_slots(
        filter_nonblank(clean_columns(slots, SLOT_TEXT), "custno"), rules
    )
    legacy, master_summary = materialize_all(
        match_addresses(first_slots, deduplicate_master(master)),
        _summarize_numeric_references(master),
    )
    converted = _with_mismatch_cause(slots, master_summary, legacy, rules)
    converted = materialize(count_by_group(converted, ["addref", "cause"], "n_rows"))

    has_text_match = F.col("in_master")
    has_numeric_match = F.col("any_form").isNotNull()
    has_padded_state = (F.col("stored_state") != F.col("state_id")) & (
        F.col("state_code") != ""
    )
    legacy_only_cause = (
        F.when(~has_text_match & ~has_numeric_match, "not_in_master")
        .when(has_text_match != has_numeric_match, "key_form")
        .when(has_padded_state, "padded_state")
        .otherwise("missing_value")
    )
    common_updates = converted.filter(F.col("cause").isNull())
    legacy_only = filter_updates(legacy).join(common_updates, "addref", "left_anti")
    legacy_only = legacy_only.join(master_summary, "addref", "left")
    return union_all(
        converted.dropna().select(
            "addref", F.lit("sql").alias("only_in"), "cause", "n_rows"
        ),
        legacy_only.select("addref", F.lit("legacy"), legacy_only_cause, F.lit(1)),
    )


def _summarize_numeric_references(master: DataFrame) -> DataFrame:
    """Aggregate the master rows of each numeric reference at three increasingly broad scopes.

    ``first_row`` is the row the legacy job keeps, ``text_form`` covers all rows with that row's
    text key, and ``any_form`` covers all rows with the same numeric key in any format.
    """
    key_columns = {"stored_key": F.trim("addref"), "addref": parse_number("addref")}
    numeric_rows = (
        master.withColumnsRenamed(MASTER_ALIASES)
        .withColumns(key_columns)
        .dropna(subset=["addref"])
    )
    is_text_form = F.col("stored_key") == F.col("addref")
    first_row = F.min(
        F.when(is_text_form, F.struct("rec_no", *COMPARED_COLUMNS.values()))
    )
    grouped = with_text_key(numeric_rows).groupBy("addref")
    return grouped.agg(
        first_row.alias("first_row"),
        build_value_bounds(is_text_form).alias("text_form"),
        build_value_bounds().alias("any_form"),
    )


def _with_mismatch_cause(
    slots: DataFrame, master_summary: DataFrame, legacy: DataFrame, rules: AddressRules
) -> DataFrame:
    """Return the converted updates with a mismatch ``cause``, null where the legacy job agrees."""
    enriched = rules.completed(
        rules.eligible(slots, ComparisonMode.SQL), ComparisonMode.SQL
    )
    feed = with_text_key(dedup_keep_first(enriched, UPDATE_FIELDS, SOURCE_ORDER))
    updates = join_lookup(feed, master_summary, ["addref"], "inner").filter(
        differs_from_any("any_form")
    )
    aliased_legacy = legacy.select(
        "addref", "outcome", *_LEGACY_ALIASES
    ).withColumnsRenamed(_LEGACY_ALIASES)

    state = clean_text("state_id")
    is_legacy_update = F.col("outcome").isin(*UPDATE_OUTCOMES)
    normalized = {"state_code": recode_values(state, rules.state_codes)}
    is_other_slot = any_differs(
        (normalized.get(name, name), alias) for name, alias in _LEGACY_ALIASES.items()
    )
    first_row_pairs = (
        (new, f"first_row.{old}") for new, old in COMPARED_COLUMNS.items()
    )
    cause = (
        F.when(is_legacy_update & ~any_differs(_LEGACY_ALIASES.items()), None)
        .when((clean_text("custno") == "") | (state == ""), "blank_slot")
        .when(state.isin(*rules.excluded_states), "padded_state")
        .when(is_other_slot, "other_slot")
        .when(is_legacy_update, "padded_state")
        .when(any_differs(first_row_pairs, ComparisonMode.SQL), "padding")
        .when(differs_from_any("text_form"), "repeated_master")
        .otherwise("key_form")
    )
    return join_lookup(updates, aliased_legacy, ["addref"]).withColumn("cause", cause)


def _join_converted_to_legacy(
    legacy: DataFrame, party: DataFrame, master: DataFrame, rules: AddressRules
) -> DataFrame:
    """Join converted updates to legacy rows by reference and flag matching values in ``agrees``."""
    converted = with_text_key(
        converted_updates(extract_raw_slots(party), master, rules)
    )
    joined = join_lookup(
        converted, legacy.withColumnsRenamed(_LEGACY_ALIASES), ["addref"]
    )
    return joined.withColumn("agrees", ~any_differs(_LEGACY_ALIASES.items()))
