"""Data quality checks for feed and master issues that the address job would ignore or propagate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import ascii_upper
from greenbar.functions.text import clean_text
from greenbar.operators.columns import clean_columns
from greenbar.operators.edit_distance import edit_distance_pairs
from greenbar.operators.grouping import (
    dedup_keep_first,
    dedup_keep_last,
    count_by_group,
    has_hot_key,
)
from greenbar.operators.joins import join_lookup, join_match_merge
from greenbar.operators.reshape import unpivot_slots
from greenbar.operators.unions import union_aligned, union_all
from greenbar.plans.address.legacy import deduplicate_master
from greenbar.plans.address.rules import (
    SLOT_RECORD,
    STANDARD_RULES,
    UPDATE_RECORD,
    AddressRules,
)
from greenbar.plans.address.slots import (
    SLOT_ADDRESS,
    SOURCE_ORDER,
    extract_cleaned_slots,
    with_text_key,
)
from greenbar.plans.host.layouts import ADDRESS_LINE
from greenbar.sources.tables import (
    ADDRESS_MASTER,
    MASTER_FIELDS,
    N_SLOTS,
    PARTY_WIDE,
    SLOT_TEXT,
)
from greenbar.workspace import materialize

MASTER_ADDRESS = ("city", "statex", "stateid", "zip", "zip2", "country")


def profile_fields(party: DataFrame, master: DataFrame) -> DataFrame:
    """Count the values that are null, blank, padded or too long for the layout, per text field."""
    slot_widths = {name: SLOT_RECORD[name].width for name in SLOT_TEXT}
    slot_widths["town"] = UPDATE_RECORD["town"].width
    master_widths = {field.name: field.width for field in ADDRESS_LINE.fields}
    slots = unpivot_slots(party, SLOT_TEXT, N_SLOTS, "custno")
    return union_all(
        _profile_source(slots, PARTY_WIDE.name, slot_widths),
        _profile_source(master, ADDRESS_MASTER.name, master_widths),
    )


def _profile_source(df: DataFrame, source: str, widths: Mapping[str, int]) -> DataFrame:
    """Profile a table's fields, checking each distinct value once and weighting it by frequency."""
    field_names = list(widths)
    unpivoted = df.select(
        F.posexplode(F.array(*field_names)).alias("field_no", "value")
    )
    # Add a zero-count row per field so that every field is reported even for an empty table.
    zero_counts = df.sparkSession.range(
        0, len(field_names), numPartitions=1
    ).selectExpr("int(id) AS field_no", "0L AS n")
    value_counts = union_aligned(
        count_by_group(unpivoted, ["field_no", "value"], "n"), zero_counts
    )

    value = F.col("value")
    trimmed_length = F.length(F.trim("value"))
    checks = {
        "n_null": value.isNull(),
        "n_blank": trimmed_length == 0,
        "n_padded": (trimmed_length > 0) & (trimmed_length < F.length(value)),
        "n_too_long": trimmed_length > F.get(F.lit(list(widths.values())), "field_no"),
        "n_non_ascii": value.rlike("[^ -~]"),
    }
    field_name = F.get(F.lit(field_names), "field_no").alias("field_name")
    return value_counts.groupBy(F.lit(source).alias("source_table"), field_name).agg(
        F.sum("n").alias("n_values"),
        *(
            F.sum(F.when(check, F.col("n")).otherwise(0)).alias(name)
            for name, check in checks.items()
        ),
        F.count(value).alias("n_distinct"),
        F.max(trimmed_length).alias("max_length"),
    )


def summarize_master_duplicates(master: DataFrame) -> DataFrame:
    """Return each reference's first row, with its row count and distinct address count.

    A single shuffle on the reference serves both the per-address and per-reference aggregations.
    Only hot keys are shuffled for each aggregation, which spreads their addresses across all tasks.
    """
    cleaned = clean_columns(master, MASTER_FIELDS)
    is_hot_key = has_hot_key(cleaned, "addref")
    non_hot_rows = cleaned.filter(~is_hot_key).repartition("addref")
    return union_all(
        _get_first_rows_with_counts(non_hot_rows),
        _get_first_rows_with_counts(cleaned.filter(is_hot_key)),
    )


def _get_first_rows_with_counts(df: DataFrame) -> DataFrame:
    variants = dedup_keep_first(
        df, ["addref", *MASTER_ADDRESS], ["rec_no"], F.count("*").alias("n_copies")
    )
    counts = F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_variants")
    first_rows = dedup_keep_first(variants, ["addref"], ["rec_no"], *counts)
    return first_rows.select(
        "addref", "rec_no", "custno", *MASTER_ADDRESS, "n_rows", "n_variants"
    )


def find_feed_conflicts(
    party: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Find references with conflicting addresses in the feed. The job uses only the first one."""
    position = F.struct(*SOURCE_ORDER)
    address = F.struct(*SLOT_ADDRESS)
    variants = (
        rules.eligible(extract_cleaned_slots(party))
        .groupBy("addref", *SLOT_ADDRESS)
        .agg(
            F.count("*").alias("n"),
            F.min(position).alias("since"),
            F.max(position).alias("until"),
        )
    )
    reference_stats = variants.groupBy("addref").agg(
        F.sum("n").alias("n_slots"),
        F.count("*").alias("n_variants"),
        (F.sum("n") - F.min_by("n", "since")).alias("n_disagreeing"),
        F.min_by(address, "since").alias("first"),
        F.max_by(address, "until").alias("last"),
    )
    flat_columns = {
        f"{prefix}_{name}": F.col(prefix)[name]
        for prefix in ("first", "last")
        for name in SLOT_ADDRESS
    }
    conflicts = reference_stats.filter(F.col("n_variants") > 1)
    return with_text_key(conflicts).withColumns(flat_columns).drop("first", "last")


def find_owner_mismatches(
    party: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Find feed customers using a reference that the master assigns only to other customers."""
    feed_owners = (
        rules.eligible(
            extract_cleaned_slots(party, fields=["custno", "state_id", "addref"])
        )
        .filter(F.col("addref").isNotNull())
        .groupBy("addref", "custno")
        .agg(F.count("*").alias("n_slots"), F.min("rec_no").alias("first_rec_no"))
    )
    master_owners = clean_columns(
        master.select("rec_no", "addref", "custno"), ["addref", "custno"]
    )
    master_owners = master_owners.groupBy("addref", "custno").agg(
        F.min("rec_no").alias("rec_no")
    )
    first_owners = master_owners.groupBy("addref").agg(
        F.min_by("custno", "rec_no").alias("master_custno")
    )
    unmatched = with_text_key(feed_owners).join(
        master_owners, ["addref", "custno"], "left_anti"
    )
    return join_lookup(unmatched, first_owners, ["addref"], "inner").select(
        "addref", "custno", "master_custno", "n_slots", "first_rec_no"
    )


def find_state_outliers(master: DataFrame) -> DataFrame:
    """Find addresses whose state differs from the majority state for their postcode."""
    populated = deduplicate_master(master).filter(
        (F.col("zip") != "") & (F.col("statex") != "")
    )
    addresses = populated.select("addref", "zip", "statex")
    state_counts = count_by_group(addresses, ["zip", "statex"], "n_usual")
    top_states = dedup_keep_last(
        state_counts, ["zip"], ["n_usual"], F.sum("n_usual").alias("n_addresses")
    )
    majority_states = top_states.filter(F.col("n_usual") * 2 > F.col("n_addresses"))
    state_lookup = majority_states.withColumnRenamed("statex", "usual_statex")
    joined = join_lookup(addresses, state_lookup, ["zip"], "inner")
    return joined.filter(F.col("statex") != F.col("usual_statex"))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the references that were added, removed or changed between two master snapshots."""
    value_columns = ("custno", *MASTER_ADDRESS)

    def prepare_snapshot(master: DataFrame, prefix: str) -> DataFrame:
        return deduplicate_master(master).withColumnsRenamed(
            {name: prefix + name for name in value_columns}
        )

    merged = join_match_merge(
        prepare_snapshot(old, "old_"),
        prepare_snapshot(new, "new_"),
        ["addref"],
        ("in_old", "in_new"),
        "full",
    )
    field_diffs = (
        F.when(F.col(f"old_{name}") != F.col(f"new_{name}"), name)
        for name in value_columns
    )
    changed_fields = F.nullif(F.concat_ws(",", *field_diffs), F.lit(""))
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(changed_fields.isNotNull(), "changed")
    )
    return merged.filter(change_type.isNotNull()).select(
        "addref",
        change_type.alias("change_type"),
        changed_fields.alias("changed_fields"),
        "old_city",
        "new_city",
        "old_zip",
        "new_zip",
    )


def suggest_spelling_fixes(
    party: DataFrame, master: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the master's most frequent fuzzy match for each feed town within its postcode."""
    slots = extract_cleaned_slots(party, (), ["custno", "postcode", "town"])
    populated = slots.filter((F.col("postcode") != "") & (F.col("town") != ""))
    towns = count_by_group(populated, ["postcode", "town"], "n_slots")
    towns = materialize(towns.withColumn("upper_town", ascii_upper("town")))
    cities = master.select(
        clean_text("zip").alias("postcode"),
        ascii_upper(clean_text("city")).alias("suggested_town"),
    ).filter((F.col("postcode") != "") & (F.col("suggested_town") != ""))
    spelling_counts = count_by_group(cities, cities.columns, "n_master")

    join_keys = ["postcode", "upper_town"]
    candidates = edit_distance_pairs(
        towns.select(*join_keys).distinct(),
        spelling_counts,
        "upper_town",
        "suggested_town",
        max_edits,
        within=["postcode"],
    )
    ranked = candidates.withColumn("rarity", -F.col("n_master"))
    best_matches = dedup_keep_first(
        ranked, join_keys, ["rarity", "distance", "suggested_town"]
    )
    suggestions = join_lookup(towns, best_matches, join_keys, "inner")
    fixes = suggestions.filter(F.col("town") != F.col("suggested_town"))
    return fixes.select(
        "postcode", "town", "suggested_town", "distance", "n_slots", "n_master"
    )
