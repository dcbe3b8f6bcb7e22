"""Entry points that run the address jobs on a data directory. Writes go to a new run directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenbar.operators.ordering import first_n
from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.address import (
    controls,
    history,
    legacy,
    parity,
    quality,
    slots,
    volumes,
)
from greenbar.plans.address.confirmation import run_update_confirmation
from greenbar.plans.address.converted import run_converted_address_job
from greenbar.plans.address.master import run_master_upsert
from greenbar.plans.address.rekey import run_master_rekey
from greenbar.plans.address.report import run_update_report
from greenbar.plans.address.state_model import predict_states
from greenbar.plans.host.layouts import ADDRESS_LINE
from greenbar.sources.tables import (
    ADDRESS_LINES,
    ADDRESS_MASTER,
    PARTY_RECORDS,
    PARTY_WIDE,
    SLOT_COLUMNS,
)
from greenbar.sources.text import split_lines
from greenbar.workspace import new_run_dir


def party_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` party records in source order to sanity-check the load."""
    return first_n(PARTY_WIDE.load(spark, data_dir).select("rec_no", *SLOT_COLUMNS), n)


def slot_extract_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legacy slot file: one 200-byte record per customer in each raw party record."""
    output = new_run_dir(spark, "legacy_slot_extract")
    return slots.run_legacy_slot_extract(spark, PARTY_RECORDS.path(data_dir), output)


def slot_extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the converted job's slot table, including each slot's padded output line."""
    output = new_run_dir(spark, "converted_slot_extract")
    return slots.run_converted_slot_extract(spark, PARTY_WIDE.path(data_dir), output)


def slot_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values truncated or shifted when the converted slot file is parsed as fixed-width."""
    return slots.find_shifted_values(PARTY_WIDE.load(spark, data_dir))


def address_updates_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the new or changed addresses, one per reference."""
    return legacy.run_address_job(
        spark, *_get_input_paths(data_dir), new_run_dir(spark, "address_job")
    )


def address_updates_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in two steps on raw host files and write the update file in host format."""
    input_paths = PARTY_RECORDS.path(data_dir), ADDRESS_LINES.path(data_dir)
    return legacy.run_host_address_job(
        spark, *input_paths, new_run_dir(spark, "host_address_job")
    )


def address_updates_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the converted job: find distinct feed addresses that differ from a joined master row."""
    output = new_run_dir(spark, "converted_address_job")
    return run_converted_address_job(spark, *_get_input_paths(data_dir), output)


def address_rule_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the legacy and converted jobs agree for each reference."""
    return parity.check_rule_parity(*_load_input_tables(spark, data_dir))


def address_parity_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the rule difference that causes each update produced by only one of the jobs."""
    return parity.find_mismatch_causes(*_load_input_tables(spark, data_dir))


def address_stage_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of the deduplicated master, the deduplicated feed and the updates."""
    return controls.stage_previews(*_load_input_tables(spark, data_dir))


def address_match_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reference in the feed or master, with where it appears and its outcome."""
    return controls.key_outcomes(*_load_input_tables(spark, data_dir))


def address_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots dropped for each reason and those that became updates, per load date."""
    return controls.control_totals(*_load_input_tables(spark, data_dir))


def address_update_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute update rates by postcode, by state and overall to show where the master is stale."""
    return controls.update_rates(*_load_input_tables(spark, data_dir))


def address_change_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of every changed field."""
    return controls.change_details(*_load_input_tables(spark, data_dir))


def address_update_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the paginated report of updates by state and return its detail lines."""
    return run_update_report(
        spark,
        *_get_input_paths(data_dir),
        new_run_dir(spark, "update_report"),
        run_date
    )


def address_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the master table and return its contents."""
    return run_master_upsert(
        spark, *_get_input_paths(data_dir), new_run_dir(spark, "master_upsert")
    )


def address_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load date's updates against the master with all earlier loads applied."""
    return history.run_daily_replay(
        spark, *_get_input_paths(data_dir), new_run_dir(spark, "daily_replay")
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated version history of every address in the feed."""
    return history.build_address_history(PARTY_WIDE.load(spark, data_dir))


def address_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed and master text field for null, blank, padded and over-length values."""
    return quality.profile_fields(*_load_input_tables(spark, data_dir))


def address_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first master row per reference, with counts that show duplicates and conflicts."""
    return quality.summarize_master_duplicates(ADDRESS_MASTER.load(spark, data_dir))


def address_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references with conflicting addresses in the feed."""
    return quality.find_feed_conflicts(PARTY_WIDE.load(spark, data_dir))


def address_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed customers using a reference that belongs to another customer."""
    return quality.find_owner_mismatches(*_load_input_tables(spark, data_dir))


def postcode_state_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master addresses whose state differs from the majority state for their postcode."""
    return quality.find_state_outliers(ADDRESS_MASTER.load(spark, data_dir))


def address_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses added, removed or changed between the master table and its later export."""
    new_snapshot = split_lines(ADDRESS_LINES.load(spark, data_dir), ADDRESS_LINE)
    return quality.diff_snapshots(ADDRESS_MASTER.load(spark, data_dir), new_snapshot)


def address_update_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the later address file to see which updates were applied and which must be resent."""
    output = new_run_dir(spark, "update_confirmation")
    return run_update_confirmation(
        spark, *_get_input_paths(data_dir), ADDRESS_LINES.path(data_dir), output
    )


def address_master_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize master references to a key format that matches in both jobs and flag collisions."""
    output = new_run_dir(spark, "master_rekey")
    return run_master_rekey(spark, ADDRESS_MASTER.path(data_dir), output)


def town_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the master's most frequent spelling for each misspelled feed town."""
    return quality.suggest_spelling_fixes(*_load_input_tables(spark, data_dir))


def state_id_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state of every populated slot from its town and postcode."""
    return predict_states(*_load_input_tables(spark, data_dir))


def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and address counts, per load date and cumulatively."""
    return volumes.estimate_distinct_parties(PARTY_WIDE.load(spark, data_dir))


def approx_hot_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the references that are hot keys in the feed, with their slot counts."""
    return volumes.find_hot_references(PARTY_WIDE.load(spark, data_dir))


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return PARTY_WIDE.path(data_dir), ADDRESS_MASTER.path(data_dir)


def _load_input_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return PARTY_WIDE.load(spark, data_dir), ADDRESS_MASTER.load(spark, data_dir)
