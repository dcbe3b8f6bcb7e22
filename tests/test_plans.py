"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from greenbar.operators import joins
from greenbar.operators.edit_distance import edit_distance_pairs
from greenbar.plans.address import queries as address
from greenbar.plans.address.legacy import (
    address_updates,
    deduplicate_master,
    deduplicate_eligible_slots,
    match_addresses,
)
from greenbar.plans.address.slots import extract_cleaned_slots
from greenbar.plans.branch.queries import branch_listing
from greenbar.plans.phone.queries import phone_anniversary_preview
from greenbar.plans.staff import queries as staff
from greenbar.plans.staff.exceptions import get_feed_paths, read_exceptions
from greenbar.plans.steps.queries import due_phone_dates
from greenbar.sources.stored import LookupTable
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE
from greenbar.workspace import materialize
from tests.support import (
    RUN_DATE,
    get_executed_plan,
    capture_executed_plans,
    count_shuffled_rows,
)

BUILT_IN_OPERATORS = {
    *(
        "FileScan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
        "Sort",
        "SortAggregate",
    ),
    *("Exchange", "ShuffleQueryStage", "AQEShuffleRead", "SortMergeJoin"),
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with a 4 KB skew threshold, no auto-broadcast and untruncated plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("spark.sql.ui.explainMode", "simple")
    return session


def test_address_updates_scan_preaggregate_and_shuffle_each_input_once(
    session, small_data_dir
):
    input_dfs = (
        table.load(session, small_data_dir) for table in (PARTY_WIDE, ADDRESS_MASTER)
    )
    plan = get_executed_plan(address_updates(*input_dfs))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("partial_min")
        == 2
    )
    assert set(re.findall(r"[+:]- (?:\*\(\d+\) )?(\w+)", plan)) <= BUILT_IN_OPERATORS
    assert "captured_at" not in plan


def test_skew_join_optimization_applies_to_aggregated_lookup(session):
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k")
    facts_df = session.range(0, 30_000, numPartitions=8).select(skewed_key, "id")
    lookup_df = session.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    assert "skew=true" not in get_executed_plan(facts_df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_executed_plan(
        joins.join_lookup(facts_df, lookup_df, ["k"])
    )


def test_broadcast_depends_on_measured_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for length, strategy in ((1, "BroadcastHashJoin"), (500, "SortMergeJoin")):
        lookup_df = spark.range(3).withColumn("text", F.lit("x" * length))
        joined_df = joins.join_stored_lookup(
            spark.range(9), lookup_df, ["id"], ["text"]
        )
        assert strategy in get_executed_plan(joined_df)


def test_anniversary_preview_pushes_down_date_filter_and_avoids_global_sort(
    session, small_data_dir
):
    plan = get_executed_plan(phone_anniversary_preview(session, small_data_dir))
    assert "EqualTo(updtmm,3), EqualTo(updtdd,31)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_batch_date_filter_is_pushed_down_to_both_staff_scans(session, small_data_dir):
    plan = get_executed_plan(
        read_exceptions(session, *get_feed_paths(small_data_dir), RUN_DATE)
    )
    assert plan.count("EqualTo(batch_date,2024-03-31)") == 2


def test_party_preview_pushes_down_record_number_filter(session, small_data_dir):
    plan = get_executed_plan(address.party_preview(session, small_data_dir))
    assert "LessThanOrEqual(rec_no," in plan


def test_approx_distinct_parties_prunes_unused_columns(session, small_data_dir):
    plan = get_executed_plan(address.approx_distinct_parties(session, small_data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"([a-z_]+)\d?:", read_schema)) == {
        "load_date",
        "custno",
        "addref",
    }


def test_standalone_anniversary_filter_is_pushed_down(session, small_data_dir):
    plan = get_executed_plan(due_phone_dates(session, small_data_dir))
    assert "EqualTo(updtmm,3), EqualTo(updtdd,31)" in plan


@pytest.mark.parametrize("job", [address.slot_extract_sql, address.address_updates_sql])
def test_converted_jobs_scan_the_party_table_once(session, small_data_dir, job):
    assert (
        capture_executed_plans(session, lambda: job(session, small_data_dir)).count(
            "party_wide.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        staff.staff_exception_report,
        staff.staff_reports_by_org,
        address.address_update_report,
        branch_listing,
    ],
)
def test_report_uses_single_global_sort(session, small_data_dir, job):
    assert (
        capture_executed_plans(session, lambda: job(session, small_data_dir)).count(
            "rangepartitioning"
        )
        == 1
    )


def test_micro_batch_shuffles_only_matching_master_rows(
    session, small_data_dir, tmp_path
):
    master_df = deduplicate_master(ADDRESS_MASTER.load(session, small_data_dir))
    master_table = LookupTable(session, str(tmp_path), master_df.schema, "addref")
    master_table.replace(master_df, n_buckets=8)
    party_df = PARTY_WIDE.load(session, small_data_dir)
    batch_df = materialize(
        deduplicate_eligible_slots(extract_cleaned_slots(party_df)).limit(1)
    )
    plan = get_executed_plan(match_addresses(batch_df, master_table.rows_for(batch_df)))
    join_to_scan_plan = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi(.*?)FileScan", plan, re.DOTALL
    )[1]
    assert (
        "Exchange" not in join_to_scan_plan
        and plan.count("FileScan") == plan.count("(1 paths)") == 1
    )


def run_similarity_search(session, n_probes, n_targets):
    """Run an edit distance join on distinct MD5 hashes, so only identical strings match."""
    text = F.md5(F.col("id").cast("string"))
    probes_df = session.range(n_probes).select(text.alias("p")).distinct()
    targets_df = session.range(n_targets).groupBy(text.alias("t")).count()
    return edit_distance_pairs(probes_df, targets_df, "p", "t", max_edits=2)


def test_search_within_two_edits_assigns_each_target_to_three_buckets(session):
    assert (
        max(
            count_shuffled_rows(
                session, lambda: run_similarity_search(session, 10, 1000)
            )
        )
        < 4 * 1000
    )


@pytest.mark.parametrize("n_probes", [0, 10])
def test_targets_are_not_counted_in_buckets_with_few_probes(session, n_probes):
    shuffle_row_counts = count_shuffled_rows(
        session, lambda: run_similarity_search(session, n_probes, 1000)
    )
    assert sum(n_rows > 1000 for n_rows in shuffle_row_counts) <= 1


def test_targets_grouped_by_text_are_not_reshuffled(session):
    assert (
        count_shuffled_rows(
            session, lambda: run_similarity_search(session, 10, 1000)
        ).count(1000)
        == 1
    )
