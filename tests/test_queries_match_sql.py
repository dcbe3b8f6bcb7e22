"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from greenbar.catalog import QUERIES, collect_queries
from greenbar.plans.address import queries as address
from greenbar.plans.address import sql as address_sql
from greenbar.plans.batch import queries as batch
from greenbar.plans.batch import sql as batch_sql
from greenbar.plans.branch import queries as branch
from greenbar.plans.branch import sql as branch_sql
from greenbar.plans.customer import queries as customer
from greenbar.plans.customer import sql as customer_sql
from greenbar.plans.host import queries as host
from greenbar.plans.host import sql as host_sql
from greenbar.plans.phone import queries as phone
from greenbar.plans.phone import sql as phone_sql
from greenbar.plans.staff import queries as staff
from greenbar.plans.staff import sql as staff_sql
from greenbar.plans.steps import queries as steps
from greenbar.plans.steps import sql as steps_sql
from greenbar.streaming import queries as streams
from greenbar.streaming import sql as streams_sql
from tests.support import assert_matches_sql, run_checks_concurrently

JOB_SQL = {
    host.party_records_convert: host_sql.DECODED_PARTY_RECORDS,
    host.address_lines_convert: host_sql.SPLIT_ADDRESS_LINES,
    host.host_record_defects: host_sql.RECORD_DEFECTS,
    address.address_updates_legacy: address_sql.LEGACY_UPDATES,
    address.address_updates_sql: address_sql.CONVERTED_UPDATES,
    address.address_updates_host: address_sql.HOST_UPDATES,
    address.slot_extract_legacy: address_sql.LEGACY_SLOT_FILE,
    address.slot_extract_sql: address_sql.CONVERTED_SLOTS,
    address.slot_file_round_trip: address_sql.SHIFTED_VALUES,
    address.party_preview: address_sql.FIRST_PARTY_RECORDS,
    address.address_rule_parity: address_sql.RULE_PARITY,
    address.address_parity_causes: address_sql.PARITY_CAUSES,
    address.address_stage_previews: address_sql.STAGE_PREVIEWS,
    address.address_match_merge: address_sql.KEY_OUTCOMES,
    address.address_control_totals: address_sql.CONTROL_TOTALS,
    address.address_update_rates: address_sql.UPDATE_RATES,
    address.address_change_details: address_sql.CHANGE_DETAILS,
    address.address_update_report: address_sql.UPDATE_REPORT_DETAILS,
    address.address_master_upsert: address_sql.UPSERTED_MASTER,
    address.address_daily_replay: address_sql.DAILY_UPDATES,
    address.address_history: address_sql.ADDRESS_VERSIONS,
    address.address_field_profile: address_sql.FIELD_PROFILE,
    address.address_master_dedup: address_sql.MASTER_DUPLICATES,
    address.address_feed_conflicts: address_sql.FEED_CONFLICTS,
    address.address_owner_mismatches: address_sql.OWNER_MISMATCHES,
    address.postcode_state_outliers: address_sql.STATE_OUTLIERS,
    address.address_snapshot_diff: address_sql.SNAPSHOT_DIFF,
    address.address_update_confirmation: address_sql.CONFIRMED_UPDATES,
    address.address_master_rekey: address_sql.REKEYED_MASTER,
    address.town_spelling_fixes: address_sql.SPELLING_FIXES,
    address.approx_hot_address_keys: address_sql.HOT_REFERENCES,
    staff.staff_exceptions: staff_sql.SORTED_EXCEPTIONS,
    staff.staff_exception_report: staff_sql.EXCEPTION_REPORT,
    staff.staff_reports_by_org: staff_sql.UNIT_REPORTS,
    staff.staff_report_empty_notices: staff_sql.EMPTY_NOTICES,
    staff.staff_report_index: staff_sql.REASON_PAGES,
    staff.staff_report_page_headers: staff_sql.PAGE_HEADERS,
    staff.staff_batches_publish: staff_sql.BATCH_COUNTS,
    staff.staff_exception_delta: staff_sql.EXCEPTION_DELTA,
    staff.staff_exception_aging: staff_sql.EXCEPTION_AGING,
    staff.staff_name_discrepancy_grades: staff_sql.DISCREPANCY_GRADES,
    staff.staff_not_found_candidates: staff_sql.CUSTOMER_CANDIDATES,
    staff.staff_tag_error_accounts: staff_sql.TAG_ERROR_ACCOUNTS,
    phone.phone_anniversary: phone_sql.ANNIVERSARY_EXTRACT,
    phone.phone_anniversary_preview: phone_sql.ANNIVERSARY_PREVIEW,
    phone.phone_anniversary_catch_up: phone_sql.MISSED_EXTRACTS,
    phone.phone_anniversary_calendar: phone_sql.ANNIVERSARY_CALENDAR,
    phone.phone_prompt_reset: phone_sql.PHONES_AFTER_RESET,
    phone.phone_date_rejects: phone_sql.DATE_REJECTS,
    phone.phone_shared_numbers: phone_sql.SHARED_NUMBERS,
    phone.phone_number_chains: phone_sql.NUMBER_CHAINS,
    branch.branch_listing: branch_sql.LISTING_LINES,
    customer.customer_worklist: customer_sql.WORKLIST,
    customer.approx_duplicate_customers: customer_sql.DUPLICATE_CUSTOMERS,
    batch.daily_batch_run: batch_sql.CONTROL_COUNTS,
    batch.feed_delivery_check: batch_sql.DELIVERY_STATUS,
    streams.stream_slot_extract: address_sql.HOST_SLOTS,
    streams.stream_address_updates: streams_sql.CURRENT_ADDRESS_UPDATES,
    streams.stream_address_latest: streams_sql.LATEST_ADDRESSES,
    streams.stream_feed_volumes: streams_sql.FEED_VOLUMES,
    streams.stream_staff_exception_totals: streams_sql.EXCEPTION_TOTALS,
    streams.stream_phone_current: phone_sql.CURRENT_PHONES,
}
STEP_SQL = {
    query: getattr(steps_sql, name.upper())
    for name, query in collect_queries(steps).items()
}
ALL_SQL = JOB_SQL | STEP_SQL

# Expected row counts for queries that emit a fixed set of rows even when all inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    address.address_field_profile: 12,
    staff.staff_exception_report: 11,
    staff.staff_report_page_headers: 6,
    phone.phone_anniversary_calendar: 365,
    batch.daily_batch_run: 5,
    batch.feed_delivery_check: 50,
}


def make_sql_check(spark, data_dir):
    return lambda query: assert_matches_sql(
        query(spark, data_dir), ALL_SQL[query], data_dir
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return run_checks_concurrently(request, make_sql_check(spark, data_dir))


@pytest.fixture(scope="module")
def on_odd_tables(request, scattered, odd_dir):
    return run_checks_concurrently(request, make_sql_check(scattered, odd_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda query: query(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("query", ALL_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, query):
    on_sample_tables[query].result()


@pytest.mark.parametrize("query", JOB_SQL)
def test_matches_sql_on_edge_case_tables_with_many_partitions(on_odd_tables, query):
    on_odd_tables[query].result()


def test_profile_lists_the_fields_of_empty_tables(spark, empty_dir):
    make_sql_check(spark, empty_dir)(address.address_field_profile)


@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if query not in STEP_SQL]
)
def test_row_count_on_empty_tables(on_empty_tables, query):
    assert len(on_empty_tables[query].result()) == EMPTY_INPUT_ROW_COUNTS.get(query, 0)
