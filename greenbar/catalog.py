"""Registry of the library's queries and jobs, keyed by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from greenbar.plans.address import (
    confirmation,
    converted,
    history,
    legacy,
    master,
    rekey,
    slots,
)
from greenbar.plans.address import queries as address_queries
from greenbar.plans.address import report as address_report
from greenbar.plans.batch import daily
from greenbar.plans.batch import queries as batch_queries
from greenbar.plans.branch import listing
from greenbar.plans.branch import queries as branch_queries
from greenbar.plans.customer import queries as customer_queries
from greenbar.plans.host import convert, defects
from greenbar.plans.host import queries as host_queries
from greenbar.plans.phone import anniversary
from greenbar.plans.phone import queries as phone_queries
from greenbar.plans.staff import batches
from greenbar.plans.staff import queries as staff_queries
from greenbar.plans.staff import report as staff_report
from greenbar.plans.steps import queries as step_queries
from greenbar.streaming import party, phone, staff
from greenbar.streaming import queries as stream_queries
from greenbar.streaming.runner import StreamJob


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Queries take a SparkSession and a data directory.
QUERIES = collect_queries(
    host_queries,
    address_queries,
    staff_queries,
    phone_queries,
    branch_queries,
    customer_queries,
    batch_queries,
    stream_queries,
    step_queries,
)

# Batch jobs take a SparkSession, input paths and an output directory to write to.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "daily_batch": daily.run_daily_batch,
    "party_conversion": convert.run_party_conversion,
    "address_conversion": convert.run_address_conversion,
    "defect_check": defects.run_defect_check,
    "legacy_slot_extract": slots.run_legacy_slot_extract,
    "converted_slot_extract": slots.run_converted_slot_extract,
    "address_job": legacy.run_address_job,
    "host_address_job": legacy.run_host_address_job,
    "converted_address_job": converted.run_converted_address_job,
    "update_report": address_report.run_update_report,
    "master_upsert": master.run_master_upsert,
    "master_rekey": rekey.run_master_rekey,
    "update_confirmation": confirmation.run_update_confirmation,
    "daily_replay": history.run_daily_replay,
    "batch_delivery": batches.run_batch_delivery,
    "exception_report": staff_report.run_exception_report,
    "unit_reports": staff_report.run_unit_reports,
    "empty_notices": staff_report.run_empty_notices,
    "anniversary_extract": anniversary.run_anniversary_extract,
    "catch_up": anniversary.run_catch_up,
    "prompt_reset": anniversary.run_prompt_reset,
    "branch_listing": listing.run_branch_listing,
}

# Streaming jobs are like batch jobs, but watch their input directories for new files.
STREAMS: dict[str, Callable[..., StreamJob]] = {
    "slot_extract": party.slot_extract_stream,
    "address_updates": party.address_updates_stream,
    "latest_address": party.latest_address_stream,
    "feed_volume": party.feed_volume_stream,
    "exception_totals": staff.exception_totals_stream,
    "current_phone": phone.current_phone_stream,
}
