"""Customer queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans import DEFAULT_RUN_DATE
from greenbar.plans.address.legacy import address_updates
from greenbar.plans.customer.golden import (
    CustomerSources,
    build_golden_records,
    resolve_customer_entities,
)
from greenbar.plans.customer.links import (
    find_duplicate_customers,
    group_linked_customers,
)
from greenbar.plans.customer.worklist import build_worklist
from greenbar.plans.phone.anniversary import anniversary_extract
from greenbar.plans.staff.exceptions import get_feed_paths, read_exceptions
from greenbar.sources.tables import (
    ADDRESS_LINES,
    ADDRESS_MASTER,
    PARTY_WIDE,
    PHONE_RECORDS,
)


def customer_worklist(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return customers with an address update, phone prompt or staff exception in this run."""
    return build_worklist(
        address_updates(
            PARTY_WIDE.load(spark, data_dir), ADDRESS_MASTER.load(spark, data_dir)
        ),
        anniversary_extract(PHONE_RECORDS.load(spark, data_dir), run_date),
        read_exceptions(spark, *get_feed_paths(data_dir), run_date),
    )


def customer_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed customer to a group of customers linked by shared party records."""
    return group_linked_customers(PARTY_WIDE.load(spark, data_dir))


def approx_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs with the same postcode and similar names."""
    return find_duplicate_customers(ADDRESS_LINES.load(spark, data_dir))


def customer_merge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer number merged into a golden record to its ``person_id``."""
    return resolve_customer_entities(CustomerSources.load(spark, data_dir))


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per person, with the best name, address and phone across all sources."""
    return build_golden_records(CustomerSources.load(spark, data_dir))
