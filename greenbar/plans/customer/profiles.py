"""Customer attributes from the fixed-width address file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from greenbar.operators.filters import filter_nonblank
from greenbar.operators.grouping import dedup_keep_first
from greenbar.plans.host.layouts import CUSTOMER_LINE
from greenbar.sources.text import split_lines


def get_first_customer_lines(
    address_lines: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``custno`` and the given fields from each customer's first address line."""
    lines = split_lines(address_lines, CUSTOMER_LINE).select(
        "rec_no", "custno", *fields
    )
    return dedup_keep_first(
        filter_nonblank(lines, "custno"), ["custno"], ["rec_no"]
    ).drop("rec_no")
