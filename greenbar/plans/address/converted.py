"""The address job with the semantics of its SQL conversion.

Strings are compared exactly, and a comparison with null never counts as a match or a difference.
Each slot is compared with every master row that has the same ``addref``, so one ``addref`` can
produce multiple updates, and one that is missing from the master produces none.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.text import parse_number
from greenbar.operators.filters import ComparisonMode, any_differs
from greenbar.operators.grouping import group_by_all
from greenbar.operators.joins import join_lookup
from greenbar.plans.address.legacy import MASTER_ALIASES
from greenbar.plans.address.rules import (
    COMPARED_COLUMNS,
    STANDARD_RULES,
    UPDATE_FIELDS,
    UPDATE_LINE,
    AddressRules,
)
from greenbar.plans.address.slots import sink_converted_slots, extract_raw_slots
from greenbar.sources.files import publish_outputs
from greenbar.sources.parquet import sink_parquet
from greenbar.sources.tables import ADDRESS_MASTER, PARTY_WIDE
from greenbar.sources.text import sink_padded_text
from greenbar.workspace import materialize

_MIN_MAX_AGGREGATES = {"least": F.min, "greatest": F.max}


def feed_addresses(slots: DataFrame, rules: AddressRules = STANDARD_RULES) -> DataFrame:
    """Return the distinct update fields of the eligible slots."""
    addresses = rules.completed(
        rules.eligible(slots, ComparisonMode.SQL), ComparisonMode.SQL
    )
    return group_by_all(addresses.select(*UPDATE_FIELDS))


def converted_updates(
    slots: DataFrame, master: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return distinct feed addresses that differ from at least one master row for their ``addref``."""
    bounds = (
        master.withColumnsRenamed(MASTER_ALIASES)
        .groupBy(parse_number("addref").alias("addref"))
        .agg(build_value_bounds().alias("bounds"))
        .dropna(subset=["addref"])
    )
    joined = join_lookup(feed_addresses(slots, rules), bounds, ["addref"], "inner")
    return joined.filter(differs_from_any("bounds")).select(*UPDATE_FIELDS)


def build_value_bounds(condition: Column | None = None) -> Column:
    """Aggregate master rows into min/max bounds for ``differs_from_any``.

    If ``condition`` is given, only matching rows are included. A value differs from some member of
    a set if and only if it differs from the minimum or the maximum. This reduces the master to one
    row per ``addref`` and avoids join fan-out when both sides have duplicate keys.
    """
    row_filter = F.lit(True) if condition is None else condition
    return F.struct(
        *(
            agg_func(F.when(row_filter, F.col(master_col))).alias(
                f"{bound}_{master_col}"
            )
            for master_col in COMPARED_COLUMNS.values()
            for bound, agg_func in _MIN_MAX_AGGREGATES.items()
        )
    )


def differs_from_any(bounds_col: str) -> Column:
    """Check whether a feed address differs from at least one master row summarized in ``bounds_col``."""
    pairs = (
        (feed_col, f"{bounds_col}.{bound}_{master_col}")
        for feed_col, master_col in COMPARED_COLUMNS.items()
        for bound in _MIN_MAX_AGGREGATES
    )
    return any_differs(pairs, ComparisonMode.SQL)


def run_converted_address_job(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    rules: AddressRules = STANDARD_RULES,
) -> DataFrame:
    """Write the slot extract, and the updates as Parquet (``updates``) and text (``update_lines``)."""
    slots = extract_raw_slots(
        PARTY_WIDE.without("rec_no").read(spark, party_path), keep=()
    )
    master = ADDRESS_MASTER.without("rec_no").read(spark, master_path)
    updates = materialize(
        converted_updates(sink_converted_slots(slots, output), master, rules)
    )
    writers = {
        "updates": lambda path: sink_parquet(updates, path),
        "update_lines": lambda path: sink_padded_text(updates, path, UPDATE_LINE),
    }
    publish_outputs(spark, output, writers)
    return updates.withColumn("line", UPDATE_LINE.padded_line())
