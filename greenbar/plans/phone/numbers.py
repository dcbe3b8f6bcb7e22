"""Phone number analysis: shared numbers, replacement chains and record age."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.text import digits_only
from greenbar.operators.graph import resolve_pointers
from greenbar.operators.grouping import dedup_keep_last
from greenbar.plans.phone.records import (
    current_phones,
    get_skip_reason,
    parse_update_date,
)

AGE_PERCENTILES = {"age_p50": 0.5, "age_p90": 0.9, "age_p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / AGE_ACCURACY.
AGE_ACCURACY = 2_000


def get_current_numbers(phones: DataFrame) -> DataFrame:
    """Return current phone records with a non-empty ``phone_number``, normalized to digits."""
    normalized = current_phones(phones).withColumn(
        "phone_number", digits_only("phonepac")
    )
    return normalized.filter(F.col("phone_number") != "")


def find_shared_numbers(phones: DataFrame) -> DataFrame:
    """Find current numbers shared by multiple customers. These are often placeholders."""
    number_counts = (
        get_current_numbers(phones)
        .groupBy("phone_number")
        .agg(
            F.count_distinct("custno").alias("n_customers"),
            F.count("*").alias("n_phones"),
            F.min("custno").alias("lowest_custno"),
        )
    )
    return number_counts.filter(F.col("n_customers") > 1)


def resolve_number_chains(phones: DataFrame) -> DataFrame:
    """Resolve each replaced number to its final number using the customer's change history.

    If a number was replaced more than once, the latest replacement is used.
    """
    old = F.col("old_number")
    new = F.col("final_number")
    changes = (
        phones.filter(get_skip_reason().isNull())
        .select(
            F.trim("custno").alias("custno"),
            digits_only("phoneprev").alias("old_number"),
            digits_only("phonepac").alias("final_number"),
            parse_update_date().alias("upddate"),
        )
        .filter((old != "") & (new != "") & (old != new))
    )
    latest_changes = dedup_keep_last(
        changes, ["custno", "old_number"], ["upddate", "final_number"]
    )
    chains = resolve_pointers(latest_changes, "custno", "old_number", "final_number")
    return chains.withColumn("hops", F.col("hops").cast("int"))


def estimate_age_percentiles(phones: DataFrame, as_of: date) -> DataFrame:
    """Estimate percentiles of record age in days, per phone type and update channel."""
    age = F.datediff(F.lit(as_of), parse_update_date())
    with_age = phones.withColumn("age", age).filter(F.col("age") >= 0)
    percentiles = F.percentile_approx(
        "age", list(AGE_PERCENTILES.values()), AGE_ACCURACY
    )
    return with_age.groupBy("phonetype", "updsource").agg(
        F.count("*").alias("n_records"),
        *(percentiles[index].alias(name) for index, name in enumerate(AGE_PERCENTILES)),
    )
