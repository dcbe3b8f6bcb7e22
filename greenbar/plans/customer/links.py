"""Find customers that share party records or are likely duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import normalize_name
from greenbar.operators.graph import connected_components
from greenbar.operators.jaccard import jaccard_pairs
from greenbar.operators.reshape import unpivot_slots
from greenbar.plans.customer.profiles import get_first_customer_lines
from greenbar.sources.tables import N_SLOTS


def group_linked_customers(party: DataFrame) -> DataFrame:
    """Group customers linked, directly or transitively, by shared party records.

    Linking each customer to the record's lowest ``custno`` gives the same components as all pairs.
    """
    custno_cols = [
        F.nullif(F.trim(f"custno{slot}"), F.lit("")) for slot in range(1, N_SLOTS + 1)
    ]
    records = party.withColumn("least_custno", F.least(*custno_cols))
    slots = unpivot_slots(records, ["custno"], N_SLOTS, "custno", keep=["least_custno"])
    edges = slots.withColumn("custno", F.trim("custno"))
    components = connected_components(edges, "custno", "least_custno")
    return components.toDF("custno", "group_id", "group_size")


def find_duplicate_customers(
    address_lines: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Find likely duplicate pairs within a postcode by Jaccard similarity of name trigrams.

    The search is exact, with no false negatives. Distinct names are compared once per postcode.
    """
    customers = get_first_customer_lines(address_lines, ["zip", "name"])
    normalized = customers.withColumn("name", normalize_name("name")).filter(
        F.col("zip") != ""
    )
    return jaccard_pairs(normalized, "custno", "name", threshold, within=["zip"])
