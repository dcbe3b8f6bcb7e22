"""Estimate feed cardinality and detect hot keys using fixed-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.plans.address.slots import extract_cleaned_slots

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_parties(
    party_df: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate daily and cumulative distinct customer and address counts by load date.

    A single pass builds daily HyperLogLog sketches, which are merged for the cumulative counts.
    """
    metric_cols = {"customers": "custno", "addresses": "addref"}
    sketches = (
        F.hll_sketch_agg(col, sketch_bits).alias(name)
        for name, col in metric_cols.items()
    )
    daily_df = (
        extract_cleaned_slots(party_df, ["load_date"], list(metric_cols.values()))
        .groupBy("load_date")
        .agg(F.count("*").alias("n_slots"), *sketches)
    )
    cumulative_window = Window.orderBy("load_date")
    return daily_df.select(
        "load_date",
        "n_slots",
        *(F.hll_sketch_estimate(name).alias(f"{name}_day") for name in metric_cols),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in metric_cols
        ),
    )


def find_hot_references(party_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find address references that account for at least a ``min_support`` fraction of the slots.

    To avoid counting every key, a frequent-items sketch selects at most 2 / ``min_support``
    candidates, including every hot key. A second pass counts only those, so ``est_slots`` is exact.
    """
    references_df = (
        extract_cleaned_slots(party_df, (), ["custno", "addref"])
        .select("addref")
        .dropna()
    )
    candidates = references_df.freqItems(["addref"], min_support / 2).first()[0]
    candidate_key = F.when(F.col("addref").isin(candidates), F.col("addref"))
    counts_df = references_df.groupBy(candidate_key.alias("addref")).agg(
        F.count("*").alias("est_slots")
    )
    with_total_df = counts_df.withColumn(
        "total_slots", F.sum("est_slots").over(Window.partitionBy())
    )
    return with_total_df.filter(
        F.col("est_slots") / F.col("total_slots") >= min_support
    ).dropna()
