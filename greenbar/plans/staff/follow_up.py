"""Classify and enrich exceptions to support manual review."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.functions.names import normalize_name, sorted_words
from greenbar.operators.columns import clean_columns
from greenbar.operators.edit_distance import edit_distance_pairs
from greenbar.operators.filters import filter_nonblank
from greenbar.operators.grouping import distinct_rows, count_by_group
from greenbar.operators.joins import join_left, join_lookup
from greenbar.plans.customer.profiles import get_first_customer_lines
from greenbar.plans.staff.exceptions import filter_batches, find_name_discrepancies

MAX_SPELLING_EDITS = 2


def grade_discrepancies(matched: DataFrame) -> DataFrame:
    """Classify each mismatched name pair as 'format', 'word_order', 'spelling' or 'other'."""
    pairs = count_by_group(
        find_name_discrepancies(matched), ["hrname", "custname"], "n_rows"
    )
    normalized = pairs.withColumns(
        {"hr": normalize_name("hrname"), "customer": normalize_name("custname")}
    )
    grade = (
        F.when(F.col("distance") == 0, "format")
        .when(sorted_words("hr") == sorted_words("customer"), "word_order")
        .when(F.col("distance") <= MAX_SPELLING_EDITS, "spelling")
        .otherwise("other")
    )
    with_distance = normalized.withColumn("distance", F.levenshtein("hr", "customer"))
    return with_distance.select(*pairs.columns, "distance", grade.alias("grade"))


def suggest_customer_candidates(
    not_found: DataFrame,
    address_lines: DataFrame,
    batch_date: date,
    n_candidates: int = 3,
    max_edits: int = MAX_SPELLING_EDITS,
) -> DataFrame:
    """Suggest candidate customers for unmatched staff, ranked by name edit distance.

    Fuzzy matching runs on distinct names. Only the lowest ``n_candidates`` customer numbers per
    name are kept, since no others can rank among the top candidates.
    """
    distinct_staff = distinct_rows(
        filter_batches(not_found, batch_date), ["staffid", "hrname"]
    )
    staff = filter_nonblank(distinct_staff, "hrname").withColumn(
        "sought", normalize_name("hrname")
    )
    named_customers = filter_nonblank(
        get_first_customer_lines(address_lines, ["name"]), "name"
    )
    customers = named_customers.select(
        "custno", normalize_name("name").alias("custname")
    )
    customers_by_name = (
        _get_top_n_per_key(customers, "custname", ["custno"], n_candidates)
        .groupBy("custname")
        .agg(F.sort_array(F.collect_list("custno")).alias("custnos"))
    )
    fuzzy_matches = edit_distance_pairs(
        distinct_rows(staff, ["sought"]),
        customers_by_name,
        "sought",
        "custname",
        max_edits,
    )
    candidates = fuzzy_matches.withColumn("custno", F.explode("custnos"))
    top_candidates = _get_top_n_per_key(
        candidates, "sought", ["distance", "custno"], n_candidates
    )
    return join_lookup(staff, top_candidates, ["sought"], "inner").select(
        "staffid", "hrname", "candidate_no", "custno", "custname", "distance"
    )


def _get_top_n_per_key(
    df: DataFrame, key: str, order_by: list[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key. Spark also applies this limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("candidate_no", rank).filter(F.col("candidate_no") <= n)


def enrich_tag_errors(
    tag_errors: DataFrame, matched: DataFrame, batch_date: date
) -> DataFrame:
    """Add staff and account details to each customer with a failed tag removal."""
    detail_columns = ["staffid", "hrname", "acctcode", "acctnoc"]
    failures = filter_nonblank(clean_columns(tag_errors, ["custno"]), "custno")
    error_counts = count_by_group(failures, ["custno"], "n_errors")
    current_batch = clean_columns(filter_batches(matched, batch_date), ["custno"])
    accounts = distinct_rows(current_batch, ["custno", *detail_columns]).withColumn(
        "has_staff", F.lit(True)
    )
    enriched = join_left(error_counts, accounts, ["custno"]).fillna(
        {"has_staff": False}
    )
    return enriched.select("custno", "n_errors", "has_staff", *detail_columns)
