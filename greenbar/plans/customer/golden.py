"""Entity resolution: build one golden record per person across all their customer numbers.

A similar name alone never merges two customers, and neither does an address or phone, which
relatives may share. A match needs both a similar name and the same blocking key (``anchor``): a
street address, a current phone number or an identity document. A phone is the weakest key, so
inexact name matches on it must also share a postcode. Merges are transitive, but never give one
person two different documents of the same type or two staff IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.names import normalize_name, normalize_name_unaccented
from greenbar.operators.edit_distance import edit_distance_pairs
from greenbar.operators.filters import filter_nonblank
from greenbar.operators.graph import connected_components
from greenbar.operators.grouping import dedup_keep_first, count_by_group
from greenbar.operators.joins import join_lookup, join_stored_lookup
from greenbar.operators.unions import union_aligned, union_all
from greenbar.plans.address.rules import STANDARD_RULES, AddressRules
from greenbar.plans.customer.facts import (
    ADDRESS_SOURCES,
    CustomerSources,
    build_survivorship_aggregates,
    get_customer_facts,
    get_customer_names,
)
from greenbar.workspace import materialize, materialize_all

MAX_NAME_EDITS = 2
# Name length required per allowed edit, since any two short names have a small edit distance.
CHARACTERS_PER_EDIT = 5

_PHONE_ONLY = "phone"


def resolve_customer_entities(sources: CustomerSources) -> DataFrame:
    """Return the merged customer numbers, each with its ``person_id`` and ``n_custnos``.

    The ``person_id`` is the person's lowest customer number.
    """
    names, blocking_keys = materialize_all(
        get_customer_names(sources), _find_shared_blocking_keys(sources)
    )
    return _merge(names, blocking_keys, _get_latest_identifiers(sources))


def build_golden_records(
    sources: CustomerSources, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Return one golden record for every person found in any source.

    The *name* comes from the address file, falling back to the staff data; ties go to the oldest
    customer number. The *address* comes from a single row, ranked by completeness and then by
    source: the feed's latest capture, the address file, the older master.
    Only the address file has house and street; they are joined on address reference and postcode.
    The *phone* is the most recently updated current number, excluding placeholders.
    """
    customers, blocking_keys = materialize_all(
        get_customer_facts(sources, rules), _find_shared_blocking_keys(sources)
    )
    merge_map = materialize(
        _merge(customers, blocking_keys, _get_latest_identifiers(sources))
    )
    # Few customers are duplicates, and only those need to be aggregated again.
    with_person_id = join_stored_lookup(customers, merge_map, ["custno"], ["person_id"])
    duplicate_groups = with_person_id.dropna(subset=["person_id"]).groupBy("person_id")
    singletons = with_person_id.filter(F.col("person_id").isNull())
    people = union_aligned(
        duplicate_groups.agg(
            F.count("*").alias("n_custnos"), *build_survivorship_aggregates()
        ),
        singletons.withColumns({"person_id": F.col("custno"), "n_custnos": F.lit(1)}),
    )
    with_join_keys = people.select(
        "*", "address.addref", F.col("address.postcode").alias("zip")
    )
    street_address = F.coalesce("address.home", "home")
    return join_lookup(
        with_join_keys, _get_street_addresses(sources), ["addref", "zip"]
    ).select(
        "person_id",
        "n_custnos",
        normalize_name("naming.name").alias("name"),
        "addref",
        *(street_address[name].alias(name) for name in ("house", "street")),
        *(f"address.{name}" for name in ("town", "postcode", "state_code", "country")),
        F.get(F.lit(list(ADDRESS_SOURCES)), "address.source").alias("address_source"),
        F.col("address.captured_at").alias("address_captured_at"),
        "phone.phone_number",
        "phone.phonetype",
        F.col("phone.upddate").alias("phone_updated"),
        "employment.staffid",
        *(F.zeroifnull(name).alias(name) for name in ("n_feed_slots", "n_phones")),
    )


def _get_street_addresses(sources: CustomerSources) -> DataFrame:
    """Return the first ``home`` (house and street) per address reference and postcode."""
    street_addresses = filter_nonblank(sources.lines(), "addref").select(
        "addref", "zip", "rec_no", F.struct("house", "street").alias("home")
    )
    return dedup_keep_first(street_addresses, ["addref", "zip"], ["rec_no"])


def _find_shared_blocking_keys(sources: CustomerSources) -> DataFrame:
    """Return ``custno`` and ``anchor`` for the blocking keys shared by multiple customers."""

    def build_key(key_type: str, *parts: Column | str) -> Column:
        return F.concat_ws("\t", F.lit(key_type), *parts).alias("anchor")

    addresses = sources.lines().filter(
        (F.col("zip") != "") & (F.concat("house", "street") != "")
    )
    documents = filter_nonblank(sources.staff(), "alias")
    postcodes = filter_nonblank(sources.lines(), "zip").select(
        "custno", "rec_no", "zip"
    )
    first_postcodes = dedup_keep_first(postcodes, ["custno"], ["rec_no"])
    phones = join_lookup(sources.numbers(), first_postcodes, ["custno"])
    postcode_phone_key = F.when(
        F.col("zip").isNotNull(), build_key("local phone", "zip", "phone_number")
    )
    phone_keys = F.array_compact(
        F.array(build_key(_PHONE_ONLY, "phone_number"), postcode_phone_key)
    )
    blocking_keys = union_all(
        addresses.select(
            "custno",
            build_key("home", "zip", normalize_name("house"), normalize_name("street")),
        ),
        phones.select("custno", F.explode(phone_keys)),
        documents.select("custno", build_key("document", "aliaskey", "alias")),
    ).distinct()
    shared_keys = count_by_group(blocking_keys, ["anchor"], "n_customers").filter(
        F.col("n_customers") > 1
    )
    return join_lookup(blocking_keys, shared_keys, ["anchor"], "left_semi")


def _get_latest_identifiers(sources: CustomerSources) -> DataFrame:
    """Return each customer's latest ``value`` for every ``kind`` of single-valued identifier."""
    identifiers = sources.staff().selectExpr(
        "custno",
        "batch_date",
        "stack(2, 'staff id', staffid, 'document ' || aliaskey, alias) AS (kind, value)",
    )
    latest_value = F.max(F.struct("batch_date", "value"))["value"].alias("value")
    return (
        filter_nonblank(identifiers, "value")
        .groupBy("custno", "kind")
        .agg(latest_value)
    )


def _merge(
    customers: DataFrame, blocking_keys: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Cluster matched customers into connected components, splitting on identifier conflicts.

    Within a conflicting component, only customers with identical identifier sets are merged.
    A customer with no identifiers is ambiguous and is left unmerged.
    """
    components = connected_components(
        _build_match_edges(customers, blocking_keys), "custno", "other"
    )
    components = materialize(
        components.select(F.col("node").alias("custno"), "component")
    )
    member_identifiers = materialize(components.join(identifiers, "custno"))
    value_counts = member_identifiers.groupBy("component", "kind").agg(
        F.count_distinct("value").alias("n_values")
    )
    conflicts = value_counts.filter("n_values > 1").select(
        "component", F.lit(True).alias("is_disputed")
    )
    identifier_hash = (
        F.bit_xor(F.xxhash64("kind", "value")).cast("string").alias("identity")
    )
    members = join_lookup(components, conflicts.distinct(), ["component"]).join(
        member_identifiers.groupBy("custno").agg(identifier_hash), "custno", "left"
    )
    has_conflict = F.col("is_disputed").isNotNull()
    members = members.filter(~has_conflict | F.col("identity").isNotNull()).select(
        "custno", "component", F.when(has_conflict, F.col("identity")).alias("identity")
    )
    people = members.groupBy("component", "identity").agg(
        F.min("custno").alias("person_id"), F.count("*").alias("n_custnos")
    )
    merged = join_lookup(
        members, people.filter("n_custnos > 1"), ["component", "identity"], "inner"
    )
    return merged.select("custno", "person_id", "n_custnos")


def _build_match_edges(customers: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    """Per block, link exact name matches to their lowest ``custno``, then fuzzy-match those."""
    joined = join_lookup(blocking_keys, customers, ["custno"], "inner")
    normalized = materialize(
        joined.select(
            "custno", "anchor", normalize_name_unaccented("naming.name").alias("name")
        )
    )
    candidates = filter_nonblank(normalized, "name")
    representatives = candidates.groupBy("anchor", "name").agg(
        F.min("custno").alias("other")
    )
    exact_matches = join_lookup(
        candidates, representatives, ["anchor", "name"], "inner"
    )
    targets = representatives.filter(~F.col("anchor").startswith(_PHONE_ONLY))
    probes = targets.toDF("anchor", "own_name", "custno")
    fuzzy_pairs = edit_distance_pairs(
        probes, targets, "own_name", "name", MAX_NAME_EDITS, ["anchor"]
    )
    fuzzy_matches = fuzzy_pairs.filter(
        F.col("distance") * CHARACTERS_PER_EDIT <= F.length("name")
    )
    edges = union_all(
        *(pairs.select("custno", "other") for pairs in (exact_matches, fuzzy_matches))
    )
    return edges.filter(F.col("custno") != F.col("other"))
