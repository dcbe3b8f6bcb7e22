"""Near-duplicate document detection with similarity sketches, LSH banding and exact verification.

Identical shingle sets are collapsed into one *node*. Nodes whose sketches match in a band share a
bucket, and each is verified against its bucket's leader, which connects a near-duplicate group of
any size in linear time. If a bucket's other members still span several groups, links may have been
missed; an exact prefix-filter join over just those members finds them. No bucket is capped or
expanded into all pairs, yet the groups are at least as complete as with all-pairs comparison
within each bucket.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenbar.llm.frames import (
    DOCUMENT_KEY,
    AliasedFrame,
    join_documents,
    select_keyed_texts,
    materialize,
    materialize_with_cleanup,
    make_text_udf,
)
from greenbar.llm.shingles import are_similar, describe_sets, list_sets
from greenbar.operators.graph import connected_components
from greenbar.operators.grouping import dedup_keep_first
from greenbar.operators.joins import join_lookup
from greenbar.workspace import get_shuffle_partitions

_PARITY_WORDS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts link if their shingles' Jaccard similarity is at least ``percent``%.

    With the default bands, the false-negative rate is three in a million at exactly 80% similarity,
    and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_rows: int = 5


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's document key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the lowest ``doc_id`` in the connected component, and the document with that
    id is kept. ``is_first`` marks the group's one representative text, in case several share the id.

    A text that is null or has no words has no shingles and no links. Rows with duplicate ids are
    each evaluated on their own text. Null ids sort last, so such a row is kept only if its group
    has no other id. Other columns are ignored, and empty input produces empty output.
    """
    sketch_udf = make_text_udf(
        partial(
            describe_sets,
            width=config.shingle_words,
            n_bands=config.n_bands,
            band_rows=config.band_rows,
        ),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    texts = select_keyed_texts(docs)
    sketches = materialize(
        texts.withColumn("set", sketch_udf("text")).select(*DOCUMENT_KEY, "set.*")
    )
    nodes = _keep_first_document(sketches.filter("n_shingles > 0"), "digest")
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    grouped = nodes.select("node", "digest", *DOCUMENT_KEY)
    grouped = _with_group(grouped, _cluster_nodes(nodes, texts, config))
    canonical_docs = _keep_first_document(
        grouped.select("group", *DOCUMENT_KEY), "group"
    )
    canonical_docs = canonical_docs.select(
        "group", F.struct(*DOCUMENT_KEY).alias("first")
    )
    canonical_by_digest = join_lookup(
        grouped, canonical_docs, ["group"], "inner"
    ).select("digest", "first")

    doc_key = F.struct(*DOCUMENT_KEY)
    canonical_key = F.coalesce("first", doc_key)
    return join_lookup(sketches, canonical_by_digest, ["digest"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
        canonical_key.eqNullSafe(doc_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unchanged row per group. Rows with the same id and text are also deduplicated."""

    def find_canonical_keys() -> DataFrame:
        groups = find_near_duplicate_groups(docs, config)
        return groups.filter("is_first").select(*DOCUMENT_KEY).distinct()

    aliased = AliasedFrame(docs)
    canonical_keys = materialize_with_cleanup(docs.sparkSession, find_canonical_keys)
    return aliased.restore(join_documents(aliased.keyed(), canonical_keys))


def _keep_first_document(df: DataFrame, key: str) -> DataFrame:
    flagged = df.withColumn("has_no_id", F.col("doc_id").isNull())
    return dedup_keep_first(flagged, [key], ["has_no_id", *DOCUMENT_KEY]).drop(
        "has_no_id"
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the ``group`` of every ``node`` that has a link."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    with_leader = materialize(
        join_lookup(entries, buckets.filter("n > 1").drop("n"), ["bucket"], "inner")
    )
    candidate_nodes = nodes.join(with_leader.select("node").distinct(), "node").select(
        "node", *DOCUMENT_KEY
    )
    node_texts = materialize(
        join_documents(texts, candidate_nodes).select("node", "text")
    )

    non_leaders = with_leader.filter(F.col("node") != F.col("leader"))
    groups = _find_components(
        _verify_pairs(non_leaders.select("leader", "node"), node_texts, config)
    )

    non_leaders = _with_group(non_leaders, groups)
    bucket_flags = non_leaders.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = join_lookup(
        non_leaders, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
    )
    unresolved = node_texts.join(unresolved.select("node", "group").distinct(), "node")
    extra_edges = _verify_pairs(
        _find_candidate_pairs(unresolved, config), node_texts, config
    )
    return (
        groups if extra_edges.isEmpty() else _find_components(groups.union(extra_edges))
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Materialize the node pairs whose full shingle sets meet the similarity threshold."""
    pairs = pairs.toDF("a", "b").distinct()
    for side in pairs.columns:
        pairs = join_lookup(
            pairs, node_texts.toDF(side, f"text_{side}"), [side], "inner"
        )
    check_similarity = partial(
        are_similar, width=config.shingle_words, percent=config.percent
    )
    checked = pairs.withColumn(
        "is_link", make_text_udf(check_similarity, "boolean")("text_a", "text_b")
    )
    return materialize(checked.filter("is_link").select("a", "b"))


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges, *edges.columns)
    return materialize(components.select("node", F.col("component").alias("group")))


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _find_candidate_pairs(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a superset of the similar pairs whose members belong to different groups.

    Shingles are ordered by ascending frequency, with those unique to one group first. The overlap
    of two sets cannot exceed either set's suffix length from their first common shingle (prefix and
    positional filters; Xiao et al., 2008). Texts that only share boilerplate have too many unique
    shingles ahead of it and are pruned before the join. Near misses are pruned in the join: each
    bit that differs between two sets' ``parities`` implies a shingle in their symmetric difference.
    """
    shingle_udf = make_text_udf(
        partial(list_sets, width=config.shingle_words), "array<bigint>"
    )
    members = members.repartition(get_shuffle_partitions(members), "node")
    shingle_sets = materialize(
        members.select("node", "group", shingle_udf("text").alias("set"))
    )
    group_sizes = shingle_sets.groupBy("group").agg(F.count("*").alias("group_size"))
    entries = join_lookup(shingle_sets, group_sizes, ["group"], "inner").select(
        "node",
        "group",
        "group_size",
        F.size("set").cast("bigint").alias("size"),
        F.explode("set").alias("shingle"),
    )
    shingle_stats = entries.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared"),
        F.count("*").alias("frequency"),
        F.min("size").alias("least_size"),
        F.max(F.struct("group_size", "group"))["group"].alias("main_group"),
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_idx = F.pmod(F.shiftright("shingle", 6), F.lit(_PARITY_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    parities = (
        F.bit_xor(F.when(word_idx == n, bit_mask).otherwise(0))
        for n in range(_PARITY_WORDS)
    )
    ranked = join_lookup(
        entries, shingle_stats.filter("is_shared"), ["shingle"], "inner"
    ).withColumns(
        {
            "n_left": F.row_number().over(suffix_window).cast("bigint"),
            "previous": F.lead("shingle").over(suffix_window),
            "n_private": F.col("size") - F.count("*").over(full_window),
            "parities": F.array(*(parity.over(full_window) for parity in parities)),
            "in_main": F.col("group") == F.col("main_group"),
        }
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= config.percent * (size + other_size - overlap)

    suffix_length = F.col("n_left")
    size = F.col("size")
    prefixes = ranked.filter(
        meets_threshold(suffix_length, size, F.greatest("least_size", suffix_length))
    )
    filter_columns = (
        "node",
        "group",
        "size",
        "n_left",
        "previous",
        "n_private",
        "parities",
    )
    prefixes = materialize(prefixes.select("shingle", "in_main", *filter_columns))

    # Join on in_main as well, so members of a shingle's largest group never pair with each other.
    join_flags = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    smaller = prefixes.filter(meets_threshold(suffix_length, size, size)).withColumn(
        "in_main", F.explode(join_flags)
    )
    smaller, larger = (
        side.select("shingle", "in_main", F.struct(*filter_columns).alias(name))
        for side, name in ((smaller, "a"), (prefixes, "b"))
    )
    a, b = F.col("a"), F.col("b")
    parity_diffs = (
        a["parities"][n].bitwiseXOR(b["parities"][n]) for n in range(_PARITY_WORDS)
    )
    min_symmetric_diff = sum(
        map(F.bit_count, parity_diffs), a["n_private"] + b["n_private"]
    )
    already_paired = F.coalesce(a["previous"] == b["previous"], F.lit(False))
    candidates = smaller.join(larger, ["shingle", "in_main"]).filter(
        (a["group"] != b["group"])
        & ~already_paired
        & (F.struct(a["size"], a["node"]) < F.struct(b["size"], b["node"]))
        & meets_threshold(F.least(a["n_left"], b["n_left"]), a["size"], b["size"])
        & meets_threshold(
            (a["size"] + b["size"] - min_symmetric_diff) / 2, a["size"], b["size"]
        )
    )
    return candidates.select(a["node"].alias("a"), b["node"].alias("b"))
