"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours found so far. Each round compares a vector's
neighbours with each other, since a neighbour's neighbour is likely to be close too. Vectors are
also compared within the leaves of new random-projection trees, which initialize the lists and help
escape local optima. A list that fills up with links doubles in capacity. The search converges when
a round adds almost no links and a brute-force audit of a sample shows high recall. Both metrics are
averaged per vector and exclude full lists, so large duplicate groups cannot outweigh simple pairs.

Identical vectors are collapsed into one node, weighted by their row count. Lists are capped at
``max_neighbours``, so those in a larger component may contain only its own members. Its outgoing
links are found exactly, by comparing it with every vector within its search radius. Links within
each component are then counted exactly, block by block, without materializing the pairs.
"""

import math
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenbar.llm.frames import broadcast_model, materialize
from greenbar.llm.vectors import (
    count_links,
    find_neighbour_candidates,
    iter_key_batches,
    compute_tree_paths,
    within_reach,
)
from greenbar.operators.graph import connected_components
from greenbar.operators.graph_chunks import rebatch
from greenbar.operators.joins import join_lookup
from greenbar.operators.unions import union_aligned, union_all
from greenbar.workspace import get_shuffle_partitions

_NO_MIN_COSINE = -2.0
_CANDIDATES_PER_BATCH = 50_000
_ROWS_PER_SAMPLE = 8_000
_COUNTS_SCHEMA = "node bigint, n_vectors bigint, n_links bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest-neighbour search.

    Each round builds ``n_trees`` trees with ``block_rows`` vectors per leaf, and compares
    ``fan_out`` of each vector's neighbours with each other. The recall audit samples about
    ``audit_rows`` vectors, then keeps sampling until that many have links but too few to fill a
    neighbour list. The rarer such vectors are, the larger the sample.
    """

    n_neighbours: int = 6
    max_neighbours: int = 96
    fan_out: int = 10
    n_trees: int = 5
    block_rows: int = 512
    audit_rows: int = 1_000
    min_recall: float = 0.99
    max_rounds: int = 20


def cluster_embeddings(
    vectors: DataFrame, threshold: float, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the lowest id in its connected
    component), ``kept`` (whether the row has that id) and the run's ``audited_recall``. There are
    no false-positive links. Warns if the audited recall is below ``config.min_recall``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null, infinite or NaN element. Vectors of different dimensions never link. Duplicate rows link
    with each other. A component id is null only if all ids in the component are null. Other
    columns are ignored, and empty input produces empty output.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(
        F.monotonically_increasing_id().alias("node"),
        "vec_id",
        F.when(is_valid, F.xxhash64("label", F.size("embedding"))).alias("scope"),
        F.col("embedding").alias("vector"),
    )
    rows = materialize(rows)
    by_vector = rows.filter("scope IS NOT NULL").groupBy("scope", "vector")
    min_ids = (F.min(name).alias(name) for name in ("node", "vec_id"))
    distinct = materialize(by_vector.agg(*min_ids, F.count("*").alias("weight")))
    points = distinct.drop("vec_id")

    edges, ground_truth = _run_nn_descent(points, threshold, config)
    self_loops = points.filter("weight > 1").select(
        "node", F.col("node").alias("other")
    )
    members = _assign_components(points, union_all(edges, self_loops), threshold)
    bridges = materialize(_find_bridge_edges(points, members, threshold, config))
    if not bridges.isEmpty():
        edges = union_all(bridges, members.select("node", "component"))
        members = _assign_components(points, edges, threshold)
    degrees = materialize(_compute_exact_degrees(members, threshold, config))
    recall = _estimate_recall(degrees, ground_truth, config)
    if recall < config.min_recall:
        warnings.warn(f"The audit found a recall of only {recall:.3f}", stacklevel=2)

    members_with_ids = members.join(distinct.select("node", "vec_id"), "node")
    component_ids = members_with_ids.groupBy("component").agg(
        F.min("vec_id").alias("least")
    )
    linked = join_lookup(members, component_ids, ["component"], "inner").join(
        degrees, "node"
    )
    linked = linked.selectExpr(
        "scope", "vector", "least", "n_links + weight - 1 AS n_links"
    )
    component_id = F.coalesce("least", "vec_id")
    return join_lookup(rows, linked, ["scope", "vector"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _run_nn_descent(
    points: DataFrame, threshold: float, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges that span the components, and the audit sample's ground-truth link counts."""
    neighbour_lists = None
    ground_truth = None
    spanning_edges = []
    for iteration in range(config.max_rounds):
        if neighbour_lists is None:
            groups = _build_tree_leaves(
                points.withColumn("floor", F.lit(_NO_MIN_COSINE)), iteration, config
            )
        else:
            with_cutoffs = points.join(
                neighbour_lists.select("node", "floor"), "node", "left"
            )
            with_cutoffs = materialize(with_cutoffs.fillna(_NO_MIN_COSINE, "floor"))
            neighbourhoods = _sample_neighbourhoods(
                with_cutoffs, neighbour_lists, iteration, config
            )
            groups = _build_tree_leaves(with_cutoffs, iteration, config).unionByName(
                neighbourhoods
            )
        candidates = materialize(_generate_candidates(groups, threshold, config))
        spanning_edges.append(candidates.filter("cosine IS NULL").drop("cosine"))
        neighbour_lists = materialize(
            _update_neighbour_lists(
                neighbour_lists, candidates.dropna(), threshold, config
            )
        )

        if ground_truth is None:
            ground_truth = _audit_sample(points, neighbour_lists, threshold, config)
        stability, recall = _measure_convergence(
            neighbour_lists, ground_truth, threshold, config
        )
        if iteration and min(stability, recall) >= config.min_recall:
            break
    return union_all(*spanning_edges), ground_truth


def _build_tree_leaves(points: DataFrame, seed: int, config: SearchConfig) -> DataFrame:
    """Sort vectors by path in each tree. Consecutive blocks form the leaves, even if paths tie."""

    def compute_paths(vectors: pa.Array) -> pa.Array:
        return compute_tree_paths(vectors, config.n_trees, seed)

    with_paths = points.select(
        "*", F.posexplode(F.arrow_udf(compute_paths, "array<bigint>")("vector"))
    )
    group_key = F.xxhash64("scope", "pos")
    tiebreaker = F.xxhash64("node", "pos", F.lit(seed))
    with_paths = with_paths.withColumns({"meeting": group_key, "lot": tiebreaker})
    sort_keys = ("meeting", "col", "lot")
    partitioned = with_paths.repartitionByRange(
        get_shuffle_partitions(points), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "meeting", "node", "vector", "floor"
    )


def _sample_neighbourhoods(
    points: DataFrame, neighbour_lists: DataFrame, seed: int, config: SearchConfig
) -> DataFrame:
    """Sample each vector's forward and reverse neighbours, preferring new ones."""
    edges = neighbour_lists.select("node", F.inline("neighbours"))
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (meeting, node)", "is_new"
    )
    tiebreaker = F.xxhash64("meeting", "node", F.lit(seed))
    rank = F.row_number().over(
        Window.partitionBy("meeting").orderBy(F.desc("is_new"), tiebreaker)
    )
    sampled = symmetric_edges.withColumn("draw", rank).filter(
        F.col("draw") <= config.fan_out
    )
    neighbourhoods = sampled.groupBy("meeting").agg(
        F.collect_set("node").alias("nodes"), F.max("is_new").alias("has_news")
    )
    active_nodes = neighbourhoods.filter("has_news").select(
        "meeting", F.explode("nodes").alias("node")
    )
    with_vectors = join_lookup(
        active_nodes, points.drop("scope", "weight"), ["node"], "inner"
    )
    return with_vectors.repartition(
        get_shuffle_partitions(points), "meeting"
    ).sortWithinPartitions("meeting")


def _generate_candidates(
    groups: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            find_neighbour_candidates(
                block, threshold, config.n_neighbours, config.max_neighbours
            )
            for block in iter_key_batches(batches, "meeting", config.block_rows)
        )
        return rebatch(filter(len, candidates), _CANDIDATES_PER_BATCH)

    return groups.mapInArrow(
        search_partition, "node bigint, other bigint, cosine double"
    )


def _update_neighbour_lists(
    neighbour_lists: DataFrame | None,
    candidates: DataFrame,
    threshold: float,
    config: SearchConfig,
) -> DataFrame:
    """Merge candidates into the neighbour lists. ``floor`` is the cosine cutoff for later ones."""
    edges = candidates.withColumn("is_new", F.lit(True))
    if neighbour_lists is not None:
        existing_edges = neighbour_lists.select("node", F.inline("neighbours"))
        edges = edges.unionByName(existing_edges.withColumn("is_new", F.lit(False)))
    edges = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    )
    top_edges = edges.withColumn("rank", rank).filter(
        F.col("rank") <= config.max_neighbours
    )
    aggregated = top_edges.groupBy("node").agg(
        F.sort_array(
            F.collect_list(F.struct("cosine", "other", "is_new")), False
        ).alias("met"),
        F.count_if(F.col("cosine") >= threshold).alias("n_links"),
    )
    doublings = F.greatest(
        F.ceil(F.log2((F.col("n_links") + 1) / config.n_neighbours)), F.lit(0)
    )
    capacity = F.least(
        config.n_neighbours * F.pow(F.lit(2), doublings), F.lit(config.max_neighbours)
    )
    capacity = capacity.cast("int")
    return aggregated.select(
        "node",
        "n_links",
        F.slice("met", 1, capacity).alias("neighbours"),
        F.coalesce(F.get("met", capacity - 1)["cosine"], F.lit(_NO_MIN_COSINE)).alias(
            "floor"
        ),
    )


def _audit_sample(
    points: DataFrame,
    neighbour_lists: DataFrame,
    threshold: float,
    config: SearchConfig,
) -> DataFrame:
    """Return exact link counts for a sample's linked vectors, sampling in broadcast-sized batches.

    Vectors are sampled whether or not they have a known link, to avoid excluding the hard cases.
    """
    n_points = points.count()
    bucket = F.pmod(F.xxhash64("node"), F.lit(max(n_points, 1)))
    full_lists = neighbour_lists.filter(F.col("n_links") >= config.max_neighbours)
    ground_truth = None
    for low, high in pairwise(
        [0, *range(config.audit_rows, n_points, _ROWS_PER_SAMPLE), n_points]
    ):
        eligible = points.join(full_lists, "node", "left_anti") if low else points
        counts = _compute_ground_truth(
            eligible.filter(bucket.between(low, high - 1)), points, threshold, config
        )
        ground_truth = materialize(
            counts if ground_truth is None else ground_truth.unionByName(counts)
        )
        if (
            ground_truth.filter(F.col("n_true") < config.max_neighbours).count()
            >= config.audit_rows
        ):
            break
    return ground_truth


def _compute_ground_truth(
    sample: DataFrame, points: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    """Count a sample's linked vectors (``n_true``) and rows (``n_rows``) by brute force."""
    sample_broadcast = broadcast_model(
        points.sparkSession, sample.toArrow().combine_chunks().to_batches()
    )

    def count_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_key_batches(batches, "scope", config.block_rows):
            for queries in sample_broadcast.value:
                if len(
                    scope_queries := queries.filter(
                        pc.equal(queries["scope"], block["scope"][0])
                    )
                ):
                    yield count_links(scope_queries, block, threshold)

    counts = points.sortWithinPartitions("scope").mapInArrow(
        count_partition_links, _COUNTS_SCHEMA
    )
    return counts.groupBy("node").agg(
        F.sum("n_vectors").alias("n_true"), F.sum("n_links").alias("n_rows")
    )


def _measure_convergence(
    neighbour_lists: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    config: SearchConfig,
) -> list[float]:
    """Return mean stability and recall over linked vectors whose neighbour lists are not full.

    Stability is the fraction of a vector's listed links that were found before this round. Recall
    is the fraction of an audited vector's true links that appear in its list.
    """
    n_links = F.coalesce("n_links", F.lit(0))
    old_links = F.filter(
        "neighbours", lambda edge: (edge["cosine"] >= threshold) & ~edge["is_new"]
    )
    unfilled = neighbour_lists.join(ground_truth, "node", "full").filter(
        n_links < config.max_neighbours
    )
    ratios = F.try_divide(F.size(old_links), n_links), n_links / F.col("n_true")
    return [
        1.0 if mean is None else mean
        for mean in unfilled.agg(*map(F.avg, ratios)).first()
    ]


def _estimate_recall(
    degrees: DataFrame, ground_truth: DataFrame, config: SearchConfig
) -> float:
    """Return the mean per-vector link recall over the audit sample.

    Vectors with enough links to fill a list are averaged separately, and the lower mean is used.
    """
    strata = ground_truth.join(degrees, "node", "left").groupBy(
        F.col("n_true") < config.max_neighbours
    )
    means = strata.agg(F.avg(F.coalesce("n_links", F.lit(0)) / F.col("n_rows")))
    return min((mean for _, mean in means.collect()), default=1.0)


def _assign_components(
    points: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors in ``edges`` with their ``component``, its centroid and a core flag."""
    components = connected_components(edges, "node", "other").drop("size")
    return materialize(
        _flag_core_members(materialize(points.join(components, "node")), threshold)
    )


def _find_bridge_edges(
    points: DataFrame, members: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    """Find all outside vectors linked to each component large enough to fill a neighbour list.

    A component's core and non-core members each lie within some angle of its centroid. A linked
    vector lies at most the threshold angle further out, so only vectors in that range are compared.
    """

    def find_block_edges(
        queries: pa.RecordBatch, targets: pa.RecordBatch
    ) -> pa.RecordBatch:
        nodes = count_links(queries, targets, threshold)["node"]
        component = pa.repeat(targets["component"][0], len(nodes))
        return pa.record_batch({"node": nodes, "other": component})

    sizes = members.groupBy("component").agg(F.sum("weight").alias("n_rows"))
    large_components = sizes.filter(F.col("n_rows") > config.max_neighbours)
    targets = join_lookup(members, large_components, ["component"], "left_semi")
    group_keys = ["component", "is_core"]
    angle = F.acos(F.least(F.coalesce("cosine", F.lit(-1.0)), F.lit(1.0)))
    min_cosine = (
        F.cos(F.least(F.max(angle) + math.acos(threshold), F.lit(math.pi))) - 1e-6
    )
    # If members sum to zero, the centroid has no direction. The search radius then covers all
    # vectors, so any member can serve as the centre.
    centre = F.first(
        F.when(F.isnull("cosine"), F.col("vector")).otherwise(F.col("centre"))
    )
    bounds = materialize(
        targets.groupBy("scope", *group_keys).agg(
            centre.alias("centre"), min_cosine.alias("reach")
        )
    )

    assigned = points.join(members.select("node", "component"), "node", "left")
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    schema = "component bigint, is_core boolean, node bigint"
    candidates = _compare_blocks(
        bounds, assigned, ["scope"], within_reach, schema, config.block_rows
    )
    queries = materialize(
        join_lookup(candidates, points.select("node", "vector"), ["node"], "inner")
    )
    targets = targets.select(*group_keys, "node", "vector", "weight")
    return _compare_blocks(
        queries,
        targets,
        group_keys,
        find_block_edges,
        "node bigint, other bigint",
        config.block_rows,
    )


def _compute_exact_degrees(
    members: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    """Count every member's ``n_links`` within its component.

    Members within half the threshold angle of their component's centroid form its *core* and are
    all linked with each other. They are compared only with non-core members, so duplicates take
    linear time. The count excludes a vector's own exact duplicates.
    """

    def count_block_links(
        queries: pa.RecordBatch, targets: pa.RecordBatch
    ) -> pa.RecordBatch:
        return count_links(queries, targets, threshold)

    is_core = F.col("is_core")
    members = members.select("component", "is_core", "node", "vector", "weight")
    query_core_flags = F.when(is_core, F.lit([False])).otherwise(F.lit([False, True]))
    block_counts = _compare_blocks(
        members,
        members.withColumn("is_core", F.explode(query_core_flags)),
        ["component", "is_core"],
        count_block_links,
        _COUNTS_SCHEMA,
        config.block_rows,
    )
    core_sizes = (
        members.filter(is_core)
        .groupBy("component")
        .agg(F.sum("weight").alias("n_core"))
    )
    n_core_links = F.when(is_core, F.col("n_core") - F.col("weight")).otherwise(0)
    counts = union_all(
        block_counts.select("node", "n_links"),
        join_lookup(members, core_sizes, ["component"]).select("node", n_core_links),
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    # Decimal sums are order-independent, so a retried task computes exactly the same centroid.
    norm = F.sqrt(dot("vector", "vector"))
    elements = members.withColumn("length", norm).select("*", F.posexplode("vector"))
    normalized = F.try_divide("col", "length").try_cast("decimal(8, 6)")
    sums = elements.groupBy("component", "pos").agg(
        F.sum(normalized).cast("double").alias("mean")
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "centre"
    )
    with_centroid = join_lookup(
        members, sums.groupBy("component").agg(centroid), ["component"], "inner"
    )
    cosine = F.try_divide(
        dot("vector", "centre"), norm * F.sqrt(dot("centre", "centre"))
    )
    is_core = F.col("cosine").between(
        math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9
    )
    with_centroid = with_centroid.withColumn("cosine", cosine)
    return with_centroid.withColumn("is_core", F.coalesce(is_core, F.lit(False)))


def _compare_blocks(
    queries: DataFrame,
    targets: DataFrame,
    keys: list[str],
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to every pair of query and target blocks with matching ``keys``."""
    is_query = F.col("is_query")
    rows = union_aligned(
        queries.withColumn("is_query", F.lit(True)),
        targets.withColumn("is_query", F.lit(False)),
    )
    grids = rows.groupBy(*keys).agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("height"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    block_id = F.pmod(F.xxhash64("node"), F.when(is_query, height).otherwise(width))
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_query, width).otherwise(height) - 1
    )
    replicated = join_lookup(rows, grids.filter(height * width > 0), keys, "inner")
    replicated = replicated.withColumn("across", F.explode(other_block_ids))
    tile = F.when(is_query, block_id * width + F.col("across")).otherwise(
        F.col("across") * width + block_id
    )

    def compare_tile(tile_rows: pa.Table) -> pa.Table:
        [batch] = tile_rows.combine_chunks().to_batches()
        query_block = batch.filter(batch["is_query"])
        target_block = batch.filter(pc.invert(batch["is_query"]))
        return pa.table(
            compare(query_block, target_block)
            if len(query_block) and len(target_block)
            else {}
        )

    return (
        replicated.withColumn("tile", tile)
        .groupBy(*keys, "tile")
        .applyInArrow(compare_tile, schema)
    )
