"""Connected components and pointer chain resolution.

Both algorithms first work locally on bounded chunks of each partition, then iteratively shuffle
only the unresolved rows. Each iteration is materialized, so losing an executor requires
recomputing at most one iteration.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.operators.graph_chunks import resolve_chunk_pointers, chunk_roots, rebatch
from greenbar.operators.joins import broadcast_if_small, join_lookup, measure_size_bytes
from greenbar.workspace import materialize, materialize_as_table

CHUNK_ROWS = 1_000_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID) and component ``size``.

    Nodes must not be null. Represent an isolated node as a self-loop.

    Each iteration contracts the components in every chunk to their roots. A node assigned multiple
    roots connects them, and these edges form the next iteration's graph. Roots are re-randomized in
    each iteration, so the node count decreases geometrically, even for long chains. Once the
    remaining edge count is known to fit in one chunk, a final iteration processes them together.
    """
    remaining_edges = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b"))
    levels, n_edges = [], math.inf
    while n_edges:
        roots = _contract(
            remaining_edges, len(levels), chunk_rows, is_last=n_edges <= chunk_rows
        )
        levels.append(roots.filter("is_first").select("node", "label"))
        remaining_edges = roots.filter(F.col("root") != F.col("label")).selectExpr(
            "root AS a", "label AS b"
        )
        n_edges = remaining_edges.count()

    labels = levels.pop()
    for level in reversed(levels):
        merged_df = join_lookup(level, labels.toDF("label", "merged_label"), ["label"])
        labels = merged_df.select(
            "node", F.coalesce("merged_label", "label").alias("label")
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"], "inner").drop("label")


def _contract(edges: DataFrame, seed: int, chunk_rows: int, is_last: bool) -> DataFrame:
    """Return each node's ``root`` in every chunk containing it, and the minimum as ``label``."""

    def find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(chunk_roots, rebatch(batches, chunk_rows))

    node_type = edges.schema["a"].dataType.simpleString()
    if is_last:
        neighbours = edges.repartition(1)
    else:
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
        # Rebalancing co-locates a node's neighbours but splits those of a high-degree node. Sorting
        # keeps chunk boundaries deterministic across task retries.
        neighbours = symmetric_edges.hint("rebalance", "a").sortWithinPartitions(
            "a", "b"
        )
    priorities = {
        f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    schema = f"node {node_type}, root {node_type}"
    roots = neighbours.withColumns(priorities).mapInArrow(find_roots, schema)
    # Even a high-degree node has only one row per chunk here, which limits skew in the window.
    node_window = Window.partitionBy("node").orderBy("root")
    label = F.first("root").over(node_window)
    is_first = F.row_number().over(node_window) == 1
    return materialize(roots.withColumns({"label": label, "is_first": is_first}))


def resolve_pointers(
    pointers: DataFrame,
    scope_col: str,
    node_col: str,
    target_col: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Resolve each node's pointer chain to its terminal target within the same scope.

    The input must have one row per scope and node, with no nulls. The result replaces
    ``target_col`` with the terminal target and adds the chain length as ``hops``. If the chain
    reaches a cycle, both are null and ``in_loop`` is true.
    """

    def find_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, chunk in enumerate(rebatch(batches, chunk_rows)):
            yield resolve_chunk_pointers(chunk, chunk_idx)

    renamed_df = pointers.select(scope_col, node_col, target_col).toDF(
        "scope", "node", "target"
    )
    partitioned_df = renamed_df.hint("rebalance", "scope").sortWithinPartitions("scope")
    local_paths = partitioned_df.mapInArrow(
        find_paths,
        f"{renamed_df.schema.toDDL()}, hops bigint, in_loop boolean, chunk bigint",
    )
    partition_id = F.spark_partition_id().cast("bigint")
    paths = materialize(
        local_paths.withColumn("chunk", F.shiftleft(partition_id, 32) + F.col("chunk"))
    )

    # A path is fully resolved unless its scope exceeds the chunk size or spans a chunk boundary.
    scopes = paths.groupBy("scope").agg(
        (F.min("chunk") < F.max("chunk")).alias("is_divided")
    )
    split_scopes = materialize(scopes.filter("is_divided").select("scope"))
    paths = paths.drop("chunk")
    if n_bytes := measure_size_bytes(split_scopes):
        split_scopes = broadcast_if_small(split_scopes, n_bytes)
        resolved_paths = join_lookup(paths, split_scopes, ["scope"], "left_anti")
        paths = resolved_paths.unionByName(
            _join_paths(join_lookup(paths, split_scopes, ["scope"], "left_semi"))
        )

    is_acyclic = ~F.col("in_loop")
    return paths.select(
        F.col("scope").alias(scope_col),
        F.col("node").alias(node_col),
        F.when(is_acyclic, F.col("target")).alias(target_col),
        F.when(is_acyclic, F.col("hops")).alias("hops"),
        "in_loop",
    )


def _join_paths(paths: DataFrame) -> DataFrame:
    """Resolve paths across chunks by pointer jumping, doubling their lengths in each iteration.

    Each iteration resolves at least one path while any unresolved path leads to a terminal target.
    Once the unresolved count stops changing, the remaining paths must lead to cycles.
    """
    paths = paths.withColumn("is_open", ~F.col("in_loop"))
    prev_n_unresolved = None
    n_unresolved = paths.filter("is_open").count()
    while n_unresolved not in (0, prev_n_unresolved):
        next_paths = paths.select(
            "scope",
            F.col("node").alias("target"),
            F.struct("target", "hops", "in_loop", "is_open").alias("rest"),
        )
        extended_paths = join_lookup(
            paths.filter("is_open"), next_paths, ["scope", "target"]
        ).selectExpr(
            "scope",
            "node",
            "coalesce(rest.target, target) AS target",
            "hops + coalesce(rest.hops, 0) AS hops",
            "coalesce(rest.in_loop, false) AS in_loop",
            "coalesce(rest.is_open, false) AS is_open",
        )
        resolved_paths = paths.filter("NOT is_open")
        paths = materialize_as_table(resolved_paths.unionByName(extended_paths))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("is_open").count()
    return paths.withColumn("in_loop", F.col("in_loop") | F.col("is_open")).drop(
        "is_open"
    )
