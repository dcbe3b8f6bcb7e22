"""Hilbert curve sharding over several metadata columns. Runs entirely in the JVM.

Rows that are close on the curve are close in every dimension. Each shard is a contiguous range of
the curve, so it spans a narrow range of each column, and a filter on any of them can skip most
files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.functions.numbers import numeric_array_literal, integer_divide
from greenbar.llm.frames import AliasedFrame
from greenbar.operators.ordering import (
    BLOCK,
    SEQ,
    compute_group_spans,
    sort_into_blocks,
    running_total,
)
from greenbar.sources.files import publishing
from greenbar.workspace import materialize, run_concurrently

CELL_BITS = 6
MAX_DIMENSIONS = 6


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight_col: str | None = None,
    tie_breakers: Sequence[str] = (),
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (zero-based position in the shard).

    Each dimension is binned into ``2 ** bits`` cells with roughly equal row counts. Without
    ``weight_col``, shard sizes differ by at most one row. With it, each shard's weight differs from
    the mean by at most the largest row weight; null weights and weights below 1 count as 1.

    Nulls sort first in each dimension. Rows in the same cell are ordered by ``tie_breakers`` and
    can be split across shards, so frequent values do not cause skew. Duplicate rows get separate
    slots. With few or very heavily weighted rows, some shards are empty. Input columns are
    preserved unless an output column has the same name.
    """
    aliased = AliasedFrame(df)
    rows = materialize(aliased.rows)
    quantisers = (
        partial(_quantise_by_rank, rows, aliased[name], 1 << bits)
        for name in dimensions
    )
    indexed = rows.withColumn(
        "curve_index",
        hilbert_index(run_concurrently(df.sparkSession, *quantisers), bits),
    )
    blocks = sort_into_blocks(
        indexed, ["curve_index", *(aliased[name] for name in tie_breakers)]
    )

    weight = (
        F.greatest(F.col(aliased[weight_col]).cast("bigint"), F.lit(1))
        if weight_col
        else F.lit(1)
    )
    shard = _bucket_by_running_total(weight, n_shards)
    sharded = materialize(running_total(blocks, weight).withColumn("shard", shard))
    # Safe to broadcast: shards and blocks are contiguous, giving at most shards + tasks spans.
    spans = F.broadcast(
        compute_group_spans(sharded, ["shard"]).select(BLOCK, "shard", "_shift")
    )
    return aliased.restore(
        sharded.join(spans, [BLOCK, "shard"]),
        curve_index=F.col("curve_index"),
        shard=F.col("shard"),
        slot=F.col(SEQ) + F.col("_shift"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Publish Parquet partitioned by shard; reading files in name order yields slot order."""
    with publishing(sharded.sparkSession, path) as staging_path:
        sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            staging_path
        )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and the ``min`` and ``max`` of each dimension, for pruning."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point on a grid with ``2 ** bits`` cells per dimension."""
    n = len(coordinates)
    if not 1 <= n <= MAX_DIMENSIONS or not 1 <= n * bits < 64:
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions and under 64 bits in all"
        )
    transitions = numeric_array_literal(_build_hilbert_transitions(n))

    def get_corner(point: Column, bit: int) -> Column:
        return sum(F.getbit(point[axis], F.lit(bit)) * (1 << axis) for axis in range(n))

    def apply_transition(state: Column, corner: Column) -> Column:
        transition = transitions[(state["turn"] * (1 << n) + corner).cast("int")]
        index = state["place"] * (1 << n) + transition % (1 << n)
        return F.struct(F.shiftright(transition, n).alias("turn"), index.alias("place"))

    def encode_point(point: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        corners = F.array(*(get_corner(point, bit) for bit in reversed(range(bits))))
        return F.aggregate(
            corners, F.struct(zero.alias("turn"), zero.alias("place")), apply_transition
        )

    return F.transform(F.array(F.array(*coordinates)), encode_point)[0]["place"]


def _build_hilbert_transitions(n: int) -> list[int]:
    """Build the ``n``-dimensional state transition table (Hamilton and Rau-Chaplin, 2008).

    The state is the curve's orientation in a cube (the ``turn`` field): its entry corner and exit
    axis. The curve visits the half-size subcubes in Gray code order, transformed by that
    orientation. Each (orientation, corner) element holds the orientation in that corner's subcube
    and, in the low bits, the subcube's rank.
    """
    n_corners = 1 << n

    def gray_code(rank: int, rotation: int) -> int:
        code = (rank ^ rank >> 1) << rotation % n
        return (code | code >> n) % n_corners

    transitions = [0] * (n_corners * n * n_corners)
    for orientation in range(n_corners * n):
        entry, axis = divmod(orientation, n)
        for rank in range(n_corners):
            next_entry = entry ^ gray_code(max(rank - 1, 0) & ~1, axis + 1)
            even_rank = rank + rank % 2
            next_axis = (axis + max((even_rank & -even_rank).bit_length(), 1)) % n
            corner = entry ^ gray_code(rank, axis + 1)
            transitions[orientation * n_corners + corner] = (
                next_entry * n + next_axis
            ) << n | rank
    return transitions


def _quantise_by_rank(rows: DataFrame, name: str, n_cells: int) -> Column:
    """Quantise a column of any sortable type by rank. Collects one value per cell to the driver."""
    counts = (
        rows.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).count()
    )
    ranked = running_total(sort_into_blocks(counts, ["value"]), F.col("count"))
    cells = ranked.groupBy(_bucket_by_running_total(F.col("count"), n_cells)).agg(
        F.min("value")
    )
    cell_mins = sorted(cells.collect(), key=lambda row: row[0])
    lower_bounds = F.array(*(F.lit(value) for _, value in cell_mins)).cast(
        f"array<{counts.dtypes[0][1]}>"
    )
    bound_idx = F.size(F.filter(lower_bounds, lambda bound: bound <= F.col(name)))
    return numeric_array_literal([0, *(cell for cell, _ in cell_mins)])[bound_idx]


def _bucket_by_running_total(weight: Column, n_buckets: int) -> Column:
    """Return the equal-width bucket of the running total that contains each row's midpoint."""
    twice_midpoint = (2 * F.col("_before") + weight).cast("decimal(20)")
    return integer_divide(
        twice_midpoint * n_buckets, 2 * F.col("_total").cast("bigint")
    ).cast("int")
