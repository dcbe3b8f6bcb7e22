"""Skew-tolerant detection of runs of consecutive equal values per key (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.operators.joins import join_lookup
from greenbar.operators.ordering import BLOCK, sum_before
from greenbar.workspace import materialize, get_shuffle_partitions


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run.

    The output has the key, the values, ``run_no`` (1-based per key), ``n_rows``, ``run_start`` (the
    first ``order_by`` column of the run's first row) and ``next_start`` (null for a key's last run).

    Rows are range-partitioned into evenly sized blocks, so a hot key is spread over many tasks.
    Runs are detected within each block, and only keys at block boundaries need merging afterwards.
    """
    block_runs = materialize(_find_block_runs(df, key, order_by, value_cols))
    # Safe to broadcast: the boundary table has at most three rows per block.
    linked_runs = join_lookup(
        block_runs, F.broadcast(_link_boundary_runs(block_runs, key)), [BLOCK, key]
    )
    linked_runs = linked_runs.fillna(
        {"_continues": False, "_runs_before": 0, "_rows_after": 0}
    )
    is_last_run = F.col("_closes")
    return linked_runs.filter(
        ~(F.col("_continues") & (F.col("_piece_no") == 1))
    ).select(
        key,
        (F.col("_runs_before") + F.col("_piece_no")).alias("run_no"),
        "_value.*",
        F.col("_start").alias("run_start"),
        F.when(is_last_run, F.col("_start_after"))
        .otherwise(F.col("_next_start"))
        .alias("next_start"),
        (
            F.col("_n_rows") + F.when(is_last_run, F.col("_rows_after")).otherwise(0)
        ).alias("n_rows"),
    )


def _find_block_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find the runs within each block; ``_closes`` flags a key's last run in the block."""
    span_window = Window.partitionBy(BLOCK, key).orderBy(*order_by)
    unbounded_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.struct(*value_cols)
    n_blocks = get_shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(n_blocks, key, *order_by)
    # Partition by block ID explicitly so the window does not hash several blocks into one task.
    blocks = partitioned_df.withColumn(BLOCK, F.spark_partition_id()).repartitionById(
        n_blocks, BLOCK
    )
    run_starts = blocks.select(
        BLOCK,
        key,
        *order_by,
        value.alias("_value"),
        F.row_number().over(span_window).alias("_row_no"),
        F.count("*").over(unbounded_window).alias("_part_rows"),
        value.eqNullSafe(F.lag(value).over(span_window)).alias("_repeats"),
    ).filter(~F.col("_repeats"))
    next_row_no = F.lead("_row_no").over(span_window)
    return run_starts.select(
        BLOCK,
        key,
        "_value",
        F.row_number().over(span_window).alias("_piece_no"),
        F.col(order_by[0]).alias("_start"),
        F.lead(order_by[0]).over(span_window).alias("_next_start"),
        (F.coalesce(next_row_no, F.col("_part_rows") + 1) - F.col("_row_no")).alias(
            "_n_rows"
        ),
        next_row_no.isNull().alias("_closes"),
    )


def _link_boundary_runs(block_runs: DataFrame, key: str) -> DataFrame:
    """Determine how the runs of each block's first and last key continue across blocks."""
    # Null keys sort first but are ignored by ``min``, so always include null as a boundary key.
    bounds = block_runs.groupBy(BLOCK).agg(
        F.array(F.lit(None), F.min(key), F.max(key)).alias("_keys")
    )
    boundary_keys = F.broadcast(bounds.select(BLOCK, F.explode("_keys").alias(key)))
    run_struct = F.struct("_value", "_start", "_next_start", "_n_rows")
    spans = (
        join_lookup(block_runs, boundary_keys, [BLOCK, key], "left_semi")
        .groupBy(BLOCK, key)
        .agg(
            F.min_by(run_struct, "_piece_no").alias("_head"),
            F.max_by("_value", "_piece_no").alias("_tail"),
            F.count("*").alias("_n_pieces"),
            F.sum("_n_rows").alias("_size"),
        )
    )

    asc_window = Window.partitionBy(key).orderBy(BLOCK)
    size = F.col("_size")
    offset = F.col("_offset")
    continues_run = F.col("_continues")
    spans = spans.withColumns(
        {
            "_continues": F.col("_head._value").eqNullSafe(
                F.lag("_tail").over(asc_window)
            ),
            "_offset": sum_before(size, asc_window),
            "_key_rows": F.sum(size).over(Window.partitionBy(key)),
        }
    )

    n_new_runs = F.col("_n_pieces") - continues_run.cast("int")
    first_new_run = F.struct(
        (offset + F.when(continues_run, F.col("_head._n_rows")).otherwise(0)).alias(
            "offset"
        ),
        F.when(continues_run, F.col("_head._next_start"))
        .otherwise(F.col("_head._start"))
        .alias("at"),
    )
    desc_window = Window.partitionBy(key).orderBy(F.desc(BLOCK))
    later_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_run = F.last(F.when(n_new_runs > 0, first_new_run), ignorenulls=True).over(
        later_blocks
    )
    return spans.select(
        BLOCK,
        key,
        continues_run,
        (sum_before(n_new_runs, asc_window) - continues_run.cast("int")).alias(
            "_runs_before"
        ),
        (F.coalesce(next_run["offset"], F.col("_key_rows")) - offset - size).alias(
            "_rows_after"
        ),
        next_run["at"].alias("_start_after"),
    )
