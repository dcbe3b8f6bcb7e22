"""Operators that unpivot or explode one row into multiple rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.operators.filters import ComparisonMode, filter_nonblank
from greenbar.workspace import get_shuffle_partitions

RANGE_STEP = 10_000


def unpivot_slots(
    df: DataFrame,
    fields: Sequence[str],
    n_slots: int,
    required_field: str | None = None,
    mode: ComparisonMode = ComparisonMode.LEGACY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot a repeating group (``field1`` to ``fieldN``) into one row per slot in a single scan.

    The output has the ``keep`` columns, ``slot`` and the fields. If ``required_field`` is given,
    slots where that field is blank are dropped.
    """
    stack_args = [
        arg
        for slot in range(1, n_slots + 1)
        for arg in (F.lit(slot), *(f"{field}{slot}" for field in fields))
    ]
    slots = df.select(
        *keep, F.stack(F.lit(n_slots), *stack_args).alias("slot", *fields)
    )
    return (
        slots
        if required_field is None
        else filter_nonblank(slots, required_field, mode)
    )


def repartition_evenly(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distribute distinct rows over all shuffle partitions before an explode, even for small inputs.

    ``keys`` optionally names columns that uniquely identify a row. Input that was just grouped by
    these columns is not shuffled again.
    """
    return df.repartition(get_shuffle_partitions(df), *(keys or df.columns))


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str, step: int = RANGE_STEP
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, in ``output_col``.

    Ranges are split into chunks of ``step`` values and repartitioned, so that a very large range
    causes neither an oversized array nor a straggler task.
    """
    chunk_start = F.col("_piece_start")
    chunks = df.withColumn(
        "_piece_start", F.explode(F.sequence(start, end, F.lit(step)))
    )
    numbers = F.sequence(chunk_start, F.least(chunk_start + (step - 1), end))
    return (
        repartition_evenly(chunks)
        .withColumn(output_col, F.explode(numbers))
        .drop("_piece_start")
    )
