"""Best-fit packing of tokenised documents into training sequences, in bulk-synchronous rounds.

Only documents longer than a sequence are split (Ding et al., 2024). Each round range-sorts the
pending pieces together with the gaps (free space) in open sequences, by descending size. Assignment
then reduces to bracket matching: with gaps as opening brackets and pieces as closing ones, each
piece matches the smallest gap that fits it and is not taken by a higher-ranked piece. Matched pairs
are adjacent at the same nesting depth, which is a running sum, so each task needs only its range.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.functions.numbers import integer_divide
from greenbar.llm.arrays import (
    CACHE_SLICE_BYTES,
    get_element_indices,
    counts_to_offsets,
    slice_by_bytes,
)
from greenbar.llm.frames import AliasedFrame, broadcast_model, materialize
from greenbar.llm.tokenizer_files import TextEncoder
from greenbar.operators.ordering import sort_into_blocks, running_total, sum_before
from greenbar.operators.unions import union_all

CAPACITY = 4096


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the piece's ``start`` and ``length``
    within the document, and its token ``ids`` as little-endian 32-bit integers.

    A null or empty text yields one piece containing only ``eos_id``. Rows with null or duplicate
    document ids are encoded independently. Other columns are ignored.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], CACHE_SLICE_BYTES):
                ids = broadcast_encoder.value.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids, eos_id, capacity
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.make_valid_utf8("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.toDF("doc_id", "text").mapInArrow(tokenize, schema)


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and the ``offset`` within it.

    Lengths must be between 1 and ``capacity``. Each sequence is ordered longest piece first. Ties,
    including duplicate rows, are broken by read order. Input columns are preserved unless an output
    column has the same name; the rounds shuffle only lengths. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    aliased = AliasedFrame(pieces)
    rows = materialize(aliased.rows.withColumn("id", F.monotonically_increasing_id()))
    pending = rows.select("id", F.col(aliased["length"]).cast("bigint").alias("size"))
    gaps = pending.limit(0)
    assigned = [gaps.withColumn("sequence_id", F.col("id"))]
    n_sequences = 0
    while True:
        n_pieces, n_gaps = _count_by_size(pending, gaps, capacity)
        if not len(sizes := np.flatnonzero(n_pieces)):
            break
        n_new = _min_new_sequences(n_pieces, n_gaps)
        new_gaps = spark.range(n_sequences, n_sequences + n_new).withColumn(
            "size", F.lit(capacity)
        )
        n_sequences += n_new
        usable_gaps = gaps.filter(F.col("size") >= int(sizes[0])).union(new_gaps)
        matches = materialize(
            _assign_pieces_to_gaps(pending, _split_gaps(usable_gaps, int(sizes[-1])))
        )

        assigned.append(
            matches.filter("sequence_id IS NOT NULL").select(
                "id", "size", "sequence_id"
            )
        )
        pending = matches.filter("is_piece AND sequence_id IS NULL").select(
            "id", "size"
        )
        gaps = (
            matches.filter("NOT is_piece")
            .groupBy("id")
            .agg(F.sum("size").alias("size"))
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    positions = union_all(*assigned).withColumn(
        "offset", sum_before(F.col("size"), sequence_window)
    )
    return aliased.restore(
        rows.join(positions, "id"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the document boundaries that attention must not cross.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    n_ids = ids.value_lengths().to_numpy().astype(np.int64)
    ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(n_ids), eos_id).astype(
        "<u4"
    )
    doc_idx, piece_idx = get_element_indices(n_ids // capacity + 1)
    start = piece_idx * capacity
    length = np.minimum(n_ids[doc_idx] + 1 - start, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(ids_with_eos),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _union_pieces_and_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    tagged_pieces = pieces.withColumn("is_piece", F.lit(True))
    return tagged_pieces.unionByName(gaps.withColumn("is_piece", F.lit(False)))


def _count_by_size(
    pieces: DataFrame, gaps: DataFrame, capacity: int
) -> tuple[np.ndarray, ...]:
    """Collect size histograms of pieces and gaps to the driver: two counters per possible size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    size_col = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    for is_piece, size, n in (
        _union_pieces_and_gaps(pieces, gaps)
        .groupBy("is_piece", size_col)
        .count()
        .collect()
    ):
        counts[int(is_piece), size] = n
    n_gaps, n_pieces = counts
    if n_pieces[0]:
        raise ValueError(f"{n_pieces[0]} pieces have no length from 1 to {capacity}")
    return n_pieces, n_gaps


def _min_new_sequences(n_pieces: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces.

    For every size, pieces at least that large must fit in gaps at least that large, by both token
    count and piece count. The result is at least 1 whenever the largest piece fits no gap.
    """
    capacity = len(n_pieces) - 1
    excess = (n_pieces - n_gaps) * np.arange(capacity + 1)
    excess, pieces_at_least, gaps_at_least = (
        np.cumsum(n[::-1])[::-1] for n in (excess, n_pieces, n_gaps)
    )
    bounds = [0, -(-excess.max() // capacity)]
    for size in np.flatnonzero(n_pieces):
        n_overflow = pieces_at_least[size] - gaps_at_least[size::size].sum()
        bounds.append(-(-n_overflow // (capacity // size)))
    return int(max(bounds))


def _split_gaps(gaps: DataFrame, max_piece_size: int) -> DataFrame:
    """Split gaps that fit the largest piece several times, so that they fill in fewer rounds."""
    n_extra = F.greatest(integer_divide("size", max_piece_size) - 1, F.lit(0))
    extra_sizes = F.array_repeat(F.lit(max_piece_size), n_extra.cast("int"))
    sizes = F.concat(F.array(F.col("size") - n_extra * max_piece_size), extra_sizes)
    return gaps.select("id", F.explode(sizes).alias("size"))


def _assign_pieces_to_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return each piece's matched ``sequence_id``, if any, and each gap's remaining ``size``."""
    brackets = _union_pieces_and_gaps(pieces, gaps).withColumn(
        "smallness", -F.col("size")
    )
    is_piece = F.col("is_piece")
    blocks = sort_into_blocks(brackets, ["smallness", "is_piece", "id"])
    with_depth = running_total(blocks, F.when(is_piece, -1).otherwise(1))
    with_depth = with_depth.withColumn(
        "depth", F.col("_before") + F.when(is_piece, 0).otherwise(1)
    )
    # Each depth has at most one gap and one piece per size, so frequent sizes do not cause skew.
    depth_window = Window.partitionBy("depth").orderBy("smallness", "is_piece")
    used_size = F.when(is_piece, 0).otherwise(F.lead("size", 1, 0).over(depth_window))
    matches = with_depth.select(
        "id",
        "is_piece",
        F.when(is_piece, F.lag("id").over(depth_window)).alias("sequence_id"),
        (F.col("size") - used_size).alias("size"),
    )
    return matches.filter("size > 0")
