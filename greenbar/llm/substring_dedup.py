"""Cross-document substring deduplication using seed-and-extend matching.

Each sliding window of ``min_words`` words selects its lowest-hash n-gram of ``seed_words`` words as
its *anchor* (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same
anchor, so joining on anchors misses no duplicates. Adjacent windows usually share an anchor, so
there is only about one per twenty words. An anchor's *span* is the text covered by the windows that
selected it, and each distinct span is a *variant* of that anchor.

Seeds (anchor occurrences) are grouped by anchor and extended in both directions against the group's
first document. A match of at least ``min_words`` words is a duplicate, which resolves the windows
inside it. Any other window contains the mismatched word, so it can only equal a window whose match
ended at the same word; these seeds form the groups for the next pass. A window is identified by its
number of words before the anchor, and ``low`` to ``high`` is a seed's range of unresolved windows.
No step compares all pairs in a group or loads more than ``max_variants`` of its rows into one task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenbar.llm.arrays import (
    build_list_array,
    get_element_indices,
    mix64,
    build_struct_array,
    find_run_starts,
    rebatch_by_key,
)
from greenbar.llm.frames import (
    DOCUMENT_KEY,
    AliasedFrame,
    join_documents,
    select_keyed_texts,
    materialize,
    materialize_with_cleanup,
    make_text_udf,
)
from greenbar.llm.words import RollingHash, Words, split_words
from greenbar.operators.grouping import dedup_keep_first
from greenbar.operators.joins import join_lookup
from greenbar.operators.unions import union_aligned, union_all

MIN_WORDS = 50
SEED_WORDS = 12
MAX_VARIANTS = 1_000

_ANCHORS_SCHEMA = (
    "array<struct<anchor bigint, fingerprint bigint, start int, stop int, at int>>"
)
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start int, stop int>>, text string"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a lower ``doc_id``.

    Duplicates are detected on the original input, before any removal. Adds ``n_words`` (the
    original word count), ``n_removed``, and ``removed`` (the maximal duplicate spans, as word
    offsets ``[start, stop)``). Whitespace in the remaining text is preserved. The result does not
    depend on ``seed_words`` or ``max_variants``. Words and n-grams are compared by 64-bit hashes.

    Null text stays null and has zero words; fully duplicated text becomes empty. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    All rows and columns are preserved, except that new columns overwrite any of the same name.
    """
    seed_words = min(seed_words, min_words)

    def find_spans() -> DataFrame:
        duplicates = _find_repeats(
            select_keyed_texts(docs), min_words, seed_words, max_variants
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        return duplicates.groupBy(*DOCUMENT_KEY).agg(spans)

    aliased = AliasedFrame(docs)
    doc_spans = materialize_with_cleanup(docs.sparkSession, find_spans)
    joined = join_lookup(aliased.keyed(), doc_spans, DOCUMENT_KEY)
    return aliased.restore(
        joined.withColumn(
            "cut",
            make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(aliased["text"], "spans"),
        ),
        doc_id=F.col("doc_id"),
        text=F.coalesce("cut.text", aliased["text"]),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed=F.col("cut.removed"),
    )


def _find_repeats(
    texts: DataFrame, min_words: int, seed_words: int, max_variants: int
) -> DataFrame:
    """Return word spans whose union covers exactly the duplicate windows of each document."""
    winnow_udf = make_text_udf(
        partial(_winnow, min_words=min_words, seed_words=seed_words), _ANCHORS_SCHEMA
    )
    winnowed = texts.dropna(subset="doc_id").select(
        *DOCUMENT_KEY, winnow_udf("text").alias("anchors")
    )
    anchors = materialize(winnowed.select(*DOCUMENT_KEY, F.inline("anchors")))
    seeds = materialize(_filter_shared_anchors(anchors).drop("count"))

    # Identical spans match in full. Only the seeds from each variant's first document still need
    # extending, and only if another document has a different variant of the same anchor.
    variant_key = ["anchor", "fingerprint"]
    first_docs = seeds.groupBy(*variant_key).agg(F.min("doc_id").alias("first"))
    seeds = materialize(join_lookup(seeds, first_docs, variant_key, "inner"))
    exact_duplicates = seeds.filter("doc_id > first").select(
        *DOCUMENT_KEY, "start", "stop"
    )
    variants = _filter_shared_anchors(seeds.filter("doc_id = first"))
    variants = materialize(_with_context_words(variants, texts, min_words, seed_words))

    # Extend oversized groups with joins until they split into groups small enough for one task.
    is_oversized = F.col("count") > max_variants
    duplicates = [exact_duplicates]
    small_groups = [variants.filter(~is_oversized)]
    while not variants.filter(is_oversized).isEmpty():
        matches = materialize(_match_against_first(variants.filter(is_oversized)))
        duplicates.append(_filter_long_matches(matches, min_words))
        variants = materialize(
            _filter_shared_anchors(_regroup_unresolved(matches, min_words))
        )
        small_groups.append(variants.filter(~is_oversized))
    groups = union_aligned(*small_groups).repartition("anchor")
    extend = partial(_extend_matches, min_words=min_words, seed_words=seed_words)
    extended = groups.sortWithinPartitions("anchor", "doc_id").mapInArrow(
        lambda batches: map(extend, rebatch_by_key(batches, "anchor")),
        exact_duplicates.schema,
    )
    return union_all(*duplicates, extended)


def _filter_shared_anchors(seeds: DataFrame) -> DataFrame:
    """Keep seeds whose anchor occurs in more than one ``doc_id`` and add the anchor's ``count``."""
    anchors = seeds.groupBy("anchor").agg(
        F.count("*").alias("count"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    return join_lookup(
        seeds, anchors.filter("is_shared").drop("is_shared"), ["anchor"], "inner"
    )


def _with_context_words(
    seeds: DataFrame, texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Add the context ``words`` that cover every window containing the anchor.

    ``lead`` is the number of context words before the anchor.
    """
    anchor_pos = F.col("at")
    seed = F.struct(
        "anchor",
        "count",
        "at",
        F.least(anchor_pos, F.lit(min_words - seed_words)).alias("lead"),
        (min_words - (F.col("stop") - anchor_pos)).alias("low"),
        (anchor_pos - F.col("start")).alias("high"),
    )
    seeds_by_doc = seeds.groupBy(*DOCUMENT_KEY).agg(F.collect_set(seed).alias("seeds"))

    def add_context(words: Column) -> Column:
        def with_words(seed: Column) -> Column:
            context = F.slice(
                words, seed["at"] - seed["lead"] + 1, seed["lead"] + min_words
            )
            return seed.withField("words", F.array_join(context, " "))

        return F.transform("seeds", with_words)

    # Bind the words to a lambda argument so each text is split once rather than once per seed.
    seeds_with_context = F.transform(F.array(split_words("text")), add_context)[0]
    return join_documents(texts, seeds_by_doc).select(
        *DOCUMENT_KEY, F.inline(seeds_with_context)
    )


def _match_against_first(seeds: DataFrame) -> DataFrame:
    """Extend each seed ``left`` and ``right`` against the ``first`` seed in its group.

    Each side holds ``n``, the match length in words, and ``ends``, the seed's mismatched word.
    """

    def split_at_anchor(words_col: str, lead_col: str) -> tuple[Column, Column]:
        words = F.split(words_col, " ")
        return F.reverse(F.slice(words, 1, lead_col)), F.slice(
            words, F.col(lead_col) + 1, F.size(words)
        )

    def match_prefix(words: Column, reference: Column) -> Column:
        is_equal = F.array_append(
            F.zip_with(words, reference, lambda a, b: a.eqNullSafe(b)), False
        )
        n = F.array_position(is_equal, False).cast("int") - 1
        return F.struct(n.alias("n"), F.get(words, n).alias("ends"))

    first_seeds = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "lead", "words")).alias("first")
    )
    left, right = map(
        match_prefix,
        split_at_anchor("words", "lead"),
        split_at_anchor("first.words", "first.lead"),
    )
    joined = join_lookup(seeds, first_seeds, ["anchor"], "inner")
    return joined.withColumns({"left": left, "right": right})


def _filter_long_matches(matches: DataFrame, min_words: int) -> DataFrame:
    start = F.col("at") - F.col("left.n")
    stop = F.col("at") + F.col("right.n")
    is_duplicate = (stop - start >= min_words) & (
        F.col("doc_id") > F.col("first.doc_id")
    )
    return matches.filter(is_duplicate).select(*DOCUMENT_KEY, start, stop)


def _regroup_unresolved(matches: DataFrame, min_words: int) -> DataFrame:
    """Assign a new ``anchor`` grouping key to windows that extend past either end of a match."""

    def build_group(side: str, low: Column, high: Column) -> Column:
        anchor = F.xxhash64("anchor", F.lit(side), side)
        return F.struct(anchor.alias("anchor"), low.alias("low"), high.alias("high"))

    left, right = F.col("left.n"), F.col("right.n")
    unresolved = F.array(
        build_group("left", F.greatest("low", left + 1), F.col("high")),
        build_group(
            "right", F.col("low"), F.least("high", left, min_words - right - 1)
        ),
    )
    return matches.select(
        *DOCUMENT_KEY, "at", "lead", "words", F.inline(unresolved)
    ).filter("low <= high")


def _winnow(texts: pa.Array, min_words: int, seed_words: int) -> pa.ListArray:
    """Return each text's anchors with their word offsets (``at``), spans and span fingerprints."""
    words = Words(texts)
    rolling_hash = RollingHash(words)
    positions = np.arange(len(words.starts) - seed_words + 1)
    hashes = rolling_hash.between(positions, positions + seed_words)
    window_min = hashes >> 32 << 32 | positions.view(np.uint64)
    width = 1
    while step := min(width, min_words - seed_words + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step

    doc_idx, window_idx = get_element_indices(
        np.maximum(words.counts - min_words + 1, 0)
    )
    anchor_pos = (window_min[words.first[doc_idx] + window_idx] & 0xFFFFFFFF).view(
        np.int64
    )
    run_starts = find_run_starts(anchor_pos)
    n_windows = np.diff(run_starts, append=len(anchor_pos))
    doc_idx = doc_idx[run_starts]
    anchor_pos = anchor_pos[run_starts]
    start = window_idx[run_starts]
    doc_offset = words.first[doc_idx]
    stop = start + n_windows + (min_words - 1)
    anchors = build_struct_array(
        anchor=hashes[anchor_pos].view(np.int64),
        fingerprint=rolling_hash.between(doc_offset + start, doc_offset + stop).view(
            np.int64
        ),
        start=start.astype(np.int32),
        stop=stop.astype(np.int32),
        at=(anchor_pos - doc_offset).astype(np.int32),
    )
    return build_list_array(doc_idx, len(texts), anchors)


def _extend_matches(
    variants: pa.RecordBatch, min_words: int, seed_words: int
) -> pa.RecordBatch:
    """Run all passes on complete groups, sorted by anchor and id, and return duplicate spans."""
    words = Words(variants["words"])
    anchor_col = min_words - seed_words + 1
    doc_id = variants["doc_id"].to_numpy()
    lead = variants["lead"].to_numpy()
    # Align all anchors at ``anchor_col``; 0 pads positions outside the text and both edge columns.
    aligned = np.zeros((len(variants), anchor_col + min_words + 1), np.uint64)
    variant_idx, word_idx = get_element_indices(words.counts)
    aligned[variant_idx, word_idx - lead[variant_idx] + anchor_col] = words.hashes() | 1

    row, group = np.arange(len(variants)), variants["anchor"].to_numpy()
    low = variants["low"].to_numpy()
    high = variants["high"].to_numpy()
    duplicates = []
    while len(row):
        group_starts = find_run_starts(group)
        first_idx = np.repeat(group_starts, np.diff(group_starts, append=len(row)))
        mismatch = (aligned[row] != aligned[row[first_idx]]) | (aligned[row] == 0)
        left = mismatch[:, anchor_col - 1 :: -1].argmax(axis=1)
        right = mismatch[:, anchor_col:].argmax(axis=1)
        is_duplicate = (left + right >= min_words) & (
            doc_id[row] > doc_id[row[first_idx]]
        )
        duplicates.append(np.stack([row, left, right])[:, is_duplicate])

        right_high = np.minimum(high, np.minimum(left, min_words - right - 1))
        unresolved_left = (
            row,
            first_idx,
            anchor_col - 1 - left,
            np.maximum(low, left + 1),
            high,
        )
        unresolved_right = (row, first_idx, anchor_col + right, low, right_high)
        unresolved = np.hstack([np.stack(unresolved_left), np.stack(unresolved_right)])
        row, first_idx, column, low, high = unresolved[
            :, unresolved[3] <= unresolved[4]
        ]
        group = mix64(first_idx * aligned.shape[1] + column) ^ aligned[row, column]
        order = np.lexsort((row, group))
        row, group, low, high = row[order], group[order], low[order], high[order]

    row, left, right = np.hstack(duplicates)
    anchor_pos = variants["at"].to_numpy()[row]
    spans = {"start": anchor_pos - left, "stop": anchor_pos + right}
    keys = {name: variants[name].take(row) for name in DOCUMENT_KEY}
    return pa.record_batch(
        keys | {name: span.astype(np.int32) for name, span in spans.items()}
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge and remove each text's sorted spans; ``text`` is null for unchanged rows."""
    words = Words(texts)
    removed = [_merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    cleaned = [
        _text_without_spans(words, i, doc_spans) if doc_spans else None
        for i, doc_spans in enumerate(removed)
    ]
    return build_struct_array(
        n_words=words.counts,
        n_removed=pa.array(
            [sum(b - a for a, b in doc_spans) for doc_spans in removed], pa.int64()
        ),
        removed=pa.array(removed, pa.list_(_SPAN_TYPE)),
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _text_without_spans(
    words: Words, doc_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Return the text with each span and its trailing whitespace removed.

    If a span ends the text, the whitespace before it is removed too.
    """
    doc_offset = words.first[doc_idx]
    cursor = words.offsets[doc_idx]
    parts = []
    for start, stop in spans:
        parts.append(words.data[cursor : words.starts[doc_offset + start]].tobytes())
        if stop == words.counts[doc_idx]:
            return b"".join(parts).rstrip()
        cursor = words.starts[doc_offset + stop]
    return b"".join([*parts, words.data[cursor : words.offsets[doc_idx + 1]].tobytes()])
