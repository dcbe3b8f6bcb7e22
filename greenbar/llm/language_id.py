"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts in its training texts. A byte is encoded in the
longest context in which it was observed, after an escape from every longer one. Escapes follow
Moffat's method C, with exclusion. The trees are not updated during scoring, and the language with
the shortest code length is predicted.

A *gram* is an n-gram of up to seven bytes packed into an integer; a leading 1 bit marks its length.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenbar.llm.arrays import (
    CACHE_SLICE_BYTES,
    ArrayCache,
    build_struct_array,
    slice_by_bytes,
    get_utf8_buffers,
)
from greenbar.llm.frames import AliasedFrame, broadcast_model, make_text_udf

UNDETERMINED = "und"
ORDER = 4
MAX_ORDER = 6
SAMPLE_DOCS = 2_000
MAX_GRAMS = 2_000_000
MAX_LANGUAGES = 2_000


class ContextTree:
    """One language's n-gram counts and the per-context statistics to encode bytes and escapes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        sort_idx = np.argsort(grams)
        self._grams = grams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, context_idx = np.unique(self._grams >> 8, return_inverse=True)
        self._n_kinds = np.bincount(context_idx)
        self._totals = np.bincount(context_idx, self._counts)
        # Total count of each context's bytes in the next shorter context, excluded after an escape.
        n_bytes = sum(self._grams >> 8 * n > 1 for n in range(MAX_ORDER + 1))
        suffix_idx, _ = _search_sorted(
            self._grams, _last_bytes(self._grams, n_bytes - 1)
        )
        self._excluded = np.bincount(context_idx, self._counts[suffix_idx])

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits, n_excluded_symbols, excluded_count = np.zeros((3, len(grams)))
        is_pending = np.ones(len(grams), bool)
        for n_bytes in range(MAX_ORDER + 1, 0, -1):
            rows = np.flatnonzero(is_pending & (grams >> 8 * n_bytes > 0))
            context_idx, is_known = _search_sorted(
                self._contexts, _last_bytes(grams[rows], n_bytes) >> 8
            )
            rows = rows[is_known]
            context_idx = context_idx[is_known]
            gram_idx, is_seen = _search_sorted(
                self._grams, _last_bytes(grams[rows], n_bytes)
            )
            n_symbols = self._n_kinds[context_idx] - n_excluded_symbols[rows]
            weight = np.where(is_seen, self._counts[gram_idx], n_symbols)
            total = self._totals[context_idx] - excluded_count[rows] + n_symbols
            # Escaping from a context whose symbols are all excluded costs zero bits.
            bits[rows] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
            is_pending[rows[is_seen]] = False
            n_excluded_symbols[rows], excluded_count[rows] = (
                self._n_kinds[context_idx],
                self._excluded[context_idx],
            )
        bits[is_pending] += np.log2(256 - n_excluded_symbols[is_pending])
        return bits


class LanguageModel:
    """Frozen context trees for all languages. N-gram costs never change, so they are cached."""

    def __init__(self, trees: Mapping[str, ContextTree], order: int) -> None:
        self.trees = dict(sorted(trees.items()))
        self.order = order
        self._costs = ArrayCache(self._code_lengths)

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length of each text, with one column per language."""
        grams, offsets = _grams(texts, self.order)
        costs, cost_idx = self._costs.look_up(pa.array(grams))
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_idx, cost in enumerate(costs.flatten()):
            bits[non_empty, lang_idx] = np.add.reduceat(
                cost.to_numpy().take(cost_idx), offsets[non_empty]
            )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``lang``, its probability ``score`` and its ``bits``."""
        bits = self.text_bits(texts)
        min_bits = bits.min(axis=1)
        lang = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        return build_struct_array(
            lang=lang,
            score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits=min_bits,
        )

    def _code_lengths(self, grams: pa.Array) -> pa.StructArray:
        costs = [tree.code_lengths(grams.to_numpy()) for tree in self.trees.values()]
        return pa.StructArray.from_arrays(costs, names=list(self.trees))


def fit_languages(
    labelled: DataFrame,
    order: int = ORDER,
    sample_docs: int = SAMPLE_DOCS,
    max_grams: int = MAX_GRAMS,
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on rows with a ``lang`` and a ``text``.

    Each language is trained on about ``sample_docs`` whole documents, sampled by text hash and
    deduplicated. The model holds at most ``max_grams`` counts, which bounds the data collected and
    broadcast: each language gets an equal share and keeps its most frequent n-grams.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    examples = labelled.select("lang", "text").dropna().filter(F.col("text") != "")
    sizes = examples.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n_texts")
    )
    sizes = sizes.limit(MAX_LANGUAGES + 1).toArrow()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not len(sizes):
        return LanguageModel({}, order)

    with_sizes = examples.join(
        F.broadcast(labelled.sparkSession.createDataFrame(sizes)), "lang"
    )
    sample = with_sizes.filter(
        F.pmod(F.xxhash64("text"), F.col("n_texts")) < sample_docs
    ).distinct()
    partial_counts = sample.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram bigint, n bigint",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # This ordering ranks an n-gram after its suffixes, so a suffix is never pruned before it.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_grams = (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= max_grams // len(sizes))
        .toArrow()
    )
    trees = {}
    for lang in top_grams["lang"].unique():
        lang_grams = top_grams.filter(pc.equal(top_grams["lang"], lang))
        trees[lang.as_py()] = ContextTree(
            lang_grams["gram"].to_numpy(), lang_grams["n"].to_numpy()
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full ``text`` only.

    The score is the language's posterior probability under a uniform prior. Ties go to the name
    that sorts first. A text that is null or has no letters is labelled ``und`` with a score of 0,
    as is every text if the model is empty. Rows are scored independently, without a shuffle. All
    input columns are preserved, except those replaced by an output column of the same name.
    """
    aliased = AliasedFrame(docs)
    text = F.col(aliased["text"])
    schema = "struct<lang string, score double, bits double>"
    prediction = F.lit(None).cast(schema)
    if model.trees:
        model_broadcast = broadcast_model(docs.sparkSession, model)
        predict_udf = make_text_udf(
            lambda texts: model_broadcast.value.predict(texts),
            schema,
            CACHE_SLICE_BYTES,
        )
        prediction = F.when(text.rlike(r"\p{L}"), predict_udf(text))
    return aliased.restore(
        aliased.rows.withColumn("guess", prediction),
        lang_pred=F.coalesce("guess.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("guess.score", F.lit(0.0)),
        bits_per_byte=F.try_divide("guess.bits", F.octet_length(text)),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Keep rows confidently identified as one of ``languages`` (by default, any known language).

    Rows are returned unchanged. A text in an unknown script still has a closest language, but
    compresses poorly under its model, so ``max_bits_per_byte`` rejects it. An empty model rejects
    only texts with no letters.
    """
    aliased = AliasedFrame(docs)
    rows = aliased.showing("text")
    if not model.trees:
        return aliased.restore(rows.filter(F.col("text").rlike(r"\p{L}")))
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    is_allowed = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(*languages)
    )
    return aliased.restore(
        identify_languages(rows, model).filter(is_confident & is_allowed)
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, with up to ``order`` bytes of context, and the text offsets."""
    data, offsets = get_utf8_buffers(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,))
    grams = _last_bytes(byte_windows, order + 1)
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        grams[indices] = _last_bytes(grams[indices], position + 1)
    return grams, offsets


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_bytes(texts, CACHE_SLICE_BYTES):
                longest, counts = np.unique(
                    _grams(texts[row_slice], order)[0], return_counts=True
                )
                for n_bytes in range(1, order + 2):
                    is_long_enough = longest >> 8 * n_bytes > 0
                    suffixes = _last_bytes(longest[is_long_enough], n_bytes)
                    grams, inverse = np.unique(suffixes, return_inverse=True)
                    n = np.bincount(inverse, counts[is_long_enough]).astype(np.int64)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": grams, "n": n}
                    )


def _last_bytes(grams: np.ndarray, n_bytes: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * n_bytes
    return grams & marker - 1 | marker


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index into ``sorted_values`` for each key, and a mask of keys found."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
