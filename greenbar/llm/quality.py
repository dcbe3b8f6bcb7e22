"""Quality filters with adaptive thresholds per language and source. Runs entirely in the JVM.

Signal distributions vary by group: some languages have long words and some sources are heavy in
markup. Each signal is therefore summarised in a quantile sketch per language and source, and a
document is rejected when it falls far outside its group's interquartile range. Unlike a percentile
cutoff, this drops nothing from a clean group.

The sketch counts values in buckets of equal relative width, as in DDSketch (Masson, Rim and Lee,
2019). Sketches merge by adding counts, so they are independent of partitioning, can be pooled
across small groups, and can be stored and updated incrementally with later batches.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenbar.llm.frames import DOCUMENT_KEY, AliasedFrame, materialize
from greenbar.llm.words import WHITE_SPACE, split_words
from greenbar.operators.joins import join_lookup, join_stored_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

GROUP = ("lang", "source")
MIN_GROUP_DOCS = 100
IQR_MULTIPLIER = 3.0

# Adjacent sketch buckets differ by this ratio; values below the minimum are clamped to it.
_BUCKET_RATIO = 1.02
_MIN_SIGNAL_VALUE = 1e-4


class Signal(NamedTuple):
    """A text quality signal, as a SQL expression over the columns of ``compute_text_metrics``.

    ``resolution`` is a floor on the interquartile range. Without it, a single extra character could
    make a document an outlier in a nearly uniform group.
    """

    formula: str
    resolution: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.6, low_is_bad=True),
    "symbols_per_word": Signal("n_symbols / n_words", 0.04),
    "non_letter_share": Signal("n_non_letters / word_chars", 0.1),
    "duplicate_line_share": Signal("n_dup_lines / n_lines", 0.15),
    # The log type-token ratio is nearly independent of text length.
    "monotony": Signal("1 - ln(n_distinct_words) / ln(n_words)", 0.06),
}


def assess_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    fence_width: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return the ``keep`` columns and those from ``compute_text_metrics`` and ``apply_thresholds``.

    A null or empty text has counts of 0 and fails the base rules. A null language or source is a
    regular group key. Rows are not deduplicated by id: each duplicate is counted and gets the same
    result. A value equal to a threshold passes. Output columns replace ``keep`` columns of the same
    name. Other columns are ignored. Empty input gives empty output.
    """
    # Alias the caller's columns to avoid name collisions with metric and threshold columns.
    aliases = {name: f"_keep_{i}" for i, name in enumerate(keep)}
    aliased = AliasedFrame(docs)
    renamed = {alias: F.col(aliased[name]) for name, alias in aliases.items()}
    rows = aliased.showing("text", *GROUP).withColumns(renamed)
    metrics = materialize(compute_text_metrics(rows, list(renamed)))
    thresholds = fit_thresholds(sketch_signals(metrics), fence_width, min_group_docs)
    assessed = apply_thresholds(metrics, thresholds)
    result_cols = assessed.drop(*renamed).columns
    keep_cols = (
        F.col(alias).alias(name)
        for name, alias in aliases.items()
        if name.lower() not in result_cols
    )
    return assessed.select(*keep_cols, *result_cols)


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns unchanged."""
    aliased = AliasedFrame(docs)
    rows = aliased.keyed("text", *GROUP)
    join_keys = [*DOCUMENT_KEY, *GROUP]
    rejected = assess_quality(rows, DOCUMENT_KEY, **options).filter("NOT kept")
    return aliased.restore(
        join_lookup(rows, rejected.select(join_keys).distinct(), join_keys, "left_anti")
    )


def compute_text_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the per-row metrics used by the quality rules, without a shuffle.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated word 8-gram.
    ``base_failed`` flags texts that are too short or too repetitive regardless of group. Language
    and source are always included, and metrics replace ``keep`` columns of the same name.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ).alias("lines"),
        F.regexp_replace(text, rf"[a-z{WHITE_SPACE}\p{{L}}\p{{M}}]+", "").alias(
            "non_letters"
        ),
    )
    with_counts = docs.select(
        *dict.fromkeys([*keep, *GROUP]), _bind_once(parts, _counts).alias("_counts")
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    names = with_counts.schema["_counts"].dataType.names
    metrics = with_counts.withColumns(
        {name: F.col("_counts")[name] for name in names}
    ).drop("_counts")
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count the documents that pass the base rules per group, ``signal`` and ``bucket``.

    Sketches of separate datasets can be merged with a union.
    """
    stack_args = (
        arg for name, s in SIGNALS.items() for arg in (F.lit(name), F.expr(s.formula))
    )
    values = metrics.filter(~F.col("base_failed")).select(
        *GROUP, F.stack(F.lit(len(SIGNALS)), *stack_args).alias("signal", "value")
    )
    bucket = F.round(
        F.ln(F.greatest("value", F.lit(_MIN_SIGNAL_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return values.groupBy(*GROUP, "signal", bucket.cast("int").alias("bucket")).count()


def fit_thresholds(
    sketches: DataFrame,
    fence_width: float = IQR_MULTIPLIER,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Fit and materialise ``<signal>_low`` and ``<signal>_high`` per group; null means unbounded.

    The thresholds are Tukey fences, ``fence_width`` interquartile ranges beyond the quartiles.
    Groups with fewer than ``min_group_docs`` documents fall back to the merged sketch for their
    language, then to the one for the whole corpus.
    """
    sketches = materialize(sketches)
    stats = _compute_quartiles(sketches, GROUP, min_group_docs, "own")
    stats = join_lookup(
        stats,
        _compute_quartiles(sketches, ["lang"], min_group_docs, "language"),
        ["lang", "signal"],
    )
    stats = stats.join(
        F.broadcast(_compute_quartiles(sketches, [], 0, "corpus")), "signal"
    )

    quartiles = F.coalesce("own", "language", "corpus")
    bounds = []
    for name, signal in SIGNALS.items():
        fit = F.first(F.when(F.col("signal") == name, quartiles), ignorenulls=True)
        margin = fence_width * F.greatest(
            fit["upper"] - fit["lower"], F.lit(signal.resolution)
        )
        bounds.append(
            F.when(F.lit(signal.low_is_bad), fit["lower"] - margin).alias(f"{name}_low")
        )
        bounds.append((fit["upper"] + margin).alias(f"{name}_high"))
    return materialize(stats.groupBy(*GROUP).agg(*bounds))


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``outliers``, the signals outside their group's thresholds, and the ``kept`` flag.

    Documents in a group without thresholds are checked against the base rules only.
    """
    bound_cols = [name for name in thresholds.columns if name not in GROUP]
    violations = (
        F.when(
            ~F.expr(s.formula).between(F.col(f"{name}_low"), F.col(f"{name}_high")),
            name,
        )
        for name, s in SIGNALS.items()
    )
    outliers = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*violations))
    )
    assessed = join_stored_lookup(metrics, thresholds, GROUP, bound_cols).withColumn(
        "outliers", outliers
    )
    return assessed.drop(*bound_cols).withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    )


def _compute_quartiles(
    sketches: DataFrame, group_cols: Sequence[str], min_docs: int, output_col: str
) -> DataFrame:
    """Merge sketches by ``group_cols`` and compute quartiles; null below ``min_docs`` documents."""
    merged = sketches.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy(*group_cols, "signal")
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)

    def quantile(q: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_RATIO), F.min(F.when(F.col("share") >= q, F.col("bucket")))
        )

    quartiles = F.struct(quantile(0.25).alias("lower"), quantile(0.75).alias("upper"))
    fitted = F.when(F.sum("count") >= min_docs, quartiles).alias(output_col)
    return merged.withColumn("share", cdf).groupBy(*group_cols, "signal").agg(fitted)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if reused in lambdas."""
    return F.transform(F.array(value), func)[0]


def _counts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    non_letters = parts["non_letters"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(non_letters, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_non_letters": F.length(non_letters),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts without repeats."""

    def count(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        starts = F.sort_array(
            _bind_once(F.sort_array(indexed), _filter_adjacent_duplicates)["at"]
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_repeats, _bind_once(starts, _count_covered_words)).otherwise(
            0
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)),
        lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " "),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, _bind_once(ngrams, count)).otherwise(0)


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ordered, index - 1)
        next_ngram = F.get(ordered, index + 1)
        return (ngram["text"] == prev_ngram["text"]) | (
            ngram["text"] == next_ngram["text"]
        )

    return F.filter(ordered, is_repeated)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
    )
