"""Train a classifier on manual reviews to predict whether two names refer to the same person.

The model is a logistic regression over a few name distance features. The main features match each
word to its closest counterpart, so word order, titles, initials and truncation carry a small
penalty, while a different given name or surname carries a large one.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenbar.functions.names import normalize_name_unaccented
from greenbar.operators.grouping import count_by_group
from greenbar.operators.unions import union_all
from greenbar.plans.staff.exceptions import find_name_discrepancies
from greenbar.workspace import materialize

NAME_COLUMNS = ("hrname", "custname")
HOLD_OUT_EVERY = 5
REGULARISATION = 1e-3


@dataclass(frozen=True)
class NameModel:
    """Logistic regression with an intercept and one weight per feature from ``with_features``."""

    intercept: float
    weights: tuple[float, ...]

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a same-person match, and ``predicted_same``."""
        terms = (
            F.col("features")[index] * weight
            for index, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        scored = with_features(pairs).select(*pairs.columns, probability.alias("score"))
        return scored.withColumn("predicted_same", F.col("score") >= 0.5)


# Fallback until both classes have labels: predicts a match unless a word differs by about half.
DEFAULT_MODEL = NameModel(intercept=4.0, weights=(-9.0,))


def is_held_out() -> Column:
    """Check whether a review is held out from training for model evaluation."""
    return F.col("review_id") % HOLD_OUT_EVERY == 0


def with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features``, an array of symmetric name distances from 0 (most similar) to 1."""
    normalized = pairs.withColumns(
        {
            "_a": normalize_name_unaccented("hrname"),
            "_b": normalize_name_unaccented("custname"),
        }
    )
    tokenized = normalized.withColumns(
        {"_words_a": F.split("_a", " "), "_words_b": F.split("_b", " ")}
    )
    with_distances = tokenized.withColumns(
        {
            "_gaps_a": _closest_word_distances("_words_a", "_words_b"),
            "_gaps_b": _closest_word_distances("_words_b", "_words_a"),
        }
    )
    max_distances = F.array_max("_gaps_a"), F.array_max("_gaps_b")
    features = F.array(
        F.least(*max_distances),
        F.greatest(*max_distances),
        F.array_min("_gaps_a"),
        _normalized_edit_distance(F.col("_a"), F.col("_b")),
        (F.size("_words_a") != F.size("_words_b")).cast("double"),
    )
    return with_distances.select(*pairs.columns, features.alias("features"))


def train_name_model(reviews: DataFrame) -> NameModel:
    """Fit the model on labeled reviews, or return ``DEFAULT_MODEL`` if either class is missing."""
    labeled_pairs = with_features(
        count_by_group(
            _filter_labeled_reviews(reviews), [*NAME_COLUMNS, "same_person"], "weight"
        )
    )
    feature_vector = array_to_vector(F.col("features")).alias("features")
    training_data = materialize(
        labeled_pairs.select(feature_vector, "same_person", "weight")
    )
    if not training_data.agg(F.min("same_person") < F.max("same_person")).first()[0]:
        return DEFAULT_MODEL
    model = GeneralizedLinearRegression(
        family="binomial",
        labelCol="same_person",
        weightCol="weight",
        regParam=REGULARISATION,
    ).fit(training_data)
    return NameModel(model.intercept, tuple(map(float, model.coefficients)))


def score_name_pairs(reviews: DataFrame, matched: DataFrame) -> DataFrame:
    """Score the held-out name pairs and the name discrepancies of all batches."""
    model = train_name_model(reviews.filter(~is_held_out()))
    held_out = reviews.filter(is_held_out()).select(*NAME_COLUMNS).dropna()
    return model.score(
        union_all(
            held_out, find_name_discrepancies(matched).select(*NAME_COLUMNS)
        ).distinct()
    )


def evaluate_thresholds(reviews: DataFrame, n_steps: int = 20) -> DataFrame:
    """Evaluate score thresholds for auto-clearing name pairs on the held-out reviews.

    For each ``threshold``, count the pairs at or above it, which would skip manual review, and the
    false positives among them. The unpartitioned windows hold at most one row per score bucket.
    """
    model = train_name_model(reviews.filter(~is_held_out()))
    bucket = F.least(F.floor(F.col("score") * n_steps), F.lit(n_steps - 1))
    bucket_counts = (
        model.score(_filter_labeled_reviews(reviews.filter(is_held_out())))
        .groupBy((bucket / n_steps).alias("threshold"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("same_person") == 0).alias("n_different"),
        )
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    n_cleared = F.sum("n").over(cumulative_window)
    n_false_positives = F.sum("n_different").over(cumulative_window)
    return bucket_counts.select(
        "threshold",
        n_cleared.alias("n_cleared"),
        n_false_positives.alias("n_wrongly_cleared"),
        (n_cleared / F.sum("n").over(Window.partitionBy())).alias("share_cleared"),
        (n_false_positives / n_cleared).alias("error_rate"),
    )


def _filter_labeled_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.dropna(subset=list(NAME_COLUMNS)).filter(
        F.col("same_person").isin(0, 1)
    )


def _normalized_edit_distance(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))


def _closest_word_distances(words: str, other_words: str) -> Column:
    """Return each word's minimum distance to ``other_words``, discounting initials and prefixes."""

    def word_distance(a: Column, b: Column) -> Column:
        is_prefix = (a.startswith(b) | b.startswith(a)) & (a != "") & (b != "")
        return _normalized_edit_distance(a, b) * F.when(is_prefix, 0.2).otherwise(1.0)

    return F.transform(
        words,
        lambda a: F.array_min(F.transform(other_words, lambda b: word_distance(a, b))),
    )
