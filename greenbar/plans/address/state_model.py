"""Predict the state from town and postcode, to suggest a value for slots where it is missing.

The model counts three features in the master: postcode, district (the first two characters of the
postcode) and town. Each contributes a relative frequency per state, smoothed to down-weight rare
values. The state with the highest total is predicted, falling back to the most frequent state when
no feature matches. The model table grows with the number of postcodes and towns, so it is joined
rather than collected to the driver.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenbar.functions.names import normalize_name
from greenbar.operators.columns import clean_columns
from greenbar.operators.grouping import count_by_group
from greenbar.operators.joins import join_lookup, join_stored_lookup
from greenbar.plans.address.rules import STATE_CODES
from greenbar.plans.address.slots import SOURCE_ORDER, extract_cleaned_slots
from greenbar.sources.tables import SLOT_TEXT
from greenbar.workspace import materialize

# "anywhere" is constant across addresses and acts as a weak prior that only breaks ties.
FEATURE_WEIGHTS = {"postcode": 1.0, "district": 1.0, "town": 1.0, "anywhere": 0.001}
# Smoothing pseudocount added to the denominator of each relative frequency. At 2, the town and
# postcode of a single mislabeled master row cannot outweigh their district.
DAMPING = 2.0


@dataclass(frozen=True)
class StateModel:
    """State classifier. ``votes`` holds a ``weight`` per ``clue``, ``value`` and ``stateid``."""

    votes: DataFrame

    def predict(self, locations_df: DataFrame) -> DataFrame:
        """Return the ``predicted_id`` for each distinct ``town`` and ``postcode`` pair."""
        keys = ["town", "postcode"]
        features_df = (
            locations_df.select(*keys)
            .distinct()
            .select(*keys, _explode_features("town", "postcode"))
        )
        scores_df = (
            join_lookup(features_df, self.votes, ["clue", "value"], "inner")
            .groupBy(*keys, "stateid")
            .agg(F.sum("weight").alias("score"))
        )
        top_state = F.min_by("stateid", F.struct(-F.col("score"), "stateid"))
        return scores_df.groupBy(*keys).agg(top_state.alias("predicted_id"))


def train_state_model(
    master_df: DataFrame, state_ids: Iterable[str] = STATE_CODES
) -> StateModel:
    """Fit the model on feature counts from master rows whose state is in ``state_ids``."""
    columns = ["city", "zip", "stateid"]
    training_df = clean_columns(master_df, columns).filter(
        F.col("stateid").isin(list(state_ids))
    )
    feature_counts_df = (
        count_by_group(training_df, columns, "n")
        .select("stateid", "n", _explode_features("city", "zip"))
        .groupBy("clue", "value", "stateid")
        .agg(F.sum("n").alias("n"))
    )
    # Each window partition has at most one row per state.
    smoothed_freq = F.col("n") / (
        F.sum("n").over(Window.partitionBy("clue", "value")) + DAMPING
    )
    feature_weight = F.get(F.lit(list(FEATURE_WEIGHTS.values())), "clue")
    # Decimal sums are exact and order-independent, which keeps near ties deterministic.
    weight = (smoothed_freq * feature_weight).cast("decimal(14,12)").alias("weight")
    return StateModel(feature_counts_df.select("clue", "value", "stateid", weight))


def predict_states(party_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return each populated slot's recorded state and the one predicted from town and postcode."""
    slots_df = extract_cleaned_slots(party_df, fields=SLOT_TEXT)
    locations_df = extract_cleaned_slots(party_df, (), ["custno", "town", "postcode"])
    predictions_df = materialize(train_state_model(master_df).predict(locations_df))
    return join_stored_lookup(
        slots_df, predictions_df, ["town", "postcode"], ["predicted_id"]
    ).select(*SOURCE_ORDER, F.col("state_id").alias("stated_id"), "predicted_id")


def _explode_features(town_col: str, postcode_col: str) -> Column:
    features = {
        "postcode": F.col(postcode_col),
        "district": F.substring(postcode_col, 1, 2),
        "town": normalize_name(town_col),
        "anywhere": F.lit(""),
    }
    return F.posexplode(F.array(*(features[name] for name in FEATURE_WEIGHTS))).alias(
        "clue", "value"
    )
