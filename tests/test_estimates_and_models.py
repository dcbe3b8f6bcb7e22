"""Check estimates and models with no SQL equivalent against exact values and held-out labels."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from greenbar.plans.address import queries as address
from greenbar.plans.address.sql import ALL_SLOTS
from greenbar.plans.address.state_model import predict_states
from greenbar.plans.phone.queries import approx_phone_age_quantiles
from greenbar.plans.phone.sql import DATED_PHONES
from greenbar.plans.sql import BATCH_DATE, clean, clean_columns
from greenbar.plans.staff.name_model import (
    is_held_out,
    score_name_pairs,
    train_name_model,
)
from greenbar.plans.staff.queries import name_match_model, name_model_thresholds
from greenbar.sources.tables import (
    ADDRESS_MASTER,
    NAME_REVIEWS,
    PARTY_WIDE,
    STAFF_MATCHED,
)
from tests.support import (
    assert_same_rows,
    create_df,
    make_party_row,
    collect_rows,
    run_sql,
)

POPULATED_SLOTS = f"({ALL_SLOTS}) WHERE {clean('custno')} <> ''"


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    _, slots = run_sql(
        f"SELECT load_date, {clean('custno')}, addref FROM {POPULATED_SLOTS}", tables
    )
    daily_rows = collect_rows(address.approx_distinct_parties(spark, tables))
    assert {day: n_slots for day, n_slots, *_ in daily_rows} == Counter(
        slot[0] for slot in slots
    )
    for day, _, *estimates in daily_rows:
        exact_counts = [
            len({slot[column] for slot in slots if date_filter(slot[0])} - {None})
            for date_filter in (day.__eq__, day.__ge__)
            for column in (1, 2)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_age_quantile_rank_error_is_within_half_a_percent(spark, tables):
    ages = defaultdict(list)
    query = f"SELECT phonetype, updsource, {BATCH_DATE} - upddate AS age FROM ({DATED_PHONES})"
    for phonetype, source, age in run_sql(f"{query} WHERE age >= 0", tables)[1]:
        ages[phonetype, source].append(age)
    groups = collect_rows(approx_phone_age_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in groups} == {key: len(ages[key]) for key in ages}
    for phonetype, source, n, *estimates in groups:
        group_ages = ages[phonetype, source]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in group_ages
            assert sum(age <= estimate for age in group_ages) / n >= quantile - 0.005
            assert sum(age < estimate for age in group_ages) / n <= quantile + 0.005


def test_state_model_matches_or_beats_postcode_district_baseline(spark, data_dir):
    states = {f"{number:02d}" for number in range(1, 17)}
    state_counts = defaultdict(Counter)
    _, master = run_sql(
        f"SELECT {clean_columns('zip', 'stateid')} FROM address_master", data_dir
    )
    for postcode, state in master:
        state_counts[postcode[:2]][state] += state in states
    baseline = {
        district: max(sorted(counts), key=counts.get)
        for district, counts in state_counts.items()
    }
    feature_cols = clean_columns("town", "postcode")
    _, slots = run_sql(
        f"SELECT rec_no, slot, {feature_cols} FROM {POPULATED_SLOTS}", data_dir
    )
    features = {(rec_no, slot): tuple(values) for rec_no, slot, *values in slots}

    rows = collect_rows(address.state_id_model(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(features)
    assert {row[3] for row in rows} <= states
    assert len({(features[row[:2]], row[3]) for row in rows}) == len(
        set(features.values())
    )
    labeled = [(features[row[:2]][1][:2], *row[2:]) for row in rows if row[2] in states]
    n_correct = sum(label == predicted for _, label, predicted in labeled)
    assert n_correct >= sum(
        label == baseline.get(district) for district, label, _ in labeled
    )


def test_state_model_falls_back_when_features_are_missing(spark):
    examples = (
        [("ALDER", "10000", "01")]
        + [("BIRCH", "20000", "02")] * 2
        + [("ELM", "", "17")] * 9
    )
    master_df = create_df(spark, "city string, zip string, stateid string", examples)
    features = [("", "10999"), ("alder", None), ("ELM", "")]
    party_df = create_df(
        spark,
        PARTY_WIDE.schema,
        [make_party_row(1, *(("C", *values) for values in features))],
    )
    predictions_df = predict_states(party_df, master_df).select("slot", "predicted_id")
    assert_same_rows(predictions_df, [(1, "01"), (2, "01"), (3, "02")])
    untrained_df = predict_states(party_df, create_df(spark, ADDRESS_MASTER.schema, []))
    assert_same_rows(untrained_df.select("predicted_id"), [(None,)] * 3)


@pytest.fixture(scope="module")
def name_scores(spark, data_dir):
    return {row[:2]: row.score for row in name_match_model(spark, data_dir).collect()}


@pytest.fixture(scope="module")
def held_out(data_dir):
    holdout_sql = (
        "name_reviews WHERE review_id % 5 = 0 AND hrname || custname IS NOT NULL"
    )
    return run_sql(
        f"SELECT hrname, custname, same_person FROM {holdout_sql}", data_dir
    )[1]


def test_name_model_accuracy_on_held_out_labels(name_scores, held_out, data_dir):
    mismatches_sql = (
        "SELECT hrname, custname FROM staff_matched WHERE hrname <> custname"
    )
    assert set(name_scores) == {
        row[:2] for row in held_out + run_sql(mismatches_sql, data_dir)[1]
    }
    assert all(0 <= score <= 1 for score in name_scores.values())
    correct = [
        (name_scores[a, b] >= 0.5) == label
        for a, b, label in held_out
        if label is not None
    ]
    assert sum(correct) / len(correct) >= 0.93


def test_threshold_metrics_count_pairs_at_or_above_cutoff(
    spark, name_scores, held_out, data_dir
):
    scored = [
        (name_scores[a, b], label) for a, b, label in held_out if label is not None
    ]
    expected = []
    for threshold in {min(int(score * 20), 19) / 20 for score, _ in scored}:
        accepted_labels = [label for score, label in scored if score >= threshold]
        n = len(accepted_labels)
        n_false_positives = accepted_labels.count(0)
        expected.append(
            (threshold, n, n_false_positives, n / len(scored), n_false_positives / n)
        )
    assert_same_rows(name_model_thresholds(spark, data_dir), expected)


def test_held_out_labels_do_not_leak_into_name_model(scattered, name_scores, data_dir):
    flipped_label = F.when(is_held_out(), 1 - F.col("same_person")).otherwise(
        F.col("same_person")
    )
    reviews_df = NAME_REVIEWS.load(scattered, data_dir).withColumn(
        "same_person", flipped_label
    )
    scored_df = score_name_pairs(reviews_df, STAFF_MATCHED.load(scattered, data_dir))
    assert {row[:2]: row.score for row in scored_df.collect()} == pytest.approx(
        name_scores, abs=1e-9
    )


def test_name_model_scores_edge_case_names(spark, odd_dir):
    assert all(
        0 <= row.score <= 1 for row in name_match_model(spark, odd_dir).collect()
    )


@pytest.mark.parametrize("n_verdicts", [0, 1, 2])
def test_name_model_handles_little_or_no_training_data(spark, n_verdicts):
    # These names are synthetic.
    rows = [(1, "ANA BELMOR", "belmor, a.", 1), (2, "ANA BELMOR", "COR BELMOR", 0)]
    model = train_name_model(create_df(spark, NAME_REVIEWS.schema, rows[:n_verdicts]))
    scored_df = model.score(create_df(spark, NAME_REVIEWS.schema, rows))
    assert_same_rows(
        scored_df.select("review_id", "predicted_same"), [(1, True), (2, False)]
    )
