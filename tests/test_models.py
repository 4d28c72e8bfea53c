"""Tests that the models beat naive baselines on holdout data, avoid data leakage and handle edge-case rows."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dinemart.plans.models.duplicates import duplicate_user_matching
from dinemart.plans.models.forecast import cuisine_visits_forecast
from dinemart.plans.models.imputation import (
    unknown_budget_imputation,
    unknown_cuisine_inference,
)
from dinemart.plans.models.recommendations import place_recommendations
from dinemart.plans.models.returning import user_return_prediction
from dinemart.plans.models.segments import user_taste_segments
from dinemart.plans.models.visit_outcomes import (
    rating_prediction,
    visit_spend_prediction,
)
from dinemart.schemas import CATEGORICAL_FIELDS
from dinemart.statements import load_statement
from tests.comparing import CUISINE_VISITS_SQL, assert_same_rows, fetch_sql_rows
from tests.odd_rows import make_edge_case_tables

TRAINING_VISITS_SQL = "(FROM fct_visits WHERE user_id IS NOT NULL AND place_id IS NOT NULL AND visit_date < '2020-05-01')"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def root_mean_square(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def test_rating_prediction_beats_mean_baseline(spark, medium):
    ((mean,),) = fetch_sql_rows(
        medium,
        f"SELECT avg(rest_rating) FROM {TRAINING_VISITS_SQL} WHERE rest_rating BETWEEN 1 AND 5",
    )
    rows = to_pandas(rating_prediction(spark, medium))
    assert rows.predicted_rating.between(1, 5).all()
    rmse = root_mean_square(rows.predicted_rating - rows.actual_rating)
    assert rmse <= 0.85 * root_mean_square(mean - rows.actual_rating)


def test_spend_prediction_beats_geometric_mean_baseline(spark, medium):
    ((log_mean,),) = fetch_sql_rows(
        medium,
        f"SELECT avg(ln(sales_amount)) FROM {TRAINING_VISITS_SQL} WHERE sales_amount > 0",
    )
    rows = to_pandas(visit_spend_prediction(spark, medium))
    assert (rows.predicted_amount > 0).all()
    actual, predicted = np.log(
        rows.dropna()[["actual_amount", "predicted_amount"]].to_numpy().T
    )
    assert root_mean_square(predicted - actual) <= 0.8 * root_mean_square(
        log_mean - actual
    )


def test_return_probabilities_meet_auc_threshold_and_are_calibrated(spark, medium):
    rows = to_pandas(user_return_prediction(spark, medium))
    positives, negatives = (
        rows.return_probability[rows.came_back == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.8
    assert rows.return_probability.mean() == pytest.approx(
        rows.came_back.mean(), abs=0.15
    )


def test_forecast_beats_recent_mean_baseline(spark, medium):
    is_recent = "visit_date BETWEEN '2020-04-20' AND '2020-05-17'"
    means = dict(
        fetch_sql_rows(
            medium,
            f"SELECT cuisine, count(*) / 28 FROM {CUISINE_VISITS_SQL} WHERE {is_recent} GROUP BY 1",
        )
    )
    rows = to_pandas(cuisine_visits_forecast(spark, medium))
    assert (rows.groupby("cuisine").size() == 14).all()
    baseline_error = (
        (rows.cuisine.map(means).fillna(0) - rows.actual_visits).abs().sum()
    )
    assert (
        rows.forecast_visits - rows.actual_visits
    ).abs().sum() <= 0.9 * baseline_error


def get_places_by_user(location, visits_sql):
    place_lists = fetch_sql_rows(
        location, f"SELECT user_id, list(place_id) FROM {visits_sql} GROUP BY 1"
    )
    return {user: set(ids) for user, ids in place_lists}


def get_validated_recommendations(spark, location):
    """Return each user's recommended places after asserting that they are unvisited, complete and ranked by score."""
    visited = get_places_by_user(location, TRAINING_VISITS_SQL)
    recommendations = defaultdict(list)
    for row in sorted(place_recommendations(spark, location).collect()):
        recommendations[row.user_id].append(row)
    all_places = set().union(*visited.values())
    for user, seen in visited.items():
        rows = recommendations[user]
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(10, len(all_places - seen)) + 1)
        )
        assert len({row.place_id for row in rows} & (all_places - seen)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        user: {row.place_id for row in rows} for user, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, medium):
    recommendations = get_validated_recommendations(spark, medium)
    visited = get_places_by_user(medium, TRAINING_VISITS_SQL)
    holdout = get_places_by_user(
        medium, "(FROM fct_visits WHERE visit_date >= '2020-05-01')"
    )
    guest_counts = Counter(place for places in visited.values() for place in places)
    popular = sorted(guest_counts, key=lambda place: (-guest_counts[place], place))
    baseline = {
        user: set([place for place in popular if place not in seen][:10])
        for user, seen in visited.items()
    }

    def count_hits(recommended):
        return sum(
            bool(places & holdout.get(user, set()))
            for user, places in recommended.items()
        )

    assert count_hits(recommendations) >= 1.5 * count_hits(baseline)


def test_users_with_few_unvisited_places_get_fewer_recommendations(spark, odd):
    assert min(map(len, get_validated_recommendations(spark, odd).values())) < 10


def test_taste_segments_form_compact_clusters(spark, location):
    visits = pd.DataFrame(
        fetch_sql_rows(
            location,
            f"SELECT user_id, cuisine FROM {CUISINE_VISITS_SQL} WHERE user_id IS NOT NULL",
        )
    )
    cuisine_shares = pd.crosstab(visits[0], visits[1], normalize="index")
    rows = (
        to_pandas(user_taste_segments(spark, location))
        .set_index("user_id")
        .sort_index()
    )
    assert list(rows.index) == list(cuisine_shares.index) and set(
        rows.segment_no
    ) == set(range(8))

    centroids = cuisine_shares.groupby(rows.segment_no.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(cuisine_shares.to_numpy()[:, None] - centroids, axis=2)
    assert rows.centre_distance.to_numpy() == pytest.approx(
        distances[range(len(rows)), rows.segment_no], abs=1e-6
    )
    assert (distances.argmin(axis=1) == rows.segment_no).mean() >= 0.9
    assert (rows.centre_distance**2).sum() <= 0.85 * (
        (cuisine_shares - cuisine_shares.mean()) ** 2
    ).to_numpy().sum()


def test_budget_imputation_beats_majority_class_baseline(spark, medium):
    rows = to_pandas(unknown_budget_imputation(spark, medium)).dropna()
    holdout = rows[rows.is_holdout]
    majority_class = rows.known_budget[~rows.is_holdout].mode()[0]
    assert 0.15 <= rows.is_holdout.mean() <= 0.25
    accuracy = (holdout.predicted_budget == holdout.known_budget).mean()
    assert accuracy >= (holdout.known_budget == majority_class).mean() + 0.1


def test_cuisine_inference_beats_majority_class_baseline(spark, medium):
    labels = set(fetch_sql_rows(medium, load_statement("known_place_cuisines")))
    rows = unknown_cuisine_inference(spark, medium)
    holdout = dict(
        rows.where("is_holdout").select("place_id", "predicted_cuisine").collect()
    )
    ((majority_class, _),) = Counter(
        cuisine for place, cuisine in labels if place not in holdout
    ).most_common(1)
    assert len(labels & holdout.items()) >= 2 * sum(
        (place, majority_class) in labels for place in holdout
    )


@pytest.mark.parametrize(
    ("model", "truth"),
    [
        (rating_prediction, "actual_rating"),
        (visit_spend_prediction, "actual_amount"),
        (cuisine_visits_forecast, "actual_visits"),
    ],
)
def test_holdout_ratings_spend_and_counts_do_not_leak_into_predictions(
    spark, odd, snapshot, model, truth
):
    tables = make_edge_case_tables()
    holdout = [
        row
        for row in tables["fct_visits"]
        if (row["visit_date"] or date.min) >= date(2020, 5, 18)
    ]
    overrides = {"rest_rating": 1, "sales_amount": 777.0}
    tables["fct_visits"] += [
        row | overrides for row in holdout if row["rest_rating"] == 5
    ]
    expected = model(spark, odd).drop(truth).collect()
    assert expected and all(np.isfinite(row[-1]) and row[-1] >= 0 for row in expected)
    assert_same_rows(model(spark, snapshot(**tables)).drop(truth), expected)


def test_holdout_visits_do_not_leak_into_return_probabilities(spark, odd, snapshot):
    tables = make_edge_case_tables()
    tables["fct_visits"] = [
        row
        for row in tables["fct_visits"]
        if (row["visit_date"] or date.min) < date(2020, 5, 1)
    ]
    expected = user_return_prediction(spark, odd).drop("came_back").collect()
    assert expected and all(0 <= row.return_probability <= 1 for row in expected)
    assert_same_rows(
        user_return_prediction(spark, snapshot(**tables)).drop("came_back"), expected
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd, snapshot):
    budgets = unknown_budget_imputation(spark, odd).drop("known_budget").collect()
    cuisines = unknown_cuisine_inference(spark, odd).collect()
    users, places = (
        {row[0] for row in rows if row.is_holdout} for rows in (budgets, cuisines)
    )
    assert users and places

    tables = make_edge_case_tables()
    for profile in tables["user_profiles"]:
        if profile.get("user_id") in users:
            profile["budget"] = "generous"
    tables["place_cuisines"] += [(place, "vegan") for place in places]
    relabelled = snapshot(**tables)
    assert_same_rows(
        unknown_budget_imputation(spark, relabelled).drop("known_budget"), budgets
    )
    assert_same_rows(unknown_cuisine_inference(spark, relabelled), cuisines)


def test_matching_finds_duplicate_accounts_and_ignores_blank_profiles(spark, snapshot):
    rng = Random(6)

    def make_profile(index):
        categoricals = {name: rng.choice("abcde") for name in CATEGORICAL_FIELDS}
        numerics = {
            "birth_year": rng.randrange(1950, 2000),
            "weight": rng.randrange(50, 99),
            "height": 1.7,
        }
        return {
            "user_id": f"U{index}",
            **categoricals,
            **numerics,
            "latitude": rng.uniform(9, 9.02),
            "longitude": 5.0,
        }

    profiles = [make_profile(i) for i in range(200)]
    duplicates = [
        {**profiles[0], "user_id": "V0", "latitude": profiles[0]["latitude"] + 0.0005},
        {**profiles[1], "user_id": "V1", "smoker": "unknown", "weight": None},
        {**profiles[1], "user_id": "W1", "budget": "z"},
        {**profiles[2], "user_id": "V2", "latitude": None},
    ]
    non_duplicate = {
        **profiles[3],
        "user_id": "V3",
        "smoker": "z",
        "budget": "z",
        "religion": "z",
    }
    blank_profiles = [
        {"user_id": f"B{i}", "latitude": 9.0, "longitude": 5.0} for i in range(100)
    ]
    location = snapshot(
        user_profiles=[
            *profiles,
            profiles[4],
            *duplicates,
            non_duplicate,
            *blank_profiles,
            {},
        ],
        user_cuisines=[("U2", "grill"), ("V2", "grill"), (None, "grill")],
    )
    assert_same_rows(
        duplicate_user_matching(spark, location).select("user_id", "person_id"),
        [
            (account, f"U{account[1]}")
            for account in ("U0", "V0", "U1", "V1", "W1", "U2", "V2")
        ],
    )


def test_matching_finds_duplicate_of_users_second_profile(spark, snapshot):
    def make_profile(user_id, seed, **overrides):
        categoricals = {
            name: f"answer {Random(f'{seed} {name}').randrange(8)}"
            for name in CATEGORICAL_FIELDS
        }
        return {
            "user_id": user_id,
            **categoricals,
            "latitude": seed / 10,
            "longitude": 3.0,
            **overrides,
        }

    distinct_profiles = [make_profile(f"U{i}", i, weight=70) for i in range(200)]
    location = snapshot(
        user_profiles=[
            *distinct_profiles,
            make_profile("U1", 500),
            make_profile("twin", 500, budget="other"),
        ]
    )
    matches = duplicate_user_matching(spark, location).drop("match_probability")
    assert_same_rows(matches, [("U1", "U1", 2), ("twin", "U1", 2)])


def test_return_prediction_works_after_session_uses_observation(spark, small):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    probabilities = to_pandas(user_return_prediction(spark, small)).return_probability
    assert probabilities.between(0, 1).all() and probabilities.nunique() > 1
