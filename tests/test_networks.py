"""Tests for network analyses against dense linear algebra, brute-force SQL and synthetic graphs of known structure."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from dinemart.operators import overlaps
from dinemart.plans.geography.neighbours import nearby_cuisine_fans
from dinemart.plans.networks import circles, circuits, similar_users
from dinemart.plans.networks.circles import dining_circles
from dinemart.plans.networks.markets import place_communities
from dinemart.plans.networks.similar_places import similar_places
from dinemart.plans.networks.similar_users import approx_similar_users
from dinemart.plans.networks.standing import adjusted_place_ratings, place_flow_rank
from dinemart.statements import load_statement
from tests.comparing import assert_matches_statement, assert_same_rows, fetch_sql_rows
from tests.snapshots import make_visit


def test_flow_rank_matches_exact_pagerank(spark, location):
    transitions = fetch_sql_rows(location, load_statement("next_place_transitions"))
    places = sorted({place for transition in transitions for place in transition[:2]})
    counts = np.zeros((len(places), len(places)))
    for origin, destination, count, *_ in transitions:
        counts[places.index(origin), places.index(destination)] = count
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / len(places)
    )
    exact = np.linalg.solve(
        np.eye(len(places)) - 0.85 * transition_matrix.T,
        np.full(len(places), 0.15 / len(places)),
    )

    rows = sorted(place_flow_rank(spark, location).collect())
    assert [row[:3] for row in rows] == list(
        zip(places, counts.sum(axis=0), counts.sum(axis=1))
    )
    assert [row.flow_score for row in rows] == pytest.approx(exact, rel=1e-3)


def test_adjusted_ratings_match_ridge_regression_solution(spark, location):
    is_rated = (
        "user_id IS NOT NULL AND place_id IS NOT NULL AND rest_rating BETWEEN 1 AND 5"
    )
    visits = fetch_sql_rows(
        location,
        f"SELECT user_id, place_id, rest_rating FROM fct_visits WHERE {is_rated}",
    )
    users, places, ratings = zip(*visits)
    index = {entity_id: i for i, entity_id in enumerate({*users, *places})}
    normal_matrix = 10 * np.eye(len(index))
    rhs = np.zeros(len(index))
    mean = np.mean(ratings)
    for user, place, rating in zip(users, places, ratings):
        pair_indices = [index[user], index[place]]
        normal_matrix[np.ix_(pair_indices, pair_indices)] += 1
        rhs[pair_indices] += rating - mean
    biases = np.linalg.solve(normal_matrix, rhs)

    rows = adjusted_place_ratings(spark, location).collect()
    assert {row.place_id: row.rating_count for row in rows} == Counter(places)
    for row in rows:
        assert row.adjusted_rating == pytest.approx(
            mean + biases[index[row.place_id]], rel=1e-3
        )


def test_communities_stay_separate_despite_shared_hub_place(spark, snapshot):
    rng = Random(4)
    towns = [range(100 * town, 100 * town + 8) for town in range(1, 5)]
    visits = [
        make_visit(f"U{town[0]}-{n}", p)
        for town in towns
        for n in range(40)
        for p in (999, *rng.sample(town, 5))
    ]
    rows = place_communities(
        spark,
        snapshot(fct_visits=[*visits, make_visit(None, 5), make_visit("U0", None)]),
    ).collect()
    communities = {
        row.place_id: row.community_id for row in rows if row.place_id != 999
    }
    assert communities == {5: 5} | {place: town[0] for town in towns for place in town}


@pytest.mark.parametrize("roamer_places", [2, 12])
def test_similar_places_are_exact_across_high_degree_user_thresholds(
    spark, small, roamer_places
):
    assert_matches_statement(
        similar_places(spark, small, roamer_places), small, "similar_places"
    )


def test_high_degree_users_do_not_cause_place_pair_explosion(spark, tmp_path):
    num_users, num_places = 100, 10_000
    visits = spark.range(num_users * num_places).selectExpr(
        f"string(id div {num_places}) user_id", f"id % {num_places} place_id"
    )
    visits.write.parquet(str(tmp_path / "fct_visits.parquet"))
    expected = [
        (place, rank, neighbour, num_users, 1.0)
        for place in range(num_places)
        for rank, neighbour in enumerate(
            [other for other in range(6) if other != place][:5], start=1
        )
    ]
    assert_same_rows(similar_places(spark, str(tmp_path)), expected)


def test_hub_places_do_not_cause_user_pair_explosion(spark, snapshot):
    visits = [
        make_visit(f"U{n}", place)
        for n in range(30_000)
        for place in (1, 2, 3, 10 + 2 * n, 11 + 2 * n)
    ]
    location = snapshot(
        fct_visits=[
            *visits,
            *(make_visit("A", place) for place in (1, 2, 3, 10, -1, -2, None)),
        ]
    )
    assert_same_rows(approx_similar_users(spark, location), [("A", "U0", 4, 4 / 7)])


def test_hot_timestamps_count_as_co_visits_but_do_not_form_circle_alone(
    spark, snapshot
):
    hot_visits = [
        make_visit(f"U{i}", 7, f"2020-05-0{day}") for i in range(300) for day in (1, 2)
    ]
    location = snapshot(
        fct_visits=[*hot_visits, make_visit("U1", 8), make_visit("U2", 8)]
    )
    assert_same_rows(
        dining_circles(spark, location), [("U1", "U1", 2, 1), ("U2", "U1", 2, 1)]
    )


def test_users_with_identical_visits_form_one_circle_without_pair_explosion(
    spark, snapshot
):
    users = [f"U{i:05}" for i in range(30_000)]
    location = snapshot(
        fct_visits=[
            make_visit(user, 7, f"2020-05-0{day}")
            for user in users
            for day in (1, 2, 3, 4)
        ]
    )
    assert_same_rows(
        dining_circles(spark, location),
        [(user, "U00000", 30_000, 29_999) for user in users],
    )


@pytest.mark.parametrize("limits", [(1, 48), (1, 5), (6, 48)])
def test_circles_are_exact_across_size_thresholds(spark, snapshot, limits):
    rng = Random(8)
    events = [(place, f"2020-05-0{day}") for place in range(9) for day in range(1, 7)]
    visit_patterns = [rng.sample(events, rng.randrange(1, 9)) for _ in range(50)]
    visit_keys = [
        (f"U{i}", *event)
        for i in range(70)
        for event in (*rng.choice(visit_patterns), rng.choice(events))
    ]
    location = snapshot(
        fct_visits=[
            make_visit(*key)
            for key in (*visit_keys, *visit_keys[:9], (None, *events[0]))
        ]
    )
    assert_matches_statement(
        dining_circles(spark, location, *limits), location, "dining_circles"
    )


@pytest.mark.parametrize("small_cell", [4, 256])
def test_nearby_fans_are_exact_for_short_and_long_cuisine_lists(
    spark, snapshot, small_cell
):
    rng = Random(5)
    users = [f"U{i}" for i in range(60)]
    location = snapshot(
        user_profiles=[
            {"user_id": u, "latitude": rng.randrange(8) / 400, "longitude": 3.0}
            for u in users
        ],
        user_cuisines=[
            (u, f"c{n}")
            for u in users
            for n in rng.sample(range(40), rng.choice([0, 1, 3, 6, 7, 15]))
        ],
    )
    fans = nearby_cuisine_fans(spark, location, small_cell=small_cell)
    assert_matches_statement(fans, location, "nearby_cuisine_fans")


def track_result_counts(monkeypatch, module, name):
    """Patch a function to record the row count of each result, and return the list of counts."""
    original, counts = getattr(module, name), []

    def wrapper(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, wrapper)
    return counts


def test_similar_users_generate_few_candidates_with_small_place_set(
    spark, snapshot, monkeypatch
):
    rng = Random(1)
    candidate_counts = track_result_counts(
        monkeypatch, similar_users, "candidate_pairs"
    )
    location = snapshot(
        fct_visits=[
            make_visit(f"U{n}", place)
            for n in range(5000)
            for place in rng.sample(range(100), 8)
        ]
    )
    assert_matches_statement(
        approx_similar_users(spark, location), location, "approx_similar_users"
    )
    assert candidate_counts[0] < 1000


def test_similar_users_have_full_recall_across_list_lengths(spark, snapshot):
    rng = Random(2)
    sizes = [5, 6, 8, 10, 15, 16, 17, 30, 31, 32, 33, 62, 64, 66, 128, 250]
    place_lists = [
        rng.sample(range(size + extra), size)
        for size in sizes
        for extra in (0, 1, size // 3, size // 2) * 2
    ]
    location = snapshot(
        fct_visits=[
            make_visit(f"U{n}", place)
            for n, places in enumerate(place_lists)
            for place in places
        ]
    )
    assert_matches_statement(
        approx_similar_users(spark, location), location, "approx_similar_users"
    )


def test_circles_prune_pairs_sharing_only_one_midnight_timestamp(
    spark, snapshot, monkeypatch
):
    rng = Random(3)
    candidate_counts = track_result_counts(monkeypatch, circles, "likely_troupe_pairs")
    timestamps = [datetime(2020, 1, 1) + timedelta(days) for days in range(180)]
    location = snapshot(
        fct_visits=[
            make_visit(f"U{n}", 7, ts)
            for n in range(2000)
            for ts in rng.sample(timestamps, 6)
        ]
    )
    assert_matches_statement(
        dining_circles(spark, location), location, "dining_circles"
    )
    assert candidate_counts[0] < 6000


def generate_random_visits(rng, num_users, num_places):
    return [
        make_visit(f"R{n}", place)
        for n in range(num_users)
        for place in rng.sample(range(num_places), num_places // 2)
    ]


@pytest.mark.parametrize("places", [1200, 2400])
def test_similar_places_prune_candidates_when_high_degree_user_sets_differ(
    spark, snapshot, monkeypatch, places
):
    candidate_counts = track_result_counts(monkeypatch, circuits, "hopeful_meetings")
    location = snapshot(fct_visits=generate_random_visits(Random(9), 20, places))
    assert_matches_statement(
        similar_places(spark, location), location, "similar_places"
    )
    assert candidate_counts[0] < 200 * places


def test_pruning_thresholds_keep_all_neighbours_of_large_and_small_places_with_low_degree_users(
    spark, snapshot
):
    rng = Random(10)
    high_degree_visits = generate_random_visits(rng, 8, 300)
    single_visits = [
        make_visit(f"U{place}-{n}", place)
        for place in range(300)
        for n in range(rng.choice([0, 0, 1, 3, 30]))
    ]
    place_groups = [rng.sample(range(310), 3) for _ in range(40)]
    shared_visits = [
        make_visit(f"S{n}-{m}", place)
        for n, group in enumerate(place_groups)
        for m in range(n % 7)
        for place in group
    ]
    location = snapshot(
        fct_visits=[*high_degree_visits, *single_visits, *shared_visits]
    )
    assert_matches_statement(
        similar_places(spark, location, roamer_places=100), location, "similar_places"
    )


@pytest.mark.parametrize("homes", [1500, 3000])
def test_nearby_fans_scale_linearly_in_dense_area_with_long_cuisine_lists(
    spark, snapshot, monkeypatch, homes
):
    rng = Random(11)
    subset_counts, pair_counts = (
        track_result_counts(monkeypatch, overlaps, name)
        for name in ("with_subsets", "with_other_lists")
    )
    sizes = {
        f"U{n}": rng.randint(1, 3) if n % 10 else rng.randint(7, 8)
        for n in range(homes)
    }
    location = snapshot(
        user_profiles=[
            dict(user_id=u, latitude=rng.random() / 200, longitude=rng.random() / 200)
            for u in sizes
        ],
        user_cuisines=[
            (user, f"c{n}")
            for user, size in sizes.items()
            for n in rng.sample(range(40), size)
        ],
    )
    assert_matches_statement(
        nearby_cuisine_fans(spark, location), location, "nearby_cuisine_fans"
    )
    assert 0 < max(subset_counts) < 25 * homes and not any(pair_counts)
